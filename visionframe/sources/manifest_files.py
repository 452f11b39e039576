"""Manifest CSV files: writing split manifests and repaired manifests, and reading them back.

CSV options are chosen so that text survives a round trip: quotes are
escaped by doubling them, leading and trailing spaces are not trimmed, an
empty string is written as ``""`` and a null as an empty field.  Files are
read with a header and columns are taken by name, so column order is free
and extra columns are ignored.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from visionframe.operators.manifest import ManifestError

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}


def write_split_manifests(table: DataFrame, out_dir: str) -> None:
    """Write one headed ``path,label`` CSV folder per split (``split=<name>``), replacing earlier output.

    Adaptive execution deals a large split out to several tasks and files.
    """
    (
        table.select("split", "path", "label")
        .hint("rebalance", F.col("split"))
        .write.mode("overwrite")
        .options(**CSV_WRITE_OPTIONS)
        .partitionBy("split")
        .csv(out_dir)
    )


SPLIT_MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("split", T.StringType()),
    ]
)


def read_split_manifests(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read split manifests written by :func:`write_split_manifests` as ``split, path, label``."""
    df = spark.read.options(**CSV_READ_OPTIONS).schema(SPLIT_MANIFEST_SCHEMA).csv(out_dir)
    return df.select("split", "path", "label")


REPAIRED_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("comment", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("manifest", T.StringType()),
    ]
)


def write_repaired(rows: DataFrame, out_dir: str) -> None:
    """Write every manifest as headed CSV under ``out_dir``, one folder per manifest, in line order.

    A large manifest becomes several files, each with one range of its lines.
    ``out_dir`` must be a new folder: input files are never overwritten.
    The data line number is kept as a trailing ``line_no`` column, which
    manifest readers ignore because they take columns by name.
    """
    (
        rows.select("path", "label", "comment", "line_no", "manifest")
        .repartitionByRange("manifest", "line_no")
        .sortWithinPartitions("manifest", "line_no")
        .write.mode("errorifexists")
        .options(**CSV_WRITE_OPTIONS)
        .partitionBy("manifest")
        .csv(out_dir)
    )


def read_repaired(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read manifests written by :func:`write_repaired`."""
    df = spark.read.options(**CSV_READ_OPTIONS).schema(REPAIRED_SCHEMA).csv(out_dir)
    return df.select("manifest", "line_no", "path", "label", "comment")


def read_manifest_csv(spark: SparkSession, root: str, manifest: str) -> DataFrame:
    """``manifest, path, label`` of a headed CSV file below ``root``, as text; columns are found by name.

    A file without a column ``path`` or ``label`` is an error.
    """
    # Spark takes these characters of a path as patterns.
    name = re.sub(r"([\\{}\[\]*?])", r"\\\1", f"{root}/{manifest}")
    df = spark.read.options(**CSV_READ_OPTIONS).csv(name)
    if absent := [column for column in ("path", "label") if column not in df.columns]:
        raise ManifestError(f"{manifest} has no column {' and no column '.join(absent)}: found {df.columns}")
    return df.select(F.lit(manifest).alias("manifest"), "path", "label")
