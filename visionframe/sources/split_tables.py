"""A split-assignment table that only ever grows.

Assignments are stored as Parquet under one folder.  New assignments are
appended as new files; a path already present is never written again, so an
earlier assignment cannot move.  Appends are whole Spark writes: a failed
write leaves no committed files behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ASSIGNMENT_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("split", T.StringType()),
        T.StructField("is_new", T.BooleanType()),
    ]
)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def read_assignments(spark: SparkSession, table: str) -> DataFrame:
    """All assignments in the table (empty when the table does not exist yet)."""
    if not _exists(spark, table):
        return spark.createDataFrame([], ASSIGNMENT_SCHEMA)
    return spark.read.schema(ASSIGNMENT_SCHEMA).parquet(table)


def append_new_assignments(spark: SparkSession, table: str, assignments: DataFrame) -> int:
    """Append the assignments whose path is not in the table yet; returns how many were added."""
    existing = read_assignments(spark, table).select("path")
    fresh = assignments.select("path", "label", "split", "is_new").join(existing, "path", "left_anti")
    fresh = fresh.checkpoint(eager=True)
    fresh.write.mode("append").parquet(table)
    return fresh.count()
