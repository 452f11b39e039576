"""Dataset quality checks on the image listing: balance, duplicates, leakage.

Content comparisons shuffle a SHA-256 digest and the file length, never the
bytes.  Groups of identical files are summarised with grouped aggregations
(partial on the map side), so a group of copies holding a third of all files
costs one partial count per task, and per-file results are joined back
(adaptive execution splits a skewed join partition).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visionframe.functions.paths import clean_path, manifest_split, split_folder_and_class, starts_with
from visionframe.operators.manifest import class_folder_images
from visionframe.session import checkpoint_root


def class_balance(files: DataFrame, root: str, folders: Iterable[str]) -> DataFrame:
    """Images per (folder, label) with share of the folder and rank by size.

    Rank 1 is the largest class of a folder; ties go to the smaller label.
    The windows run over the per-class count table only.
    """
    counts = class_folder_images(files, root, folders).groupBy("folder", "label").agg(
        F.count(F.lit(1)).alias("n")
    )
    per_folder = Window.partitionBy("folder")
    ranked = Window.partitionBy("folder").orderBy(F.col("n").desc(), F.col("label"))
    return counts.select(
        "folder",
        "label",
        "n",
        (F.col("n") / F.sum("n").over(per_folder)).alias("share"),
        F.row_number().over(ranked).cast("int").alias("rank"),
    )


def content_digest(content_col: str = "content"):
    """SHA-256 of the bytes, hex."""
    return F.sha2(F.col(content_col), 256)


def duplicate_content(files: DataFrame, root: str) -> DataFrame:
    """Files whose non-empty bytes equal another file's.

    One row per such file: ``path, group_path`` (the smallest path of its
    group), ``n_files`` and ``n_labels`` (distinct class folders below any
    split folder of ``root``; loose files have no class).
    """
    _folder, label = split_folder_and_class("path", root)
    checkpoint_root(files.sparkSession)
    # Only files that share their length with another are read, each of them once.
    lengths = files.where("length > 0").groupBy("length").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("length")
    keyed = (
        files.join(lengths, "length", "left_semi")
        .select("path", F.when(starts_with("path", root), label).alias("label"), content_digest().alias("digest"))
        .checkpoint(eager=True)
    )
    groups = keyed.groupBy("digest").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.min("path").alias("group_path"),
        F.size(F.collect_set("label")).cast("long").alias("n_labels"),
    )
    return keyed.join(groups.where("n_files > 1"), "digest").select("path", "group_path", "n_files", "n_labels")


def approx_distinct_per_class(files: DataFrame, root: str, folders: Iterable[str], rsd: float = 0.01) -> DataFrame:
    """Exact file count and HyperLogLog++ estimate of distinct contents per (folder, label).

    ``rsd`` is the relative standard deviation of the estimate.
    """
    cands = class_folder_images_any(files, root, folders).where(F.length("content") > 0)
    return cands.groupBy("folder", "label").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.approx_count_distinct(content_digest(), rsd=rsd).alias("approx_distinct"),
    )


def class_folder_images_any(files: DataFrame, root: str, folders: Iterable[str]) -> DataFrame:
    """Files of any extension inside a class folder of one of the split folders."""
    folders = list(folders)
    folder, label = split_folder_and_class("path", root)
    return (
        files.where(starts_with("path", root))
        .withColumns({"folder": folder, "label": label})
        .where(F.col("folder").isin(*folders) & F.col("label").isNotNull())
    )


def split_leakage(rows: DataFrame, files: DataFrame, root: str) -> DataFrame:
    """Clean manifest paths involved in a leak between splits, by path or by identical bytes.

    One row per such path: ``splits`` (sorted distinct splits of its own rows
    and of rows with the same bytes) and ``n_paths`` (distinct paths sharing
    its bytes, itself included).
    """
    listed = (
        rows.where(F.col("path").isNotNull())
        .select(clean_path("path").alias("path"), manifest_split("manifest").alias("split"))
        .distinct()
    )
    digests = files.select(
        F.col("path").alias("_file_path"), F.when(F.length("content") > 0, content_digest()).alias("digest")
    )
    with_digest = listed.withColumn("_file_path", F.concat(F.lit(root), "path")).join(
        digests, "_file_path"
    ).drop("_file_path")
    path_splits = with_digest.groupBy("path", "digest").agg(F.collect_set("split").alias("own_splits"))
    by_digest = (
        with_digest.where(F.col("digest").isNotNull())
        .groupBy("digest")
        .agg(
            F.collect_set("split").alias("digest_splits"),
            F.count_distinct("path").alias("n_paths"),
        )
    )
    joined = path_splits.join(by_digest, "digest", "left")
    splits = F.array_sort(F.array_union("own_splits", F.coalesce("digest_splits", F.array().cast("array<string>"))))
    return (
        joined.select(
            "path",
            splits.alias("splits"),
            F.coalesce("n_paths", F.lit(1)).cast("long").alias("n_paths"),
            F.size("own_splits").alias("_own"),
        )
        .where(F.size("splits") > 1)
        .drop("_own")
    )
