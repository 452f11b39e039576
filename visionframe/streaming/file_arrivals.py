"""Counting image files per day, folder and class as an image tree grows.

The count is a streaming aggregation keyed by (day, folder, label), where
day is the UTC date of the file's modification time.  There is no watermark:
a file with an old modification time still counts in its own day, whenever
it arrives.  The state holds one row per key, which grows with days and
classes, not with files.  Each micro-batch's updated totals are merged into a
keyed table by ``foreachBatch``; a replayed batch writes the same totals, so
a restart never double counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visionframe.operators.manifest import class_folder_images
from visionframe.sources.keyed_store import compact, merge_into, read_current
from visionframe.streaming.sources import run_until_caught_up

KEYS = ["day", "folder", "label"]


def utc_day(ts_col: str):
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts_col)) / F.lit(86_400_000_000)).cast("int"))


def arrivals_per_day(files: DataFrame, tree: str, folders: list[str]) -> DataFrame:
    """Files and bytes per (day, folder, label) of image files in class folders; works on streams."""
    cands = class_folder_images(files.select("path", "modification_time", "length"), tree, folders)
    return cands.groupBy(utc_day("modification_time").alias("day"), "folder", "label").agg(
        F.count(F.lit(1)).alias("n"), F.sum("length").cast("long").alias("bytes")
    )


def count_arrivals(spark: SparkSession, stream: DataFrame, tree: str, folders: list[str], store: str, checkpoint: str):
    """Run the count over everything available now, merging totals into ``store``."""
    counts = arrivals_per_day(stream, tree, folders)

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_into(spark, store, batch.withColumn("_batch", F.lit(batch_id)), KEYS, order_col="_batch")

    run_until_caught_up(counts.writeStream.outputMode("update").foreachBatch(merge), checkpoint)
    compact(spark, store)
    return current_counts(spark, store)


def current_counts(spark: SparkSession, store: str) -> DataFrame | None:
    table = read_current(spark, store)
    return None if table is None else table.drop("_batch")
