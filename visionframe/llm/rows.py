"""Shared helpers of the corpus operators: input rows, table reading and lineage cuts."""

from __future__ import annotations

import gc
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visionframe.session import checkpoint_root


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def boxed(df: DataFrame, **own) -> DataFrame:
    """Put every input column into one struct ``row`` and add ``own`` columns beside it.

    Operators return their verdicts next to ``row``, so input columns of any
    name, repeated ones included in other tables, never clash with theirs.
    ``row`` costs nothing where only some fields are read: Spark prunes it.
    """
    return df.select(F.struct("*").alias("row"), *[column.alias(name) for name, column in own.items()])


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to the cluster's shared checkpoint folder and go on from there."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def drop_unused_shuffles(spark: SparkSession) -> None:
    """Free the disk of shuffles whose results are stored.

    Spark deletes shuffle files once the driver's JVM has collected the plan that wrote them.
    A driver with little to do may not collect for half an hour, so a long job asks for it.
    """
    gc.collect()
    time.sleep(1.5)  # PySpark tells the JVM once a second which plans it has let go
    spark.sparkContext._jvm.System.gc()


def row_key(id_col: str, text_col: str):
    """A 64-bit key of a document row, the same wherever it is computed; equal rows share it."""
    return F.xxhash64(F.col(id_col), F.col(text_col), F.col(text_col).isNull())


def marked_small(df: DataFrame, most: int = 1_000_000) -> DataFrame:
    """``df``, a stored table of one or two narrow columns, to be broadcast in joins if it has at most ``most`` rows."""
    return F.broadcast(df) if df.count() <= most else df
