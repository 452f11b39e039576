"""A store of classifier heads with all their versions.

A head is one row: weights, biases and label index together, so a version is there
as a whole or not at all.  The newest version of a model is the one in use.  Nothing
is ever overwritten; going back to an earlier version adds it again as the newest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CLASSES = "array<struct<class_idx: int, label: string, weights: array<double>, bias: double>>"
SCHEMA = f"model string, version int, img_size int, classes {CLASSES}"


class HeadStoreError(LookupError):
    """The store has no such head."""


def _stored(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.schema(SCHEMA).parquet(store)


def add_heads(heads: DataFrame, store: str, first: bool = False) -> None:
    """Put heads (``model, class_idx, label, weights, bias, img_size``) in use, each as its model's next version.

    With ``first`` the store is new.
    """
    spark = heads.sparkSession
    classes = F.array_sort(F.collect_list(F.struct(F.col("class_idx").cast("int").alias("class_idx"), "label", "weights", "bias")))
    packed = heads.dropDuplicates(["model", "class_idx"]).groupBy("model").agg(F.max("img_size").cast("int").alias("img_size"), classes.alias("classes"))
    if first:
        versioned = packed.withColumn("version", F.lit(1))
    else:
        newest = _stored(spark, store).groupBy("model").agg(F.max("version").alias("newest"))
        versioned = packed.join(newest, "model", "left").withColumn("version", F.coalesce("newest", F.lit(0)) + 1)
    versioned.select("model", "version", "img_size", F.col("classes").cast(CLASSES).alias("classes")).coalesce(1).write.mode("append").parquet(store)


def _rows(heads: DataFrame) -> DataFrame:
    return heads.select("model", "version", "img_size", F.inline("classes"))


def heads_in_use(spark: SparkSession, store: str) -> DataFrame:
    """Per model and class the newest head: ``model, version, img_size, class_idx, label, weights, bias``."""
    newest = _stored(spark, store).groupBy("model").agg(F.max_by(F.struct("version", "img_size", "classes"), "version").alias("head"))
    return _rows(newest.select("model", "head.*"))


def go_back(spark: SparkSession, store: str, model: str, version: int) -> None:
    """Put an earlier version of a model's head in use again."""
    old = _stored(spark, store).where((F.col("model") == model) & (F.col("version") == version))
    if old.isEmpty():
        raise HeadStoreError(f"{store} has no version {version} of a head for {model!r}")
    add_heads(_rows(old), store)
