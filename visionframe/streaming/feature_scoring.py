"""Scoring feature exports as they arrive, into a prediction table written once per sample.

Each micro-batch is de-duplicated by ``sample_id``, scored with the static
heads (broadcast after a size check), and only samples not yet in the
prediction table are appended; samples with an unusable vector go to a
set-aside table with the reason.  Because the append skips samples already
present, replaying a batch after a failure adds nothing twice, and a
restarted query continues from its checkpoint.  Late rows (an old
``extracted_at``) are scored like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visionframe.operators import scoring as ops
from visionframe.streaming.sources import run_until_caught_up

PREDICTION_COLUMNS = ["sample_id", "model", "path", "pred_label", "pred_prob", "extracted_at"]


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def score_batch(batch: DataFrame, heads: DataFrame, dim: int = 32) -> DataFrame:
    """Score one batch of feature rows; adds ``reason`` (null for scored rows)."""
    scored = ops.with_outcomes(ops.linear_head_scores(ops.prepare_samples(batch, dim), ops.pack_heads(heads)))
    reason = (
        F.when(F.col("vector").isNull(), "no_vector")
        .when(F.size("vector") != dim, "bad_length")
        .when(~F.col("valid"), "nan_value")
    )
    return scored.withColumns({"pred_prob": F.col("top_prob"), "reason": reason})


def append_new(spark: SparkSession, rows: DataFrame, table: str, key: str = "sample_id") -> None:
    """Append rows whose key is not yet in ``table`` (created on first use)."""
    if _exists(spark, table):
        rows = rows.join(spark.read.parquet(table).select(key), key, "left_anti")
    rows.write.mode("append").parquet(table)


def score_arrivals(
    spark: SparkSession, feature_stream: DataFrame, heads: DataFrame, predictions: str, set_aside: str, checkpoint: str
) -> DataFrame:
    """Score everything available now into ``predictions``; returns the prediction table."""

    def handle(batch: DataFrame, _batch_id: int) -> None:
        scored = score_batch(batch, heads).checkpoint(eager=True)
        append_new(spark, scored.where(F.col("reason").isNull()).select(*PREDICTION_COLUMNS), predictions)
        append_new(spark, scored.where(F.col("reason").isNotNull()).select("sample_id", "model", "path", "reason"), set_aside)

    run_until_caught_up(feature_stream.writeStream.foreachBatch(handle), checkpoint)
    return spark.read.parquet(predictions)
