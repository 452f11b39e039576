"""Monitoring jobs over scored exports: suspected label errors, accuracy and confusions over export time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visionframe.operators import scoring as ops
from visionframe.plans.scoring import SCORED_CTE, load_scored
from visionframe.sources.tables import read_table

NOISE_MIN_PROB = 0.9


def run_label_noise_candidates(spark: SparkSession, data_dir: str, min_prob: float = NOISE_MIN_PROB) -> DataFrame:
    """Training images whose label every stored head contradicts with confidence.

    One row per training path scored by at least one head, where all heads
    predict the same class, that class differs from the label, and every
    head gives it at least ``min_prob``: ``path, label, pred_label,
    n_models, min_prob``.  The grouping is by path with map-side combining.
    """
    n_heads = read_table(spark, data_dir, "model_heads").select("model").distinct().count()
    scored = ops.scored_only(load_scored(spark, data_dir, split="train"))
    per_path = scored.groupBy("path", "label").agg(
        F.count_distinct("model").alias("n_models"),
        F.count_distinct("pred_label").alias("_n_preds"),
        F.min("pred_label").alias("pred_label"),
        F.min("top_prob").alias("min_prob"),
    )
    return per_path.where(
        (F.col("n_models") == n_heads) & (F.col("_n_preds") == 1) & (F.col("pred_label") != F.col("label")) & (F.col("min_prob") >= min_prob)
    ).select("path", "label", "pred_label", "n_models", "min_prob")


LABEL_NOISE_CANDIDATES_SQL = f"""
WITH {SCORED_CTE},
p AS (SELECT s.path, s.model, s.label, h.label AS pred_label, s.top_prob FROM scored s
      JOIN model_heads h ON h.model = s.model AND h.class_idx = s.pred_idx WHERE s.split = 'train'),
g AS (SELECT path, label, count(DISTINCT model) AS n_models, count(DISTINCT pred_label) AS n_preds, min(pred_label) AS pred_label,
             min(top_prob) AS min_prob FROM p GROUP BY path, label)
SELECT path, label, pred_label, n_models, min_prob FROM g
WHERE n_models = (SELECT count(DISTINCT model) FROM model_heads) AND n_preds = 1 AND pred_label <> label AND min_prob >= {NOISE_MIN_PROB}
"""


def export_month(col: str = "extracted_at") -> Column:
    """UTC calendar month (``yyyy-MM``) of a timestamp, independent of the session time zone."""
    days = F.floor(F.unix_micros(col) / F.lit(86_400_000_000)).cast("int")
    return F.date_format(F.date_from_unix_date(days), "yyyy-MM")


def run_accuracy_by_export_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test accuracy and scored rows per model and UTC month of export (``yyyy-MM``)."""
    scored = ops.scored_only(load_scored(spark, data_dir, split="test"))
    return scored.groupBy("model", export_month().alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.col("correct").cast("double")).alias("accuracy")
    )


ACCURACY_BY_EXPORT_MONTH_SQL = f"""
WITH {SCORED_CTE}
SELECT model, strftime(extracted_at AT TIME ZONE 'UTC', '%Y-%m') AS month, count(*) AS n,
       avg(CASE WHEN pred_idx = label_idx THEN 1.0 ELSE 0.0 END) AS accuracy
FROM scored WHERE split = 'test' GROUP BY ALL
"""


def run_class_confusion_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-split confusion counts per model, UTC month of export and (true, predicted) class.

    Only observed pairs are listed: ``model, month, label, pred_label, n,
    rate``, where ``rate`` is the pair's share of the true class's rows in
    that model and month.  A falling diagonal rate or a rising off-diagonal
    one shows which classes degrade as newer exports arrive.  The counts are
    one aggregation with map-side combining; the rate is a window over the
    aggregated cells, which number at most models x months x classes^2.
    """
    scored = ops.scored_only(load_scored(spark, data_dir, split="test"))
    cells = scored.groupBy("model", export_month().alias("month"), "label", "pred_label").agg(
        F.count(F.lit(1)).alias("n")
    )
    per_true_class = Window.partitionBy("model", "month", "label")
    return cells.withColumn("rate", F.col("n") / F.sum("n").over(per_true_class))


CLASS_CONFUSION_DRIFT_SQL = f"""
WITH {SCORED_CTE},
p AS (SELECT s.model, strftime(s.extracted_at AT TIME ZONE 'UTC', '%Y-%m') AS month, s.label, h.label AS pred_label
      FROM scored s JOIN model_heads h ON h.model = s.model AND h.class_idx = s.pred_idx WHERE s.split = 'test'),
g AS (SELECT model, month, label, pred_label, count(*) AS n FROM p GROUP BY ALL)
SELECT model, month, label, pred_label, n, n / sum(n) OVER (PARTITION BY model, month, label) AS rate FROM g
"""
