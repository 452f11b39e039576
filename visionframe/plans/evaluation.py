"""Evaluation jobs: losses, accuracy, confusion matrices, class reports and model comparison.

All of them start from the scored samples of :mod:`visionframe.plans.scoring`
and reduce them with one grouped count per (group, true class, predicted
class) before anything else, so their cost after scoring does not grow with
the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visionframe.operators import metrics as M
from visionframe.operators import scoring as ops
from visionframe.plans.scoring import SCORED_CTE, load_scored
from visionframe.sources.tables import read_table

APPROX_ACCURACY = 10_000
"""Accuracy parameter of ``percentile_approx``: rank error at most 1/10000 of the group size."""


def _test_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.scored_only(load_scored(spark, data_dir, split="test"))


def _head_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_heads").select("model").distinct()


def _head_names(spark: SparkSession, data_dir: str) -> DataFrame:
    heads = read_table(spark, data_dir, "model_heads")
    return heads.select("model", F.col("class_idx").alias("label_idx"), "label").distinct()


def run_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample-weighted mean loss and accuracy per model and split."""
    scored = ops.scored_only(load_scored(spark, data_dir))
    groups = read_table(spark, data_dir, "image_features").select("model", "split").distinct()
    stats = M.loss_and_accuracy(scored, ["model", "split"])
    return groups.join(stats, ["model", "split"], "left").select(
        "model",
        "split",
        F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        F.coalesce("loss", F.lit(0.0)).alias("loss"),
        F.coalesce("accuracy", F.lit(0.0)).alias("accuracy"),
    )


EVALUATE_SQL = f"""
WITH {SCORED_CTE},
g AS (SELECT DISTINCT model, split FROM image_features),
s AS (SELECT model, split, count(*) AS n, avg(loss) AS loss, avg(CASE WHEN pred_idx = label_idx THEN 1.0 ELSE 0.0 END) AS acc
      FROM scored GROUP BY ALL)
SELECT g.model, g.split, coalesce(s.n, 0) AS n, coalesce(s.loss, 0.0) AS loss, coalesce(s.acc, 0.0) AS accuracy
FROM g LEFT JOIN s USING (model, split)
"""


def run_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of correct test predictions per model in the heads."""
    stats = M.loss_and_accuracy(_test_scored(spark, data_dir), ["model"])
    return _head_models(spark, data_dir).join(stats, "model", "left").select(
        "model", F.coalesce("accuracy", F.lit(0.0)).alias("accuracy")
    )


ACCURACY_SQL = f"""
WITH {SCORED_CTE},
s AS (SELECT model, avg(CASE WHEN pred_idx = label_idx THEN 1.0 ELSE 0.0 END) AS acc FROM scored
      WHERE split = 'test' GROUP BY model)
SELECT m.model, coalesce(s.acc, 0.0) AS accuracy FROM (SELECT DISTINCT model FROM model_heads) m LEFT JOIN s USING (model)
"""


def held_out_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-split outcome counts per model, materialised once (at most models x K^2 rows)."""
    return M.outcome_counts(_test_scored(spark, data_dir), ["model"]).checkpoint(eager=True)


def run_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-split confusion matrix per model in long form, zero cells included."""
    return M.confusion_matrix(held_out_counts(spark, data_dir), ["model"])


_COUNTS_SQL = """
c AS (SELECT model, label_idx, pred_idx, count(*) AS n FROM scored WHERE split = 'test' GROUP BY ALL),
k AS (SELECT DISTINCT model, label_idx AS cls FROM c UNION SELECT DISTINCT model, pred_idx FROM c)
"""

CONFUSION_MATRIX_SQL = f"""
WITH {SCORED_CTE}, {_COUNTS_SQL}
SELECT a.model, a.cls AS label_idx, b.cls AS pred_idx, coalesce(c.n, 0) AS n
FROM k a JOIN k b ON a.model = b.model
LEFT JOIN c ON c.model = a.model AND c.label_idx = a.cls AND c.pred_idx = b.cls
"""

_PER_CLASS_SQL = """
pc AS (SELECT k.model, k.cls,
         coalesce((SELECT sum(n) FROM c WHERE c.model = k.model AND c.label_idx = k.cls), 0) AS support,
         coalesce((SELECT sum(n) FROM c WHERE c.model = k.model AND c.pred_idx = k.cls), 0) AS predicted,
         coalesce((SELECT sum(n) FROM c WHERE c.model = k.model AND c.label_idx = k.cls AND c.pred_idx = k.cls), 0) AS tp
       FROM k),
pm AS (SELECT *, CASE WHEN predicted > 0 THEN tp / predicted ELSE 0.0 END AS precision,
              CASE WHEN support > 0 THEN tp / support ELSE 0.0 END AS recall,
              CASE WHEN predicted + support > 0 THEN 2.0 * tp / (predicted + support) ELSE 0.0 END AS f1 FROM pc)
"""


def run_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support, plus accuracy, macro and weighted rows, per model."""
    report = M.classification_report(held_out_counts(spark, data_dir), ["model"], _head_names(spark, data_dir))
    return report.select("model", "row", "label_idx", "precision", "recall", "f1", "support")


CLASSIFICATION_REPORT_SQL = f"""
WITH {SCORED_CTE}, {_COUNTS_SQL}, {_PER_CLASS_SQL},
t AS (SELECT model, sum(support) AS total, sum(tp) / sum(support) AS acc,
        avg(precision) AS pm, avg(recall) AS rm, avg(f1) AS fm,
        sum(precision * support) / sum(support) AS pw, sum(recall * support) / sum(support) AS rw,
        sum(f1 * support) / sum(support) AS fw FROM pm GROUP BY model)
SELECT pm.model, coalesce(h.label, CAST(pm.cls AS VARCHAR)) AS row, pm.cls AS label_idx,
       precision, recall, f1, CAST(support AS BIGINT) AS support
FROM pm LEFT JOIN model_heads h ON h.model = pm.model AND h.class_idx = pm.cls
UNION ALL SELECT model, 'accuracy', NULL, acc, acc, acc, CAST(total AS BIGINT) FROM t
UNION ALL SELECT model, 'macro avg', NULL, pm, rm, fm, CAST(total AS BIGINT) FROM t
UNION ALL SELECT model, 'weighted avg', NULL, pw, rw, fw, CAST(total AS BIGINT) FROM t
"""


def run_summary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, macro F1 and weighted F1 per model and split."""
    scored = ops.scored_only(load_scored(spark, data_dir))
    counts = M.outcome_counts(scored, ["model", "split"]).checkpoint(eager=True)
    return M.summary_metrics(counts, ["model", "split"]).select(
        "model", "split", "n", "accuracy", "f1_macro", "f1_weighted"
    )


SUMMARY_METRICS_SQL = f"""
WITH {SCORED_CTE},
c AS (SELECT model, split, label_idx, pred_idx, count(*) AS n FROM scored GROUP BY ALL),
k AS (SELECT DISTINCT model, split, label_idx AS cls FROM c UNION SELECT DISTINCT model, split, pred_idx FROM c),
pc AS (SELECT k.model, k.split, k.cls,
         coalesce((SELECT sum(n) FROM c WHERE c.model = k.model AND c.split = k.split AND c.label_idx = k.cls), 0) AS s,
         coalesce((SELECT sum(n) FROM c WHERE c.model = k.model AND c.split = k.split AND c.pred_idx = k.cls), 0) AS p,
         coalesce((SELECT sum(n) FROM c WHERE c.model = k.model AND c.split = k.split
                                          AND c.label_idx = k.cls AND c.pred_idx = k.cls), 0) AS tp FROM k),
fs AS (SELECT *, CASE WHEN p + s > 0 THEN 2.0 * tp / (p + s) ELSE 0.0 END AS f1 FROM pc)
SELECT model, split, CAST(sum(s) AS BIGINT) AS n, sum(tp) / sum(s) AS accuracy, avg(f1) AS f1_macro,
       sum(f1 * s) / sum(s) AS f1_weighted
FROM fs GROUP BY model, split
"""


def compare_heads(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[tuple[str, str]]]:
    """Accuracy, macro F1 and weighted F1 on the test split for each model in the heads.

    Each model's head is checked on its own first; a model whose head
    cannot be loaded (no rows, an inconsistent index, missing weights) is
    reported in the returned failure list and left out.
    """
    heads = read_table(spark, data_dir, "model_heads")
    problems = (
        heads.groupBy("model")
        .agg(
            F.count_distinct("class_idx").alias("k"),
            F.max("class_idx").alias("max_idx"),
            F.count_distinct("label").alias("n_labels"),
            F.count_distinct(F.size("weights")).alias("n_sizes"),
            F.sum(F.when(F.col("weights").isNull() | F.col("bias").isNull(), 1).otherwise(0)).alias("n_null"),
        )
        .where(
            (F.col("k") != F.col("max_idx") + 1)
            | (F.col("n_labels") != F.col("k"))
            | (F.col("n_sizes") != 1)
            | (F.col("n_null") > 0)
        )
        .select("model")
    )
    failed = [(r[0], "inconsistent head") for r in problems.collect()]
    summary = M.summary_metrics(held_out_counts(spark, data_dir), ["model"])
    good = heads.select("model").distinct().join(problems, "model", "left_anti")
    out = good.join(summary, "model", "left").select(
        "model",
        F.coalesce("accuracy", F.lit(0.0)).alias("accuracy"),
        F.coalesce("f1_macro", F.lit(0.0)).alias("f1_macro"),
        F.coalesce("f1_weighted", F.lit(0.0)).alias("f1_weighted"),
    )
    return out, failed


def run_compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model comparison on the test split, written as a headed CSV beside the list of heads that failed."""
    from visionframe.session import fresh_work_dir
    from visionframe.sources.evaluation_files import read_comparison, write_comparison, write_failed

    comparison, failed = compare_heads(spark, data_dir)
    out = fresh_work_dir(spark, "compare_models")
    write_failed(spark.createDataFrame(failed, "model string, reason string"), out)
    write_comparison(comparison, out)
    return read_comparison(spark, out)


COMPARE_MODELS_SQL = f"""
WITH {SCORED_CTE}, {_COUNTS_SQL}, {_PER_CLASS_SQL},
t AS (SELECT model, sum(tp) / sum(support) AS acc, avg(f1) AS fm, sum(f1 * support) / sum(support) AS fw
      FROM pm GROUP BY model)
SELECT m.model, coalesce(acc, 0.0) AS accuracy, coalesce(fm, 0.0) AS f1_macro, coalesce(fw, 0.0) AS f1_weighted
FROM (SELECT DISTINCT model FROM model_heads) m LEFT JOIN t USING (model)
"""


def run_misclassified_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test samples each model gets wrong, with both labels and both probabilities."""
    wrong = _test_scored(spark, data_dir).where(~F.col("correct"))
    return wrong.select(
        "sample_id",
        "model",
        "path",
        "label",
        "pred_label",
        F.get("probs", F.col("pred_idx")).alias("pred_prob"),
        F.get("probs", F.col("label_idx")).alias("true_prob"),
    )


MISCLASSIFIED_SAMPLES_SQL = f"""
WITH {SCORED_CTE}
SELECT s.sample_id, s.model, s.path, s.label, h.label AS pred_label,
       exp(s.logits[s.pred_idx + 1] - s.m) / s.se AS pred_prob,
       exp(s.logits[s.label_idx + 1] - s.m) / s.se AS true_prob
FROM scored s JOIN model_heads h ON h.model = s.model AND h.class_idx = s.pred_idx
WHERE s.split = 'test' AND s.pred_idx <> s.label_idx
"""


def run_top_confusions(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The most frequent off-diagonal test confusions per model."""
    ranked = M.off_diagonal_ranking(held_out_counts(spark, data_dir), ["model"], k)
    names = _head_names(spark, data_dir)
    true_names = names.select("model", "label_idx", F.col("label").alias("label"))
    pred_names = names.select("model", F.col("label_idx").alias("pred_idx"), F.col("label").alias("pred_label"))
    return (
        ranked.join(true_names, ["model", "label_idx"], "left")
        .join(pred_names, ["model", "pred_idx"], "left")
        .select("model", "rank", "label", "pred_label", "n", "share")
    )


TOP_CONFUSIONS_SQL = f"""
WITH {SCORED_CTE}, {_COUNTS_SQL},
sup AS (SELECT model, label_idx, sum(n) AS s FROM c GROUP BY ALL),
r AS (SELECT c.*, row_number() OVER (PARTITION BY c.model ORDER BY c.n DESC, c.label_idx, c.pred_idx) AS rk,
             c.n / sup.s AS share
      FROM c JOIN sup USING (model, label_idx) WHERE c.label_idx <> c.pred_idx AND c.n > 0)
SELECT r.model, CAST(rk AS INTEGER) AS rank, a.label, b.label AS pred_label, r.n, share
FROM r JOIN model_heads a ON a.model = r.model AND a.class_idx = r.label_idx
JOIN model_heads b ON b.model = r.model AND b.class_idx = r.pred_idx WHERE rk <= 10
"""


def run_confidence_by_correctness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean top probability of right and wrong test predictions per model."""
    return (
        _test_scored(spark, data_dir)
        .groupBy("model", "correct")
        .agg(F.count(F.lit(1)).alias("n"), F.avg("top_prob").alias("mean_top_prob"))
    )


CONFIDENCE_BY_CORRECTNESS_SQL = f"""
WITH {SCORED_CTE}
SELECT model, pred_idx = label_idx AS correct, count(*) AS n, avg(top_prob) AS mean_top_prob
FROM scored WHERE split = 'test' GROUP BY ALL
"""


def run_approx_loss_quantiles(
    spark: SparkSession, data_dir: str, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99)
) -> DataFrame:
    """Approximate loss quantiles per model and split, with exact group sizes.

    ``percentile_approx`` keeps a bounded sketch per group and merges the
    sketches of all tasks, so a group holding a third of all rows costs no
    more than the others.
    """
    scored = ops.scored_only(load_scored(spark, data_dir))
    qs = F.array(*[F.lit(q) for q in quantiles])
    agg = scored.groupBy("model", "split").agg(
        F.percentile_approx("loss", qs, APPROX_ACCURACY).alias("_values"), F.count(F.lit(1)).alias("n")
    )
    return agg.select(
        "model",
        "split",
        F.posexplode("_values").alias("_i", "value"),
        "n",
    ).select("model", "split", F.get(qs, F.col("_i")).alias("q"), "value", "n")
