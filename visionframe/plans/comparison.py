"""Jobs that weigh models against each other and tell how far to trust their answers."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visionframe.functions import vectors as V
from visionframe.operators import scoring as ops
from visionframe.operators.calibration import fit_temperatures, sign_test, trust_thresholds
from visionframe.plans.checkpoints import latest_per_path
from visionframe.plans.scoring import FEATURE_DIM, SCORED_CTE, load_scored
from visionframe.session import fresh_work_dir, ship_package
from visionframe.sources.tables import read_table


def _models(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_heads").select("model").distinct()



def run_calibrate_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """One temperature per model, fitted on val rows and stored, with test loss and confidence before and after."""
    scored = ops.scored_only(load_scored(spark, data_dir)).where(F.col("split").isin("val", "test"))
    scored = scored.select("model", "split", "logits", "label_idx", "correct").checkpoint(eager=True)
    fitted = fit_temperatures(scored.where("split = 'val'"))
    names = [r["model"] for r in _models(spark, data_dir).collect()]
    temperatures = spark.createDataFrame([(m, fitted.get(m, 1.0)) for m in names], "model string, temperature double")
    temperatures.write.parquet(f"{fresh_work_dir(spark, 'calibrate_probabilities')}/temperatures")
    cooled = F.transform("logits", lambda z: z / F.col("temperature"))
    test = F.col("split") == "test"
    means = {
        "accuracy": F.col("correct").cast("double"),
        "loss_before": V.cross_entropy("logits", "label_idx"), "loss_after": V.cross_entropy("cooled", "label_idx"),
        "confidence_before": F.array_max(V.softmax("logits")), "confidence_after": F.array_max(V.softmax("cooled")),
    }
    rows = scored.join(F.broadcast(temperatures), "model").withColumn("cooled", cooled)
    sums = rows.groupBy("model").agg(
        F.count(F.when(~test, 1)).alias("n_val"),
        F.count(F.when(test, 1)).alias("n_test"),
        *[F.avg(F.when(test, value)).alias(name) for name, value in means.items()],
    )
    return temperatures.join(sums, "model", "left").select(
        "model", "temperature", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_val", "n_test")],
        *[F.coalesce(c, F.lit(0.0)).alias(c) for c in means],
    )


def run_confidence_thresholds(spark: SparkSession, data_dir: str, target: float = 0.95) -> DataFrame:
    """The confidence from which each model is right often enough on val rows, and what that accepts on test rows.

    The thresholds are stored, and the test images below them are written, least sure first.
    """
    scored = ops.scored_only(load_scored(spark, data_dir)).where(F.col("split").isin("val", "test"))
    scored = scored.select("model", "split", "path", "pred_label", F.round("top_prob", 6).alias("top_prob"), "correct").checkpoint(eager=True)
    found = trust_thresholds(scored.where("split = 'val'"), target)
    thresholds = _models(spark, data_dir).join(found, "model", "left").checkpoint(eager=True)
    out = fresh_work_dir(spark, "confidence_thresholds")
    thresholds.write.parquet(f"{out}/thresholds")
    rows = scored.join(F.broadcast(thresholds), "model").withColumn("accepted", F.coalesce(F.col("top_prob") >= F.col("threshold"), F.lit(False)))
    unsure = rows.where("split = 'test' AND NOT accepted").select("model", "path", "pred_label", "top_prob")
    unsure.orderBy("top_prob", "model", "path").write.json(f"{out}/to_review")

    def count(split: str, *more) -> F.Column:
        told = F.col("split") == split
        for condition in more:
            told = told & condition
        return F.count(F.when(told, 1))

    test_right = {"n_test": count("test", F.col("correct")), "test_accepted": count("test", F.col("accepted"), F.col("correct"))}
    sums = rows.groupBy("model").agg(
        count("val").alias("n_val"), count("val", F.col("accepted")).alias("val_accepted"),
        count("test").alias("n_test"), count("test", F.col("accepted")).alias("test_accepted"),
        *[right.alias(f"right_{name}") for name, right in test_right.items()],
    )
    counts = ("n_val", "val_accepted", "n_test", "test_accepted")
    return thresholds.join(sums, "model", "left").select(
        "model", "threshold", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts],
        *[
            F.coalesce(F.try_divide(f"right_{of}", of), F.lit(0.0)).alias(name)
            for name, of in (("accuracy", "n_test"), ("accepted_accuracy", "test_accepted"))
        ],
    )


CONFIDENCE_THRESHOLDS_SQL = f"""
WITH {SCORED_CTE},
s AS (SELECT model, split, round(top_prob, 6) AS p, CAST(pred_idx = label_idx AS INTEGER) AS ok FROM scored),
up AS (SELECT DISTINCT model, p, avg(ok) OVER (PARTITION BY model ORDER BY p DESC) AS share FROM s WHERE split = 'val'),
t AS (SELECT model, min(p) AS threshold FROM up WHERE share >= 0.95 GROUP BY model),
m AS (SELECT DISTINCT model FROM model_heads)
SELECT m.model, t.threshold, count(*) FILTER (WHERE split = 'val') AS n_val,
       count(*) FILTER (WHERE split = 'val' AND p >= threshold) AS val_accepted,
       count(*) FILTER (WHERE split = 'test') AS n_test, count(*) FILTER (WHERE split = 'test' AND p >= threshold) AS test_accepted,
       coalesce(avg(ok) FILTER (WHERE split = 'test'), 0.0) AS accuracy,
       coalesce(avg(ok) FILTER (WHERE split = 'test' AND p >= threshold), 0.0) AS accepted_accuracy
FROM m LEFT JOIN t USING (model) LEFT JOIN s USING (model) GROUP BY m.model, t.threshold
"""


def pair_outcomes(judged: DataFrame, models: DataFrame) -> DataFrame:
    """For each two of ``models``, how many paths both, one or neither judged rightly.

    ``judged`` has one row per ``path`` and ``model`` with ``correct``.  The rows of
    a path meet once, and its models are paired within that row.
    """
    per_path = judged.groupBy("path").agg(F.sort_array(F.collect_list(F.struct("model", "correct"))).alias("all"))
    one = per_path.select("all", F.posexplode("all").alias("place", "one"))
    two = one.select("one", F.explode(F.slice("all", F.col("place") + 2, F.size("all"))).alias("two"))
    sides = {"both_right": (True, True), "only_a_right": (True, False), "only_b_right": (False, True), "both_wrong": (False, False)}
    keys = [F.col("one.model").alias("model_a"), F.col("two.model").alias("model_b")]
    counted = two.groupBy(*keys).agg(
        F.count("*").alias("n"),
        *[F.count(F.when((F.col("one.correct") == a) & (F.col("two.correct") == b), 1)).alias(name) for name, (a, b) in sides.items()],
    )
    names = models.agg(F.sort_array(F.collect_set("model")).alias("all")).select("all", F.posexplode("all").alias("place", "model_a"))
    pairs = names.select("model_a", F.explode(F.slice("all", F.col("place") + 2, F.size("all"))).alias("model_b"))
    return pairs.join(counted, ["model_a", "model_b"], "left").select(
        "model_a", "model_b", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n", *sides)]
    )


def run_compare_model_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether two models' accuracies on the same test images differ by more than chance (exact sign test)."""
    ship_package(spark)
    scored = ops.scored_only(load_scored(spark, data_dir, split="test")).select("model", "path", "sample_id", "extracted_at", "correct")
    outcomes = pair_outcomes(latest_per_path(scored), _models(spark, data_dir))

    @F.pandas_udf("double")
    def p_value(one: pd.Series, other: pd.Series) -> pd.Series:
        return pd.Series([round(sign_test(int(a), int(b)), 6) for a, b in zip(one, other, strict=True)], dtype=float)

    return outcomes.withColumn("p_value", p_value("only_a_right", "only_b_right"))


def mean_probabilities(scored: DataFrame, packed: DataFrame) -> DataFrame:
    """One row per path: the mean of its models' probabilities over the labels of all heads.

    ``scored`` has one row per path and model.  Labels match by their text; a label
    that a head lacks has probability 0 there.  Ties go to the smaller label.
    """
    labels = packed.select(F.sort_array(F.array_distinct(F.flatten(F.collect_list("labels"))))).scalar()
    heads = packed.select("model", "labels", labels.alias("names"))
    heads = heads.select("model", "names", F.transform("names", lambda name: F.array_position("labels", name).cast("int")).alias("slots"))
    aligned = F.transform("slots", lambda slot: F.when(slot > 0, F.get("probs", slot - 1)).otherwise(0.0))
    rows = scored.join(F.broadcast(heads), "model").select("path", F.struct("model", "label", "pred_label", aligned.alias("probs")).alias("told"), "names")
    each = rows.groupBy("path").agg(F.array_sort(F.collect_list("told")).alias("all"), F.first("names").alias("names"))
    zeros = F.transform("names", lambda _: F.lit(0.0))
    sums = F.aggregate("all", zeros, lambda acc, one: F.zip_with(acc, one["probs"], lambda a, b: a + b))
    summed = each.withColumn("means", F.transform(sums, lambda total: total / F.size("all")))
    best = summed.withColumn("best", V.argmax("means")).withColumn("pred_label", F.get("names", F.col("best")))
    return best.select(
        "path",
        F.array_min(F.transform("all", lambda one: one["label"])).alias("label"),
        F.size("all").alias("n_models"),
        "pred_label",
        F.get("means", F.col("best")).alias("prob"),
        F.size(F.filter("all", lambda one: one["pred_label"] == F.col("pred_label"))).alias("n_agree"),
    )


def run_ensemble_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each test image classified by the mean probabilities of all models, with the accuracies of all written beside."""
    scored = load_scored(spark, data_dir, split="test").where("valid")
    columns = ["model", "path", "sample_id", "extracted_at", "label", "pred_label", "probs"]
    scored = latest_per_path(scored.select(*columns)).checkpoint(eager=True)
    together = mean_probabilities(scored, ops.pack_heads(read_table(spark, data_dir, "model_heads"))).checkpoint(eager=True)
    truth = together.where("label IS NOT NULL").select("path", F.col("label").alias("truth"))
    alone = scored.select("model", "path", "pred_label").unionByName(together.select(F.lit("ensemble").alias("model"), "path", "pred_label"))
    right = F.avg((F.col("pred_label") == F.col("truth")).cast("double"))
    accuracies = alone.join(truth, "path").groupBy("model").agg(F.count("*").alias("n"), right.alias("accuracy"))
    accuracies.write.json(f"{fresh_work_dir(spark, 'ensemble_models')}/accuracies")
    return together


ENSEMBLE_MODELS_SQL = f"""
WITH {SCORED_CTE},
lp AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY path, model ORDER BY extracted_at DESC, sample_id DESC) AS rk
                      FROM sc WHERE split = 'test') WHERE rk = 1),
p AS (SELECT lp.path, lp.model, lg.class_label AS name, exp(lg.z - lp.m) / lp.se AS prob FROM lp JOIN lg USING (sample_id)),
n AS (SELECT path, count(*) AS n_models, min(label) AS label FROM lp GROUP BY path),
e AS (SELECT p.path, name, sum(prob) / any_value(n_models) AS prob FROM p JOIN n USING (path) GROUP BY p.path, name),
b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY path ORDER BY round(prob, 12) DESC, name) AS rk FROM e) WHERE rk = 1)
SELECT b.path, n.label, CAST(n.n_models AS INTEGER) AS n_models, b.name AS pred_label, b.prob,
       CAST((SELECT count(*) FROM lp JOIN model_heads h ON h.model = lp.model AND h.class_idx = lp.pred_idx
             WHERE lp.path = b.path AND h.label = b.name) AS INTEGER) AS n_agree
FROM b JOIN n USING (path)
"""
