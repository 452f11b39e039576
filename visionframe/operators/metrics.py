"""Classification metrics from scored rows, for any grouping (model, split, run ...).

Everything starts from one aggregation: counts per (group, true class,
predicted class).  That table has at most groups x K^2 rows whatever the
data size, and confusion matrices, per-class reports and summary metrics
are computed from it.  The class set of a group is the union of the true and
predicted classes that occur in it; precision is tp / predicted, recall is
tp / support and F1 is 2 tp / (predicted + support), with 0 for a zero
denominator.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _zero_div(num, den):
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def loss_and_accuracy(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """``n``, mean ``loss`` and ``accuracy`` per group; each sample counts once."""
    return scored.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.avg("loss"), F.lit(0.0)).alias("loss"),
        F.coalesce(F.avg(F.col("correct").cast("double")), F.lit(0.0)).alias("accuracy"),
    )


def outcome_counts(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Rows per (group, label_idx, pred_idx)."""
    return scored.groupBy(*by, "label_idx", "pred_idx").agg(F.count(F.lit(1)).alias("n"))


def class_sets(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Per group, the sorted classes that occur as true or predicted class."""
    return counts.groupBy(*by).agg(
        F.array_sort(F.array_union(F.collect_set("label_idx"), F.collect_set("pred_idx"))).alias("classes")
    )


def confusion_matrix(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Every (true, predicted) pair of a group's class set with its count, zero cells included.

    The pairs are generated from the class set (at most K^2 per group), not
    from data rows.
    """
    by = list(by)
    sets = class_sets(counts, by)
    pairs = sets.select(*by, F.explode("classes").alias("label_idx"), "classes").select(
        *by, "label_idx", F.explode("classes").alias("pred_idx")
    )
    return pairs.join(counts, on=[*by, "label_idx", "pred_idx"], how="left").select(
        *by, "label_idx", "pred_idx", F.coalesce("n", F.lit(0)).cast("long").alias("n")
    )


def per_class(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Per group and class: support, predicted, tp, precision, recall, f1."""
    by = list(by)
    support = counts.groupBy(*by, F.col("label_idx").alias("cls")).agg(F.sum("n").alias("support"))
    predicted = counts.groupBy(*by, F.col("pred_idx").alias("cls")).agg(F.sum("n").alias("predicted"))
    tp = (
        counts.where(F.col("label_idx") == F.col("pred_idx"))
        .groupBy(*by, F.col("label_idx").alias("cls"))
        .agg(F.sum("n").alias("tp"))
    )
    joined = support.join(predicted, [*by, "cls"], "full").join(tp, [*by, "cls"], "left")
    s = F.coalesce("support", F.lit(0)).cast("long")
    p = F.coalesce("predicted", F.lit(0)).cast("long")
    t = F.coalesce("tp", F.lit(0)).cast("long")
    return joined.select(
        *by,
        F.col("cls").alias("label_idx"),
        s.alias("support"),
        p.alias("predicted"),
        t.alias("tp"),
        _zero_div(t, p).alias("precision"),
        _zero_div(t, s).alias("recall"),
        _zero_div(2 * t, p + s).alias("f1"),
    )


def summary_metrics(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """``n, accuracy, f1_macro, f1_weighted`` per group."""
    classes = per_class(counts, by)
    return classes.groupBy(*by).agg(
        F.sum("support").cast("long").alias("n"),
        _zero_div(F.sum("tp"), F.sum("support")).alias("accuracy"),
        F.avg("f1").alias("f1_macro"),
        _zero_div(F.sum(F.col("f1") * F.col("support")), F.sum("support")).alias("f1_weighted"),
    )


def classification_report(counts: DataFrame, by: Sequence[str], names: DataFrame | None = None) -> DataFrame:
    """Per-class rows plus ``accuracy``, ``macro avg`` and ``weighted avg`` rows per group.

    ``names`` (``*by, label_idx, label``) names the class rows; without it the
    row is the class index as text.
    """
    by = list(by)
    classes = per_class(counts, by)
    if names is not None:
        classes = classes.join(names, [*by, "label_idx"], "left").withColumn(
            "row", F.coalesce(F.col("label"), F.col("label_idx").cast("string"))
        )
    else:
        classes = classes.withColumn("row", F.col("label_idx").cast("string"))
    class_rows = classes.select(
        *by, "row", F.col("label_idx").cast("int"), "precision", "recall", "f1", "support"
    )
    totals = classes.groupBy(*by).agg(
        F.sum("support").cast("long").alias("total"),
        _zero_div(F.sum("tp"), F.sum("support")).alias("acc"),
        F.avg("precision").alias("p_macro"),
        F.avg("recall").alias("r_macro"),
        F.avg("f1").alias("f1_macro"),
        _zero_div(F.sum(F.col("precision") * F.col("support")), F.sum("support")).alias("p_w"),
        _zero_div(F.sum(F.col("recall") * F.col("support")), F.sum("support")).alias("r_w"),
        _zero_div(F.sum(F.col("f1") * F.col("support")), F.sum("support")).alias("f1_w"),
    )
    null_idx = F.lit(None).cast("int").alias("label_idx")
    accuracy = totals.select(
        *by, F.lit("accuracy").alias("row"), null_idx, F.col("acc").alias("precision"),
        F.col("acc").alias("recall"), F.col("acc").alias("f1"), F.col("total").alias("support"),
    )
    macro = totals.select(
        *by, F.lit("macro avg").alias("row"), null_idx, F.col("p_macro").alias("precision"),
        F.col("r_macro").alias("recall"), F.col("f1_macro").alias("f1"), F.col("total").alias("support"),
    )
    weighted = totals.select(
        *by, F.lit("weighted avg").alias("row"), null_idx, F.col("p_w").alias("precision"),
        F.col("r_w").alias("recall"), F.col("f1_w").alias("f1"), F.col("total").alias("support"),
    )
    return class_rows.unionByName(accuracy).unionByName(macro).unionByName(weighted)


def off_diagonal_ranking(counts: DataFrame, by: Sequence[str], k: int) -> DataFrame:
    """Top ``k`` off-diagonal cells per group by count, with share of the true class's support."""
    from pyspark.sql import Window

    by = list(by)
    support = counts.groupBy(*by, "label_idx").agg(F.sum("n").alias("_support"))
    cells = counts.where((F.col("label_idx") != F.col("pred_idx")) & (F.col("n") > 0)).join(
        support, [*by, "label_idx"], "left"
    )
    order = Window.partitionBy(*by).orderBy(F.col("n").desc(), F.col("label_idx"), F.col("pred_idx"))
    return (
        cells.withColumn("rank", F.row_number().over(order).cast("int"))
        .where(F.col("rank") <= k)
        .withColumn("share", F.col("n") / F.col("_support"))
        .drop("_support")
    )
