"""How far reported probabilities can be trusted: temperatures, thresholds and the sign test."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visionframe.operators.training import cross_entropy_rows, softmax_rows
from visionframe.session import ship_package

COLDEST, HOTTEST = 0.05, 20.0
TOLERANCE = 1e-9
GRID, ROUNDS = 64, 6  # each round cuts an interval into GRID parts


def loss_sums(rows: DataFrame, scales: dict[str, np.ndarray]) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Per model the mean cross-entropy of logits times each scale, and its slope, over ``model, logits, label_idx`` rows.

    Only sums leave the tasks: two numbers per model and scale.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for model, part in batch.groupby("model"):
                Z, y = np.stack(part["logits"].to_numpy()), part["label_idx"].to_numpy(np.int64)
                Z = Z - Z.max(axis=1, keepdims=True)
                own = Z[np.arange(len(y)), y]
                loss = [cross_entropy_rows(scale * Z, y).sum() for scale in scales[model]]
                slope = [((softmax_rows(scale * Z) * Z).sum(axis=1) - own).sum() for scale in scales[model]]
                yield pd.DataFrame({"model": model, "place": range(len(loss)), "loss": loss, "slope": slope, "n": len(y)})

    told = rows.select("model", "logits", "label_idx").mapInPandas(run, "model string, place int, loss double, slope double, n long")
    means = told.groupBy("model", "place").agg(*[(F.sum(c) / F.sum("n")).alias(c) for c in ("loss", "slope")]).toPandas()
    return {model: tuple(part.sort_values("place")[c].to_numpy() for c in ("loss", "slope")) for model, part in means.groupby("model")}


def fit_temperatures(rows: DataFrame) -> dict[str, float]:
    """Per model the temperature that minimises the mean cross-entropy of its logits; of those within 1e-9 the nearest to 1.

    The loss is convex in the inverse temperature, so the interval around the sign
    change of its slope is narrowed for all models at once, one job per round.
    """
    ship_package(rows.sparkSession)
    models = [r["model"] for r in rows.select("model").distinct().collect()]
    ends = {model: (1 / HOTTEST, 1 / COLDEST) for model in models}

    def narrowed(ends: dict, beyond) -> dict:
        """Cut each interval down to the two neighbours between which ``beyond`` turns true."""
        for _ in range(ROUNDS if ends else 0):
            grids = {model: np.geomspace(*pair, GRID + 1) for model, pair in ends.items()}
            sums = loss_sums(rows.where(F.col("model").isin(*ends)), grids)
            for model, grid in grids.items():
                past = np.flatnonzero(beyond(model, *sums[model]))
                last = past[0] if len(past) else GRID
                ends[model] = (grid[max(last - 1, 0)], grid[last])
        return ends

    best = {model: pair[1] for model, pair in narrowed(dict(ends), lambda _, loss, slope: slope > 0).items()}
    if not best:
        return {}
    least = {model: loss for model, (loss, _) in loss_sums(rows, {m: np.array([b, 1.0]) for m, b in best.items()}).items()}
    limit = {model: loss[0] + TOLERANCE for model, loss in least.items()}
    far = {model: (1.0, best[model]) for model in best if least[model][1] > limit[model]}
    near = narrowed(far, lambda model, loss, slope: loss <= limit[model])
    return {model: float(1 / near[model][1]) if model in near else 1.0 for model in best}


def trust_thresholds(rows: DataFrame, target: float) -> DataFrame:
    """Per model the smallest ``top_prob`` from which on at least a share ``target`` of ``rows`` is ``correct``.

    Models without such a value have no row.
    """
    counts = rows.groupBy("model", "top_prob").agg(F.count("*").alias("n"), F.count(F.when(F.col("correct"), 1)).alias("right"))
    above = Window.partitionBy("model").orderBy(F.desc("top_prob")).rowsBetween(Window.unboundedPreceding, 0)
    share = F.sum("right").over(above) / F.sum("n").over(above)
    return counts.withColumn("share", share).where(F.col("share") >= target).groupBy("model").agg(F.min("top_prob").alias("threshold"))


def sign_test(one: int, other: int) -> float:
    """Two-sided p-value of ``one`` against ``other`` wins if both were equally likely, for any counts.

    The binomial weights are taken relative to the middle one, within ten standard
    deviations of it; what lies outside is below 1e-22.  From 10^10 tosses on, the
    normal curve with continuity correction differs by less than 1e-9.
    """
    from math import erfc, isqrt, sqrt

    tosses, least = one + other, min(one, other)
    if tosses == 0:
        return 1.0
    if tosses >= 10**10:
        return min(1.0, erfc((tosses / 2 - least - 0.5) / sqrt(tosses / 2)))
    middle = tosses // 2
    reach = min(middle, 5 * isqrt(tosses) + 5)
    up = np.arange(middle, min(tosses, middle + reach + 1), dtype=float)
    down = np.arange(middle, middle - reach, -1, dtype=float)
    above = np.exp(np.cumsum(np.log((tosses - up) / (up + 1))))
    below = np.exp(np.cumsum(np.log(down / (tosses - down + 1))))[::-1]
    weights = np.concatenate([below, [1.0], above])
    return float(min(1.0, 2 * weights[: max(0, least - (middle - reach) + 1)].sum() / weights.sum()))
