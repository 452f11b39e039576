"""Telling images of no trained class: how far a vector lies from every class it could belong to.

Each trained class is described by the mean of its vectors, and all of them together
by how vectors scatter around their class's mean.  A vector's score is its Mahalanobis
distance to the nearest class.  Means and scatter are sums over the rows, so fitting
takes two passes and only class-sized tables leave the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visionframe.session import ship_package

SHRINKAGE = 0.05
"""Share of the mean variance that is added to every direction, so that few rows still give a usable scatter."""


def fit_classes(rows: DataFrame, out_dir: str) -> None:
    """Store the class means and the whitening matrix of ``label, x`` rows in ``out_dir``."""
    spark = rows.sparkSession
    ship_package(spark)
    cells = rows.select("label", F.posexplode("x").alias("at", "v"))
    means = cells.groupBy("label", "at").agg(F.avg("v").alias("v")).groupBy("label")
    means = means.agg(F.transform(F.sort_array(F.collect_list(F.struct("at", "v"))), lambda c: c["v"]).alias("mean"))
    means = means.checkpoint(eager=True)
    shared = spark.sparkContext.broadcast({r["label"]: np.array(r["mean"]) for r in means.collect()})

    def scatter(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                off = np.stack(batch["x"].to_numpy()) - np.stack([shared.value[label] for label in batch["label"]])
                yield pd.DataFrame({"at": range(off.shape[1] ** 2), "v": (off.T @ off).ravel(), "n": len(off)})

    sums = rows.select("label", "x").mapInPandas(scatter, "at int, v double, n long").groupBy("at").agg((F.sum("v") / F.sum("n")).alias("v"))
    spread = np.array([r["v"] for r in sums.orderBy("at").collect()])
    size = int(round(len(spread) ** 0.5))
    spread = spread.reshape(size, size)
    spread += np.eye(size) * (SHRINKAGE * np.trace(spread) / max(size, 1) + 1e-12)
    whitening = np.linalg.inv(np.linalg.cholesky(spread)) if size else spread
    means.write.parquet(f"{out_dir}/means")
    spark.createDataFrame([(i, line.tolist()) for i, line in enumerate(whitening)], "line int, v array<double>").write.parquet(f"{out_dir}/whitening")


def novelty_scores(spark: SparkSession, rows: DataFrame, model_dir: str) -> DataFrame:
    """Add ``score``, the distance of ``x`` to the nearest class stored in ``model_dir``; null if there is none."""
    ship_package(spark)
    means = np.array([r["mean"] for r in spark.read.parquet(f"{model_dir}/means").orderBy("label").collect()])
    if not len(means):
        return rows.withColumn("score", F.lit(None).cast("double"))
    whitening = np.array([r["v"] for r in spark.read.parquet(f"{model_dir}/whitening").orderBy("line").collect()])
    shared = spark.sparkContext.broadcast((means @ whitening.T, whitening))

    @F.pandas_udf("double")
    def score(x: pd.Series) -> pd.Series:
        centres, whitening = shared.value
        if not len(x):
            return pd.Series([], dtype=float)
        placed = np.stack(x.to_numpy()) @ whitening.T
        nearest = np.min([((placed - centre) ** 2).sum(axis=1) for centre in centres], axis=0)
        return pd.Series(np.sqrt(nearest).round(9))

    return rows.withColumn("score", score("x"))
