"""Mixup of feature vectors within batches.

Rows are put in a seeded order and cut into batches; within each batch a
second seeded order gives every row a partner (a permutation, so a row may
pair with itself), and one weight ``lam ~ Beta(alpha, alpha)`` is drawn per
batch.  Batches are small and fixed in size, so the per-batch window and the
partner self-join touch at most ``batch_size`` rows per key.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visionframe.functions.randomness import draw_hash
from visionframe.operators.ordering import rank_by_hash
from visionframe.session import ship_package


def beta_draw(seed_hash: Column, alpha: float) -> Column:
    """``Beta(alpha, alpha)`` draw per row, seeded by a hex digest column (Arrow-batched)."""

    @F.pandas_udf("double")
    def draw(h: pd.Series) -> pd.Series:
        # Rows of one batch share a seed, so each distinct seed is drawn once per Arrow batch.
        drawn = {x: float(np.random.default_rng(int(x[:16], 16)).beta(alpha, alpha)) for x in h.unique()}
        return h.map(drawn).astype("float64")

    return draw(seed_hash)


def mixup(
    rows: DataFrame, key: str, vector: str, label: str, alpha: float, batch_size: int, seed: int, epoch: int = 1
) -> DataFrame:
    """``key, batch_id, partner_id, lam, label_a, label_b, features`` for every row.

    ``features = lam * own + (1 - lam) * partner``; ``alpha <= 0`` gives
    ``lam = 1`` and each row its own partner.
    """
    if batch_size < 1:
        raise ValueError("batch_size must be at least 1")
    ship_package(rows.sparkSession)
    ordered = rank_by_hash(
        rows.withColumn("_h", draw_hash(seed, epoch, "mixup_order", F.col(key))), "_h", [key], out_col="_pos"
    ).withColumns(
        {
            "batch_id": F.floor(F.col("_pos") / batch_size).cast("long"),
            "_slot": F.pmod(F.col("_pos"), F.lit(batch_size)).cast("int"),
        }
    )
    in_batch = Window.partitionBy("batch_id").orderBy("_ph", key)
    with_partner_slot = ordered.withColumn("_ph", draw_hash(seed, epoch, "mixup_partner", F.col(key))).withColumn(
        "_partner_slot", (F.row_number().over(in_batch) - 1).cast("int")
    )
    partners = ordered.select(
        "batch_id",
        F.col("_slot").alias("_partner_slot"),
        F.col(key).alias("partner_id"),
        F.col(label).alias("label_b"),
        F.col(vector).alias("_pv"),
    )
    paired = with_partner_slot.join(partners, ["batch_id", "_partner_slot"], "inner")
    if alpha > 0:
        lam = beta_draw(draw_hash(seed, epoch, "mixup_lam", F.col("batch_id")), alpha)
        paired = paired.withColumn("lam", lam)
    else:
        paired = paired.withColumns(
            {"lam": F.lit(1.0), "partner_id": F.col(key), "label_b": F.col(label), "_pv": F.col(vector)}
        )
    mixed = F.zip_with(
        F.col(vector).cast("array<double>"), F.col("_pv").cast("array<double>"),
        lambda a, b: F.col("lam") * a + (F.lit(1.0) - F.col("lam")) * b,
    )
    return paired.select(
        key, "batch_id", "partner_id", "lam", F.col(label).alias("label_a"), "label_b", mixed.alias("features")
    )
