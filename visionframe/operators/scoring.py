"""Batch scoring of feature tables with stored classifier heads.

A head is one row per (model, class): a weight vector, a bias and the class
label.  :func:`pack_heads` turns it into one row per model holding the weight
matrix, the bias vector and the label list (its label index), so scoring is a
join on ``model`` followed by array expressions.

Heads are small (classes x dimensions per model), so they are broadcast.  The
size is checked first: above :data:`HEAD_BROADCAST_LIMIT` parameters the
heads are instead replicated over salt values and joined on (model, salt),
which spreads the rows of one model over many tasks instead of one.

:func:`linear_head_scores` computes the logits.  When the heads fit the
broadcast limit and every weight matrix is rectangular without nulls, the
matrices are sent once to every executor and the logits of each Arrow batch
are one matrix product per model (a vectorised Pandas UDF); only the labels
are joined to the rows.  Otherwise the head is joined to every row and the
logits are array expressions in the JVM, which is far slower per row.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visionframe.functions import vectors as V

HEAD_BROADCAST_LIMIT = 20_000_000
"""Largest total number of head parameters joined by broadcast."""

HEAD_SALTS = 256
"""Salt values used to spread a model's rows when heads are too large to broadcast."""

SAMPLE_COLUMNS = ["sample_id", "path", "model", "split", "label", "extracted_at"]


def pack_heads(heads: DataFrame) -> DataFrame:
    """One row per model: ``W`` (rows by class index), ``b``, ``labels``, ``K``, ``img_size``."""
    per_class = heads.dropDuplicates(["model", "class_idx"])
    grouped = per_class.groupBy("model").agg(
        F.array_sort(
            F.collect_list(F.struct("class_idx", "weights", "bias", "label"))
        ).alias("_classes"),
        F.max("img_size").alias("img_size"),
    )
    return grouped.select(
        "model",
        F.transform("_classes", lambda c: c["weights"]).alias("W"),
        F.transform("_classes", lambda c: c["bias"]).alias("b"),
        F.transform("_classes", lambda c: c["label"]).alias("labels"),
        F.size("_classes").cast("int").alias("K"),
        "img_size",
    )


def head_parameter_count(packed: DataFrame) -> int:
    total = packed.select(F.sum(F.col("K") * (F.size(F.get("W", 0)) + 1))).first()[0]
    return int(total or 0)


def attach_heads(rows: DataFrame, packed: DataFrame, salt_key: str = "sample_id") -> DataFrame:
    """Join each row to its model's packed head (inner join on ``model``)."""
    if head_parameter_count(packed) <= HEAD_BROADCAST_LIMIT:
        return rows.join(F.broadcast(packed), on="model", how="inner")
    salted_heads = packed.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(HEAD_SALTS - 1))))
    salted_rows = rows.withColumn("_salt", F.pmod(F.xxhash64(F.col(salt_key)), F.lit(HEAD_SALTS)).cast("int"))
    return salted_rows.join(salted_heads, on=["model", "_salt"], how="inner").drop("_salt")


def prepare_samples(features: DataFrame, dim: int = 32) -> DataFrame:
    """Distinct samples with ``vector`` (pooled vector or token 0, as doubles) and ``valid``.

    Rows sharing a ``sample_id`` are copies, so one is kept.  Rows are cut down
    to that one vector first, so token matrices are never shuffled.
    """
    vector = V.first_token_vector("features", "tokens").alias("vector")
    rows = features.select(*[c for c in SAMPLE_COLUMNS if c in features.columns], vector)
    samples = rows.dropDuplicates(["sample_id"]).withColumn("vector", V.to_double_array("vector"))
    return samples.withColumn("valid", V.is_valid_vector("vector", dim))


def rejection_reason(dim: int = 32):
    """Why a sample with its head attached is not scored, or null when it is scored."""
    return (
        F.when(F.col("vector").isNull(), "no_vector")
        .when(F.size("vector") != dim, "bad_length")
        .when(F.exists("vector", lambda x: x.isNull() | F.isnan(x)), "nan_value")
        .when(F.col("label").isNull(), "null_label")
        .when(F.col("label_idx").isNull(), "unknown_label")
    )


def with_logits(rows: DataFrame, normalize: bool = False, eps: float = 1e-5) -> DataFrame:
    """Add ``logits`` (and ``label_idx`` from the head's labels) to rows with a packed head attached."""
    v = V.layer_norm("vector", eps=eps) if normalize else F.col("vector")
    pos = F.array_position("labels", F.col("label"))
    return rows.withColumns(
        {
            "logits": F.when(F.col("valid"), V.linear_logits("W", "b", v)),
            "label_idx": F.when(pos > 0, (pos - 1).cast("int")),
        }
    )


def head_matrices(packed: DataFrame) -> dict[str, tuple[np.ndarray, np.ndarray]] | None:
    """``{model: (W, b)}`` as NumPy arrays, or None when the heads cannot take the matrix path.

    None when the heads exceed :data:`HEAD_BROADCAST_LIMIT` parameters, when
    a model's weight rows differ in length, or when a weight or bias is null.
    The size is checked before anything reaches the driver.
    """
    if head_parameter_count(packed) > HEAD_BROADCAST_LIMIT:
        return None
    table = packed.select("model", "W", "b").toArrow()
    out = {}
    for i in range(table.num_rows):
        rows = table["W"][i].values
        bias = table["b"][i].values
        if rows is None or bias is None or rows.null_count or bias.null_count or len(rows) != len(bias):
            return None
        lengths = pc.list_value_length(rows)
        bounds = pc.min_max(lengths).as_py()
        if lengths.null_count or bounds["min"] != bounds["max"]:
            return None
        flat = pc.list_flatten(rows)
        if flat.null_count:
            return None
        w = flat.to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(rows), bounds["max"] or 0)
        out[table["model"][i].as_py()] = (w, bias.to_numpy(zero_copy_only=False).astype(np.float64))
    return out


def _matrix_logits(spark, matrices: dict[str, tuple[np.ndarray, np.ndarray]], normalize: bool, eps: float):
    """Pandas UDF ``(model, vector, valid) -> logits``: one matrix product per model and batch.

    With ``normalize`` each vector is first layer-normalised (biased
    variance, as :func:`visionframe.functions.vectors.layer_norm`).  A valid
    row whose vector length differs from the head's width gets an array of
    nulls, as the array-expression path gives it.
    """
    shared = spark.sparkContext.broadcast(matrices)

    @F.pandas_udf("array<double>")
    def logits(model: pd.Series, vector: pd.Series, valid: pd.Series) -> pd.Series:
        heads = shared.value
        out = np.empty(len(model), dtype=object)
        usable = np.flatnonzero((valid.fillna(False).astype(bool) & vector.notna()).to_numpy())
        names = model.to_numpy()[usable]
        vecs = vector.to_numpy()[usable]
        widths = np.fromiter((len(x) for x in vecs), dtype=np.int64, count=len(vecs))
        for name in np.unique(names):
            w, b = heads[name]
            mine = names == name
            fits = mine & (widths == w.shape[1])
            if fits.any():
                x = np.stack(vecs[fits]).astype(np.float64)
                if normalize:
                    centred = x - x.mean(axis=1, keepdims=True)
                    x = centred * (1.0 / np.sqrt((centred * centred).mean(axis=1, keepdims=True) + eps))
                z = x @ w.T + b
                for at, row in zip(usable[fits], z):
                    out[at] = row
            for at in usable[mine & ~fits]:
                out[at] = [None] * w.shape[0]
        return pd.Series(out)

    return logits


def linear_head_scores(
    rows: DataFrame,
    packed: DataFrame,
    normalize: bool = False,
    eps: float = 1e-5,
    salt_key: str = "sample_id",
) -> DataFrame:
    """Rows joined to their model's head (inner join on ``model``) with ``logits`` and ``label_idx``.

    ``rows`` needs ``model``, ``vector``, ``valid`` and ``label``; invalid
    rows get null logits.  With ``normalize`` the vector is layer-normalised
    first.
    """
    matrices = head_matrices(packed)
    if matrices is None:
        return with_logits(attach_heads(rows, packed, salt_key), normalize=normalize, eps=eps)
    joined = rows.join(F.broadcast(packed.drop("W", "b")), on="model", how="inner")
    pos = F.array_position("labels", F.col("label"))
    logits = _matrix_logits(rows.sparkSession, matrices, normalize, eps)
    return joined.withColumns(
        {
            "logits": F.when(F.col("valid"), logits(F.col("model"), F.col("vector"), F.col("valid"))),
            "label_idx": F.when(pos > 0, (pos - 1).cast("int")),
        }
    )


def with_outcomes(rows: DataFrame) -> DataFrame:
    """Add ``probs``, ``pred_idx``, ``pred_label``, ``top_prob``, ``loss`` and ``correct``."""
    return rows.withColumns(
        {
            "probs": V.softmax("logits"),
            "pred_idx": V.argmax("logits"),
            "loss": V.cross_entropy("logits", "label_idx"),
        }
    ).withColumns(
        {
            "pred_label": F.get("labels", F.col("pred_idx")),
            "top_prob": F.array_max("probs"),
            "correct": F.col("pred_idx") == F.col("label_idx"),
        }
    )


def score_samples(features: DataFrame, heads: DataFrame, normalize: bool = False, dim: int = 32) -> DataFrame:
    """Every distinct sample with its head, logits and outcomes (invalid vectors get null logits)."""
    samples = prepare_samples(features, dim)
    return with_outcomes(linear_head_scores(samples, pack_heads(heads), normalize=normalize))


def scored_only(scored: DataFrame) -> DataFrame:
    """Rows that count for evaluation: a valid vector and a label in the head."""
    return scored.where(F.col("valid") & F.col("label_idx").isNotNull())


def top_k_rows(scored: DataFrame, k: int = 3) -> DataFrame:
    """One row per sample and rank 1..min(k, K): ``label_idx, label, prob``."""
    best = V.top_k("probs", k)
    return scored.select(
        "sample_id", F.posexplode(best).alias("_pos", "_best"), "labels"
    ).select(
        "sample_id",
        (F.col("_pos") + 1).cast("int").alias("rank"),
        F.col("_best.idx").alias("label_idx"),
        F.get("labels", F.col("_best.idx")).alias("label"),
        F.col("_best.prob").alias("prob"),
    )


def top_k_records(scored: DataFrame, k: int = 3) -> DataFrame:
    """``preds``: the top-k ``(label, prob)`` structs of each row, as one array."""
    best = V.top_k("probs", k)
    return scored.withColumn(
        "preds",
        F.transform(best, lambda s: F.struct(F.get("labels", s["idx"]).alias("label"), s["prob"].alias("prob"))),
    )
