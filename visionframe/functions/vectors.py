"""Vector math on array columns: linear heads, normalisation, softmax, loss, top-k.

Everything is written with Spark's higher-order array functions
(``transform``, ``zip_with``, ``aggregate``), so it runs in the JVM on each
row without a Python worker.  Arithmetic is in double precision.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dot(a, b) -> Column:
    """Sum of element-wise products of two equally long arrays."""
    return F.aggregate(F.zip_with(_c(a), _c(b), lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)


def array_sum(a) -> Column:
    return F.aggregate(_c(a), F.lit(0.0), lambda acc, x: acc + x)


def to_double_array(a) -> Column:
    return _c(a).cast("array<double>")


def first_token_vector(features, tokens) -> Column:
    """The pooled vector when present, else token 0 of the token matrix, else null."""
    return F.when(_c(features).isNotNull(), _c(features)).otherwise(F.get(_c(tokens), 0))


def is_valid_vector(v, dim: int) -> Column:
    """True when the vector has exactly ``dim`` values and none is NaN or null."""
    return (
        _c(v).isNotNull()
        & (F.size(_c(v)) == dim)
        & ~F.exists(_c(v), lambda x: x.isNull() | F.isnan(x))
    )


def is_finite_vector(v, dim: int) -> Column:
    """True when the vector has exactly ``dim`` values, all of them finite numbers."""
    return is_valid_vector(v, dim) & ~F.exists(_c(v), lambda x: F.abs(x) == float("inf"))


def linear_logits(weights, bias, v) -> Column:
    """``W v + b`` for a weight matrix given as an array of rows and a bias array."""
    return F.transform(_c(weights), lambda w, k: dot(w, v) + F.get(_c(bias), k))


def layer_norm(v, eps: float = 1e-5, scale=None, shift=None) -> Column:
    """Normalise across the vector's values with the biased variance, then scale and shift."""

    def body(vv):
        n = F.size(vv).cast("double")
        return let(
            array_sum(vv) / n,
            lambda mean: let(
                F.lit(1.0)
                / F.sqrt(F.aggregate(vv, F.lit(0.0), lambda acc, x: acc + (x - mean) * (x - mean)) / n + F.lit(eps)),
                lambda inv: F.transform(vv, lambda x: (x - mean) * inv),
            ),
        )

    normed = let(v, body)
    if scale is not None:
        normed = F.zip_with(normed, _c(scale), lambda x, g: x * g)
    if shift is not None:
        normed = F.zip_with(normed, _c(shift), lambda x, b: x + b)
    return normed


def let(value, body) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body`` (a lambda over columns).

    Spark re-evaluates an expression used inside a lambda for every array
    element; binding it through a one-element ``transform`` computes it once.
    """
    return F.get(F.transform(F.array(_c(value)), body), 0)


def softmax(z) -> Column:
    """Probabilities from logits, computed after subtracting the largest logit."""
    return let(
        z,
        lambda zz: let(
            F.array_max(zz),
            lambda m: let(
                F.transform(zz, lambda x: F.exp(x - m)),
                lambda e: let(array_sum(e), lambda total: F.transform(e, lambda x: x / total)),
            ),
        ),
    )


def argmax(z) -> Column:
    """0-based index of the largest value; ties go to the lower index."""
    return let(z, lambda zz: (F.array_position(zz, F.array_max(zz)) - 1).cast("int"))


def log_sum_exp(z) -> Column:
    return let(
        z,
        lambda zz: let(
            F.array_max(zz),
            lambda m: m + F.log(F.aggregate(zz, F.lit(0.0), lambda acc, x: acc + F.exp(x - m))),
        ),
    )


def cross_entropy(z, y) -> Column:
    """``logsumexp(z) - z[y]``, stable for very large logits; null when ``y`` is null."""
    return let(z, lambda zz: log_sum_exp(zz) - F.get(zz, _c(y)))


def top_k(p, k: int) -> Column:
    """The ``min(k, K)`` largest values as structs ``(idx, prob)``, descending, ties to the lower index."""
    if k < 1:
        raise ValueError("k must be at least 1")
    keyed = F.transform(_c(p), lambda x, i: F.struct((-x).alias("neg"), i.alias("idx")))
    best = F.slice(F.sort_array(keyed), 1, k)
    return F.transform(best, lambda s: F.struct(s["idx"].cast("int").alias("idx"), (-s["neg"]).alias("prob")))
