"""Reproducible random draws as column expressions.

A draw is a pure function of (seed, epoch, purpose, key): the MD5 digest of
those values joined by ``:``.  Its first 13 hex digits, divided by 2^52,
give a uniform number in [0, 1).  The result does not depend on
partitioning, task retries or executor loss, so a re-run or a recomputed
partition gives the same values, and any SQL engine with MD5 can check it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_52 = float(1 << 52)


def _lit_or_col(v) -> Column:
    if isinstance(v, Column):
        return v.cast("string")
    return F.lit(str(v))


def draw_hash(*parts) -> Column:
    """Hex MD5 of the parts joined by ``:``; parts are literals or columns."""
    return F.md5(F.concat_ws(":", *[_lit_or_col(p) for p in parts]))


def hash_to_uniform(h: Column) -> Column:
    """Uniform double in [0, 1) from the first 13 hex digits of a hex digest."""
    return F.conv(F.substring(h, 1, 13), 16, 10).cast("double") / F.lit(TWO_POW_52)


def uniform(*parts) -> Column:
    """Uniform double in [0, 1), reproducible from its parts."""
    return hash_to_uniform(draw_hash(*parts))


def hash_bucket(h: Column, hex_digits: int) -> Column:
    """Bucket number in [0, 16^hex_digits) from the leading hex digits of a digest."""
    return F.conv(F.substring(h, 1, hex_digits), 16, 10).cast("int")
