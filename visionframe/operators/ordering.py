"""Exact ranks in hash order without a single-task window.

A window ordered over a whole table (or over one large class) runs in one
task.  Here rows are spread over ``16^hex_digits`` buckets by the leading
digits of their order hash, which are uniform, so even a class holding a
third of all rows is cut into many small pieces:

1. count rows per (group, bucket) -- a partial aggregation;
2. turn the counts into running offsets with a window over the small count
   table (groups x buckets rows);
3. rank rows inside each (group, bucket) and add the offset.

The ranks equal those of ``row_number() over (partition by group order by
hash, key)`` minus one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visionframe.functions.randomness import hash_bucket


def rank_by_hash(
    df: DataFrame,
    hash_col: str,
    key_cols: Sequence[str],
    group_cols: Sequence[str] = (),
    out_col: str = "pos",
    hex_digits: int = 3,
) -> DataFrame:
    """Add ``out_col``: the 0-based rank of each row by (hash, key) within its group."""
    group_cols = list(group_cols)
    bucket = "_rank_bucket"
    with_bucket = df.withColumn(bucket, hash_bucket(F.col(hash_col), hex_digits))
    counts = with_bucket.groupBy(*group_cols, bucket).agg(F.count(F.lit(1)).alias("_rank_n"))
    running = Window.partitionBy(*group_cols).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *group_cols, bucket, F.coalesce(F.sum("_rank_n").over(running), F.lit(0)).alias("_rank_offset")
    )
    inner = Window.partitionBy(*group_cols, bucket).orderBy(F.col(hash_col), *[F.col(k) for k in key_cols])
    ranked = with_bucket.join(offsets, on=[*group_cols, bucket], how="inner")
    return ranked.withColumn(
        out_col, (F.col("_rank_offset") + F.row_number().over(inner) - 1).cast("long")
    ).drop(bucket, "_rank_offset")


def rank_in_order(df: DataFrame, order_cols: Sequence[str], out_col: str = "pos", start: int = 0) -> DataFrame:
    """Add ``out_col``: each row's position in ascending ``order_cols`` order, from ``start``.

    The order columns must identify rows.  Rows are range-partitioned on the
    order columns and sorted inside each range; a row's place inside its
    range comes from ``monotonically_increasing_id`` (record number in the
    low 33 bits).  Range bounds are sampled and adaptive execution may merge
    ranges by size, so range ids are only stable within one materialisation:
    the ranged rows are checkpointed once (in ``spark.checkpoint.dir``) and
    both the per-range counts (one row per range, turned into offsets) and
    the numbering read the same stored rows.  The rows are shuffled once and
    no task sees more than one range.
    """
    from visionframe.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    pid = "_range_id"
    row = "_range_row"
    ranged = (
        df.repartitionByRange(*order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn(pid, F.spark_partition_id())
        .withColumn(row, F.monotonically_increasing_id() - F.shiftleft(F.col(pid).cast("long"), 33))
        .checkpoint(eager=True)
    )
    counts = ranged.groupBy(pid).agg(F.count(F.lit(1)).alias("_range_n"))
    before = Window.orderBy(pid).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(pid, F.coalesce(F.sum("_range_n").over(before), F.lit(0)).alias("_range_offset"))
    return (
        ranked_join(ranged, offsets, pid)
        .withColumn(out_col, (F.col("_range_offset") + F.col(row) + F.lit(start)).cast("long"))
        .drop(pid, row, "_range_offset")
    )


def ranked_join(ranged: DataFrame, offsets: DataFrame, pid: str) -> DataFrame:
    """Attach range offsets; the offsets table has one row per range, so it is broadcast."""
    return ranged.join(F.broadcast(offsets), on=pid, how="inner")


def sample_per_group(df: DataFrame, key: str, group_cols: Sequence[str], n: int, seed: int, purpose: str) -> DataFrame:
    """The ``n`` rows of each group that come first in the seeded order ``md5(seed:purpose:key)``.

    Exact and reproducible whatever the partitioning; ranks come from
    :func:`rank_by_hash`, so a group holding a third of all rows is still
    ranked by many tasks.  Groups with fewer than ``n`` rows keep them all.
    """
    from visionframe.functions.randomness import draw_hash

    hashed = df.withColumn("_sample_hash", draw_hash(seed, purpose, F.col(key)))
    ranked = rank_by_hash(hashed, "_sample_hash", [key], group_cols, out_col="_sample_pos")
    return ranked.where(F.col("_sample_pos") < n).drop("_sample_hash", "_sample_pos")
