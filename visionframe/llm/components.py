"""Connected components of a link table, by repeated star contraction.

Each round hangs every node and its neighbours under the smallest of them,
once from the larger and once from the smaller side.  The table never grows,
and chains halve in every round.  Minima are partial aggregations and joins
can be split by adaptive execution, so a node with very many links is no
single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visionframe.llm.rows import stored


def _contract(links: DataFrame, larger: bool) -> DataFrame:
    """``links`` are (a, b) with a > b; one half of a round."""
    if larger:
        around = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        around = links
    least = around.groupBy("a").agg(F.least(F.min("b"), F.min("a")).alias("root"))
    moved = around.join(least, "a")
    if larger:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("root").alias("b")).unionByName(
            least.select("a", F.col("root").alias("b"))
        )
    return moved.where("a > b").distinct()


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``root`` (the smallest node of its component) for every node that is not its own root.

    Self-links, repeated and reversed links are fine; an empty table gives an empty one.
    """
    now = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct()
    before = None
    while True:
        now = stored(now)
        state = now.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        now = _contract(_contract(now, larger=True), larger=False)
