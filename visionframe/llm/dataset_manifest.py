"""A Merkle tree over a dataset: one root that vouches for every row, and a short proof for each.

Rows of a group (such as a source) are put in order, and every ``FANOUT`` neighbours
are hashed into one node, level by level, up to the group's root.  A row's proof is
what must be hashed with it on the way: the digests left and right of it on each level.

The work is spread in two steps.  Leaves are cut into aligned blocks, and each block's
own subtree is hashed in one task.  Then blocks learn what lies above them by a
butterfly exchange: in every round, ``FANOUT`` neighbouring subtrees swap their roots,
each block with those that stand at its place in the other subtrees, and every block
hashes the common parent for itself.  After the last round each block holds the group's
root and its own upper proof, and no pass leads down from the root again.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visionframe.llm.rows import stored
from visionframe.session import ship_package

FANOUT = 3
BLOCK_LEVELS = 7  # levels that are hashed within a block, if not told otherwise
PATH = "array<struct<before: string, after: string>>"


def row_digest(*columns: Column | str) -> Column:
    """SHA-256 of a row: of each column ``-`` if it is null, or else the bytes of its text, ``:`` and the text."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded(digest: Column, path: Column | str) -> Column:
    """The root that a row's digest and its proof lead to."""
    return F.aggregate(path, digest, lambda below, level: F.sha2(F.concat(level["before"], below, level["after"]), 256))


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _ladder(leaves: list[str], levels: int) -> list[list[str]]:
    """The nodes of each level, from the leaves up."""
    ladder = [leaves]
    for _ in range(levels):
        nodes = ladder[-1]
        ladder.append([_hash("".join(nodes[i : i + FANOUT])) for i in range(0, len(nodes), FANOUT)])
    return ladder


def _levels(leaves: int, most: int) -> int:
    """Levels of a block's subtree: ``most``, or fewer where one node remains of the whole group."""
    levels = 0
    while levels < most and FANOUT**levels < leaves:
        levels += 1
    return levels


def _in_place(leaves: DataFrame) -> DataFrame:
    """Add ``place`` of each leaf in its ``group``, and the group's ``size``; a group may span many tasks."""
    ranged = stored(
        leaves.repartitionByRange("group", "order", "digest")
        .sortWithinPartitions("group", "order", "digest")
        .withColumn("part", F.spark_partition_id())
        .withColumn("line", F.monotonically_increasing_id() - F.shiftleft(F.col("part").cast("bigint"), 33))
    )
    pieces = ranged.groupBy("group", "part").agg(F.min("line").alias("first"), F.count("*").alias("n"))
    group = Window.partitionBy("group")
    earlier = F.sum("n").over(group.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    pieces = pieces.select(
        "group", "part", (F.coalesce(earlier, F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(group).alias("size")
    )
    return ranged.join(pieces, ["group", "part"]).select(
        "group", "size", (F.col("line") + F.col("shift")).alias("place"), "digest", "row"
    )


def _block_roots(leaves: DataFrame, levels: int) -> DataFrame:
    def run(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        digests = rows.sort_by("place")["digest"].to_pylist()
        size = rows["size"][0].as_py()
        [root] = _ladder(digests, _levels(size, levels))[-1]
        blocks = -(-size // FANOUT**levels)
        return pa.table({"group": [key[0].as_py()], "block": [key[1].as_py()], "blocks": [blocks], "root": [root]})

    return leaves.groupBy("group", "block").applyInArrow(run, "group string, block bigint, blocks bigint, root string")


def _swapped(blocks: DataFrame, span: int) -> DataFrame:
    """One round: every ``FANOUT`` neighbouring subtrees of ``span`` blocks swap roots.

    The last subtree of a group may have fewer blocks than the others.  Its
    blocks then stand in at the places where it has none.
    """
    subtree, seat = F.expr(f"block div {span}"), F.col("block") % span
    filled = F.least(F.lit(span), F.col("blocks") - subtree * span)
    going = F.col("blocks") > span
    seats = F.when(going, F.sequence(seat, F.lit(span - 1).cast("bigint"), filled)).otherwise(F.array(seat))
    sent = blocks.select("*", subtree.alias("subtree"), seat.alias("own"), F.explode(seats).alias("seat"))
    met = sent.groupBy("group", F.expr(f"subtree div {FANOUT}").alias("parent"), "seat").agg(
        F.array_sort(F.collect_list(F.struct("subtree", "root"))).alias("run"),
        F.collect_list(F.when(F.col("seat") == F.col("own"), F.struct("block", "blocks", "root", "path", "subtree"))).alias("own"),
    )
    each = met.select("group", "run", F.explode("own").alias("own")).select("group", "run", "own.*")

    def digests(keep) -> Column:
        return F.array_join(F.transform(F.filter("run", keep), lambda node: node["root"]), "")

    before, after = digests(lambda x: x["subtree"] < F.col("subtree")), digests(lambda x: x["subtree"] > F.col("subtree"))
    level = F.struct(before.alias("before"), after.alias("after"))
    return each.select(
        "group",
        "block",
        "blocks",
        F.when(going, F.sha2(digests(lambda x: F.lit(True)), 256)).otherwise(F.col("root")).alias("root"),
        F.when(going, F.concat("path", F.array(level))).otherwise(F.col("path")).alias("path"),
    )


def _proved(leaves: DataFrame, blocks: DataFrame, levels: int) -> DataFrame:
    """``row``, ``subroot``, ``root`` and ``path`` of each leaf, from its block's subtree and what the block knows above it."""

    def run(rows: pa.Table, above: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        ladder = _ladder(rows["digest"].to_pylist(), _levels(rows["size"][0].as_py(), levels))
        paths = above["path"].to_pylist()
        for nodes in reversed(ladder[:-1]):
            runs = [i - i % FANOUT for i in range(len(nodes))]
            own = ({"before": "".join(nodes[r:i]), "after": "".join(nodes[i + 1 : r + FANOUT])} for i, r in enumerate(runs))
            paths = [[level, *paths[i // FANOUT]] for i, level in enumerate(own)]
        kinds = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
        roots = {name: pa.array(above[name].to_pylist() * len(rows), pa.string()) for name in ("subroot", "root")}
        return pa.table({"row": rows["row"], **roots, "path": pa.array(paths, kinds)})

    keys = ["group", "block"]
    told = blocks.select(*keys, "subroot", "root", "path")
    schema = leaves.select("row").schema
    for field in leaves.sparkSession.createDataFrame([], f"subroot string, root string, path {PATH}").schema:
        schema.add(field)
    return leaves.groupBy(*keys).cogroup(told.groupBy(*keys)).applyInArrow(run, schema)


def grow_trees(leaves: DataFrame, levels: int) -> tuple[DataFrame, DataFrame]:
    """Merkle trees over ``leaves``, one per ``group`` (text, not null), in order of column ``order``, then ``digest``.

    Gives the leaves with their places, and the blocks they lie in with each block's ``root`` and ``path``.
    """
    ship_package(leaves.sparkSession)
    placed = _in_place(leaves).withColumn("block", F.expr(f"place div {FANOUT**levels}"))
    blocks = stored(_block_roots(placed, levels).withColumn("path", F.array().cast(PATH)))
    most, span = blocks.agg(F.max("blocks")).first()[0] or 0, 1
    while span < most:
        blocks, span = _swapped(blocks, span), span * FANOUT
    return placed, stored(blocks)


def seal_dataset(
    docs: DataFrame,
    columns: list[str],
    id_col: str = "doc_id",
    group_col: str = "source",
    keep: list[str] | None = None,
    block_levels: int = BLOCK_LEVELS,
) -> DataFrame:
    """One row per row of ``docs``: id, ``leaf``, ``subroot`` of its group, ``root`` of the dataset, ``path`` and columns to ``keep``.

    ``leaf`` covers ``columns`` (see :func:`row_digest`); ``path`` is the row's
    proof, with the digests to the left and right on each level, from the leaf up to
    the root (see :func:`folded`).  Groups are in order of their text's bytes, null
    first, and leaves in order of their id.  Repeated rows are leaves of their own,
    next to each other.  An empty table gives no rows.
    """
    group = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    kept = F.struct(F.col(id_col).alias("id"), F.struct(*(keep or [F.lit(None).alias("none")])).alias("kept"))
    digest = row_digest(*columns)
    rows = docs.select(group.alias("group"), F.col(id_col).alias("order"), digest.alias("digest"), kept.alias("row"))
    leaves, blocks = grow_trees(rows, block_levels)

    subroots = blocks.where("block = 0").select(F.lit("").alias("group"), F.col("group").alias("order"), F.col("root").alias("digest"))
    groups, above = grow_trees(subroots.withColumn("row", F.struct("order", "digest")), block_levels)
    tops = _proved(groups, above.withColumn("subroot", F.col("root")), block_levels)
    tops = tops.select(F.col("row.order").alias("group"), F.col("row.digest").alias("subroot"), F.col("root").alias("top"), F.col("path").alias("rest"))
    known = blocks.join(tops, "group").select(
        "group", "block", "subroot", F.col("top").alias("root"), F.concat("path", "rest").alias("path")
    )
    sealed = _proved(leaves.withColumn("row", F.struct("row.*", "digest")), known, block_levels)
    return sealed.select(
        F.col("row.id").alias(id_col), F.col("row.digest").alias("leaf"), "subroot", "root", "path", *[f"row.kept.{c}" for c in keep or []]
    )
