"""Folds for cross-validation that keep equal images together and classes spread evenly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visionframe.functions.randomness import draw_hash
from visionframe.operators.ordering import rank_by_hash


def _filled(counts: list[int], more: int) -> list[int]:
    """How many of ``more`` rows each fold gets, so that the folds become as equal as they can."""
    added, now = [0] * len(counts), sorted((n, fold) for fold, n in enumerate(counts))
    for low in range(len(now)):
        # Raise the folds up to ``low`` to the next higher one, or as far as the rows last.
        wide, level = low + 1, now[low][0]
        room = (now[wide][0] - level) * wide if wide < len(now) else more
        step, rest = divmod(min(room, more), wide)
        for place, (_, fold) in enumerate(now[:wide]):
            added[fold] += step + (place < rest)
        more -= min(room, more)
    return added


def assign_folds(rows: DataFrame, folds: int = 5, seed: int = 42) -> DataFrame:
    """Add ``fold``, from 1 to ``folds``, to rows with ``path``, ``label`` and ``content_key``.

    Rows with the same ``content_key`` share a fold.  Those with a key of their own
    then fill up each class's folds to equal sizes, as far as the others allow.
    """
    rows = rows.withColumn("_hash", draw_hash(seed, "fold", F.col("content_key")))
    keys = rows.groupBy("content_key", "_hash").agg(F.count("*").alias("_n"), F.min("label").alias("_label"))
    shared = rank_by_hash(keys.where("_n > 1"), "_hash", ["content_key"], ["_label"], out_col="_rank")
    shared = shared.select("content_key", (F.col("_rank") % folds + 1).cast("int").alias("fold"))
    marked = rows.join(keys.select("content_key", "_n"), "content_key").checkpoint(eager=True)
    together = marked.where("_n > 1").join(shared, "content_key")
    alone = marked.where("_n = 1")
    # One row per class: how full its folds are, and how many single images it has.
    taken = {(r["label"], r["fold"]): r["n"] for r in together.groupBy("label", "fold").agg(F.count("*").alias("n")).collect()}
    ends = []
    for label, n in alone.groupBy("label").agg(F.count("*").alias("n")).collect():
        end = 0
        for fold, more in enumerate(_filled([taken.get((label, fold), 0) for fold in range(1, folds + 1)], n), 1):
            ends.append((label, fold, end, end + more))
            end += more
    quotas = rows.sparkSession.createDataFrame(ends, "label string, fold int, _from long, _to long")
    quotas = quotas.groupBy("label").agg(F.sort_array(F.collect_list(F.struct("_to", "fold"))).alias("_ends"))
    ranked = rank_by_hash(alone, "_hash", ["path"], ["label"], out_col="_rank").join(F.broadcast(quotas), "label")
    filled = ranked.withColumn("fold", F.get(F.filter("_ends", lambda e: e["_to"] > F.col("_rank")), F.lit(0))["fold"])
    columns = [c for c in rows.columns if c != "_hash"]
    return filled.select(*columns, "fold").unionByName(together.select(*columns, "fold"))
