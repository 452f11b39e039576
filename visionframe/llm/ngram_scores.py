"""Stupid-backoff language-model scores of documents, from the corpus's own n-gram counts.

Every word counts, however rare, and n-grams are known by 56-bit hashes.
Documents are dealt into groups of a fixed amount of text.  Each group adds up its
own n-grams and sends them in ``PARTS`` blocks to the parts of the count table,
which is dealt out by hash; each part adds up the blocks and answers every group
with the corpus's counts.  So a common n-gram is one entry per group, and no list
of words is held in one place.  A part takes blocks of ``TEAM`` groups.  Where there
are more, teams add up their blocks first, cut the sums into smaller parts and hand
them on in the same way, so that blocks grow in proportion to the text and a task's
share stays level.

A document is scored by the rest of the corpus: its own occurrences are taken off
all counts.  Where no other document has an n-gram, the score backs off to the
n-gram that is one word shorter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visionframe.llm.rows import row_key, table
from visionframe.session import ship_package

ORDER = 3  # words of the longest n-grams
BACKOFF = 0.4
GROUP_BYTES = 4_000_000  # text in a group of documents
PART_BITS = 8  # of a hash choose one of PARTS parts
PARTS = 1 << PART_BITS
TEAM = 512  # groups whose blocks meet in one task
BLOCKS = "group long, part long, ngrams binary, n binary"
HASH_BITS = 56  # of an n-gram's hash are kept
RANDOM_BYTES = 4  # low bytes of the gaps between a group's sorted hashes, which do not compress
ZSTD = pa.Codec("zstd", compression_level=6)
NO_WORD = np.uint64(0x9E3779B97F4A7C15)  # stands before a text's first word; every running word counts it once
FIRST = NO_WORD >> np.uint64(64 - HASH_BITS)


def _longer(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hashes of n-grams, from those of their last word and of all words before it."""
    mixed = (before ^ before >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) + words
    mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ mixed >> np.uint64(31)


def _ngrams(texts: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of the different rows, their numbers of words, and the n-grams that end at each word, a line per length.

    Where a text has too few words before, the n-gram is ``FIRST``.
    """
    from xxhash import xxh64_intdigest

    keys, first = np.unique(texts["key"].to_numpy(), return_index=True)
    split = [_unpacked(text, np.uint8).tobytes().split() for text in texts["text"].take(pa.array(first)).to_pylist()]
    sizes = np.array([len(words) for words in split], np.int64)
    words = np.fromiter((xxh64_intdigest(word) for text in split for word in text), np.uint64, sizes.sum())
    place = np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    lines = [words]
    for n in range(1, ORDER):
        before = np.where(place == 0, NO_WORD, np.roll(lines[-1], 1))
        lines.append(np.where(place < n - 1, NO_WORD, _longer(before, words)))
    return keys, sizes, np.stack(lines) >> np.uint64(64 - HASH_BITS)


def _packed(numbers: np.ndarray, plain: int = 0) -> bytes:
    """The amount of numbers, their lowest ``plain`` bytes as they are, and the others compressed, one place after the other."""
    places = numbers.view(np.uint8).reshape(len(numbers), -1).T
    return len(numbers).to_bytes(4, "little") + places[:plain].tobytes() + ZSTD.compress(places[plain:].tobytes(), asbytes=True)


def _unpacked(packed: bytes, kind: type, plain: int = 0) -> np.ndarray:
    n, size = int.from_bytes(packed[:4], "little"), np.dtype(kind).itemsize
    start = 4 + n * plain
    places = packed[4:start] + ZSTD.decompress(packed[start:], n * (size - plain), asbytes=True)
    return np.frombuffer(places, np.uint8).reshape(size, n).T.copy().view(kind).ravel()


def _blocks(group: int, ngrams: np.ndarray, n: np.ndarray, depth: int) -> pa.Table:
    """Sorted n-grams and their counts, cut by the first ``depth * PART_BITS`` bits of the hash."""
    parts, starts = np.unique(ngrams >> np.uint64(HASH_BITS - depth * PART_BITS), return_index=True)
    cuts = [slice(*ends) for ends in zip(starts, np.append(starts[1:], len(ngrams)), strict=True)]
    return pa.table(
        {
            "group": pa.array(np.full(len(parts), group)),
            "part": pa.array(parts.astype(np.int64)),
            "ngrams": pa.array([_packed(np.diff(ngrams[c], prepend=np.uint64(0)), RANDOM_BYTES) for c in cuts], pa.binary()),
            "n": pa.array([_packed(n[c].astype(np.int64)) for c in cuts], pa.binary()),
        }
    )


def _added(blocks: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The different n-grams of all blocks, their summed counts, where each block's n-grams stand among them, and the blocks' ends."""
    ngrams = [np.cumsum(_unpacked(b, np.uint64, RANDOM_BYTES)) for b in blocks["ngrams"].to_pylist()]
    n = np.concatenate([_unpacked(b, np.int64) for b in blocks["n"].to_pylist()])
    found, at = np.unique(np.concatenate(ngrams), return_inverse=True)
    return found, np.bincount(at, n).astype(np.int64), at, np.cumsum([len(b) for b in ngrams])[:-1]


def _answers(blocks: pa.Table, all_n: np.ndarray, ends: np.ndarray) -> pa.Table:
    packed = pa.array([_packed(b) for b in np.split(all_n, ends)], pa.binary())
    return pa.table({"group": blocks["group"], "part": blocks["part"], "all_n": packed})


def group_counts(texts: DataFrame) -> DataFrame:
    """Per ``group`` and ``part`` of the count table, the group's different n-grams in order of their hash, and their counts."""

    def run(key: tuple[pa.Scalar, ...], texts: pa.Table) -> pa.Table:
        _, sizes, lines = _ngrams(texts)
        found, n = np.unique(np.append(lines, FIRST), return_counts=True)
        n[found == FIRST] = sizes.sum()
        return _blocks(key[0].as_py(), found, n, 1)

    return texts.groupBy("group").applyInArrow(run, BLOCKS)


def corpus_counts(counts: DataFrame, groups: int, team: int = TEAM, depth: int = 1) -> DataFrame:
    """The blocks of ``groups`` groups with the counts ``all_n`` of the whole corpus in place of the group's."""

    def answer(blocks: pa.Table) -> pa.Table:
        _, n, at, ends = _added(blocks)
        return _answers(blocks, n[at], ends)

    def add_up(key: tuple[pa.Scalar, ...], blocks: pa.Table) -> pa.Table:
        found, n, _, _ = _added(blocks)
        return _blocks(key[1].as_py(), found, n, depth + 1)

    def hand_down(blocks: pa.Table, above: pa.Table) -> pa.Table:
        _, _, at, ends = _added(blocks)
        all_n = np.concatenate([_unpacked(b, np.int64) for b in above.sort_by("part")["all_n"].to_pylist()])
        return _answers(blocks, all_n[at], ends)

    told = "group long, part long, all_n binary"
    if groups <= team:
        return counts.groupBy("part").applyInArrow(answer, told)
    teams = counts.groupBy("part", F.expr(f"`group` div {team}").alias("team"))
    above = corpus_counts(teams.applyInArrow(add_up, BLOCKS), -(-groups // team), team, depth + 1)
    below = above.groupBy(F.expr(f"part div {PARTS}").alias("part"), F.col("group").alias("team"))
    return teams.cogroup(below).applyInArrow(hand_down, told)


def _scores(texts: pa.Table, counts: pa.Table) -> pa.Table:
    """``key``, ``n_tokens`` and ``log_score`` of a group's rows that have words."""
    keys, sizes, lines = _ngrams(texts)
    found, at = np.unique(np.append(lines, FIRST), return_inverse=True)
    none, at = at[-1], at[:-1].reshape(lines.shape)
    all_n = np.concatenate([_unpacked(b, np.int64) for b in counts.sort_by("part")["all_n"].to_pylist()])
    row = np.repeat(np.arange(len(keys)), sizes)
    starts = np.append(True, row[1:] != row[:-1])[: len(row)]
    others = []
    for ngram in at:
        _, same, own = np.unique(row * len(found) + ngram, return_inverse=True, return_counts=True)
        others.append(all_n[ngram] - own[same])
    running = all_n[none] - sizes[row]
    scores = np.log(np.maximum(others[0], 1)) - np.log(np.maximum(running, 1))
    for n in range(1, ORDER):
        before = np.where(starts, running, np.roll(others[n - 1], 1))
        longer = np.log(np.maximum(others[n], 1)) - np.log(np.maximum(before, 1))
        scores = np.where(at[n] == none, scores, np.where(others[n] > 0, longer, scores + np.log(BACKOFF)))
    sums = np.bincount(row, scores, len(keys)).astype(float)
    filled = sizes > 0
    return pa.table({"key": keys[filled], "n_tokens": sizes[filled], "log_score": sums[filled]})


def _unrepeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows with packed texts, without those that the task has had before, so that many copies of a row do not fill one group."""
    had = set()
    for batch in batches:
        new = [key not in had and not had.add(key) for key in batch["key"].to_pylist()]
        batch = batch.filter(pa.array(new, pa.bool_()))
        texts = [_packed(np.frombuffer(text, np.uint8)) for text in batch["text"].to_pylist()]
        yield pa.RecordBatch.from_arrays([batch["key"], pa.array(texts, pa.binary())], ["key", "text"])


def score_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document row: its id, ``n_tokens``, ``log_score`` (summed) and ``mean_log_score``.

    A word scores count(two previous, word) / count(two previous), both counted
    in all other documents, or else ``BACKOFF`` times the same with one previous
    word, or else ``BACKOFF`` squared times its share of all their words.  A word
    that no other document has counts as if they had it once.
    Null and empty texts have no tokens, score 0 and no mean.  Repeated rows
    count once and score alike.  An empty table gives no rows.
    """
    ship_package(docs.sparkSession)
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    groups = 1 + size // GROUP_BYTES
    key = row_key(id_col, text_col)
    texts = (
        docs.where(F.col(text_col) != "")
        .select(key.alias("key"), F.lower(text_col).cast("binary").alias("text"))
        .mapInArrow(_unrepeated, "key long, text binary")
        .withColumn("group", F.pmod("key", F.lit(groups)).cast("long"))
    )
    counts = corpus_counts(group_counts(texts), groups)
    sums = (
        texts.groupBy("group")
        .cogroup(counts.groupBy("group"))
        .applyInArrow(_scores, "key long, n_tokens long, log_score double")
    )
    ids = docs.select(F.col(id_col), key.alias("key"))
    return ids.join(sums, "key", "left").select(
        id_col,
        F.coalesce("n_tokens", F.lit(0)).alias("n_tokens"),
        F.coalesce("log_score", F.lit(0.0)).alias("log_score"),
        (F.col("log_score") / F.col("n_tokens")).alias("mean_log_score"),
    )


def run_document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How usual every document's wording is, judged by all other documents."""
    return score_documents(table(spark, data_dir, "documents"))
