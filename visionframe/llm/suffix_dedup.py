"""Removing passages that an earlier document already has, by prefix-free parsing.

A passage is any ``length`` bytes.  Comparing every suffix of a large corpus is
too much, so texts are parsed first: a rolling hash triggers at content-defined
places, at least once in any ``length`` bytes, and cuts each text into phrases
that overlap by ``length - 1`` bytes.  Repeated text is cut alike wherever it
occurs, so suffixes are ordered in two steps:

1. The dictionary: phrases are put in the order of (trigger, phrase), each
   with the smallest document that has it.  If that is not the document
   itself, all suffixes that start in the phrase are repeats.
2. Phrases that share a trigger but differ, as at the ends of a repeat, are
   taken apart: the suffixes that start in them are ordered by their first
   ``length`` bytes, and equal neighbours are repeats.

Orders are those of hashes, of 94 bits for phrases and 64 for single suffixes,
which put equal strings together as an alphabetical order does.  Among ten
billion suffixes that phrases leave open, about three pairs of different ones
can be expected to share a hash.  Tasks drop repeats within their own batch
before the shuffle, so a phrase that very many documents share stays small.  A trigger that
has several phrases in one batch, as at the end of a common passage, sends these
apart by their own hashes and only tells the trigger's group that there are
several.  The number of groups follows the amount of text; beyond about 16 GB of
text, groups are dealt out in several turns, so that the pieces sent stay large.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from visionframe.llm.rows import drop_unused_shuffles, stored, table
from visionframe.session import ship_package

LENGTH = 50  # bytes of a passage
TRIGGER = 20  # bytes that the rolling hash covers
SLICE = 1 << 20  # bytes of a long text that are parsed at once
TEXTS_AT_ONCE = 500  # that a task unpacks
BATCH_MARKS = 250_000  # phrases or suffixes that a task compares before it sends them
GROUP_MARKS = 1 << 18  # phrases or suffixes of a group, on average
PHRASE_BYTES = 16  # from one phrase to the next, on average
MOST_PARTS = 4096  # that a task deals out in one turn, as every turn shuffles all marks again
KNOWN, APART, TOGETHER, SEVERAL = range(4)  # repeat; compared by its own hash; by its trigger; sign of an open trigger
BASE = 0x9E3779B97F4A7C15
BYTE_VALUES = np.random.default_rng(256).integers(0, 2**64, 256, dtype=np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def _power(n: int) -> np.uint64:
    return np.uint64(pow(BASE, n, 2**64))


def parse(data: np.ndarray) -> tuple[np.ndarray, ...]:
    """Phrases of one slice: first and last suffix start, trigger and phrase hash; then all suffix hashes.

    ``data`` holds bytes; the suffix hash covers the first ``LENGTH`` of each suffix.
    """
    hashes, size = {1: BYTE_VALUES[data]}, 1
    while size < 32:
        h = hashes[size]
        hashes[2 * size] = h[:-size] * _power(size) + h[size:]
        size *= 2
    n = len(data) - LENGTH + 1
    suffixes = _mixed(hashes[32][:n] * _power(18) + hashes[16][32 : 32 + n] * _power(2) + hashes[2][48 : 48 + n])
    triggers = _mixed(hashes[16][: 16 - TRIGGER] * _power(TRIGGER - 16) + hashes[TRIGGER - 16][16:])
    place = np.uint64(SLICE * 2 - 1)
    least = (triggers & ~place) | np.arange(len(triggers), dtype=np.uint64)
    for step in (1, 2, 4, 8, LENGTH - TRIGGER + 1 - 16):
        least = np.minimum(least[:-step], least[step:])
    at = (least[:n] & place).astype(np.int64)
    first = np.flatnonzero(np.diff(at, prepend=-1))
    last = np.append(first[1:], n) - 1
    phrases = suffixes[first] * _power(3) + suffixes[last] * _power(5) + (last - first).astype(np.uint64)
    return first, last, triggers[at[first]], _mixed(phrases), suffixes


def slices(text: bytes) -> Iterator[tuple[int, np.ndarray]]:
    for at in range(0, max(0, len(text) - LENGTH + 1), SLICE):
        yield at, np.frombuffer(text, np.uint8, min(SLICE + LENGTH - 1, len(text) - at), at)


def label(trigger: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    """The 64 bits by which a document's own phrases are recognised again."""
    return (phrase & ~np.uint64(0xFFFF)) | (trigger & np.uint64(0xFFFF))


def _cut(part: np.ndarray | int, docs: np.ndarray, top: np.ndarray, marks: np.ndarray, parts: int, turn: int) -> pa.RecordBatch:
    """One row per part with packed columns; every ``turn`` cuts each part of the turn before into ``parts``."""
    kind = top & 3
    spread = np.where(kind == KNOWN, docs.view(np.uint64), np.where(kind == APART, marks, _trigger(top, marks)))
    part = part * parts + (_mixed(_mixed(spread)) // np.uint64(parts**turn) % np.uint64(parts)).astype(np.int64)
    order = np.lexsort((docs, part))
    filled, starts = np.unique(part[order], return_index=True)
    docs, top, marks = (np.split(column[order], starts[1:]) for column in (docs, top, marks))
    pack = zstandard.ZstdCompressor(1).compress
    columns = [[pack(np.diff(x, prepend=0).tobytes()) for x in docs], *[[x.tobytes() for x in c] for c in (top, marks)]]
    return pa.RecordBatch.from_arrays([pa.array(filled), *[pa.array(c, pa.binary()) for c in columns]], ["part", "docs", "top", "marks"])


def _trigger(top: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """The 46 bits that are known of a trigger."""
    return (top >> 2).astype(np.uint64) << np.uint64(16) | marks & np.uint64(0xFFFF)


def _told(docs: np.ndarray, triggers: np.ndarray, phrases: np.ndarray, suffixes: bool) -> tuple[np.ndarray, ...]:
    """What a task sends of its phrases or single suffixes: documents, ``top`` and marks.

    Of equal phrases only that of the smallest document is sent to be
    compared; the others are known to be repeats and travel as such.
    """
    order = np.lexsort((docs, phrases))
    docs, triggers, phrases = docs[order], triggers[order], phrases[order]
    new = np.diff(phrases, prepend=~phrases[:1]) != 0
    earliest = docs[np.maximum.accumulate(np.where(new, np.arange(len(docs)), 0))]
    known = docs > earliest
    keep = new | (known & (np.diff(docs, prepend=docs[:1] - 1) != 0))
    docs, triggers, phrases, known = docs[keep], triggers[keep], phrases[keep], known[keep]
    if suffixes:
        return docs, np.where(known, KNOWN, APART).astype("<u4"), phrases
    top = (triggers >> np.uint64(32)).astype("<u4") & ~np.uint32(3)
    kind = np.where(known, KNOWN, TOGETHER).astype("<u4")
    order = np.flatnonzero(~known)
    order = order[np.argsort(triggers[order])]
    same = np.flatnonzero(np.diff(triggers[order]) == 0)
    kind[order[same]] = kind[order[same + 1]] = APART
    own = np.unique(triggers[order[same]])
    signs = (own >> np.uint64(32)).astype("<u4") | np.uint32(SEVERAL)
    return (
        np.append(docs, np.full(len(own), np.iinfo(np.int64).max)),
        np.append(np.where(known, 0, top) | kind, signs).astype("<u4"),
        np.append(label(triggers, phrases), own & np.uint64(0xFFFF)),
    )


DEALT = "part long, docs binary, top binary, marks binary"


def _numbers(group: pa.Table | pa.RecordBatch) -> list[np.ndarray]:
    unpack = zstandard.ZstdDecompressor().decompress
    docs = np.concatenate([np.cumsum(np.frombuffer(unpack(x), "<i8")) for x in group["docs"].to_pylist()])
    return [docs, *[np.frombuffer(b"".join(group[c].to_pylist()), t) for c, t in (("top", "<u4"), ("marks", "<u8"))]]


def _compared(group: pa.Table, suffixes: bool) -> pa.Table:
    """``doc_id``, ``mark`` and whether the phrase is a repeat, else open: its trigger also has other phrases."""
    docs, top, marks = _numbers(group)
    known = top & 3 == KNOWN
    sent, (docs, top, marks) = (docs[known], marks[known]), (x[~known] for x in (docs, top, marks))
    triggers = _trigger(top, marks)
    order = np.lexsort((docs, marks, triggers))
    docs, kind, marks, triggers = docs[order], top[order] & 3, marks[order], triggers[order]
    new_trigger = np.diff(triggers, prepend=~triggers[:1]) != 0
    new = new_trigger | (np.diff(marks, prepend=~marks[:1]) != 0)
    earliest = docs[np.maximum.accumulate(np.where(new, np.arange(len(docs)), 0))]
    repeat = (docs > earliest) & (kind != SEVERAL)
    told = repeat
    if not suffixes:
        phrases = np.bincount(np.cumsum(new_trigger), new)[np.cumsum(new_trigger)]
        told = repeat | ((kind == APART) | (phrases > 1)) & (kind != SEVERAL)
    return pa.table(
        {
            "doc_id": np.append(sent[0], docs[told]),
            "mark": np.append(sent[1], marks[told]).view(np.int64),
            "repeat": np.append(np.ones(len(sent[0]), bool), repeat[told]),
        }
    )


def _turns(n_marks: int) -> tuple[int, int]:
    """In how many turns ``n_marks`` are dealt out to their groups, and to how many parts in each."""
    groups, turns = 1 + n_marks // GROUP_MARKS, 1
    while MOST_PARTS**turns < groups:
        turns += 1
    return turns, math.ceil(groups ** (1 / turns))


def _by_document(texts: DataFrame, marks_of, suffixes: bool, n_marks: int) -> DataFrame:
    """Per document the marks of its repeats and of its open phrases; ``n_marks`` is about what all texts have."""
    turns, parts = _turns(n_marks)

    def dealt_anew(turn: int):
        return lambda batches: _dealt_anew(batches, parts, turn)

    def compared(group: pa.Table) -> pa.Table:
        return _compared(group, suffixes)

    dealt = texts.mapInArrow(lambda batches: _gathered(batches, parts, marks_of, suffixes), DEALT)
    for turn in range(1, turns):
        dealt = dealt.repartition("part").mapInArrow(dealt_anew(turn), DEALT)
    found = dealt.groupBy("part").applyInArrow(compared, "doc_id long, mark long, repeat boolean")
    return found.groupBy("doc_id").agg(
        F.collect_list(F.when(F.col("repeat"), F.col("mark"))).alias("repeats"),
        F.collect_list(F.when(~F.col("repeat"), F.col("mark"))).alias("open"),
    )


def _marks(column: pa.Array, i: int) -> np.ndarray:
    value = column[i].values
    return np.empty(0, np.uint64) if value is None else value.to_numpy().view(np.uint64)


def _gathered(batches, parts: int, marks_of, suffixes: bool) -> Iterator[pa.RecordBatch]:
    """Deal out what ``marks_of(batch, i, text)`` yields as (trigger, phrase) arrays, ``BATCH_MARKS`` at a time."""
    docs, triggers, phrases, n = [], [], [], 0

    def dealt() -> pa.RecordBatch:
        return _cut(0, *_told(*map(np.concatenate, (docs, triggers, phrases)), suffixes), parts, 0)

    for batch in batches:
        for i, text in enumerate(batch["text"]):
            for trigger, phrase in marks_of(batch, i, text.as_py()):
                docs.append(np.full(len(phrase), batch["doc_id"][i].as_py(), np.int64))
                triggers.append(trigger)
                phrases.append(phrase)
                n += len(phrase)
        if n > BATCH_MARKS:
            yield dealt()
            docs, triggers, phrases, n = [], [], [], 0
    if n:
        yield dealt()


def _dealt_anew(batches: Iterator[pa.RecordBatch], parts: int, turn: int) -> Iterator[pa.RecordBatch]:
    """Cut every part of the turn before into ``parts``, ``BATCH_MARKS`` at a time."""
    rows, n = [], 0

    def dealt() -> pa.RecordBatch:
        held = pa.Table.from_batches(rows)
        sizes = [len(marks) // 8 for marks in held["marks"].to_pylist()]
        return _cut(np.repeat(held["part"].to_numpy(), sizes), *_numbers(held), parts, turn)

    for batch in batches:
        for i in range(len(batch)):
            rows.append(batch.slice(i, 1))
            n += len(batch["marks"][i].as_py()) // 8
            if n > BATCH_MARKS:
                yield dealt()
                rows, n = [], 0
    if n:
        yield dealt()


def _few_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, as a task holds all texts of a batch at once."""
    for batch in batches:
        for at in range(0, len(batch), TEXTS_AT_ONCE):
            yield batch.slice(at, TEXTS_AT_ONCE)


def _packed_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pack = zstandard.ZstdCompressor(3).compress
    for batch in _few_rows(batches):
        texts = pa.array([None if t is None else pack(t) for t in batch["text"].to_pylist()], pa.binary())
        yield batch.set_column(batch.schema.get_field_index("text"), "text", texts)


def _unpacked(data: bytes | None) -> bytes:
    return zstandard.decompress(data) if data else b""


def _with_numbered_ids(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``repeated_passages`` of documents whose ids are no whole numbers: numbers in the order of the ids stand for them."""
    ids = docs.select(F.col(id_col).alias("id")).where("id IS NOT NULL").distinct().sort("id")
    numbers = stored(ids.select("id", F.monotonically_increasing_id().alias("number")))
    others = [c for c in docs.columns if c not in (id_col, text_col)]
    rest = F.struct(*[F.col(c) for c in others], F.lit(0).alias("_"))
    rows = docs.select(rest.alias("rest"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = repeated_passages(rows.join(numbers, "id", "left"), "number", "text")
    return found.select("rest.rest", F.col("rest.id").alias("doc_id"), "text", "kept", "spans")


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document row with the byte spans that an earlier document has.

    Returns ``rest`` (the other input columns), ``doc_id``, ``text`` (UTF-8
    bytes; null stays null), ``kept`` (the bytes that are left, joined) and
    ``spans`` (maximal removed runs as [start, end)).  A byte is removed if it
    lies in ``LENGTH`` bytes that also start in a document with a smaller id;
    texts are judged as given, not as left over.  Rows with equal ids never
    remove from each other.  Rows without an id lose nothing and remove
    nothing.  Ids of any type that can be sorted will do; they keep their type
    unless they are whole numbers, which become long.  An empty table gives no
    rows.
    """
    if not isinstance(docs.schema[id_col].dataType, IntegralType):
        return _with_numbered_ids(docs, id_col, text_col)
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    others = [c for c in docs.columns if c not in (id_col, text_col)]
    full = docs.select(
        F.struct(*[F.col(c) for c in others], F.lit(0).alias("_")).alias("rest"),
        F.col(id_col).cast("long").alias("doc_id"),
        F.col(text_col).cast("binary").alias("text"),
    )

    def phrase_marks(batch, i, text):
        for _, data in slices(text or b""):
            _, _, triggers, phrases, _ = parse(data)
            yield triggers, phrases

    def suffix_marks(batch, i, text):
        wanted = _marks(batch["open"], i)
        for _, data in slices(_unpacked(text)) if len(wanted) else ():
            first, last, triggers, phrases, suffixes = parse(data)
            for a, b in zip(*(x[np.isin(label(triggers, phrases), wanted)] for x in (first, last)), strict=True):
                yield suffixes[a : b + 1], suffixes[a : b + 1]

    def removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _few_rows(batches):
            kept, spans, whole = [], [], []
            for i, packed in enumerate(batch["text"].to_pylist()):
                text = _unpacked(packed)
                phrase_hits, suffix_hits = _marks(batch["repeats"], i), _marks(batch["suffixes"], i)
                change = np.zeros(len(text) + 1, np.int64)
                for at, data in slices(text) if len(phrase_hits) or len(suffix_hits) else ():
                    first, last, triggers, phrases, suffixes = parse(data)
                    hit = np.isin(label(triggers, phrases), phrase_hits)
                    np.add.at(change, at + first[hit], 1)
                    np.add.at(change, at + last[hit] + LENGTH, -1)
                    single = np.flatnonzero(np.isin(suffixes, suffix_hits))
                    np.add.at(change, at + single, 1)
                    np.add.at(change, at + single + LENGTH, -1)
                gone = np.cumsum(change[:-1]) > 0
                edges = np.flatnonzero(np.diff(gone, prepend=False, append=False)).reshape(-1, 2)
                spans.append(edges.tolist())
                whole.append(None if packed is None else text)
                kept.append(np.frombuffer(text, np.uint8)[~gone].tobytes() if len(edges) else text)
            yield pa.RecordBatch.from_arrays(
                [batch["rest"], batch["doc_id"], pa.array(whole, pa.binary()), pa.array(kept, pa.binary()),
                 pa.array(spans, pa.list_(pa.list_(pa.int64())))],
                ["rest", "doc_id", "text", "kept", "spans"],
            )

    known = texts.where("doc_id IS NOT NULL")
    size = known.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    phrases = stored(_by_document(known, phrase_marks, False, size // PHRASE_BYTES))
    n_open = phrases.agg(F.sum(F.size("open"))).first()[0] or 0
    drop_unused_shuffles(docs.sparkSession)
    # Both joins below keep all rows and columns of the packed texts, so that Spark shuffles these once.
    packed = full.mapInArrow(_packed_text, full.schema)
    unsure = packed.join(phrases.where(F.size("open") > 0).select("doc_id", "open"), "doc_id", "left")
    suffixes = _by_document(unsure, suffix_marks, True, n_open * PHRASE_BYTES)
    judged = (
        packed.join(phrases.where(F.size("repeats") > 0).select("doc_id", "repeats"), "doc_id", "left")
        .join(suffixes.select("doc_id", F.col("repeats").alias("suffixes")), "doc_id", "left")
    )
    return judged.mapInArrow(
        removed, f"rest {full.schema['rest'].dataType.simpleString()}, doc_id long, text binary, kept binary, spans array<array<long>>"
    )


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without what earlier ones have, with their columns; those left without text go.

    A cut may fall inside a character; what is left of that becomes U+FFFD.
    """
    left = F.when(F.size("spans") > 0, F.make_valid_utf8(F.col("kept").cast("string"))).otherwise(F.col("text").cast("string"))
    found = repeated_passages(docs, id_col, text_col).where((F.size("spans") == 0) | (F.octet_length("kept") > 0))
    own = {id_col: F.col("doc_id").cast(docs.schema[id_col].dataType), text_col: left}
    return found.select(*[own.get(c, F.col("rest")[c]).alias(c) for c in docs.columns])


def run_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with how many of its bytes earlier documents have, and a digest of the others."""
    found = repeated_passages(table(spark, data_dir, "documents").select("doc_id", "text"))
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return found.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
