"""Benchmark decontamination with a suffix automaton of the test items.

The automaton holds every run of words of every item.  A document's words are
streamed through it, and the length of the longest item passage that ends at
each word comes for free.  Where that reaches the window length, the document
repeats a benchmark passage.  Items shorter than a window count when they occur
whole.  Documents stay where they are: there is no shuffle, and memory does not
depend on the documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from visionframe.llm.rows import boxed, table
from visionframe.session import ship_package

#: Words of lower-cased UTF-8: ASCII digits and letters and everything that is not ASCII.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


class ItemAutomaton:
    """Generalised suffix automaton over the words of (item id, text) pairs."""

    def __init__(self, items: Iterable[tuple[int, bytes]], window: int):
        self.window = window
        self.numbers: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        texts = []
        for item, text in items:
            words = [self.numbers.setdefault(w, len(self.numbers)) for w in WORD.findall(text.lower())]
            if words:
                texts.append((item, words))
                state = 0
                for word in words:
                    state = self._extend(state, word)
        self.shortest = min([window, *(len(words) for _, words in texts)])
        #: By state: items with a window that ends there, and items of fewer words that end there whole.
        self.windows: dict[int, set[int]] = {}
        self.wholes: dict[int, set[tuple[int, int]]] = {}
        for item, words in texts:
            state = 0
            for i, word in enumerate(words):
                state = self.next[state][word]
                if i >= window - 1:
                    self.windows.setdefault(self._holding(state, window), set()).add(item)
            if len(words) < window:
                self.wholes.setdefault(self._holding(state, len(words)), set()).add((len(words), item))

    def _holding(self, state: int, n: int) -> int:
        """The state for the last ``n`` words of what ``state`` stands for."""
        while self.length[self.link[state]] >= n:
            state = self.link[state]
        return state

    def _copy(self, source: int, length: int) -> int:
        self.next.append(dict(self.next[source]))
        self.link.append(self.link[source])
        self.length.append(length)
        return len(self.next) - 1

    def _extend(self, last: int, word: int) -> int:
        """Append ``word`` after state ``last``; returns the state of the longer passage."""
        known = self.next[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        if known is None:
            self.next.append({})
            self.link.append(0)
            self.length.append(self.length[last] + 1)
            new = len(self.next) - 1
        else:
            new = None
        at = last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = new
            at = self.link[at]
        if at >= 0:
            target = self.next[at][word]
            if self.length[target] != self.length[at] + 1:
                split = self._copy(target, self.length[at] + 1)
                self.link[target] = split
                while at >= 0 and self.next[at].get(word) == target:
                    self.next[at][word] = split
                    at = self.link[at]
                target = split
            if new is None:
                return target
            self.link[new] = target
        return new

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[int]]:
        """Merged spans [start, end) of ``words`` that repeat items, and the ids of those items."""
        spans: list[tuple[int, int]] = []
        items: set[int] = set()
        flags = bytes(map(self.numbers.__contains__, words))
        for run in re.finditer(b"\x01{%d,}" % self.shortest, flags):
            state, length = 0, 0
            for i in range(*run.span()):
                word = self.numbers[words[i]]
                while state and word not in self.next[state]:
                    state = self.link[state]
                    length = self.length[state]
                if word in self.next[state]:
                    state = self.next[state][word]
                    length += 1
                hit = 0
                if length >= self.window:
                    hit = self.window
                    items |= self.windows[self._holding(state, hit)]
                at = state
                while self.wholes and at > 0:
                    for n, item in self.wholes.get(at, ()):
                        if n <= length:
                            items.add(item)
                            hit = max(hit, n)
                    at = self.link[at]
                if hit:
                    start = i + 1 - hit
                    while spans and spans[-1][1] >= start:
                        start = min(start, spans.pop()[0])
                    spans.append((start, i + 1))
        return spans, items


def _without(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """``text`` without the words of ``spans`` and what lies between them."""
    places = [m.span() for m in WORD.finditer(text.lower())]
    kept, at = [], 0
    for start, end in spans:
        kept.append(text[at : places[start][0]])
        at = places[end - 1][1]
    return b"".join([*kept, text[at:]])


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    *,
    window: int = 10,
    block_words: int = 200_000,
) -> DataFrame:
    """Every document row with what it shares with benchmark items.

    Returns ``row`` (the input columns), ``n_words``, ``n_hit`` (words inside a
    shared passage), ``items`` (their distinct ids, null ids left out) and
    ``clean_text`` (the text without shared passages; null where nothing is
    shared).  Null and empty texts have no words.  Repeated rows are treated
    alike, and an empty table on either side is fine.

    The driver builds an automaton of at most about ``block_words`` words at a
    time; a larger benchmark makes several, each streamed over the documents.
    """
    ship_package(docs.sparkSession)
    item_text = F.coalesce(F.col(item_text_col), F.lit("")).cast("binary")
    size = items.agg(F.sum(F.octet_length(item_text))).first()[0] or 0
    blocks = 1 + size // (6 * block_words)
    told = boxed(docs, text=F.col(text_col).cast("binary"))
    kind = T.StructType(
        [
            *told.schema.fields,
            T.StructField("n_words", T.LongType()),
            T.StructField("spans", T.ArrayType(T.ArrayType(T.LongType()))),
            T.StructField("items", T.ArrayType(items.schema[item_col].dataType)),
            T.StructField("clean", T.BinaryType()),
        ]
    )
    ids = to_arrow_schema(items.select(item_col).schema)[0].type
    for block in range(blocks):
        part = items.select(F.col(item_col), item_text).where(F.pmod(F.xxhash64(item_col), F.lit(blocks)) == block)
        shared = docs.sparkSession.sparkContext.broadcast(ItemAutomaton(((i, bytes(t)) for i, t in part.toLocalIterator()), window))
        told = told.mapInArrow(_searcher(shared, ids, last=block == blocks - 1), kind)
    return told.select(
        "row",
        "n_words",
        F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + F.get(s, F.lit(1)) - F.get(s, F.lit(0))).alias("n_hit"),
        "items",
        F.col("clean").cast("string").alias("clean_text"),
    )


def _searcher(shared, ids: pa.DataType, last: bool):
    def merged(spans: list) -> list[tuple[int, int]]:
        out: list[tuple[int, int]] = []
        for start, end in sorted(map(tuple, spans)):
            if out and start <= out[-1][1]:
                out[-1] = (out[-1][0], max(end, out[-1][1]))
            else:
                out.append((start, end))
        return out

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = shared.value
        for batch in batches:
            seen = batch.num_columns > 2  # an earlier block's findings
            counts, all_spans, all_items, clean = [], [], [], []
            for i, text in enumerate(batch["text"]):
                text = text.as_py() or b""
                words = WORD.findall(text.lower())
                spans, items = automaton.find(words)
                if seen:
                    spans = merged(spans + batch["spans"][i].as_py())
                    items |= set(batch["items"][i].as_py())
                counts.append(len(words))
                all_spans.append(spans)
                all_items.append(sorted(x for x in items if x is not None))
                clean.append(_without(text, spans) if last and spans else None)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["row"],
                    batch["text"],
                    pa.array(counts, pa.int64()),
                    pa.array([[list(s) for s in spans] for spans in all_spans], pa.list_(pa.list_(pa.int64()))),
                    pa.array(all_items, pa.list_(ids)),
                    pa.array(clean, pa.binary()),
                ],
                ["row", "text", "n_words", "spans", "items", "clean"],
            )

    return run


def remove_leaks(docs: DataFrame, items: DataFrame, text_col: str = "text", *, window: int = 10, max_coverage: float = 0.5) -> DataFrame:
    """Documents without benchmark passages, with their columns as they are.

    Shared passages are cut out of the text; a document with more than
    ``max_coverage`` of its words in such passages goes altogether.
    """
    found = find_leaks(docs, items, text_col, window=window).where(F.col("n_hit") <= max_coverage * F.col("n_words"))
    return found.select(
        *[
            (F.coalesce("clean_text", F.col("row")[c]) if c == text_col else F.col("row")[c]).alias(c)
            for c in docs.columns
        ]
    )


def run_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its words, the words shared with benchmark items and a digest of those items."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_leaks(docs, table(spark, data_dir, "benchmark"))
    listed = F.array_join(F.sort_array(F.transform("items", lambda x: x.cast("string"))), ",")
    return found.select(
        "row.doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(listed, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
