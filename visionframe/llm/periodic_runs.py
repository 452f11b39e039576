"""Finding and collapsing text that repeats itself at once, such as "buy now buy now buy now".

A run is a stretch of words with a smallest period ``q`` (words ``q`` apart are
the same) that holds its period at least twice and cannot be made longer.

Words of a slice of documents become one array of symbols, which no two documents
share, and one enhanced suffix array covers them all: the order of the suffixes,
their ranks (the inverse array) and the common prefixes of neighbours.  Where two
neighbours share ``d`` words, the suffixes on both sides that share these words
form two children of an LCP interval of depth ``d``.  A square of period ``d``
that its next word ends has its halves in different children.  So the smaller
child's suffixes look up the ranks of the suffixes ``d`` words before and after
them in the other child's interval; no tree is built.  Every run has one such
square, its last one, which is then moved to the left as far as words agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visionframe.session import ship_package

SLICE = 4_000_000  # bytes of text that share a suffix array; a longer text has its own
LOOKUPS = 1 << 21  # suffixes looked up at once
LEAST_WORDS = 12
RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each start and size, one after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


def _groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First places and sizes of the groups of equal neighbours."""
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return first, np.diff(np.append(first, len(keys)))


def suffix_ranks(symbols: np.ndarray) -> list[np.ndarray]:
    """Ranks of the suffixes by their first 1, 2, 4, ... symbols, until all differ; -1 stands behind the end.

    Suffixes that are alike so far share the rank of the first of them, and only they are sorted on.
    """
    n = len(symbols)
    alike = np.argsort(symbols)
    first, sizes = _groups(symbols[alike])
    ranks = np.full(n + 1, -1, np.int32)
    ranks[alike] = np.repeat(first, sizes)
    levels, step = [ranks], 1
    alike = alike[np.repeat(sizes > 1, sizes)]
    while len(alike):
        keys = ranks[alike].astype(np.int64) * (n + 1) + ranks[np.minimum(alike + step, n)] + 1
        order = np.argsort(keys)
        alike, keys = alike[order], keys[order]
        before, wide = _groups(ranks[alike])
        places = _spread(ranks[alike[before]], wide)
        first, sizes = _groups(keys)
        ranks = ranks.copy()
        ranks[alike] = np.repeat(places[first], sizes)
        levels.append(ranks)
        alike, step = alike[np.repeat(sizes > 1, sizes)], 2 * step
    return levels


def _agreeing(levels: list[np.ndarray], one: np.ndarray, other: np.ndarray, back: bool = False) -> np.ndarray:
    """How many symbols from ``one`` on (or, going back, before it) equal those at ``other``."""
    length, n = np.zeros(len(one), np.int64), len(levels[0]) - 1
    for level in range(len(levels) - 1, -1, -1):
        shift = -length - (1 << level) if back else length
        at = one + shift
        same = levels[level][np.where(at < 0, n, at)] == levels[level][np.maximum(other + shift, 0)]
        length += same.astype(np.int64) << level
    return length


def _reach(shared: np.ndarray, at: np.ndarray, step: int) -> np.ndarray:
    """From boundaries ``at``, how many neighbours on one side share at least as much (to the left) or more (to the right)."""
    longest = _groups(shared > 0)[1].max(initial=1)
    least = [shared]  # smallest value from a place on, over 1, 2, 4, ... places
    while 1 << len(least) <= longest:
        half = 1 << len(least) - 1
        least.append(np.minimum(least[-1], np.append(least[-1][half:], np.zeros(half, shared.dtype))))
    own, reach = shared[at] + (step > 0), np.zeros(len(at), np.int64)
    for level in range(len(least) - 1, -1, -1):
        start = at + 1 + reach if step > 0 else at - reach - (1 << level)
        inside = (start >= 0) & (start < len(shared))
        reach += (inside & (least[level][np.where(inside, start, 0)] >= own)).astype(np.int64) << level
    return reach


def last_squares(levels: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Starts and periods of all squares that the next symbol ends."""
    ranks, n = levels[-1], len(levels[-1]) - 1
    order = np.empty(n, np.int64)
    order[ranks[:n]] = np.arange(n)
    shared = np.zeros(n + 1, np.int32)  # by the suffix and the one before it in order
    close = 1 + np.flatnonzero(levels[0][order[1:]] == levels[0][order[:-1]])
    shared[close] = _agreeing(levels, order[close - 1], order[close])
    left, right = 1 + _reach(shared, close, -1), 1 + _reach(shared, close, 1)
    smaller = np.minimum(left, right)
    starts, periods = [], []
    ends = np.cumsum(smaller)
    for part in np.split(np.arange(len(close)), np.searchsorted(ends, np.arange(LOOKUPS, ends[-1:].sum(), LOOKUPS))):
        small, at, sizes = (left <= right)[part], close[part], smaller[part]
        suffixes = order[_spread(np.where(small, at - left[part], at), sizes)]
        low, size = np.repeat(np.where(small, at, at - left[part]), sizes), np.repeat(np.where(small, right[part], left[part]), sizes)
        period = np.repeat(shared[at].astype(np.int64), sizes)
        for other, start in ((suffixes + period, suffixes), (suffixes - period, suffixes - period)):
            rank = ranks[np.where((other < 0) | (other > n), n, other)]
            found = (rank >= low) & (rank < low + size)
            starts.append(start[found])
            periods.append(period[found])
    return np.concatenate(starts), np.concatenate(periods)


def runs_of(symbols: np.ndarray, least: int = LEAST_WORDS) -> np.ndarray:
    """Start, length and smallest period of every run of at least ``least`` symbols, in order of start and period."""
    if not len(symbols):
        return np.empty((0, 3), np.int64)
    levels = suffix_ranks(symbols)
    at, period = last_squares(levels)
    start = at - _agreeing(levels, at, at + period, back=True)
    length = at + 2 * period - start
    found = np.stack([start, length, period], 1)[length >= least]
    found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
    # A run of period q is found again with periods 2q, 3q, ... if it is long enough.
    same = np.append(False, (found[1:, :2] == found[:-1, :2]).all(axis=1))[: len(found)]
    found = found[~same]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _slices(texts: list[bytes | None]) -> Iterator[list[list[bytes]]]:
    """Words of the texts, as many texts at once as fit a slice."""
    held, size = [], 0
    for text in texts:
        if held and size + len(text or b"") > SLICE:
            yield held
            held, size = [], 0
        held.append((text or b"").split())
        size += len(text or b"")
    if held:
        yield held


def _runs_and_rest(texts: list[list[bytes]]) -> Iterator[tuple[list[dict], bytes]]:
    """Each text's runs, and its words without those that a run repeats."""
    sizes = np.array([len(words) for words in texts])
    ends = np.cumsum(sizes)
    known = pa.array([word for words in texts for word in words], pa.binary()).dictionary_encode()
    symbols = known.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    symbols += np.repeat(np.arange(len(texts)) * len(known.dictionary), sizes)
    runs = runs_of(symbols)
    start, length, period = runs.T
    edges = np.zeros(len(symbols) + 1, np.int64)
    np.add.at(edges, start + period, 1)
    np.add.at(edges, start + length, -1)
    repeated = np.cumsum(edges) > 0
    cuts = np.searchsorted(start, np.append(0, ends))
    for i, words in enumerate(texts):
        own, first = runs[cuts[i] : cuts[i + 1]], int(ends[i] - sizes[i])
        if len(own):
            words = [word for word, drop in zip(words, repeated[first : ends[i]].tolist(), strict=True) if not drop]
        yield [{"start": s - first, "length": n, "period": q} for s, n, q in own.tolist()], b" ".join(words)


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document row: its id, its ``runs`` and its ``collapsed`` text.

    Words are separated by ASCII white space and numbered from 0.  ``runs`` are
    in order of start and period.  ``collapsed`` has the words joined by one
    space, each run cut to its first period.  Null and empty texts have no runs
    and an empty ``collapsed``.  Repeated rows are judged one by one; other
    columns are not read.  An empty table gives no rows.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.struct(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in _slices(batch["text"].to_pylist()):
                runs, rest = zip(*_runs_and_rest(texts), strict=True)
                kinds = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
                columns = [batch["id"].slice(at, len(texts)), pa.array(runs, kinds), pa.array(rest, pa.binary()).cast(pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["id", "runs", "collapsed"])
                at += len(texts)

    told = rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, runs {RUNS}, collapsed string")
    return told.select("id.*", "runs", "collapsed")
