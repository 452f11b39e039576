"""Near-duplicate documents by SimHash fingerprints.

A fingerprint bit is the majority bit of the hashes of a document's word
shingles, so similar texts differ in few bits.  Fingerprints that differ in at
most ``max_bits`` bits are linked, and linked documents form a component.

Links are found among distinct fingerprints, so exact copies cost nothing:

1. 64 bits are cut into ``max_bits + 3`` blocks.  Two linked fingerprints agree
   in at least three of them, so each fingerprint is filed under every choice
   of three blocks and compared only within its files.
2. Within a file, a table holds each fingerprint's Hamming distances to fixed
   reference fingerprints (pivots).  By the triangle inequality, a pair whose
   distances to any pivot differ by more than ``max_bits`` is no link.
3. The exact distance decides about the pairs that are left.  A file reports
   only links that join two of its groups, never all pairs of a dense group.

A file of very many different fingerprints is not compared.  Its fingerprints are
filed anew under more and smaller blocks, of which two linked ones agree in six
and at last in twelve.  With 4 bits, files of the last kind leave 16 bits open and
so hold 65,536 fingerprints at most, however large the corpus is.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visionframe.llm.components import connected_components
from visionframe.llm.rows import marked_small, row_key, stored, table
from visionframe.session import ship_package

PIVOTS = np.random.default_rng(64).integers(0, 2**64, 8, dtype=np.uint64)
ROWS_AT_ONCE = 1 << 16
AGREEING = (3, 6, 12)  # blocks that the fingerprints of a file share, for ever denser files
MAX_FILINGS = 2000  # files that one fingerprint may be put in


def fingerprint(text: bytes, shingle: int) -> int:
    """The SimHash of a UTF-8 text as an unsigned integer; 0 for a text without words.

    Words end at ASCII white space; A-Z count as a-z.  A text of fewer words
    than ``shingle`` is one shingle.
    """
    import xxhash

    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = np.concatenate([[0], np.cumsum([len(w) + 1 for w in words])])
    width = min(shingle, len(words))
    ones, n = np.zeros(64, np.int64), len(words) - width + 1
    for at in range(0, n, ROWS_AT_ONCE):
        to = min(n, at + ROWS_AT_ONCE)
        spans = zip(starts[at:to].tolist(), (starts[at + width : to + width] - 1).tolist(), strict=True)
        hashes = np.array([xxhash.xxh64_intdigest(joined[i:j], 42) for i, j in spans], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n).view("<u8")[0])


def add_fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle: int) -> DataFrame:
    """``doc_id``, the ``key`` of the row and its ``fingerprint`` as a signed long."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py() or b"", shingle) for t in batch["text"]], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["key"], pa.array(prints.view(np.int64))], ["doc_id", "key", "fingerprint"]
            )

    source = docs.select(
        F.col(id_col).alias("doc_id"), row_key(id_col, text_col).alias("key"), F.col(text_col).cast("binary").alias("text")
    )
    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(run, f"doc_id {kind}, key long, fingerprint long")


def joining_links(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect what ``max_bits`` connects among fingerprints of equal key; rows are sorted by key."""
    table = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
    root, first = np.arange(len(keys)), np.searchsorted(keys, keys)
    links, left, step = [], np.arange(len(keys)), 0
    while True:
        step += 1
        left = left[left < len(keys) - step]
        left = left[keys[left] == keys[left + step]]
        if not len(left):
            return links
        pairs = left[root[left] != root[left + step]]
        for pivot in range(len(PIVOTS)):
            pairs = pairs[np.abs(table[pairs, pivot] - table[pairs + step, pivot]) <= max_bits]
        pairs = pairs[np.bitwise_count(prints[pairs] ^ prints[pairs + step]) <= max_bits]
        for i in pairs.tolist():
            a, b = i, i + step
            while root[a] != a:
                a = root[a]
            while root[b] != b:
                b = root[b]
            if a != b:
                root[max(a, b)] = min(a, b)
                links.append((i, i + step))
        while len(pairs) and (root[root] != root).any():
            root = root[root]
        if step & (step - 1) == 0:  # now and then, files that have become one group are done
            left = left[np.isin(first[left], first[root != first])]


def filed_prints(prints: DataFrame, max_bits: int, agreeing: int) -> DataFrame:
    """Each ``fingerprint`` with the ``key`` of every file it belongs to.

    Fingerprints that differ in at most ``max_bits`` of ``max_bits + agreeing`` blocks share a file.
    """
    blocks = max_bits + agreeing
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [sum((1 << edges[i + 1]) - (1 << edges[i]) for i in chosen) for chosen in combinations(range(blocks), agreeing)]
    signed = F.array(*[F.lit(m - (1 << 64) if m >> 63 else m).cast("long") for m in masks])
    value = F.col("fingerprint")
    return prints.select(F.explode(F.transform(signed, lambda m: F.xxhash64(m, value.bitwiseAND(m)))).alias("key"), value)


def links_within_files(filed: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` that connect what is linked inside each file."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, values = np.empty(0, np.int64), np.empty(0, np.uint64)

        def found(n: int) -> pa.RecordBatch:
            links = np.array(joining_links(keys[:n], values[:n], max_bits), np.int64).reshape(-1, 2)
            ends = values.view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(ends[links[:, 0]]), pa.array(ends[links[:, 1]])], ["a", "b"])

        for batch in batches:
            keys = np.concatenate([keys, batch["key"].to_numpy()])
            values = np.concatenate([values, batch["fingerprint"].to_numpy().view(np.uint64)])
            if len(keys) and keys[0] != keys[-1]:
                whole = int(np.searchsorted(keys, keys[-1]))  # the last file may go on in the next batch
                yield found(whole)
                keys, values = keys[whole:], values[whole:]
        yield found(len(keys))

    return filed.repartition("key").sortWithinPartitions("key", "fingerprint").mapInArrow(run, "a long, b long")


def fingerprint_links(prints: DataFrame, max_bits: int, *, max_file: int = 4096) -> DataFrame:
    """Links ``a``, ``b`` between the distinct values of ``fingerprint``, enough to connect all linked ones.

    Files of more than ``max_file`` fingerprints are filed anew under smaller blocks.
    """
    prints, found = prints.select("fingerprint").distinct(), []
    levels = [n for n in AGREEING if n == AGREEING[0] or comb(max_bits + n, n) <= MAX_FILINGS]
    for agreeing in levels:
        filed = filed_prints(prints, max_bits, agreeing)
        if agreeing == levels[-1]:
            found.append(links_within_files(filed, max_bits))
            break
        dense = stored(filed.groupBy("key").count().where(F.col("count") > max_file).select("key"))
        if dense.isEmpty():
            found.append(links_within_files(filed, max_bits))
            break
        dense = marked_small(dense)
        found.append(links_within_files(filed.join(dense, "key", "left_anti"), max_bits))
        prints = stored(filed.join(dense, "key", "left_semi").select("fingerprint").distinct())
    return reduce(DataFrame.unionByName, found).distinct()


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, shingle: int = 4, max_bits: int = 4
) -> DataFrame:
    """One row per document row: ``doc_id``, ``key``, ``fingerprint`` (long) and ``component_id``.

    ``component_id`` is the smallest id that links reach.  Null and empty texts
    have fingerprint 0 and are linked like others.  Rows with a null id take
    part; a component of only such rows has a null id.  Other columns are not read.
    """
    prints = stored(add_fingerprints(docs, id_col, text_col, shingle))
    roots = connected_components(fingerprint_links(prints, max_bits))
    firsts = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    joined = firsts.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    names = joined.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return prints.join(joined.join(names, "root").select("fingerprint", "component_id", "root"), "fingerprint")


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, shingle: int = 4, max_bits: int = 4
) -> DataFrame:
    """Keep one row of each component, with its columns as they are: that of the smallest id."""
    found = near_duplicates(docs, id_col, text_col, shingle=shingle, max_bits=max_bits)
    order = F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.col("key"))
    kept = found.groupBy("root").agg(F.min_by("key", order).alias("key")).select("key")
    rows = docs.select(row_key(id_col, text_col).alias("key"), F.struct("*").alias("row"))
    return rows.join(kept, "key").groupBy("key").agg(F.first("row").alias("row")).select("row.*")


def run_near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and the component of near copies it belongs to."""
    found = near_duplicates(table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
