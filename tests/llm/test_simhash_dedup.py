"""SimHash near-duplicates against all-pairs comparison of independently computed fingerprints."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import xxhash

from visionframe.llm.components import connected_components
from visionframe.llm.simhash_dedup import (
    drop_near_duplicates,
    filed_prints,
    fingerprint_links,
    near_duplicates,
    run_near_duplicate_documents,
)


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
    shingles = [words[i : i + 4] for i in range(len(words) - 3)] or ([words] if words else [])
    hashes = [xxhash.xxh64(" ".join(s).encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(rows, max_bits=4):
    """(id, fingerprint) rows to the smallest id of each row's component."""
    values = sorted({f for _, f in rows})
    root = {f: f for f in values}

    def top(f):
        while root[f] != f:
            f = root[f]
        return f

    array = np.array(values, np.uint64)
    for i, f in enumerate(values):
        for j in np.flatnonzero(np.bitwise_count(array[i + 1 :] ^ array[i]) <= max_bits):
            root[top(values[i + 1 + j])] = top(f)
    least = {}
    for i, f in rows:
        if i is not None:
            least[top(f)] = min(i, least.get(top(f), i))
    return [least.get(top(f)) for _, f in rows]


def test_odd_documents(spark):
    base = " ".join(f"word{i * i % 101}" for i in range(300))
    texts = [None, "", " \n", "One", "one", "A b c", "a B  c", base, base + " end", base.upper(), "é ü ß x y", "x " * 9000]
    rows = [(i, t, "e") for i, t in enumerate(texts)] + [(7, base, "e"), (None, "lonely text", "e"), (None, base, "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    prints = [(i, plain_fingerprint(t)) for i, t, _ in rows]
    got = Counter((r["doc_id"], r["fingerprint"] % 2**64, r["component_id"]) for r in near_duplicates(docs).collect())
    assert got == Counter((*p, c) for p, c in zip(prints, plain_components(prints), strict=True))
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    groups = {r["root"] for r in near_duplicates(docs).collect()}
    assert kept.count() == len(groups)
    assert drop_near_duplicates(docs.limit(0)).count() == 0


def test_links_between_close_fingerprints(spark):
    rng = np.random.default_rng(5)
    near = [int(rng.integers(0, 2**63)) for _ in range(40)]
    for _ in range(700):  # chains of small steps, so that components are wider than one link
        near.append(near[rng.integers(0, len(near))] ^ sum(1 << int(b) for b in rng.integers(0, 63, rng.integers(1, 7))))
    df = spark.createDataFrame([(v,) for v in near], "fingerprint long")
    roots = {r["node"]: r["root"] for r in connected_components(fingerprint_links(df, 4)).collect()}
    assert [roots.get(v, v) for v in near] == plain_components([(v, v) for v in near])


def test_dense_files_are_filed_anew(spark):
    rng = np.random.default_rng(6)
    # All agree in their first 44 bits, so every fingerprint shares files with all others.
    near = sorted({(0x5A5A5A5A5A5 << 20 | int(v)) & (2**63 - 1) for v in rng.integers(0, 2**20, 900)})
    near += [v ^ 3 << 40 for v in near[:50]]
    df = spark.createDataFrame([(v,) for v in near], "fingerprint long")
    expected = plain_components([(v, v) for v in near], 2)
    for max_file in (5, 300, 10**6):
        links = fingerprint_links(df, 2, max_file=max_file)
        roots = {r["node"]: r["root"] for r in connected_components(links).collect()}
        assert [roots.get(v, v) for v in near] == expected
    filed = filed_prints(df, 2, 12)
    assert filed.groupBy("key").count().agg({"count": "max"}).first()[0] <= 2**10


def test_whole_table(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()
    prints = [(i, plain_fingerprint(t)) for i, t in docs]
    got = Counter(tuple(r) for r in run_near_duplicate_documents(spark, odd_dir).collect())
    assert got == Counter((i, f"{f:016x}", c) for (i, f), c in zip(prints, plain_components(prints), strict=True))
