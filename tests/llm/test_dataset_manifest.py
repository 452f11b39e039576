"""Merkle proofs against a tree that is hashed in one loop."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest

from visionframe.llm import dataset_manifest as m

COLUMNS = ["doc_id", "source", "text"]


def digest(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def grown(nodes):
    """The root, and of each leaf the digests before and after it on each level."""
    paths, under = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for i, leaves in enumerate(under):
            run = i - i % 3
            for leaf in leaves:
                paths[leaf].append(("".join(nodes[run:i]), "".join(nodes[i + 1 : run + 3])))
        nodes = [digest(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
        under = [sum(under[i : i + 3], []) for i in range(0, len(under), 3)]
    return nodes[0], paths


def expected(rows):
    leaf = {r: digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in r]) for r in rows}
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    parts = [sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0] or 0, leaf[r])) for s in sources]
    trees = [grown([leaf[r] for r in part]) for part in parts]
    root, tops = grown([t[0] for t in trees])
    return sorted(
        (str(r[0]), leaf[r], subroot, root, tuple(path + top))
        for part, (subroot, paths), top in zip(parts, trees, tops)
        for r, path in zip(part, paths)
    )


def told(sealed):
    return sorted((str(r["doc_id"]), r["leaf"], r["subroot"], r["root"], tuple(map(tuple, r["path"]))) for r in sealed.collect())


def table(spark, rows):
    return spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, source string, text string, root string")


@pytest.mark.parametrize("levels", [0, 1, 7])
def test_groups_of_any_size(spark, levels):
    draw, rows = random.Random(levels), []
    for source, n in (("b", 1), ("a", 2), (None, 4), ("", 29), ("é", 10), ("z", 55)):
        rows += [(i, source, f"text {i}\n" if i % 4 else None) for i in draw.sample(range(-50, 999), n)]
    draw.shuffle(rows)
    assert told(m.seal_dataset(table(spark, rows), COLUMNS, block_levels=levels)) == expected(rows)


def test_odd_rows(spark):
    rows = [(1, "a", "x"), (1, "a", "x"), (1, "a", None), (None, "a", ""), (2, None, "long " * 50000)]
    assert told(m.seal_dataset(table(spark, rows), COLUMNS)) == expected(rows)
    assert told(m.seal_dataset(table(spark, rows[:1]), COLUMNS)) == expected(rows[:1])
    assert m.seal_dataset(table(spark, []), COLUMNS).count() == 0


def test_a_proof_holds_for_its_row_alone(spark):
    docs = table(spark, [(i, "ab"[i % 2], f"text {i}") for i in range(40)])
    sealed = m.seal_dataset(docs, COLUMNS, keep=["text"])
    changed = m.row_digest("doc_id", m.F.when(m.F.col("doc_id") % 2 == 0, "a").otherwise("b"), m.F.concat("text", m.F.lit("!")))
    checked = sealed.select(m.folded(m.F.col("leaf"), "path").alias("same"), m.folded(changed, "path").alias("other"), "root")
    assert all(r["same"] == r["root"] != r["other"] for r in checked.collect())
