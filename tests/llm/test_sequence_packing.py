"""Packing: every id once and in order, full sequences, and ids equal to those of whole texts."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict
from itertools import combinations

import numpy as np
from tokenizers import Tokenizer

from visionframe.llm import sequence_packing as packing


def reference_tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def check(rows, texts, capacity=2048):
    """``texts``: one per document id."""
    whole = reference_tokenizer()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r["doc_id"]].append(r)
        by_sequence[r["sequence_id"]].append(r)
    assert by_doc.keys() == texts.keys()
    for doc, pieces in by_doc.items():
        ids = np.array([*whole.encode(texts[doc] or "", add_special_tokens=False).ids, 1], "<u4")
        at = 0
        for r in sorted(pieces, key=lambda r: r["start"]):
            assert r["start"] == at and r["doc_tokens"] == len(ids)
            assert r["ids_crc32"] == zlib.crc32(ids[at : at + r["length"]].tobytes())
            at += r["length"]
        assert at == len(ids)
    for pieces in by_sequence.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r["offset"]):
            assert r["offset"] == at
            at += r["length"]
        assert at <= capacity and at & (at - 1) == 0  # no padding: full, or a power of two


def test_least_slack_is_the_best_subset():
    rng = random.Random(1)
    for _ in range(200):
        lengths = [rng.randrange(1, 30) for _ in range(rng.randrange(8))]
        capacity = rng.randrange(1, 60)
        counts = {x: lengths.count(x) for x in lengths}
        taken = packing.least_slack(counts, capacity)
        best = max(s for n in range(len(lengths) + 1) for c in combinations(lengths, n) if (s := sum(c)) <= capacity)
        assert sum(k * n for k, n in taken.items()) == best and all(n <= counts[k] for k, n in taken.items())


def test_odd_texts(spark, monkeypatch):
    texts = [
        None, "", " ", "  two  spaces ", "line \n line\n  x", "it's <|endoftext|> 's a b  c\x1c d", "é ü ß 漢字 🙂 😀",
        "a" * 20000, "word " * 9000, "x\ty z\r\n", " lead", "123 4567 !?! ...", "the 'quoted' words",
    ]
    docs = spark.createDataFrame([(i, t, "e") for i, t in enumerate(texts)], "doc_id long, text string, start string")
    packed = packing.pack_documents(docs).selectExpr("*", "crc32(ids) AS ids_crc32")
    check(packed.collect(), dict(enumerate(texts)))
    assert packing.pack_documents(docs.limit(0)).count() == 0
    monkeypatch.setattr(packing, "SLICE", 50)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER), "rb") as file:
        tokens = packing.ByteTokenizer(file.read())
    for text in filter(None, texts):
        assert np.frombuffer(tokens.ids(text), "<u4").tolist() == reference_tokenizer().encode(text, add_special_tokens=False).ids


def test_whole_table(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet").select("doc_id", "text").collect()
    check(packing.run_packed_documents(spark, mid_dir).collect(), {r["doc_id"]: r["text"] for r in docs})
