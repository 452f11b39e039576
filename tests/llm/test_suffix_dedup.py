"""Removed passages against a table of every 50-byte string."""

from __future__ import annotations

import hashlib
import random
import re
import time
from collections import Counter

import numpy as np

from visionframe.llm import suffix_dedup
from visionframe.llm.suffix_dedup import drop_repeated_passages, repeated_passages, run_repeated_passages


def expected(rows):
    first = {}
    data = [(i, (t or "").encode()) for i, t in rows]
    for i, text in data:
        for at in range(len(text) - 49) if i is not None else ():
            s = text[at : at + 50]
            first[s] = min(i, first.get(s, i))
    out = []
    for i, text in data:
        gone = bytearray(len(text))
        for at in range(len(text) - 49) if i is not None else ():
            if first[text[at : at + 50]] < i:
                gone[at : at + 50] = b"\1" * 50
        kept = bytes(b for b, g in zip(text, gone, strict=True) if not g)
        spans = sum(g and not (at and gone[at - 1]) for at, g in enumerate(gone))
        out.append((i, len(text), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return Counter(out)


def told(found):
    return Counter(
        (r["doc_id"], len(r["text"] or b""), len(r["text"] or b"") - len(r["kept"]), len(r["spans"]),
         hashlib.sha256(r["kept"]).hexdigest())
        for r in found.collect()
    )


def test_odd_and_edited_texts(spark):
    rng = random.Random(2)

    def words(n):
        return " ".join("".join(rng.choice("abcdeé") for _ in range(rng.randrange(1, 7))) for _ in range(n))

    base, line = words(400), words(12)
    texts = [None, "", "short", base, base, "x" * 400, "x" * 300 + "y", line[:49], line[:50], line[:51], "ab" * 200, "ba" * 90]
    for _ in range(60):
        a = rng.randrange(len(base))
        piece = base[a : a + rng.randrange(30, 700)]
        texts.append(words(rng.randrange(20)) + piece + rng.choice(["", line, words(3) + line]) + words(rng.randrange(20)))
    rows = [(i, t, "e") for i, t in enumerate(texts)]
    rng.shuffle(rows)
    rows += [(3, base, "e"), (8, words(5) + base[:200], "e"), (None, base, "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    pairs = [r[:2] for r in rows]
    assert told(repeated_passages(docs)) == expected(pairs)
    kept = drop_repeated_passages(docs)
    assert kept.columns == docs.columns and {r["spans"] for r in kept.collect()} == {"e"}
    assert repeated_passages(docs.limit(0)).count() == 0


def test_common_passages_over_many_groups_and_turns(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "GROUP_MARKS", 40)
    monkeypatch.setattr(suffix_dedup, "MOST_PARTS", 6)
    rng = random.Random(6)

    def letters(n):
        return "".join(rng.choice("abcdefgh ") for _ in range(n))

    common, ends = letters(200), [letters(90) for _ in range(4)]
    rows = [(i, letters(rng.randrange(60)) + common + rng.choice([*ends, letters(90)])) for i in range(150)]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    assert told(repeated_passages(docs)) == expected(rows)


def test_marks_of_10_gb_are_shuffled_once():
    assert suffix_dedup._turns(10 * 10**9 // suffix_dedup.PHRASE_BYTES)[0] == 1


def test_shuffles_of_phrases_are_dropped_once_stored(spark, monkeypatch):
    def shuffled():
        blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllBlocks()
        return {name for name in re.findall(r"shuffle_\d+", blocks.mkString(" "))}

    def watched(df):
        before = shuffled()
        kept = stored(df)
        written.update(shuffled() - before)
        return kept

    stored, written = suffix_dedup.stored, set()
    monkeypatch.setattr(suffix_dedup, "stored", watched)
    found = repeated_passages(spark.createDataFrame([(i, f"{i % 3} of a text " * 9) for i in range(20)], "doc_id long, text string"))
    ends = time.time() + 20
    while written & shuffled() and time.time() < ends:  # Spark deletes them in the background
        time.sleep(0.1)
    assert written and not written & shuffled()
    assert found.count() == 20


def test_a_common_trigger_is_not_one_group():
    docs = np.arange(1000)
    triggers, phrases = np.full(1000, 77 << 40, np.uint64), np.random.default_rng(1).integers(0, 2**64, 1000, np.uint64)
    cut = suffix_dedup._cut(0, *suffix_dedup._told(docs, triggers, phrases, False), 10, 0)
    assert len(cut) == 10 and max(len(marks) // 8 for marks in cut["marks"].to_pylist()) < 200


def test_text_ids(spark):
    rng = random.Random(8)
    base = "".join(rng.choice("abcdefgh ") for _ in range(300))
    rows = [("b", base, 1), ("a10", base[:120] + "!", 2), ("a9", base[50:], 3), (None, base, 4), ("c", None, 5)]
    docs = spark.createDataFrame(rows, "name string, body string, number int")
    found = repeated_passages(docs, "name", "body")
    assert told(found) == expected([r[:2] for r in rows])
    kept = drop_repeated_passages(docs, "name", "body")
    assert kept.schema == docs.schema and {r["name"] for r in kept.collect()} == {"a10", "a9", None, "c"}


def test_long_texts_are_parsed_in_slices(monkeypatch):
    text = bytes(random.Random(4).randbytes(3000))
    monkeypatch.setattr(suffix_dedup, "SLICE", 512)
    starts = [at + s for at, data in suffix_dedup.slices(text) for a, b, *_ in [suffix_dedup.parse(data)]
              for i, j in zip(a, b, strict=True) for s in range(i, j + 1)]
    assert starts == list(range(len(text) - 49))


def test_whole_table(spark, odd_dir):
    docs = [tuple(r) for r in spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()]
    assert Counter(map(tuple, run_repeated_passages(spark, odd_dir).collect())) == expected(docs)
