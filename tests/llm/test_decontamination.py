"""Benchmark decontamination against a plain search for every window."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

from visionframe.llm.decontamination import ItemAutomaton, find_leaks, remove_leaks, run_benchmark_leaks


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))


def windows_of(items, window=10):
    found = {}
    for item, text in items:
        words = words_of(text)
        n = min(window, len(words))
        for i in range(len(words) - n + 1 if n else 0):
            found.setdefault(tuple(words[i : i + n]), set()).add(item)
    return found


def expected(text, windows):
    words, hit, items = words_of(text), set(), set()
    for n in {len(w) for w in windows}:
        for i in range(len(words) - n + 1):
            if found := windows.get(tuple(words[i : i + n])):
                hit.update(range(i, i + n))
                items |= found
    return len(words), len(hit), sorted(x for x in items if x is not None)


def test_automaton_on_random_words():
    rng = random.Random(3)
    for _ in range(300):
        def text(most):
            return " ".join(rng.choice("abc") for _ in range(rng.randrange(most)))

        items = [(i, text(9)) for i in range(rng.randrange(1, 6))]
        automaton = ItemAutomaton(((i, t.encode()) for i, t in items), window=4)
        windows = windows_of(items, 4)
        for _ in range(5):
            doc = text(40)
            spans, found = automaton.find(doc.encode().split())
            assert (sum(b - a for a, b in spans), sorted(found)) == expected(doc, windows)[1:]


def test_odd_documents_and_several_blocks(spark):
    passage = "one two three four five six seven eight nine ten eleven twelve"
    items = [(1, passage), (2, "Short item é!"), (3, None), (4, ""), (5, passage), (None, "lonely words"), (1, "again")]
    texts = [
        None, "", "...", f"Before: {passage.upper()}, after and more words to keep here, that is the rest of it.", passage,
        "short ITEM é", "short item e", "lonely words", "ten " * 5000 + passage, "again", passage[:30] + passage[30:-14],
    ]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    bench = spark.createDataFrame(items, "item_id long, text string")
    windows = windows_of(items)
    for block_words in (10**6, 5):
        for r in find_leaks(docs, bench, block_words=block_words).collect():
            assert (r["n_words"], r["n_hit"], sorted(r["items"])) == expected(texts[r["row"]["doc_id"]], windows)
    kept = {r["doc_id"]: r["text"] for r in remove_leaks(docs, bench).collect()}
    assert kept[3] == "Before: , after and more words to keep here, that is the rest of it."
    assert kept[0] is None and kept[6] == "short item e" and 4 not in kept
    assert find_leaks(docs, bench.limit(0)).where("n_hit > 0").count() == 0
    assert find_leaks(docs.limit(0), bench).count() == 0


def test_item_ids_of_other_types(spark):
    docs = spark.createDataFrame([("a", "see the lonely words here")], "name string, text string")
    for kind, item in (("string", "q-1"), ("int", 7)):
        items = spark.createDataFrame([(item, "lonely words")], f"item_id {kind}, text string")
        assert [r["items"] for r in find_leaks(docs, items).collect()] == [[item]]


def test_whole_table(spark, odd_dir):
    items = [tuple(r) for r in spark.read.parquet(f"{odd_dir}/benchmark.parquet").select("item_id", "text").collect()]
    windows = windows_of(items)

    def row(doc, text):
        n, hit, found = expected(text, windows)
        listed = ",".join(sorted(map(str, found)))
        return doc, n, hit, len(found), hashlib.sha256(listed.encode()).hexdigest(), hit > 0

    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()
    assert Counter(map(tuple, run_benchmark_leaks(spark, odd_dir).collect())) == Counter(row(*d) for d in docs)
