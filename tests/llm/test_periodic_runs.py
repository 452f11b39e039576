"""Runs and collapsed texts against a search of every period at every place."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from visionframe.llm.periodic_runs import collapse_runs, runs_of


def brute(words, least=12):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(least, 2 * period):
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def collapsed(words):
    dropped = {i for s, n, q in brute(words) for i in range(s + q, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


tails = st.tuples(st.lists(st.integers(0, 2), max_size=20), st.lists(st.integers(0, 2), min_size=1, max_size=9), st.integers(0, 9))


@settings(max_examples=400, deadline=None)
@given(tails, st.sampled_from([2, 5, 12]))
def test_symbols(parts, least):
    head, unit, times = parts
    symbols = head + unit * times + head[:3]
    assert [tuple(r) for r in runs_of(np.array(symbols, np.int64), least).tolist()] == brute(symbols, least)


def test_odd_documents(spark):
    texts = [
        None, "", " \n ", "one", "la " * 11, "la " * 12, "a b c " * 5 + "a b", "x y " * 6 + "x x y " * 6, "é\x0bü\t" * 7,
        " ".join(str(i) for i in range(3000)) + " go on" * 4000, "a b c " * 5 + "a b", "\x00 \x00 " * 8, "a b " * 13,
    ]
    docs = spark.createDataFrame([(f"d{i}", t, 1) for i, t in enumerate([*texts, "one"])], "name string, text string, runs int")
    got = {r["name"]: r for r in collapse_runs(docs, "name").collect()}
    assert len(got) == len(texts) + 1
    for i, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        if i != 9:
            assert [tuple(r) for r in got[f"d{i}"]["runs"]] == brute(words), i
            assert got[f"d{i}"]["collapsed"] == collapsed(words), i
    assert [tuple(r) for r in got["d9"]["runs"]] == [(3000, 8000, 2)]
    assert got["d9"]["collapsed"].endswith("2999 go on")
    assert collapse_runs(docs.limit(0), "name").count() == 0


def test_repeated_words_of_other_documents_do_not_count(spark):
    docs = spark.createDataFrame([(i, "same words here") for i in range(50)], "doc_id long, text string")
    assert all(not r["runs"] and r["collapsed"] == "same words here" for r in collapse_runs(docs).collect())
