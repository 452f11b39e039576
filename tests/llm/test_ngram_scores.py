"""Stupid-backoff scores against plain counting."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from visionframe.llm.ngram_scores import PARTS, _packed, _unpacked, corpus_counts, group_counts, run_document_scores, score_documents


def expected(rows):
    def ngrams(text):
        words = ["<s>", *(text or "").lower().split()]
        return Counter(tuple(words[i - n : i]) for n in (1, 2, 3) for i in range(max(n, 2), len(words) + 1))

    corpus = Counter()
    for _, text in set(rows):
        corpus.update(ngrams(text))
    total = corpus["<s>",] = sum(n for ngram, n in corpus.items() if len(ngram) == 1)

    def score(ngram, own):
        others = {n: corpus[n] - own[n] for n in (ngram, ngram[:-1])}
        if len(ngram) == 1:
            return math.log(max(others[ngram], 1) / max(total - own["<s>",], 1))
        return math.log(others[ngram] / others[ngram[:-1]]) if others[ngram] else math.log(0.4) + score(ngram[1:], own)

    out = []
    for doc, text in rows:
        words, own = ["<s>", *(text or "").lower().split()], ngrams(text)
        own["<s>",] = len(words) - 1
        scores = [score(tuple(words[max(0, i - 2) : i + 1]), own) for i in range(1, len(words))]
        out.append((doc, len(scores), round(sum(scores), 6)))
    return Counter(out)


def told(found):
    return Counter((r["doc_id"], r["n_tokens"], round(r["log_score"], 6)) for r in found.collect())


def test_odd_documents(spark):
    texts = [None, "", " ", "The cat sat", "the cat ran far", "a the  cat\nsat", "zebra", "the " * 3000, "the cat sat"]
    rows = [*enumerate(texts), (3, "The cat sat"), (None, "the cat")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, n int")
    assert told(score_documents(docs)) == expected(rows)
    assert score_documents(docs.limit(0)).count() == 0


def test_two_previous_words_count(spark):
    rows = [(0, "a b c"), (1, "a b c"), (2, "x b d"), (3, "x b d"), (4, "a b d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    scores = {r["doc_id"]: r["log_score"] for r in score_documents(docs).collect()}
    # Elsewhere "a" starts 2 of 12 words, "b" follows it both times; "a b d" is new, "b d" stands in 2 of 4 cases.
    assert math.isclose(scores[4], math.log(2 / 12) + math.log(2 / 2) + math.log(0.4 * 2 / 4))


def test_a_phrase_that_a_document_repeats_is_judged_by_the_others(spark):
    docs = spark.createDataFrame([(0, "x y " * 100), (1, "x y"), (2, "q y")], "doc_id long, text string")
    scores = {r["doc_id"]: r["log_score"] for r in score_documents(docs).collect()}
    # Elsewhere "x" is the first of 4 words once, and "y" always follows it; "y x" is new, and one word of 4 is "x".
    again = math.log(0.4**2 / 4) + math.log(0.4 * 1 / 1)
    assert math.isclose(scores[0], math.log(1 / 4) + math.log(1 / 1) + 99 * again)


def packed(spark, texts, groups):
    rows = [(i, _packed(np.frombuffer(text.encode(), np.uint8)), i % groups) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "key long, text binary, group long")


def test_blocks_grow_with_the_text_alone(spark, monkeypatch):
    texts = [" ".join(str(i * k) for i in range(500)) for k in range(1, 41)]
    one, two = (group_counts(packed(spark, texts, groups)).count() for groups in (4, 8))
    assert one <= 4 * PARTS and two <= 2 * one
    monkeypatch.setattr("visionframe.llm.ngram_scores.GROUP_BYTES", 20_000)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    plans = []
    for partitions in ("8", "64"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        plans.append(re.findall(r"pmod\([^)]*\)", score_documents(docs)._jdf.queryExecution().optimizedPlan().toString()))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert plans[0] and {p.split(",")[-1] for p in plans[0]} == {p.split(",")[-1] for p in plans[1]}


def test_teams_of_groups_give_the_same_counts(spark):
    texts = [" ".join(random.Random(i).choices("abcdefgh", k=60)) for i in range(90)]
    counts = group_counts(packed(spark, texts, 30))

    def all_counts(found):
        return {(r["group"], r["part"]): _unpacked(r["all_n"], np.int64).tolist() for r in found.collect()}

    assert all_counts(corpus_counts(counts, 30, team=3)) == all_counts(corpus_counts(counts, 30))


def test_random_letters_are_the_least_usual_text(spark):
    draw = random.Random(5)
    usual = [" ".join(draw.choices(["the", "cat", "sat", "on", "a", "mat"], k=400)) for _ in range(600)]
    letters = [" ".join("".join(draw.choices("bcdfgklmprtz", k=9)) for _ in range(20)) for _ in range(30)]  # made up for the test
    docs = spark.createDataFrame(list(enumerate(usual + letters)), "doc_id long, text string")
    means = {r["doc_id"]: r["mean_log_score"] for r in score_documents(docs).collect()}
    assert max(means[i] for i in range(600, 630)) < min(means[i] for i in range(600))


def test_whole_table(spark, small_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()]
    got, want = told(run_document_scores(spark, small_dir)), expected(rows)
    assert sum((got - want).values()) <= 1  # one score may round the other way
