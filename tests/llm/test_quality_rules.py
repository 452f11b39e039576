"""Quality rules against a plain Python count of each figure."""

from __future__ import annotations

import re
from collections import Counter

from visionframe.llm.quality_rules import judge_quality, run_quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(text):
    text = text or ""
    words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
        len(repeated), failed,
    )


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")


def test_odd_texts(spark):
    texts = [
        None, "", " \n\t ", "one", "a b c d e", "a b c d e f a b c d e", "a " * 200, "x\ny\nx\n\n \nx", "é ü   ß|#",
        "the same five words here and the same five words here again and again", "\x0b\x0c\x1c\x00 z",
        " ".join(str(i % 977) for i in range(30000)), "w" * 100000, "a b c d e a b c d e a b c d e",
    ]
    docs = spark.createDataFrame([(i, t, "en", "x") for i, t in enumerate(texts)], "doc_id long, text string, lang string, kept string")
    for row in judge_quality(docs).collect():
        assert tuple(row[c] for c in COUNTS) == expected(texts[row["row"]["doc_id"]]), row["row"]["doc_id"]
        assert row["row"]["kept"] == "x"
    assert judge_quality(docs.limit(0)).count() == 0


def test_prose_stays_and_symbol_junk_goes(spark):
    prose = (
        "The committee met in the old hall and agreed that the bridge is to be repaired. A survey of the river "
        "was sent to the council, and it is expected that work on the northern side begins in spring for the town."
    )
    junk = " ".join(w + "###$$$" for w in prose.split())
    rows = [(1, prose, "en"), (2, junk, "en"), (3, junk, None), (4, prose.upper(), "en"), (5, prose, "xx")]
    got = {r["row"]["doc_id"]: r["kept"] for r in judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert got == {1: True, 2: False, 3: True, 4: False, 5: True}


def test_whole_table(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()
    got = Counter(tuple(r[c] for c in ("doc_id", *COUNTS)) for r in run_quality_rules(spark, odd_dir).collect())
    assert got == Counter((i, *expected(t)) for i, t in docs)


def test_labelled_documents(spark, mid_dir):
    labels = spark.read.parquet(f"{mid_dir}/labels.parquet").where("quality = 1").select("doc_id")
    judged = run_quality_rules(spark, mid_dir).where("not base_failed").join(labels, "doc_id")
    assert judged.where("not kept").count() <= 0.01 * judged.count()
