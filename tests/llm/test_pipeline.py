"""The whole pipeline: columns between stages, and clean documents that come through."""

from __future__ import annotations

import corpus_pipeline
from visionframe.llm.rows import table


def test_stages_keep_columns_and_clean_documents(spark, odd_dir):
    docs = table(spark, odd_dir, "documents")
    columns, n = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, odd_dir)
        assert docs.columns == columns
        assert 0.5 * n < docs.count() <= n


def test_stages_remove_what_they_are_for(spark, small_dir):
    good = (
        table(spark, small_dir, "documents")
        .join(table(spark, small_dir, "labels").where("quality = 1"), "doc_id")
        .where("lang = 'en' AND length(text) BETWEEN 1500 AND 6000")
        .orderBy("doc_id")
    )
    a, b, c, d = (r["text"] for r in good.select("text").take(4))
    leak = table(spark, small_dir, "benchmark").orderBy("item_id").first()["text"]
    passage = " ".join(a.split()[40:110])
    rows = [
        (1, a),
        (2, a),
        (3, f"{b}\n{passage}\n{c}"),
        (4, f"{d}\n{leak}"),
        (5, "buy now " * 200),
        (6, None),
    ]
    docs = spark.createDataFrame([(i, t, "en", "made", len(t or "")) for i, t in rows], table(spark, small_dir, "documents").schema)
    seen = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_dir)
        seen.append({r["doc_id"]: r["text"] for r in docs.collect()})
    rules, copies, passages, leaks = seen
    assert sorted(rules) == [1, 2, 3, 4]
    assert sorted(copies) == sorted(passages) == sorted(leaks) == [1, 3, 4]
    assert passage in " ".join(copies[3].split()) and passage not in " ".join(passages[3].split())
    assert leak in passages[4] and leak not in leaks[4]
    assert leaks[1] == a and leaks[4].startswith(d[:1000])


def test_run_packs_documents(spark, small_dir):
    packed = corpus_pipeline.run(spark, small_dir)
    assert packed.where("length > 2048 or length < 1").count() == 0
    assert packed.select("doc_id").distinct().count() > 100
