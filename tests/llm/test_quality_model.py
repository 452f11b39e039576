"""The additive quality model on held-out documents and on odd input."""

from __future__ import annotations

import numpy as np

from visionframe.llm.quality_model import fit_model, run_quality_scores, score_quality


def test_held_out_accuracy(spark, mid_dir):
    labels = spark.read.parquet(f"{mid_dir}/labels.parquet").select("doc_id", "quality")
    rows = run_quality_scores(spark, mid_dir).where("held_out").join(labels, "doc_id").collect()
    right = np.mean([r["predicted"] == r["quality"] for r in rows])
    assert len(rows) > 50 and right > 0.95


def test_pairs_learn_what_single_features_cannot():
    rng = np.random.default_rng(0)
    values = rng.random((4000, 3))
    labels = ((values[:, 0] > 0.5) ^ (values[:, 1] > 0.5)).astype(float)
    model = fit_model(values[:3000], labels[:3000])
    assert np.mean((model.score(values[3000:]) > 0.5) == labels[3000:]) > 0.95


def test_odd_rows(spark):
    docs = spark.createDataFrame(
        [(1, None, 5), (2, "", 5), (None, "text", 5), (3, "w " * 99999, 5), (3, "again", 5), (4, "x" * 99999, 5)],
        "doc_id long, text string, score int",
    )
    labels = spark.createDataFrame([(1, 1), (1, 1), (2, None), (3, 0), (4, 1), (9, 1)], "doc_id long, quality int")
    rows = score_quality(docs, labels).collect()
    assert len(rows) == 6 and all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.3) for r in rows)
    assert {r["score"] for r in score_quality(docs, labels.limit(0)).collect()} == {0.5}
    assert score_quality(docs.limit(0), labels).count() == 0
