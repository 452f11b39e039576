"""Scoring and evaluation jobs against DuckDB statements of the same results."""

from __future__ import annotations

import pytest

from visionframe.operators.scoring import scored_only
from visionframe.plans.evaluation import run_approx_loss_quantiles
from visionframe.plans.scoring import load_scored
from tests.oracle import assert_same
from visionframe.plans import evaluation as e
from visionframe.plans import scoring as s

CASES = [
    (s.run_pool_first_token, s.POOL_FIRST_TOKEN_SQL),
    (s.run_linear_head, s.LINEAR_HEAD_SQL),
    (s.run_layer_norm_head, s.LAYER_NORM_HEAD_SQL),
    (s.run_softmax, s.SOFTMAX_SQL),
    (s.run_predict_class, s.PREDICT_CLASS_SQL),
    (s.run_top_k, s.TOP_K_SQL),
    (s.run_cross_entropy, s.CROSS_ENTROPY_SQL),
    (s.run_decode_labels, s.DECODE_LABELS_SQL),
    (s.run_mixup_loss, s.MIXUP_LOSS_SQL),
    (e.run_evaluate, e.EVALUATE_SQL),
    (e.run_accuracy, e.ACCURACY_SQL),
    (e.run_confusion_matrix, e.CONFUSION_MATRIX_SQL),
    (e.run_classification_report, e.CLASSIFICATION_REPORT_SQL),
    (e.run_summary_metrics, e.SUMMARY_METRICS_SQL),
    (e.run_compare_models, e.COMPARE_MODELS_SQL),
    (e.run_misclassified_samples, e.MISCLASSIFIED_SAMPLES_SQL),
    (e.run_top_confusions, e.TOP_CONFUSIONS_SQL),
    (e.run_confidence_by_correctness, e.CONFIDENCE_BY_CORRECTNESS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_job_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("normalize", [False, True])
def test_matrix_logits_match_the_array_expression_logits(spark, odd_dir, normalize):
    from pyspark.sql import functions as F

    from visionframe.operators import scoring as ops
    from visionframe.sources.tables import read_table

    samples = ops.prepare_samples(read_table(spark, odd_dir, "image_features"))
    packed = ops.pack_heads(read_table(spark, odd_dir, "model_heads"))
    assert ops.head_matrices(packed) is not None
    fast = ops.linear_head_scores(samples, packed, normalize=normalize).select("sample_id", "logits", "label_idx")
    slow = ops.with_logits(ops.attach_heads(samples, packed), normalize=normalize)
    got = {r["sample_id"]: r for r in fast.collect()}
    want = {r["sample_id"]: r for r in slow.select("sample_id", "logits", "label_idx").collect()}
    assert got.keys() == want.keys()
    assert any(r["logits"] is None for r in want.values())
    for key, row in want.items():
        assert got[key]["label_idx"] == row["label_idx"]
        if row["logits"] is None:
            assert got[key]["logits"] is None
        else:
            assert got[key]["logits"] == pytest.approx(row["logits"], rel=1e-12, abs=1e-12)
    assert fast.where(F.col("logits").isNotNull()).count() > 0


def test_loss_quantiles_have_the_right_rank(spark, mid_dir):
    losses = scored_only(load_scored(spark, mid_dir)).select("model", "split", "loss").toPandas()
    for row in run_approx_loss_quantiles(spark, mid_dir).collect():
        own = losses[(losses["model"] == row["model"]) & (losses["split"] == row["split"])]["loss"]
        assert row["n"] == len(own)
        assert (own < row["value"]).mean() <= row["q"] + 1e-3 and (own <= row["value"]).mean() >= row["q"] - 1e-3
