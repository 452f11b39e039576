"""Monitoring jobs against DuckDB statements of the same results."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same
from visionframe.plans import monitoring as m

CASES = [
    (m.run_label_noise_candidates, m.LABEL_NOISE_CANDIDATES_SQL),
    (m.run_accuracy_by_export_month, m.ACCURACY_BY_EXPORT_MONTH_SQL),
    (m.run_class_confusion_drift, m.CLASS_CONFUSION_DRIFT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_job_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), data_dir, sql)


def test_label_that_all_heads_contradict(spark, tmp_path):
    """Two made-up heads look at the first number only: above 0 means "up", below 0 "down"."""
    heads = [(m, i, label, [w, *[0.0] * 31], 0.0, 8) for m in "ab" for i, (label, w) in enumerate((("down", -9.0), ("up", 9.0)))]
    columns = "model string, class_idx int, label string, weights array<double>, bias double, img_size int"
    spark.createDataFrame(heads, columns).coalesce(1).write.parquet(str(tmp_path / "model_heads.parquet"))
    cases = [
        ("wrong", "down", (1.0, 1.0)), ("right", "up", (1.0, 1.0)), ("unsure", "down", (1.0, 0.01)), ("split", "down", (1.0, -1.0)), ("single", "down", (1.0,)),
    ]
    rows = []
    for path, label, firsts in cases:
        for model, first in zip("ab", firsts):
            rows.append((len(rows), path, model, "train", label, [first, *[0.0] * 31], None, None))
    columns = "sample_id long, path string, model string, split string, label string, features array<float>, tokens array<array<float>>, extracted_at timestamp"
    spark.createDataFrame(rows, columns).coalesce(1).write.parquet(str(tmp_path / "image_features.parquet"))
    found = m.run_label_noise_candidates(spark, str(tmp_path)).collect()
    assert [tuple(r)[:4] for r in found] == [("wrong", "down", "up", 2)] and found[0]["min_prob"] > 0.99
