"""Stored-head jobs and quality checks against DuckDB statements."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, duckdb_rows
from visionframe.plans import checkpoints as c
from visionframe.plans import evaluation as e
from visionframe.plans import quality as q

CASES = [
    (c.run_evaluate_checkpoint, c.EVALUATE_CHECKPOINT_SQL),
    (c.run_evaluate_saved_model, c.EVALUATE_SAVED_MODEL_SQL),
    (c.run_predict_folder, c.PREDICT_FOLDER_SQL),
    (c.run_write_predictions, c.WRITE_PREDICTIONS_SQL),
    (c.run_write_evaluation, e.CONFUSION_MATRIX_SQL),
    (c.run_batch_score_features, c.BATCH_SCORE_FEATURES_SQL),
    (c.run_save_load_model_tables, c.SAVE_LOAD_MODEL_TABLES_SQL),
    (c.run_upsert_feature_store, c.UPSERT_FEATURE_STORE_SQL),
    (q.run_duplicate_image_content, q.DUPLICATE_IMAGE_CONTENT_SQL),
    (q.run_split_leakage_check, q.SPLIT_LEAKAGE_CHECK_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c_[0].__name__ for c_ in CASES])
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_job_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_approx_distinct_within_error(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = {(r["folder"], r["label"]): r for r in q.run_approx_distinct_images_per_class(spark, data_dir).collect()}
    _cols, exact = duckdb_rows(data_dir, q.exact_distinct_sql())
    assert len(got) == len(exact)
    for folder, label, n_files, n_distinct in exact:
        row = got[(folder, label)]
        assert row["n_files"] == n_files
        assert abs(row["approx_distinct"] - n_distinct) <= max(1, 0.1 * n_distinct)


def test_batch_scoring_resumes_without_duplicates(spark, mid_dir, tmp_path):
    from visionframe.sources.prediction_files import read_scores, score_into_table

    features = c._features(spark, mid_dir)
    heads = c._heads(spark, mid_dir)
    out = str(tmp_path / "scores")
    first = score_into_table(spark, features, heads.where(F.col("model") == "cnn_small"), out)
    assert first == ["cnn_small"]
    rest = score_into_table(spark, features, heads, out)
    assert "cnn_small" not in rest and len(rest) == 2
    table = read_scores(spark, out)
    assert table.count() == table.select("sample_id").distinct().count()

    # A stop after the data commit but before a model's marker: that model is scored again and
    # its partition replaced, leaving the table as an uninterrupted run leaves it.
    before = sorted(table.collect())
    (tmp_path / "scores" / f"model={rest[0]}" / "_SUCCESS").unlink()
    again = score_into_table(spark, features, heads, out)
    assert again == [rest[0]]
    assert sorted(read_scores(spark, out).collect()) == before
