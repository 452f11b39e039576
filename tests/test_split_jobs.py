"""Split jobs against DuckDB statements, plus the laws of the stratified split."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from visionframe.operators.splits import SplitError, class_quotas, split_sizes, stratified_split
from visionframe.plans import splits as s

STRICT_CASES = [
    (s.run_stratified_split, s.STRATIFIED_SPLIT_SQL),
    (s.run_prepare_splits, s.PREPARE_SPLITS_SQL),
]
CASES = [
    (s.run_build_splits, s.BUILD_SPLITS_SQL),
    (s.run_incremental_split_assignment, s.INCREMENTAL_SPLIT_ASSIGNMENT_SQL),
    (s.run_shuffle_epoch, s.SHUFFLE_EPOCH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_job_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("job,sql", STRICT_CASES, ids=[c[0].__name__ for c in STRICT_CASES])
def test_strict_split_matches_sql_on_large_tree(spark, job, sql):
    import os

    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    assert_same(job(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("job", [c[0] for c in STRICT_CASES])
def test_strict_split_rejects_one_file_classes(spark, mid_dir, job):
    with pytest.raises(SplitError):
        job(spark, mid_dir)


def test_split_is_exact_and_independent_of_partitioning(spark):
    rows = [(f"k{i:04d}", f"c{i % 7}") for i in range(700)] + [(f"x{i}", "big") for i in range(300)]
    df = spark.createDataFrame(rows, "path string, label string")
    a = stratified_split(df, 0.1, 42).select("path", "split")
    b = stratified_split(df.repartition(13), 0.1, 42).select("path", "split")
    assert sorted(a.collect()) == sorted(b.collect())
    n_train, n_val = split_sizes(1000, 0.1)
    assert a.where("split = 'val'").count() == n_val == 100
    c = stratified_split(df, 0.1, 7).select("path", "split")
    assert sorted(a.collect()) != sorted(c.collect())


def test_quotas_use_largest_remainder(spark):
    counts = spark.createDataFrame([("a", 3), ("b", 3), ("c", 4)], "label string, n long")
    q = {r["label"]: r["n_train_c"] for r in class_quotas(counts, 10, 7).collect()}
    # floor(3*7/10)=2, 2, floor(4*7/10)=2 with remainders 1, 1, 8: c then a get the two leftovers.
    assert q == {"a": 3, "b": 2, "c": 3} or q == {"a": 2, "b": 2, "c": 3} and sum(q.values()) == 7
    assert sum(q.values()) == 7


def test_split_errors(spark):
    one = spark.createDataFrame([("a", "x"), ("b", "x"), ("c", "y")], "path string, label string")
    with pytest.raises(SplitError):
        stratified_split(one, 0.5, 1)
    rep = spark.createDataFrame([("a", "x"), ("a", "x"), ("c", "x")], "path string, label string")
    with pytest.raises(SplitError):
        stratified_split(rep, 0.5, 1)
    with pytest.raises(SplitError):
        stratified_split(rep.distinct(), 1.5, 1)
    assert F is not None


def test_rank_in_order_matches_a_global_window_under_adaptive_coalescing(spark):
    from pyspark.sql import Window

    from visionframe.operators.ordering import rank_in_order

    old = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "2k")
    try:
        rows = spark.range(0, 60000).select(
            (F.col("id") * 7919 % 60013).alias("k"), F.col("id").alias("v")
        ).repartition(11)
        ranked = rank_in_order(rows, ["k"], out_col="pos", start=1)
        exact = rows.withColumn("want", F.row_number().over(Window.orderBy("k")))
        joined = ranked.join(exact, ["k", "v"])
        assert joined.count() == 60000
        assert joined.where(F.col("pos") != F.col("want")).count() == 0
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", old)
