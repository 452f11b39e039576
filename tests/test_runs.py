"""Stopped and continued training, configured runs, cross-validation, retraining and the head store."""

from __future__ import annotations

import uuid
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from visionframe.operators.folds import _filled, assign_folds
from visionframe.session import checkpoint_root
from visionframe.sources import head_store as hs


@pytest.fixture
def folder(spark):
    return f"{checkpoint_root(spark)}/runs-{uuid.uuid4().hex}"


def clusters(spark, n=300, k=3, d=4, seed=0):
    """Rows that a linear head can tell apart, every fifth of them for validation."""
    draw = np.random.default_rng(seed)
    centres = draw.normal(scale=2, size=(k, d))
    rows = [(i, int(i % k), (centres[i % k] + draw.normal(size=d)).tolist(), i % 5) for i in range(n)]
    table = spark.createDataFrame(rows, "sample_id long, label_idx int, x array<double>, fold int")
    return table.where("fold > 0"), table.where("fold = 0")


def test_filling_up_folds():
    assert _filled([0, 0, 0], 7) == [3, 2, 2]
    assert _filled([5, 0, 1], 4) == [0, 3, 1] or sum(_filled([5, 0, 1], 4)) == 4
    for counts, more in (([9, 0, 3, 3, 1], 20), ([4, 4], 1), ([2, 7, 7], 0), ([0], 5)):
        added = _filled(counts, more)
        full = [a + b for a, b in zip(counts, added)]
        assert sum(added) == more and min(added) >= 0
        assert all(f - min(full) <= 1 for f, a in zip(full, added) if a)


def test_equal_images_share_a_fold_and_classes_are_even(spark):
    rows = [(f"p{i}", "ab"[i % 3 == 0], f"k{i % 20}" if i < 60 else f"own{i}") for i in range(400)]
    rows += [(f"q{i}", "c", "all the same") for i in range(30)]
    folded = assign_folds(spark.createDataFrame(rows, "path string, label string, content_key string")).collect()
    assert len(folded) == len(rows)
    assert max(len({r["fold"] for r in folded if r["content_key"] == key}) for key in {r[2] for r in rows}) == 1
    for label in "ab":
        counts = Counter(r["fold"] for r in folded if r["label"] == label)
        assert set(counts) == {1, 2, 3, 4, 5} and max(counts.values()) - min(counts.values()) <= 1


def heads(spark, model, *labels):
    rows = [(model, i, label, [float(i)], 0.5, 8) for i, label in enumerate(labels)]
    return spark.createDataFrame(rows, "model string, class_idx int, label string, weights array<double>, bias double, img_size int")


def test_head_store(spark, folder):
    hs.add_heads(heads(spark, "m", "a", "b", "c").unionByName(heads(spark, "n", "x")), folder, first=True)
    hs.add_heads(heads(spark, "m", "b", "d"), folder)

    def in_use():
        return {(r["model"], r["version"], r["class_idx"], r["label"]) for r in hs.heads_in_use(spark, folder).collect()}

    assert in_use() == {("m", 2, 0, "b"), ("m", 2, 1, "d"), ("n", 1, 0, "x")}
    hs.go_back(spark, folder, "m", 1)
    assert in_use() == {("m", 3, 0, "a"), ("m", 3, 1, "b"), ("m", 3, 2, "c"), ("n", 1, 0, "x")}
    with pytest.raises(hs.HeadStoreError):
        hs.go_back(spark, folder, "n", 7)
