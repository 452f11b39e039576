"""Backbone wrapper, end-to-end prediction and near-duplicate pairing against brute force."""

from __future__ import annotations

import struct
import uuid

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from visionframe.operators.inference import apply_model, pooled_statistics_backbone
from visionframe.operators.near_duplicates import hash_groups, hash_images, near_pairs
from visionframe.plans import inference as inf


def test_near_pairs_equal_brute_force(spark):
    rng = np.random.default_rng(9)
    base = [int(x) for x in rng.integers(-(2**62), 2**62, size=40)]
    hashes = set(base)
    for h in base[:25]:
        for _ in range(2):
            bits = rng.choice(64, size=int(rng.integers(1, 4)), replace=False)
            v = h
            for b in bits:
                v ^= 1 << int(b)
            v &= (1 << 64) - 1
            hashes.add(v - (1 << 64) if v >= (1 << 63) else v)
    hashes = sorted(hashes)
    df = spark.createDataFrame([(h, f"p{i}", "c") for i, h in enumerate(hashes)], "dhash long, path string, label string")
    got = {(r["dhash_a"], r["dhash_b"], r["distance"]) for r in near_pairs(hash_groups(df)).collect()}
    want = set()
    for i, a in enumerate(hashes):
        for b in hashes[i + 1 :]:
            d = bin((a ^ b) & ((1 << 64) - 1)).count("1")
            if d <= 2:
                want.add((a, b, d))
    assert got == want and want


def test_copies_collapse_into_one_group(spark):
    rows = [(7, f"p{i}", "a" if i % 2 else "b") for i in range(500)] + [(8, "q", "a")]
    groups = {r["dhash"]: r for r in hash_groups(spark.createDataFrame(rows, "dhash long, path string, label string")).collect()}
    assert groups[7]["n_images"] == 500 and groups[7]["group_path"] == "p0" and groups[7]["labels"] == ["a", "b"]


def test_apply_model_equals_direct_call(spark):
    rng = np.random.default_rng(1)
    batch = rng.random((3, 3, 8, 6)).astype(np.float32)
    df = spark.createDataFrame(
        [(f"x{i}", [float(v) for v in batch[i].ravel()]) for i in range(3)], "path string, tensor array<float>"
    )
    out = {r["path"]: r["features"] for r in apply_model(df, pooled_statistics_backbone, shape=(3, 8, 6)).collect()}
    want = pooled_statistics_backbone()(batch)
    for i in range(3):
        assert np.allclose(out[f"x{i}"], want[i], atol=1e-5)


def test_predict_images_empty_folder(spark, small_dir):
    out = inf.run_predict_images(spark, small_dir, folder="file:/nowhere/")
    assert out.count() == 0
    assert out.columns == ["image", "file_name", "top_label", "top_prob", "preds"]


def test_predict_images_probabilities(spark, small_dir):
    rows = inf.run_predict_images(spark, small_dir).collect()
    assert rows
    for r in rows:
        probs = [p["prob"] for p in r["preds"]]
        assert len(probs) == 3 and probs == sorted(probs, reverse=True) and sum(probs) <= 1 + 1e-9
        assert r["top_label"] == r["preds"][0]["label"]


def test_predictions_beat_the_largest_class(spark, mid_dir):
    rows = [(r["image"][len(inf.VAL_FOLDER) :].split("/"), r["top_label"]) for r in inf.run_predict_images(spark, mid_dir).collect()]
    told = [(parts[0], top) for parts, top in rows if len(parts) > 1]
    labels = [label for label, _ in told]
    largest = max(labels.count(label) for label in set(labels))
    assert sum(label == top for label, top in told) > 2 * largest


def _pictures(spark, n):
    """BMP files of 2 x 2 pixels in one colour, made up for the test, in an image tree with two classes."""
    head = b"BM" + struct.pack("<IHHI", 70, 0, 0, 54) + struct.pack("<IiiHHIIiiII", 40, 2, 2, 1, 24, 0, 0, 0, 0, 0, 0)
    rows = [
        (f"{inf.TREE}{'val' if i % 5 == 0 else 'train'}/{'ab'[i % 2]}/{i}.bmp", head + bytes([200 * (i % 2) + i % 50] * 6 + [0, 0]) * 2)
        for i in range(n)
    ]
    return spark.createDataFrame(rows, "path string, content binary")


def test_tensors_stay_in_the_task_that_makes_them(spark):
    features = inf.image_features(_pictures(spark, 3))
    assert "tensor" not in features._jdf.queryExecution().executedPlan().toString()
    assert [len(r["features"]) for r in features.collect()] == [32] * 3


def test_a_head_is_fitted_on_one_export_of_the_images(spark, tmp_path, monkeypatch):
    (tmp_path / "seen").mkdir()

    def counting():
        predict = pooled_statistics_backbone()

        def told(batch):
            (tmp_path / "seen" / uuid.uuid4().hex).write_text(str(len(batch)))
            return predict(batch)

        return told

    export = inf.image_features
    monkeypatch.setattr(inf, "image_features", lambda files, keep: export(files, counting, keep))
    inf.fit_image_head(spark, _pictures(spark, 60), str(tmp_path / "out"))
    assert sum(int(f.read_text()) for f in (tmp_path / "seen").iterdir()) == 60


def test_hashing_holds_few_images_at_once(spark):
    class Images:
        sparkSession = spark

        def select(self, *_columns):
            return self

        def mapInArrow(self, run, _schema):
            return run

    batch = pa.RecordBatch.from_pylist([{"path": str(i), "height": 2, "width": 2, "data": bytes(12)} for i in range(1000)])
    sizes = [told.num_rows for told in hash_images(Images(), [])(iter([batch]))]
    assert sum(sizes) == 1000 and max(sizes) <= 64
