"""Small hand-made cases: interrupted merges, network widths, large classes, split paths and bounded training."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from visionframe.operators import manifest, splits
from visionframe.operators.inference import apply_model


def test_networks_of_any_width(spark):
    def five_wide():
        return lambda batch: batch.reshape(len(batch), -1)[:, :5].astype(np.float32)

    tensors = spark.createDataFrame([(i, [float(i)] * 12) for i in range(7)], "id int, tensor array<float>")
    rows = apply_model(tensors, five_wide, shape=(3, 2, 2)).collect()
    assert len(rows) == 7 and all(r["features"] == [float(r["id"])] * 5 for r in rows)
    with pytest.raises(Exception, match="expected 32 features"):
        apply_model(tensors, five_wide, shape=(3, 2, 2), out_dim=32).collect()


def test_quotas_of_very_large_classes(spark):
    counts = spark.createDataFrame([("a", 4 * 10**9), ("b", 6 * 10**9 + 1)], "label string, n long")
    n = 10**10 + 1
    quotas = {r["label"]: r["n_train_c"] for r in splits.class_quotas(counts, n, n - n // 10).collect()}
    assert sum(quotas.values()) == n - n // 10 and abs(quotas["a"] - 36 * 10**8) <= 1


def test_prepared_paths_are_those_of_the_image_root(spark):
    root = "file:/data/imgsets/"
    paths = [f"{root}set_a/{part}/{c}/{i}.jpg" for part in ("train", "val") for c in "xy" for i in range(3)]
    files = spark.createDataFrame([(p,) for p in paths], "path string")
    got = splits.prepare_splits(files, f"{root}set_a/", base=root)
    assert {r["path"] for r in got.collect()} == {p.removeprefix(root) for p in paths}


def test_empty_manifest_fields(spark):
    rows = spark.createDataFrame(
        [("a/train.csv", 1, " p ", "x", None), ("a/train.csv", 2, None, "x", None), ("b/val.csv", 1, "q", None, None)],
        "manifest string, line_no int, path string, label string, comment string",
    )
    assert [tuple(r) for r in manifest.read_manifest(rows, "b/val.csv").collect()] == [("b/val.csv", 1, "q", "")]
    assert manifest.empty_field_rows(manifest.read_manifest(rows)).count() == 2
    with pytest.raises(manifest.ManifestError, match="train.csv"):
        manifest.read_manifest(rows, strict=True)
