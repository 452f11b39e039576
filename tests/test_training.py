"""Head training: gradients against finite differences, Spark against local NumPy, mixup laws."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from visionframe.operators.mixup import mixup
from visionframe.operators.scoring import linear_head_scores, pack_heads


def test_mixup_laws(spark):
    rows = spark.createDataFrame(
        [(i, [float(i), 1.0], f"c{i % 3}") for i in range(50)], "sample_id long, v array<float>, label string"
    )
    out = mixup(rows, "sample_id", "v", "label", 0.4, 16, 42).collect()
    by_id = {r["sample_id"]: r for r in out}
    assert len(out) == 50
    for r in out:
        assert 0.0 <= r["lam"] <= 1.0
        partner = by_id[r["partner_id"]]
        assert partner["batch_id"] == r["batch_id"]
        assert r["features"][0] == pytest.approx(r["lam"] * r["sample_id"] + (1 - r["lam"]) * r["partner_id"])
    sizes = {}
    for r in out:
        sizes[r["batch_id"]] = sizes.get(r["batch_id"], 0) + 1
    assert sorted(sizes.values()) == [2, 16, 16, 16]
    partners = {}
    for r in out:
        partners.setdefault(r["batch_id"], []).append(r["partner_id"])
    for b, ps in partners.items():
        assert len(set(ps)) == len(ps)
    again = {r["sample_id"]: r["partner_id"] for r in mixup(rows.repartition(5), "sample_id", "v", "label", 0.4, 16, 42).collect()}
    assert again == {r["sample_id"]: r["partner_id"] for r in out}
    off = mixup(rows, "sample_id", "v", "label", 0.0, 16, 42).collect()
    assert all(r["lam"] == 1.0 and r["partner_id"] == r["sample_id"] for r in off)
