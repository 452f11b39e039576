"""Temperatures, thresholds, the sign test and ensembles against searches and counts on small tables."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pytest

from tests.oracle import assert_same
from visionframe.operators import calibration as c
from visionframe.operators.scoring import pack_heads, scored_only
from visionframe.plans import comparison as p


def test_thresholds(spark, mid_dir, odd_dir):
    for data_dir in (mid_dir, odd_dir):
        assert_same(p.run_confidence_thresholds(spark, data_dir), data_dir, p.CONFIDENCE_THRESHOLDS_SQL)
    rows = [("a", 0.9, True), ("a", 0.8, False), ("a", 0.8, True), ("a", 0.7, True), ("b", 0.9, False)]
    table = spark.createDataFrame(rows, "model string, top_prob double, correct boolean")
    assert {t: [tuple(r) for r in c.trust_thresholds(table, t).collect()] for t in (0.7, 0.75, 0.8)} == {
        0.7: [("a", 0.7)], 0.75: [("a", 0.7)], 0.8: [("a", 0.9)],
    }


def exact(one, other):
    n, ways, below = one + other, 1, 0
    for i in range(min(one, other) + 1):
        below, ways = below + ways, ways * (n - i) // (i + 1)
    return float(min(Fraction(1), Fraction(2 * below, 2**n)))


def test_sign_test():
    for n in range(60):
        for one in range(n + 1):
            assert c.sign_test(one, n - one) == pytest.approx(exact(one, n - one), abs=1e-12)
    for one, other in ((5100, 4900), (700, 1), (3000, 2900)):
        assert c.sign_test(one, other) == pytest.approx(exact(one, other), abs=1e-10)
    below, above = (c.sign_test(n // 2 - 10**5, n // 2 + 10**5) for n in (10**10 - 2, 10**10 + 2))
    assert below == pytest.approx(above, abs=1e-7)
    assert c.sign_test(10**18, 10**18) == 1.0


def test_model_pairs(spark):
    rows = [("x", "a", True), ("x", "b", False), ("x", "c", True), ("y", "a", True), ("y", "b", True), ("z", "b", False), ("w", "a", False), ("w", "b", False)]
    judged = spark.createDataFrame(rows, "path string, model string, correct boolean")
    models = spark.createDataFrame([("c",), ("a",), ("b",), ("d",)], "model string")
    got = {tuple(r)[:2]: tuple(r)[2:] for r in p.pair_outcomes(judged, models).collect()}
    none = (0, 0, 0, 0, 0)
    assert got == {("a", "b"): (3, 1, 1, 0, 1), ("a", "c"): (1, 1, 0, 0, 0), ("b", "c"): (1, 0, 0, 1, 0), ("a", "d"): none, ("b", "d"): none, ("c", "d"): none}


def test_model_pairs_over_all_images(spark, mid_dir):
    pairs = p.run_compare_model_pairs(spark, mid_dir).collect()
    assert len(pairs) == 3
    for r in pairs:
        assert r["n"] == r["both_right"] + r["only_a_right"] + r["only_b_right"] + r["both_wrong"] > 0
        assert r["p_value"] == round(exact(r["only_a_right"], r["only_b_right"]), 6)


def test_ensemble(spark, mid_dir, odd_dir):
    for data_dir in (mid_dir, odd_dir):
        assert_same(p.run_ensemble_models(spark, data_dir), data_dir, p.ENSEMBLE_MODELS_SQL)


def test_labels_of_an_ensemble_match_by_text(spark):
    heads = [("m", 0, "cat"), ("m", 1, "dog"), ("n", 0, "dog"), ("n", 1, "eel")]
    packed = pack_heads(spark.createDataFrame([(*h, [0.0], 0.0, 8) for h in heads], "model string, class_idx int, label string, weights array<double>, bias double, img_size int"))
    rows = [("x", "m", "dog", "cat", [0.6, 0.4]), ("x", "n", None, "dog", [0.7, 0.3]), ("y", "n", None, "dog", [0.5, 0.5])]
    scored = spark.createDataFrame(rows, "path string, model string, label string, pred_label string, probs array<double>")
    got = {r["path"]: tuple(r)[1:] for r in p.mean_probabilities(scored, packed).collect()}
    assert got == {"x": ("dog", 2, "dog", pytest.approx(0.55), 1), "y": (None, 1, "dog", 0.5, 1)}
