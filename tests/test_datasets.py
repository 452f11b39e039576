"""Datasets as plain files, releases without copies, and feature stores that follow the image tree."""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from collections import Counter

import pytest

from tests.oracle import assert_same
from visionframe.functions import imaging
from visionframe.operators.inference import pooled_statistics_backbone
from visionframe.operators.manifest import ManifestError
from visionframe.operators.splits import SplitError
from visionframe.plans import datasets as d
from visionframe.plans import splits
from visionframe.session import checkpoint_root
from visionframe.sources import dataset_files as df
from visionframe.sources.tables import read_table


@pytest.fixture
def root(spark):
    return f"{checkpoint_root(spark)}/files-{uuid.uuid4().hex}".replace("file:", "")


def test_files_of_whole_tables(spark, mid_dir, odd_dir):
    for data_dir in (mid_dir, odd_dir):
        assert assert_same(d.run_load_dataset_files(spark, data_dir), data_dir, d.LOAD_DATASET_FILES_SQL) > 0


def test_odd_names_and_fields(spark, root):
    names = ["a b.png", "50%20+1.png", "_hidden.png", ".dot.png", "übergröße.png", "x/_deep/.er/y/z.png", "empty.png", "Case.png", 'q"uote,.png']
    files = [(f"set/{n}", b"" if n == "empty.png" else n.encode()) for n in names]
    assert df.write_files(spark.createDataFrame(files, "path string, content binary"), root) == len(files)
    rows = [("m/one.csv", i, f" {p} ".replace("/", "\\"), "cat ", 'say "hi",\nthere') for i, (p, _) in enumerate(files, 1)]
    rows += [("m/one.csv", 50, None, "cat", None), ("m/one.csv", 51, "set/case.png", None, ""), ("m/one.csv", 52, "set/a b.png", "Cat", None)]
    df.write_manifest_files(spark.createDataFrame(rows, "manifest string, line_no int, path string, label string, comment string"), root)
    df.write_class_list(spark.createDataFrame([(1, "dog"), (2, " cat"), (3, "cat"), (4, "")], "line_no int, name string"), root)
    df.write_lines(spark.createDataFrame([("two.csv", 1, "label,more,path\ndog,x,set/a b.png\n")], "file string, place int, text string"), root)
    loaded = Counter(map(tuple, d.load_dataset_files(spark, root, f"{root}-problems").collect()))
    want = [("m/one.csv", p, "cat", 1, len(content)) for p, content in files]
    want += [("m/one.csv", "", "cat", 1, None), ("m/one.csv", "set/case.png", "", None, None), ("m/one.csv", "set/a b.png", "Cat", None, 7)]
    assert loaded == Counter([*want, ("two.csv", "set/a b.png", "dog", 0, 7)])
    assert Counter(r["reason"] for r in spark.read.json(f"{root}-problems").collect()) == {"no_file": 1, "no_file, no_label_index": 1, "no_label_index": 1}
    df.write_lines(spark.createDataFrame([("three.csv", 1, "path,name\nx,y\n")], "file string, place int, text string"), root)
    with pytest.raises(ManifestError, match="three.csv has no column label"):
        d.load_dataset_files(spark, root)


def test_release_holds_each_picture_once(spark, mid_dir):
    released = {r["path"]: r for r in d.run_release_dataset(spark, mid_dir).collect()}
    groups = {}
    for r in read_table(spark, mid_dir, "image_files").select("path", "content").collect():
        parts = r["path"].removeprefix("file:/data/imgsets/").split("/")
        if len(parts) > 3 and r["path"].lower().rpartition(".")[2] in ("jpg", "jpeg", "png", "bmp", "webp"):
            try:
                imaging.decode_image(r["content"])
            except (ValueError, OSError):
                continue
            groups.setdefault(hashlib.sha256(r["content"]).digest(), []).append((parts[1] != "val", "/".join(parts), parts[2]))
    kept = {min(g)[1]: (min(g)[2], not min(g)[0], len(g)) for g in groups.values() if len({x[2] for x in g}) == 1}
    assert {p: (r["label"], r["split"] == "test", r["n_files"]) for p, r in released.items()} == kept
    trains = spark.createDataFrame([(p, label) for p, (label, tests, _) in kept.items() if not tests], "path string, label string")
    want = Counter((r["label"], r["split"]) for r in splits.ops.stratified_split(trains, check_classes=False).collect())
    assert Counter((r["label"], r["split"]) for r in released.values() if r["split"] != "test") == want
    with pytest.raises(SplitError, match="'val' yields no image"):
        d.release_pictures(read_table(spark, mid_dir, "image_files").where("path NOT LIKE '%/val/%'"))


def test_refresh_lists_and_repairs(spark, small_dir, root):
    assert_same(d.run_refresh_features(spark, small_dir), small_dir, d.REFRESH_FEATURES_SQL)
    files = read_table(spark, small_dir, "image_files")
    d.feature_store(spark, read_table(spark, small_dir, "image_features"), root)
    networks = {"cnn_small": pooled_statistics_backbone, "vit_tiny": pooled_statistics_backbone}
    first = d.refresh_features(spark, files, root, networks)
    assert first.count() > 0
    again = {r["path"] for r in d.refresh_features(spark, files, root, networks).collect()}
    for path, content in files.select("path", "content").collect():
        if path.removeprefix("file:/data/imgsets/") in again:
            with pytest.raises((ValueError, OSError)):
                imaging.decode_image(content)


def test_first_reason_that_applies(spark):
    day = [dt.datetime(2026, 1, n) for n in range(1, 5)]
    good, images = [0.5] * 32, [("a", day[1]), ("b", day[1]), ("c", day[1]), ("d", day[1]), ("e", day[1])]
    store = [
        ("a", "m", day[2], good), ("b", "m", day[0], good), ("c", "m", day[2], [*good[1:], float("inf")]), ("A", "m", day[2], good),
        ("e", "m", day[0], None), ("x", "other", day[2], good), ("d", "other", day[2], good),
    ]
    got = d.stale_features(
        spark.createDataFrame(images, "path string, modification_time timestamp"),
        spark.createDataFrame(store, "path string, model string, extracted_at timestamp, vector array<double>"),
        ("m",),
    )
    assert {r["path"]: r["reason"] for r in got.collect()} == {"b": "changed", "c": "invalid", "A": "gone", "d": "missing", "e": "changed"}
