"""Manifest and listing jobs against DuckDB statements of the same results."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same
from visionframe.operators.manifest import ManifestError, attach_images, require_files
from visionframe.plans import manifests as m

CASES = [
    (m.run_filter_image_extensions, m.FILTER_IMAGE_EXTENSIONS_SQL),
    (m.run_filter_classes, m.FILTER_CLASSES_SQL),
    (m.run_normalize_paths, m.NORMALIZE_PATHS_SQL),
    (m.run_resolve_paths, m.RESOLVE_PATHS_SQL),
    (m.run_read_manifest, m.READ_MANIFEST_SQL),
    (m.run_build_label_index, m.BUILD_LABEL_INDEX_SQL),
    (m.run_encode_labels, m.ENCODE_LABELS_SQL),
    (m.run_split_summary, m.SPLIT_SUMMARY_SQL),
    (m.run_assign_batches, m.ASSIGN_BATCHES_SQL),
    (m.run_attach_images, m.ATTACH_IMAGES_SQL),
    (m.run_unlisted_images, m.UNLISTED_IMAGES_SQL),
    (m.run_merge_manifests, m.MERGE_MANIFESTS_SQL),
    (m.run_validate_manifests, m.VALIDATE_MANIFESTS_SQL),
    (m.run_scan_labeled_folders, m.SCAN_LABELED_FOLDERS_SQL),
    (m.run_scan_image_files, m.SCAN_IMAGE_FILES_SQL),
    (m.run_class_balance_report, m.CLASS_BALANCE_REPORT_SQL),
    (m.run_read_class_names, m.READ_CLASS_NAMES_SQL),
    (m.run_class_index_check, m.CLASS_INDEX_CHECK_SQL),
    (m.run_repair_manifest_paths, m.REPAIR_MANIFEST_PATHS_SQL),
    (m.run_write_manifests, m.WRITE_MANIFESTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_job_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), data_dir, sql)


def test_strict_joins_name_the_rows_without_files(spark):
    rows = spark.createDataFrame([("a.csv", 1, "x.png", "l"), ("a.csv", 2, "gone.png", "l")], "manifest string, line_no int, path string, label string")
    files = spark.createDataFrame([("root/x.png", 1, b"x")], "path string, length long, content binary")
    attached, missing = attach_images(rows, files, "root/")
    assert [r["line_no"] for r in attached.collect()] == [1]
    require_files(missing.limit(0))
    with pytest.raises(ManifestError, match="a.csv:2"):
        require_files(missing)
