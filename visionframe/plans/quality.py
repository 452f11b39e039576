"""Dataset quality jobs: duplicate contents, leakage between splits, distinct contents per class."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from visionframe.operators import quality as ops
from visionframe.plans.manifests import _IS_IMAGE_SQL, _SPLIT_SQL, _clean_path_sql
from visionframe.sources.tables import IMAGE_ROOT, read_table

TREE = IMAGE_ROOT + "set_a/"


def run_duplicate_image_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files whose bytes equal another file's, with group size and number of classes in the group."""
    return ops.duplicate_content(read_table(spark, data_dir, "image_files"), TREE)


_LABEL_SQL = f"""CASE WHEN starts_with(path, '{TREE}') AND len(string_split(substr(path, {len(TREE) + 1}), '/')) >= 3
                 THEN split_part(substr(path, {len(TREE) + 1}), '/', 2) END"""

DUPLICATE_IMAGE_CONTENT_SQL = f"""
WITH f AS (SELECT path, content, {_LABEL_SQL} AS label FROM image_files WHERE octet_length(content) > 0),
g AS (SELECT content, count(*) AS n_files, min(path) AS group_path, count(DISTINCT label) AS n_labels
      FROM f GROUP BY content HAVING count(*) > 1)
SELECT f.path, g.group_path, g.n_files, g.n_labels FROM f JOIN g USING (content)
"""


def run_split_leakage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest paths that appear in more than one split, by path or by identical bytes."""
    rows = read_table(spark, data_dir, "manifest_rows")
    files = read_table(spark, data_dir, "image_files")
    return ops.split_leakage(rows, files, IMAGE_ROOT)


SPLIT_LEAKAGE_CHECK_SQL = f"""
WITH m AS (SELECT DISTINCT {_clean_path_sql('path')} AS path, {_SPLIT_SQL} AS split FROM manifest_rows
           WHERE path IS NOT NULL),
d AS (SELECT m.path, m.split, CASE WHEN octet_length(f.content) > 0 THEN sha256(f.content) END AS digest
      FROM m JOIN image_files f ON f.path = '{IMAGE_ROOT}' || m.path),
own AS (SELECT path, any_value(digest) AS digest, list(DISTINCT split) AS own_splits FROM d GROUP BY path),
bd AS (SELECT digest, list(DISTINCT split) AS dsplits, count(DISTINCT path) AS n_paths FROM d
       WHERE digest IS NOT NULL GROUP BY digest),
r AS (SELECT own.path, list_sort(list_distinct(list_concat(own.own_splits, coalesce(bd.dsplits, [])))) AS splits,
             coalesce(bd.n_paths, 1) AS n_paths
      FROM own LEFT JOIN bd USING (digest))
SELECT path, splits, n_paths FROM r WHERE len(splits) > 1
"""


def run_approx_distinct_images_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """File count and estimated distinct contents per class folder."""
    return ops.approx_distinct_per_class(read_table(spark, data_dir, "image_files"), TREE, ["train", "val"])


def exact_distinct_sql() -> str:
    """Exact counterpart of the estimate, for checking its error."""
    return f"""
SELECT split_part(substr(path, {len(TREE) + 1}), '/', 1) AS folder, split_part(substr(path, {len(TREE) + 1}), '/', 2) AS label,
       count(*) AS n_files, count(DISTINCT content) AS exact_distinct
FROM image_files
WHERE starts_with(path, '{TREE}') AND octet_length(content) > 0
  AND split_part(substr(path, {len(TREE) + 1}), '/', 1) IN ('train', 'val')
  AND len(string_split(substr(path, {len(TREE) + 1}), '/')) >= 3
GROUP BY ALL
"""


IS_IMAGE_SQL = _IS_IMAGE_SQL
