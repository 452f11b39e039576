"""Jobs over manifests and the image listing.

Each ``run_*`` function takes a session and a dataset folder, reads the
tables it needs and returns the result DataFrame.  The ``*_SQL`` constants
state the same results in DuckDB SQL over views named like the tables; the
tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visionframe.functions.paths import is_image_path, strip_ws
from visionframe.operators import labels as label_ops
from visionframe.operators import manifest as ops
from visionframe.session import fresh_work_dir
from visionframe.sources.keyed_store import merge_into, read_current
from visionframe.sources.listing import scan_image_files, scan_labeled_folders
from visionframe.sources.manifest_files import read_split_manifests, write_split_manifests
from visionframe.sources.tables import IMAGE_ROOT, read_table

DEFAULT_CLASSES = "velora, NA,007,,dusk bloom"
TRAIN_ROOT = IMAGE_ROOT + "set_a/train/"
VAL_ROOT = IMAGE_ROOT + "set_a/val/"

# Shared SQL pieces: Unicode white space stripping, split name and clean path.
_WS = r"[\t\n\x0B\f\r\x{85}\p{Z}]"


def _strip_sql(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _clean_path_sql(x: str) -> str:
    return _strip_sql(f"replace({x}, '\\', '/')")


_SPLIT_SQL = r"regexp_extract(manifest, '([^/\\]*?)(\.[^./\\]*)?$', 1)"
_EXT_SQL = r"lower(regexp_extract(path, '\.([^./]*)$', 1))"
_IS_IMAGE_SQL = f"{_EXT_SQL} IN ('jpg', 'jpeg', 'png', 'bmp', 'webp')"


def run_filter_image_extensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files whose name ends in an image extension, in any letter case."""
    files = read_table(spark, data_dir, "image_files")
    return files.where(is_image_path("path")).select("path", "length")


FILTER_IMAGE_EXTENSIONS_SQL = f"SELECT path, length FROM image_files WHERE {_IS_IMAGE_SQL}"


def run_filter_classes(spark: SparkSession, data_dir: str, classes: str = DEFAULT_CLASSES) -> DataFrame:
    """Manifest rows whose stripped label is in the class list."""
    rows = read_table(spark, data_dir, "manifest_rows")
    return ops.filter_classes(rows, classes).select("manifest", "line_no", "label")


FILTER_CLASSES_SQL = f"""
SELECT manifest, line_no, {_strip_sql('label')} AS label FROM manifest_rows
WHERE {_strip_sql('label')} IN ('velora', 'NA', '007', 'dusk bloom')
"""


def run_normalize_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest paths with forward slashes."""
    rows = read_table(spark, data_dir, "manifest_rows")
    return ops.normalize_paths(rows).select("manifest", "line_no", "path")


NORMALIZE_PATHS_SQL = "SELECT manifest, line_no, replace(path, '\\', '/') AS path FROM manifest_rows"


def run_resolve_paths(spark: SparkSession, data_dir: str, root: str = IMAGE_ROOT) -> DataFrame:
    """Manifest paths resolved under the image root, with file names."""
    rows = read_table(spark, data_dir, "manifest_rows")
    return ops.resolve_paths(rows, root).select("manifest", "line_no", "full_path", "file_name")


RESOLVE_PATHS_SQL = f"""
WITH c AS (SELECT manifest, line_no, {_clean_path_sql('path')} AS p FROM manifest_rows WHERE path IS NOT NULL)
SELECT manifest, line_no,
  CASE WHEN p LIKE '/%' OR regexp_matches(p, '^[A-Za-z][A-Za-z0-9+.\\-]*:') THEN p
       ELSE 'file:/data/imgsets/' || regexp_replace(p, '^(\\./)+', '') END AS full_path,
  regexp_extract(p, '([^/]*)$', 1) AS file_name
FROM c
"""


def run_read_manifest(
    spark: SparkSession, data_dir: str, manifest: str | None = None, strict: bool = False
) -> DataFrame:
    """Rows of all manifests, or of one, with stripped path and label; rows with an empty field are listed in a table."""
    rows = ops.read_manifest(read_table(spark, data_dir, "manifest_rows"), manifest, strict)
    ops.empty_field_rows(rows).write.parquet(f"{fresh_work_dir(spark, 'read_manifest')}/empty_fields")
    return rows


READ_MANIFEST_SQL = f"""
SELECT manifest, line_no, coalesce({_strip_sql('path')}, '') AS path, coalesce({_strip_sql('label')}, '') AS label
FROM manifest_rows
"""


def run_build_label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct training labels numbered from 0."""
    rows = read_table(spark, data_dir, "manifest_rows")
    return label_ops.training_label_index(rows).select("label", "label_idx")


_TRAIN_INDEX_SQL = f"""
SELECT label, CAST(row_number() OVER (ORDER BY label) - 1 AS INTEGER) AS label_idx FROM (
  SELECT DISTINCT {_strip_sql('label')} AS label FROM manifest_rows
  WHERE {_SPLIT_SQL} = 'train' AND label IS NOT NULL)
"""
BUILD_LABEL_INDEX_SQL = _TRAIN_INDEX_SQL


def run_encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest labels with their training index; unknown labels get null."""
    rows = read_table(spark, data_dir, "manifest_rows")
    index = label_ops.training_label_index(rows)
    return label_ops.encode_labels(rows, index).select("manifest", "line_no", "label", "label_idx")


ENCODE_LABELS_SQL = f"""
WITH idx AS ({_TRAIN_INDEX_SQL})
SELECT m.manifest, m.line_no, {_strip_sql('m.label')} AS label, idx.label_idx
FROM manifest_rows m LEFT JOIN idx ON {_strip_sql('m.label')} = idx.label
WHERE m.label IS NOT NULL
"""


def run_split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct labels per split."""
    return ops.split_summary(read_table(spark, data_dir, "manifest_rows"))


SPLIT_SUMMARY_SQL = f"""
SELECT {_SPLIT_SQL} AS split, count(*) AS n_rows, count(DISTINCT {_strip_sql('label')}) AS n_labels
FROM manifest_rows GROUP BY 1
"""


def run_assign_batches(spark: SparkSession, data_dir: str, batch_size: int = 32) -> DataFrame:
    """Test manifests cut into batches of ``batch_size`` rows in file order."""
    rows = read_table(spark, data_dir, "manifest_rows")
    test = rows.where(F.regexp_extract("manifest", r"([^/\\]*?)(\.[^./\\]*)?$", 1) == "test")
    return ops.assign_batches(test, batch_size)


ASSIGN_BATCHES_SQL = f"""
SELECT manifest, line_no, CAST((line_no - 1) // 32 AS BIGINT) AS batch_id,
       CAST((line_no - 1) % 32 AS INTEGER) AS pos_in_batch
FROM manifest_rows WHERE {_SPLIT_SQL} = 'test'
"""


def run_attach_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest rows with their file bytes; rows naming no file are not returned."""
    rows = read_table(spark, data_dir, "manifest_rows")
    files = read_table(spark, data_dir, "image_files")
    attached, _missing = ops.attach_images(rows, files, IMAGE_ROOT)
    return attached.select("manifest", "line_no", "path", "label", "length", "content")


ATTACH_IMAGES_SQL = f"""
SELECT m.manifest, m.line_no, {_clean_path_sql('m.path')} AS path, {_strip_sql('m.label')} AS label,
       f.length, f.content
FROM manifest_rows m JOIN image_files f ON f.path = 'file:/data/imgsets/' || {_clean_path_sql('m.path')}
WHERE m.path IS NOT NULL AND m.label IS NOT NULL
"""


def run_unlisted_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Image files in class folders that no manifest names."""
    files = read_table(spark, data_dir, "image_files")
    rows = read_table(spark, data_dir, "manifest_rows")
    return ops.unlisted_images(files, rows, IMAGE_ROOT, IMAGE_ROOT + "set_a/", ["train", "val"])


_CLASS_FILES_SQL = f"""
SELECT *, split_part(substr(path, 26), '/', 1) AS folder, split_part(substr(path, 26), '/', 2) AS label
FROM image_files
WHERE starts_with(path, 'file:/data/imgsets/set_a/') AND {_IS_IMAGE_SQL}
  AND split_part(substr(path, 26), '/', 1) IN ('train', 'val')
  AND len(string_split(substr(path, 26), '/')) >= 3
"""

UNLISTED_IMAGES_SQL = f"""
WITH c AS ({_CLASS_FILES_SQL})
SELECT path, folder, label FROM c
WHERE path NOT IN (SELECT 'file:/data/imgsets/' || {_clean_path_sql('path')} FROM manifest_rows WHERE path IS NOT NULL)
"""


def run_merge_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per clean path with line count, splits, labels and a conflict flag, upserted by path."""
    table = fresh_work_dir(spark, "manifest_table")
    upsert_manifests(spark, table, read_table(spark, data_dir, "manifest_rows"))
    return read_current(spark, table).drop("merged_at")


def upsert_manifests(spark: SparkSession, table: str, rows: DataFrame) -> None:
    """Merge manifest rows into the table at ``table``; of each path the latest merge counts."""
    merged = ops.merge_manifests(rows).withColumn("merged_at", F.current_timestamp())
    merge_into(spark, table, merged, ["path"], "merged_at")


MERGE_MANIFESTS_SQL = f"""
SELECT p AS path, count(*) AS n_lines,
  list_sort(list_distinct(list(split))) AS splits,
  list_sort(list_distinct(list(l))) AS labels,
  len(list_distinct(list(split))) > 1 OR len(list_distinct(list(l))) > 1 AS conflict
FROM (SELECT {_clean_path_sql('path')} AS p, {_SPLIT_SQL} AS split, {_strip_sql('label')} AS l
      FROM manifest_rows WHERE path IS NOT NULL)
GROUP BY p
"""


def run_validate_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest rows that would stop a run, each with the first rule it fails.

    They are written to a quarantine table, and the others as clean manifests.
    """
    rows = read_table(spark, data_dir, "manifest_rows")
    files = read_table(spark, data_dir, "image_files")
    good, bad = ops.validate_manifests(rows, files, IMAGE_ROOT)
    out = fresh_work_dir(spark, "validate_manifests")
    write_split_manifests(good, f"{out}/clean")
    bad.write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


VALIDATE_MANIFESTS_SQL = f"""
WITH c AS (
  SELECT manifest, line_no, path, label, {_SPLIT_SQL} AS split,
         {_clean_path_sql('path')} AS cp, {_strip_sql('label')} AS cl FROM manifest_rows),
f AS (SELECT c.*, (SELECT count(*) FROM image_files i WHERE i.path = 'file:/data/imgsets/' || c.cp) > 0 AS has_file,
             min(line_no) OVER (PARTITION BY manifest, cp, cl) AS first_line FROM c),
t AS (SELECT DISTINCT cl AS tl FROM c WHERE split = 'train' AND cl IS NOT NULL),
r AS (
  SELECT manifest, line_no, path, label,
    CASE WHEN path IS NULL THEN 'null_path'
         WHEN label IS NULL THEN 'null_label'
         WHEN NOT has_file THEN 'no_file'
         WHEN line_no > first_line THEN 'repeat'
         WHEN cl NOT IN (SELECT tl FROM t) THEN 'label_not_in_train'
         WHEN cl <> regexp_extract(cp, '(?:^|/)(?:train|val)/([^/]+)/', 1) THEN 'label_mismatch'
    END AS reason
  FROM f)
SELECT * FROM r WHERE reason IS NOT NULL
"""


def run_scan_labeled_folders(spark: SparkSession, data_dir: str, root: str = TRAIN_ROOT) -> DataFrame:
    """Images below the class folders of the train folder, labelled by class folder."""
    return scan_labeled_folders(read_table(spark, data_dir, "image_files"), root)


SCAN_LABELED_FOLDERS_SQL = f"""
SELECT path, split_part(substr(path, {len(TRAIN_ROOT) + 1}), '/', 1) AS label FROM image_files
WHERE starts_with(path, '{TRAIN_ROOT}') AND {_IS_IMAGE_SQL}
  AND strpos(substr(path, {len(TRAIN_ROOT) + 1}), '/') > 0
"""


def run_scan_image_files(spark: SparkSession, data_dir: str, folder: str = VAL_ROOT) -> DataFrame:
    """Images under the val folder at any depth, numbered by path."""
    return scan_image_files(read_table(spark, data_dir, "image_files"), folder)


SCAN_IMAGE_FILES_SQL = f"""
SELECT path, row_number() OVER (ORDER BY path) AS pos FROM image_files
WHERE starts_with(path, '{VAL_ROOT}') AND {_IS_IMAGE_SQL}
"""


def run_class_balance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Images per class in the train and val folders, with share and rank."""
    from visionframe.operators.quality import class_balance

    return class_balance(read_table(spark, data_dir, "image_files"), IMAGE_ROOT + "set_a/", ["train", "val"])


CLASS_BALANCE_REPORT_SQL = f"""
WITH c AS ({_CLASS_FILES_SQL}), g AS (SELECT folder, label, count(*) AS n FROM c GROUP BY ALL)
SELECT folder, label, n, n / sum(n) OVER (PARTITION BY folder) AS share,
       CAST(row_number() OVER (PARTITION BY folder ORDER BY n DESC, label) AS INTEGER) AS rank
FROM g
"""


def run_read_class_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class-list file as a class index."""
    from visionframe.sources.class_names import class_index_from_lines

    return class_index_from_lines(read_table(spark, data_dir, "class_names"))


READ_CLASS_NAMES_SQL = f"""
SELECT CAST(line_no - 1 AS INTEGER) AS label_idx, {_strip_sql('name')} AS label FROM class_names
WHERE NOT (line_no = (SELECT max(line_no) FROM class_names) AND name = '')
"""


def run_class_index_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class list against each stored head's label index, position by position."""
    from visionframe.sources.class_names import class_index_from_lines, compare_class_index

    listed = class_index_from_lines(read_table(spark, data_dir, "class_names"))
    heads = read_table(spark, data_dir, "model_heads")
    return compare_class_index(listed, heads)


CLASS_INDEX_CHECK_SQL = f"""
WITH f AS ({READ_CLASS_NAMES_SQL}),
h AS (SELECT DISTINCT model, class_idx, label FROM model_heads),
m AS (SELECT DISTINCT model FROM model_heads),
k AS (SELECT m.model, f.label_idx FROM m, f UNION SELECT model, class_idx FROM h)
SELECT k.model, k.label_idx, f.label AS file_label, h.label AS head_label,
       coalesce(f.label = h.label, false) AS agree
FROM k LEFT JOIN f ON f.label_idx = k.label_idx LEFT JOIN h ON h.model = k.model AND h.class_idx = k.label_idx
"""


def run_repair_manifest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifests rewritten with forward slashes to a new folder, then read back."""
    from visionframe.sources.manifest_files import read_repaired, write_repaired

    rows = read_table(spark, data_dir, "manifest_rows")
    out = fresh_work_dir(spark, "repair_manifest_paths")
    write_repaired(ops.normalize_paths(rows), out)
    return read_repaired(spark, out)


REPAIR_MANIFEST_PATHS_SQL = """
SELECT manifest, line_no, replace(path, '\\', '/') AS path, label, comment FROM manifest_rows
"""


def run_write_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """A split table written as one headed CSV per split, twice, then read back."""
    rows = read_table(spark, data_dir, "manifest_rows")
    table = rows.select(
        F.regexp_extract("manifest", r"([^/\\]*?)(\.[^./\\]*)?$", 1).alias("split"),
        strip_ws("path").alias("path"),
        strip_ws("label").alias("label"),
    )
    out = fresh_work_dir(spark, "write_manifests")
    write_split_manifests(table, out)
    write_split_manifests(table, out)
    return read_split_manifests(spark, out)


WRITE_MANIFESTS_SQL = f"""
SELECT {_SPLIT_SQL} AS split, {_strip_sql('path')} AS path, {_strip_sql('label')} AS label FROM manifest_rows
"""

