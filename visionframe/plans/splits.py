"""Split jobs: stratified hold-out, split preparation, incremental assignment and epoch order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visionframe.functions.paths import manifest_split
from visionframe.functions.randomness import draw_hash
from visionframe.operators import splits as ops
from visionframe.operators.ordering import rank_by_hash, rank_in_order
from visionframe.plans.manifests import _IS_IMAGE_SQL, _SPLIT_SQL
from visionframe.session import fresh_work_dir
from visionframe.sources.listing import scan_labeled_folders
from visionframe.sources.split_tables import append_new_assignments, read_assignments
from visionframe.sources.tables import IMAGE_ROOT, read_table

TREE = IMAGE_ROOT + "set_a/"
TRAIN_ROOT = TREE + "train/"
INCREMENTAL_CUTOFF = "2026-01-01 00:00:00"


def run_stratified_split(spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Exact stratified 10% validation hold-out of the train folder."""
    train = scan_labeled_folders(read_table(spark, data_dir, "image_files"), TRAIN_ROOT)
    return ops.stratified_split(train, fraction=fraction, seed=seed).select("path", "label", "split")


def _scan_sql(root: str) -> str:
    off = len(root) + 1
    return f"""
SELECT path, split_part(substr(path, {off}), '/', 1) AS label FROM image_files
WHERE starts_with(path, '{root}') AND {_IS_IMAGE_SQL} AND strpos(substr(path, {off}), '/') > 0
"""


def _stratified_sql(scan: str, seed: int = 42, fraction: float = 0.1) -> str:
    return f"""
WITH s AS ({scan}),
sz AS (SELECT count(*) AS n_all, CAST(ceil({fraction}::DOUBLE * count(*)) AS BIGINT) AS n_val FROM s),
c AS (SELECT label, count(*) AS nc FROM s GROUP BY label),
q AS (SELECT label, nc, (nc * (n_all - n_val)) // n_all AS fl, (nc * (n_all - n_val)) % n_all AS rem,
             n_all - n_val AS n_train FROM c, sz),
q2 AS (SELECT label, nc, fl + CASE WHEN row_number() OVER (ORDER BY rem DESC, label)
                                      <= n_train - (SELECT sum(fl) FROM q) THEN 1 ELSE 0 END AS ntr FROM q),
r AS (SELECT path, label,
             row_number() OVER (PARTITION BY label ORDER BY md5('{seed}:' || path), path) - 1 AS pos FROM s)
SELECT r.path, r.label, CASE WHEN r.pos < q2.nc - q2.ntr THEN 'val' ELSE 'train' END AS split
FROM r JOIN q2 USING (label)
"""


STRATIFIED_SPLIT_SQL = _stratified_sql(_scan_sql(TRAIN_ROOT))


def run_prepare_splits(
    spark: SparkSession, data_dir: str, classes: str | None = None, fraction: float = 0.1, seed: int = 42
) -> DataFrame:
    """Train, val and test manifests from the image tree, written as headed CSV and read back.

    A report with the rows per split and the number of distinct training
    labels is written beside them.
    """
    from visionframe.sources.manifest_files import read_split_manifests, write_split_manifests

    files = read_table(spark, data_dir, "image_files")
    splits = ops.prepare_splits(files, TREE, classes=classes, fraction=fraction, seed=seed, base=IMAGE_ROOT)
    out = fresh_work_dir(spark, "prepare_splits")
    write_split_manifests(splits, f"{out}/manifests")
    ops.split_report(splits).write.json(f"{out}/report")
    return read_split_manifests(spark, f"{out}/manifests").select("path", "label", "split")


PREPARE_SPLITS_SQL = f"""
WITH t AS ({_stratified_sql(_scan_sql(TRAIN_ROOT))}),
v AS ({_scan_sql(TREE + "val/")})
SELECT substr(path, {len(IMAGE_ROOT) + 1}) AS path, label, split FROM t
UNION ALL SELECT substr(path, {len(IMAGE_ROOT) + 1}), label, 'test' FROM v
"""


def run_build_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Images per split and class after preparing the splits with defaults.

    The counts follow the quota rule even where a class has a single file,
    so this report also describes trees that the strict split rejects.
    """
    return ops.planned_counts(read_table(spark, data_dir, "image_files"), TREE)


BUILD_SPLITS_SQL = f"""
SELECT split, label, count(*) AS n FROM ({PREPARE_SPLITS_SQL}) GROUP BY split, label
"""


def run_incremental_split_assignment(
    spark: SparkSession, data_dir: str, cutoff: str = INCREMENTAL_CUTOFF, fraction: float = 0.1, seed: int = 42
) -> DataFrame:
    """Split files before the cutoff exactly, then append draws for later files to the split table."""
    files = read_table(spark, data_dir, "image_files")
    train = scan_labeled_folders(files, TRAIN_ROOT).join(
        files.select("path", "modification_time"), "path", "inner"
    )
    assigned = ops.incremental_split(train, cutoff, fraction=fraction, seed=seed)
    table = fresh_work_dir(spark, "incremental_split_assignment")
    append_new_assignments(spark, table, assigned.where(~F.col("is_new")))
    append_new_assignments(spark, table, assigned.where(F.col("is_new")))
    return read_assignments(spark, table)


def _incremental_sql() -> str:
    scan = _scan_sql(TRAIN_ROOT).replace("SELECT path,", "SELECT path, modification_time,", 1)
    old = _stratified_sql(
        f"SELECT path, label FROM ({scan}) WHERE modification_time < TIMESTAMPTZ '{INCREMENTAL_CUTOFF}+00'"
    )
    return f"""
WITH o AS ({old})
SELECT path, label, split, false AS is_new FROM o
UNION ALL
SELECT path, label,
  CASE WHEN ('0x' || substr(md5('42:' || path), 1, 13))::BIGINT / 4503599627370496.0 < 0.1 THEN 'val' ELSE 'train' END,
  true
FROM ({scan}) WHERE modification_time >= TIMESTAMPTZ '{INCREMENTAL_CUTOFF}+00'
"""


INCREMENTAL_SPLIT_ASSIGNMENT_SQL = _incremental_sql()


def epoch_order(rows: DataFrame, key_cols: list[str], epochs: int, seed: int, shuffle: bool = True) -> DataFrame:
    """One row per input row and epoch 1..epochs with ``pos``, its place in that epoch's order.

    Training rows (``shuffle``) get a new seeded permutation each epoch, from
    ``md5(seed:epoch:shuffle:key)``; evaluation rows keep key order in every
    epoch.
    """
    epoch_numbers = F.explode(F.sequence(F.lit(1), F.lit(epochs)))
    if not shuffle:
        return rank_in_order(rows, key_cols, out_col="pos").withColumn("epoch", epoch_numbers)
    per_epoch = rows.withColumn("epoch", epoch_numbers)
    keyed = per_epoch.withColumn("_order", draw_hash(seed, F.col("epoch"), "shuffle", *[F.col(k) for k in key_cols]))
    return rank_by_hash(keyed, "_order", key_cols, ["epoch"], out_col="pos").drop("_order")


def run_shuffle_epoch(spark: SparkSession, data_dir: str, seed: int = 42, epochs: int = 3) -> DataFrame:
    """A seeded order of the training manifest rows for each of 3 epochs."""
    rows = read_table(spark, data_dir, "manifest_rows")
    train = rows.where(manifest_split("manifest") == "train").select("manifest", "line_no")
    return epoch_order(train, ["manifest", "line_no"], epochs, seed).select("manifest", "line_no", "epoch", "pos")


SHUFFLE_EPOCH_SQL = f"""
WITH t AS (SELECT manifest, line_no, e AS epoch FROM manifest_rows, range(1, 4) r(e) WHERE {_SPLIT_SQL} = 'train')
SELECT manifest, line_no, CAST(epoch AS INTEGER) AS epoch,
  row_number() OVER (PARTITION BY epoch ORDER BY md5('42:' || epoch || ':shuffle:' || manifest || ':' || line_no),
                     manifest, line_no) - 1 AS pos
FROM t
"""
