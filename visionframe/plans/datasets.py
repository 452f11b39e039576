"""Jobs over whole datasets: loading them from plain files, releasing splits without copies, refreshing features."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visionframe.functions import vectors as V
from visionframe.functions.paths import clean_path, relative_to, strip_ws
from visionframe.operators.images import decode_attempts
from visionframe.operators.inference import pooled_statistics_backbone
from visionframe.operators.manifest import class_folder_images
from visionframe.operators.splits import SplitError, stratified_split
from visionframe.plans.inference import image_features
from visionframe.plans.scoring import FEATURE_DIM
from visionframe.session import fresh_work_dir
from visionframe.sources import dataset_files as df
from visionframe.sources.class_names import class_index_from_lines, read_class_names_file
from visionframe.sources.keyed_store import merge_into, read_current
from visionframe.sources.manifest_files import read_manifest_csv, write_split_manifests
from visionframe.sources.tables import IMAGE_ROOT, read_table

TREE = IMAGE_ROOT + "set_a/"


def export_dataset(spark: SparkSession, data_dir: str, root: str) -> None:
    """Lay a dataset's tables out as plain files below ``root``."""
    files, rows, names = (read_table(spark, data_dir, name) for name in ("image_files", "manifest_rows", "class_names"))
    df.write_files(files.select(relative_to("path", IMAGE_ROOT).alias("path"), "content"), root)
    df.write_manifest_files(rows, root)
    df.write_class_list(names, root)


def load_dataset_files(spark: SparkSession, root: str, problems_dir: str | None = None) -> DataFrame:
    """One row per CSV record below ``root``: ``manifest, path, label, label_idx, length``.

    Every ``.csv`` file is a manifest, and ``classes.txt`` is the class list.
    ``label_idx`` is null for labels that it lacks, ``length`` where there is no
    file.  Such records are also written to ``problems_dir``.
    """
    files = df.list_files(spark, root).checkpoint(eager=True)
    manifests = [r["path"] for r in files.where(F.col("path").endswith(".csv")).orderBy("path").collect()]
    records = None
    for manifest in manifests:
        read = read_manifest_csv(spark, root, manifest)
        records = read if records is None else records.unionByName(read)
    if records is None:
        return spark.createDataFrame([], "manifest string, path string, label string, label_idx int, length long")
    clean = records.select(
        "manifest", F.coalesce(clean_path("path"), F.lit("")).alias("path"), F.coalesce(strip_ws("label"), F.lit("")).alias("label")
    )
    index = class_index_from_lines(read_class_names_file(spark, f"{root}/{df.CLASS_LIST}")).where("label != ''")
    index = index.groupBy("label").agg(F.min("label_idx").alias("label_idx"))
    loaded = clean.join(F.broadcast(index), "label", "left").join(files.select("path", "length"), "path", "left")
    loaded = loaded.select("manifest", "path", "label", "label_idx", "length")
    if problems_dir is not None:
        reason = F.concat_ws(", ", F.when(F.col("length").isNull(), "no_file"), F.when(F.col("label_idx").isNull(), "no_label_index"))
        loaded.withColumn("reason", reason).where("reason != ''").write.json(problems_dir)
    return loaded


def run_load_dataset_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dataset written as plain files and loaded from these files alone."""
    out = fresh_work_dir(spark, "load_dataset_files")
    export_dataset(spark, data_dir, f"{out}/files")
    return load_dataset_files(spark, f"{out}/files", f"{out}/problems")


LOAD_DATASET_FILES_SQL = r"""
WITH m AS (SELECT manifest,
  coalesce(regexp_replace(replace(path, '\', '/'), '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') AS path,
  coalesce(regexp_replace(label, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') AS label FROM manifest_rows),
c AS (SELECT regexp_replace(name, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS label,
             CAST(min(line_no) - 1 AS INTEGER) AS label_idx FROM class_names GROUP BY 1)
SELECT m.manifest, m.path, m.label, CASE WHEN m.label != '' THEN c.label_idx END AS label_idx, f.length
FROM m LEFT JOIN c USING (label) LEFT JOIN image_files f ON f.path = 'file:/data/imgsets/' || m.path
"""


def release_pictures(files: DataFrame, fraction: float = 0.1, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Train, val and test rows that hold each picture once, and the files left out with the reason.

    Files with equal bytes are one picture.  It is left out if its files lie in
    folders of several classes.  Otherwise its first file of the val folder stays
    as a test image, or else its first file of the train folder, which is then
    split as :func:`visionframe.operators.splits.stratified_split` does.
    """
    images = class_folder_images(files, TREE, ["train", "val"])
    attempts = decode_attempts(images.withColumn("picture", F.sha2("content", 256)), keep=["folder", "label", "picture"])
    attempts = attempts.select("path", "folder", "label", "picture", "reason").checkpoint(eager=True)
    good = attempts.where("reason IS NULL")
    for folder in ("train", "val"):
        if good.where(F.col("folder") == folder).isEmpty():
            raise SplitError(f"folder {folder!r} yields no image")
    first = {folder: F.min(F.when(F.col("folder") == folder, F.col("path"))) for folder in ("train", "val")}
    pictures = good.groupBy("picture").agg(
        F.count("*").alias("n_files"), (F.min("label") != F.max("label")).alias("conflict"), F.min("label").alias("label"),
        F.coalesce(first["val"], first["train"]).alias("path"), first["val"].isNotNull().alias("tests"),
    ).checkpoint(eager=True)
    kept = pictures.where("NOT conflict").select("path", "label", "n_files", "tests")
    test = kept.where("tests").withColumn("split", F.lit("test"))
    train = kept.where("NOT tests")
    if not train.isEmpty():
        test = test.unionByName(stratified_split(train, fraction, seed, check_classes=False))
    why = F.when(F.col("reason").isNotNull(), "undecodable").when(F.col("conflict"), "conflicting_labels").when(F.col("kept") != F.col("path"), "copy")
    told = attempts.join(pictures.select("picture", "conflict", F.col("path").alias("kept")), "picture", "left")
    left_out = told.select(relative_to("path", IMAGE_ROOT).alias("path"), why.alias("reason")).where("reason IS NOT NULL")
    return test.select(relative_to("path", IMAGE_ROOT).alias("path"), "label", "split", "n_files"), left_out


def run_release_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split manifests of the image tree in which no picture occurs twice, written as CSV, with the files left out."""
    released, left_out = release_pictures(read_table(spark, data_dir, "image_files"))
    released, out = released.checkpoint(eager=True), fresh_work_dir(spark, "release_dataset")
    write_split_manifests(released, f"{out}/manifests")
    left_out.write.json(f"{out}/left_out")
    return released


MODELS = ("cnn_small", "cnn_base", "vit_tiny")
STORE_KEYS = ["path", "model"]
EXPORT_FILES = 100_000
"""About so many images are exported between two merges into the store; a restart goes on after the last merge."""


def stale_features(images: DataFrame, store: DataFrame, models: tuple[str, ...]) -> DataFrame:
    """``path, model, reason`` of all that is not up to date, with the ``last`` export's time.

    ``images`` has relative paths and ``modification_time``; ``store`` has one row
    per path and model, with ``extracted_at`` and ``vector``.
    """
    wanted = images.select("path", "modification_time", F.explode(F.array(*[F.lit(m) for m in models])).alias("model"))
    stored = store.where(F.col("model").isin(*models)).select(
        *STORE_KEYS, F.col("extracted_at").alias("last"), F.coalesce(V.is_finite_vector("vector", FEATURE_DIM), F.lit(False)).alias("usable")
    )
    reason = (
        F.when(F.col("modification_time").isNull(), "gone")
        .when(F.col("last").isNull(), "missing")
        .when(F.col("modification_time") > F.col("last"), "changed")
        .when(~F.col("usable"), "invalid")
    )
    return wanted.join(stored, STORE_KEYS, "full").select(*STORE_KEYS, reason.alias("reason"), "last").where("reason IS NOT NULL")


def _current(spark: SparkSession, store: str) -> DataFrame:
    return read_current(spark, store).where("NOT gone")


def refresh_features(
    spark: SparkSession, files: DataFrame, store: str, networks: dict[str, Callable], out_dir: str | None = None
) -> DataFrame:
    """Export what is missing, changed or badly exported in the feature store, and take out what is gone.

    Returns the work list: ``path, model, reason``.  ``store`` is a keyed table with
    ``path, model, extracted_at, sample_id, vector, gone``.  ``networks`` has the
    predict-function factory of each model.  Images that do not decode stay in the
    work list of the next run and are written to ``out_dir``.
    """
    images = class_folder_images(files, TREE, ["train", "val"]).withColumn("file", F.col("path"))
    images = images.withColumn("path", relative_to("path", IMAGE_ROOT))
    work = stale_features(images, _current(spark, store), tuple(networks)).checkpoint(eager=True)
    # A new row outranks the stored one even if its clock was ahead.
    after = F.greatest(F.current_timestamp(), F.col("modification_time"), F.col("last") + F.expr("INTERVAL 1 MICROSECOND"))
    empty = F.lit(None).cast("array<double>")
    gone = work.where("reason = 'gone'").withColumn("modification_time", F.lit(None).cast("timestamp"))
    removed = gone.select(*STORE_KEYS, after.alias("extracted_at"), F.lit(0).cast("long").alias("sample_id"), empty.alias("vector"), F.lit(True).alias("gone"))
    merge_into(spark, store, removed, STORE_KEYS, order_cols=["extracted_at", "sample_id"])
    for model, make_predict_fn in networks.items():
        listed = work.where((F.col("model") == model) & (F.col("reason") != "gone")).select("path", "last")
        parts = 1 + listed.count() // EXPORT_FILES
        for part in range(parts):
            chosen = listed.where(F.pmod(F.xxhash64("path"), F.lit(parts)) == part)
            todo = images.join(chosen, "path").select(F.col("file").alias("path"), "content", "modification_time", "last")
            told = image_features(todo, make_predict_fn, ["modification_time", "last"]).withColumn("path", relative_to("path", IMAGE_ROOT))
            new = told.select(
                "path", F.lit(model).alias("model"), after.alias("extracted_at"), F.xxhash64("path").alias("sample_id"),
                V.to_double_array("features").alias("vector"), F.lit(False).alias("gone"),
            )
            merge_into(spark, store, new, STORE_KEYS, order_cols=["extracted_at", "sample_id"])
    if out_dir is not None:
        stale_features(images, _current(spark, store), tuple(networks)).select(*STORE_KEYS).write.json(f"{out_dir}/not_decodable")
    return work.drop("last")


def feature_store(spark: SparkSession, features: DataFrame, store: str) -> None:
    """Fill a new feature store with exports; the newest of each path and model counts."""
    vector = V.to_double_array(V.first_token_vector("features", "tokens"))
    rows = features.select(*STORE_KEYS, "extracted_at", "sample_id", vector.alias("vector"), F.lit(False).alias("gone"))
    merge_into(spark, store, rows, STORE_KEYS, order_cols=["extracted_at", "sample_id"])


def run_refresh_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the exported features lack against the image tree; it is exported into a store of them, and the list returned."""
    out = fresh_work_dir(spark, "refresh_features")
    feature_store(spark, read_table(spark, data_dir, "image_features"), f"{out}/store")
    networks = {model: pooled_statistics_backbone for model in MODELS}
    return refresh_features(spark, read_table(spark, data_dir, "image_files"), f"{out}/store", networks, out)


REFRESH_FEATURES_SQL = """
WITH i AS (SELECT substr(path, 20) AS path, modification_time AS t, model FROM image_files, (VALUES ('cnn_small'), ('cnn_base'), ('vit_tiny')) v(model)
  WHERE regexp_matches(path, '^file:/data/imgsets/set_a/(train|val)/[^/]+/') AND regexp_matches(lower(path), '\\.(jpg|jpeg|png|bmp|webp)$')),
s AS (SELECT path, model, extracted_at, CAST(CASE WHEN features IS NOT NULL THEN features ELSE tokens[1] END AS DOUBLE[]) AS x FROM image_features
      QUALIFY row_number() OVER (PARTITION BY path, model ORDER BY extracted_at DESC, sample_id DESC) = 1),
r AS (SELECT coalesce(i.path, s.path) AS path, coalesce(i.model, s.model) AS model,
  CASE WHEN i.path IS NULL THEN 'gone' WHEN s.path IS NULL THEN 'missing' WHEN i.t > s.extracted_at THEN 'changed'
       WHEN x IS NULL OR len(x) != 32 OR list_bool_or(list_transform(x, lambda v: v IS NULL OR NOT isfinite(v))) THEN 'invalid' END AS reason
  FROM i FULL JOIN s ON i.path = s.path AND i.model = s.model)
SELECT * FROM r WHERE reason IS NOT NULL
"""
