"""End-to-end image jobs: backbone features, folder prediction from files, near duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visionframe.functions.paths import class_folder, file_name, starts_with
from visionframe.operators import images as img_ops
from visionframe.operators import scoring as score_ops
from visionframe.operators.inference import apply_model, pooled_statistics_backbone
from visionframe.operators.manifest import class_folder_images
from visionframe.operators.near_duplicates import hash_images, near_duplicate_report
from visionframe.operators.training import TrainConfig
from visionframe.plans.training import TrainingData, fit_and_test
from visionframe.session import fresh_work_dir
from visionframe.sources.model_tables import load_model_tables
from visionframe.sources.tables import IMAGE_ROOT, read_table

TREE = IMAGE_ROOT + "set_a/"
VAL_FOLDER = TREE + "val/"
BACKBONE = "pooled_statistics"
HEAD_TRAINING = TrainConfig(epochs=12, lr=0.01, patience=0)


class HeadError(ValueError):
    """A stored head was fitted on the features of another backbone."""


def image_features(files: DataFrame, make_predict_fn=pooled_statistics_backbone, keep: list[str] | None = None) -> DataFrame:
    """``path``, ``keep`` and the backbone's ``features`` of every decodable image file."""
    rows = img_ops.files_to_render(files, "eval", 224, keep=keep)
    return apply_model(rows, make_predict_fn, keep=["path", *(keep or [])], render=img_ops.rendered_file())


def run_apply_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backbone features (32 values) for every decodable image file, after the evaluation preset."""
    return image_features(read_table(spark, data_dir, "image_files"))


def fit_image_head(spark: SparkSession, files: DataFrame, out_dir: str) -> str:
    """Fit a head on the backbone's features of the labelled image tree; returns the folder it is stored in.

    A tenth of the train folder chooses the best epoch, and the val folder tests
    it; history and test reports are written beside the head.
    """
    labelled = class_folder_images(files, TREE, ["train", "val"])
    held_out = F.pmod(F.xxhash64("path"), F.lit(10)) == 0
    split = F.when(F.col("folder") == "val", "test").when(held_out, "val").otherwise("train")
    exported = image_features(labelled, keep=["folder", "label"]).checkpoint(eager=True)  # it is read more than once
    features = exported.select(
        F.xxhash64("path").alias("sample_id"), "path", F.lit(BACKBONE).alias("model"), split.alias("split"), "label",
        "features", F.lit(None).cast("array<array<float>>").alias("tokens"),
    )
    fit_and_test(spark, TrainingData(features, BACKBONE), BACKBONE, HEAD_TRAINING, out_dir, f"head-{BACKBONE}")
    return f"{out_dir}/head"


def load_head(spark: SparkSession, head_dir: str, backbone: str) -> tuple[DataFrame, bool]:
    """The stored head for features of ``backbone``, and whether it normalises vectors; another one is an error."""
    heads = load_model_tables(spark, head_dir, backbone)
    about = heads.select("model", "normalised").first()
    if about is None or about["model"] != backbone:
        raise HeadError(f"no head for features of {backbone!r} in {head_dir}: found {about and about['model']!r}")
    return heads, about["normalised"]


def predict_files(spark: SparkSession, files: DataFrame, head_dir: str, backbone: str = BACKBONE, k: int = 3) -> DataFrame:
    """Top-``k`` labels of image files by a stored head, which must belong to ``backbone``."""
    heads, normalised = load_head(spark, head_dir, backbone)
    samples = image_features(files).select(
        F.xxhash64("path").alias("sample_id"), "path", F.lit(backbone).alias("model"), F.lit(None).cast("string").alias("label"),
        F.col("features").cast("array<double>").alias("vector"), F.lit(True).alias("valid"),
    )
    scored = score_ops.linear_head_scores(samples, score_ops.pack_heads(heads), normalize=normalised)
    return score_ops.top_k_records(score_ops.with_outcomes(scored), k).select(
        F.col("path").alias("image"),
        file_name("path").alias("file_name"),
        F.col("preds")[0]["label"].alias("top_label"),
        F.col("preds")[0]["prob"].alias("top_prob"),
        "preds",
    )


def run_predict_images(spark: SparkSession, data_dir: str, folder: str = VAL_FOLDER, k: int = 3) -> DataFrame:
    """Top-k labels for every image file under a folder, by a head fitted on the train folder.

    Returns ``image, file_name, top_label, top_prob, preds``; an empty
    folder gives no rows.
    """
    files = read_table(spark, data_dir, "image_files")
    head = fit_image_head(spark, files, fresh_work_dir(spark, "predict_images"))
    return predict_files(spark, files.where(starts_with("path", folder)), head, k=k)


def run_near_duplicate_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of identical-looking images and pairs of near-identical ones, across classes and splits."""
    files = read_table(spark, data_dir, "image_files")
    images, _bad = img_ops.decode_images(files)
    labelled = images.withColumn("label", class_folder("path", TREE))
    return near_duplicate_report(hash_images(labelled, ["label"]))
