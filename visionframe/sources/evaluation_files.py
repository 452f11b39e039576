"""Evaluation outputs as headed CSV: model comparison, class report and confusion matrix.

Each output is one folder of CSV part files with a header.  Reading uses an
explicit schema, so numbers come back with their types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from visionframe.sources.manifest_files import CSV_READ_OPTIONS, CSV_WRITE_OPTIONS

COMPARISON_SCHEMA = "model string, accuracy double, f1_macro double, f1_weighted double"
REPORT_SCHEMA = (
    "model string, row string, label_idx int, precision double, recall double, f1 double, support long"
)
CONFUSION_SCHEMA = "model string, label_idx int, pred_idx int, n long"
REJECTED_SCHEMA = "sample_id long, model string, path string, reason string"


def _write(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path)


def write_comparison(df: DataFrame, out_dir: str) -> None:
    _write(df.select("model", "accuracy", "f1_macro", "f1_weighted"), f"{out_dir}/comparison")


def read_comparison(spark: SparkSession, out_dir: str) -> DataFrame:
    return _read(spark, f"{out_dir}/comparison", COMPARISON_SCHEMA)


def write_failed(df: DataFrame, out_dir: str) -> None:
    """Models left out of a comparison, with the reason."""
    _write(df.select("model", "reason"), f"{out_dir}/failed")


def read_failed(spark: SparkSession, out_dir: str) -> DataFrame:
    return _read(spark, f"{out_dir}/failed", "model string, reason string")


def write_report(df: DataFrame, out_dir: str) -> None:
    cols = ["model", "row", "label_idx", "precision", "recall", "f1", "support"]
    _write(df.select(*cols), f"{out_dir}/class_report")


def read_report(spark: SparkSession, out_dir: str) -> DataFrame:
    return _read(spark, f"{out_dir}/class_report", REPORT_SCHEMA)


def write_confusion(df: DataFrame, out_dir: str) -> None:
    _write(df.select("model", "label_idx", "pred_idx", "n"), f"{out_dir}/confusion_matrix")


def read_confusion(spark: SparkSession, out_dir: str) -> DataFrame:
    return _read(spark, f"{out_dir}/confusion_matrix", CONFUSION_SCHEMA)


def write_rejected(df: DataFrame, out_dir: str) -> None:
    _write(df.select("sample_id", "model", "path", "reason"), f"{out_dir}/rejected")


def read_rejected(spark: SparkSession, out_dir: str) -> DataFrame:
    return _read(spark, f"{out_dir}/rejected", REJECTED_SCHEMA)
