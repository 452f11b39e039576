"""Reading the input tables of a dataset folder.

A dataset folder holds one Parquet table per input: ``image_files`` (a
recursive file listing with bytes), ``manifest_rows`` (split CSV lines),
``class_names``, ``image_features``, ``model_heads``, ``train_runs`` and
``epoch_history``.  Reading goes through Spark's Parquet source, so column
pruning and filter pushdown reach the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

IMAGE_ROOT = "file:/data/imgsets/"
"""Root under which manifest paths are resolved in the dataset tables."""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of the dataset folder ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"
