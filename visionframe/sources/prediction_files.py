"""Prediction outputs: top-k JSON records and a per-model predictions table.

Top-k records are JSON lines sorted by image path, with null fields kept.
The predictions table is Parquet partitioned by model.  Models are scored one
after the other, each by a job that reads only its features and commits its own
partition.  A stopped run resumes with the models that have no ``_SUCCESS``
marker, and scoring a model again replaces its partition, so no row is written
twice.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visionframe.operators import scoring as ops
from visionframe.sources.keyed_store import _fs

PREDICTION_SCHEMA = "image string, preds array<struct<label:string,prob:double>>"
SCORE_SCHEMA = "sample_id long, pred_idx int, pred_label string, top_prob double, loss double"


def write_predictions(records: DataFrame, out_dir: str) -> None:
    """Write ``image, preds`` records as JSON lines ordered by image."""
    records.orderBy("image").write.mode("overwrite").option("ignoreNullFields", "false").json(out_dir)


def read_predictions(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(PREDICTION_SCHEMA).option("mode", "FAILFAST").json(out_dir)


def _committed(spark: SparkSession, folder: str) -> bool:
    fs, path = _fs(spark, f"{folder}/_SUCCESS")
    return fs.exists(path)


def _partition(out_dir: str, model: str) -> str:
    """The model's partition folder; characters that paths reserve are written as %XX, as Spark reads them."""
    return f"{out_dir}/model=" + re.sub(r"""[\x00-\x1f\x7f"#%'*/:=?\\{}\[\]^]""", lambda c: f"%{ord(c[0]):02X}", model)


def score_into_table(
    spark: SparkSession, features: DataFrame, heads: DataFrame, out_dir: str, dim: int = 32
) -> list[str]:
    """Score the valid samples of every unfinished model into ``out_dir/model=<name>``.

    Returns the models scored by this call.  Repeated ``sample_id`` rows are
    scored once; the loss is null when the label is null or not in the head.
    """
    packed = ops.pack_heads(heads)
    models = sorted(r[0] for r in packed.select("model").collect())
    pending = [m for m in models if not _committed(spark, _partition(out_dir, m))]
    for model in pending:
        own = F.col("model") == model
        samples = ops.prepare_samples(features.where(own), dim).where("valid")
        scored = ops.with_outcomes(ops.linear_head_scores(samples, packed.where(own)))
        columns = ["sample_id", "pred_idx", "pred_label", "top_prob", "loss"]
        scored.select(*columns).write.mode("overwrite").parquet(_partition(out_dir, model))
    return pending


def read_scores(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the predictions table; ``model`` comes from the partition folders."""
    df = spark.read.schema(f"{SCORE_SCHEMA}, model string").option("basePath", out_dir).parquet(f"{out_dir}/model=*")
    return df.select("sample_id", F.col("model").cast("string"), "pred_idx", "pred_label", "top_prob", "loss")
