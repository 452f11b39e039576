"""What jobs write beside their result, and the errors that stop them."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from visionframe.operators.images import ImageDecodeError
from visionframe.plans import checkpoints
from visionframe.sources.class_names import ClassIndexError
from visionframe.sources.manifest_files import read_split_manifests, write_split_manifests


def test_rewritten_splits_replace_earlier_ones(spark, tmp_path):
    table = spark.range(1000).selectExpr("if(id = 0, 'val', 'train') split", "concat('p', id) path", "'x' label")
    for n in (1000, 500):
        write_split_manifests(table.where(F.col("path") < f"p{n}") if n < 1000 else table, str(tmp_path / "s"))
    assert read_split_manifests(spark, str(tmp_path / "s")).count() == table.where("path < 'p500'").count()


def test_disagreeing_class_list_stops_scoring(spark, small_dir):
    features, heads = checkpoints._features(spark, small_dir), checkpoints._heads(spark, small_dir)
    own = heads.where("model = 'cnn_small'").select(F.col("class_idx").alias("label_idx"), "label")
    assert checkpoints.predict_records(features, heads, "cnn_small", "set_a/", class_list=own).count() > 0
    with pytest.raises(ClassIndexError):
        checkpoints.predict_records(features, heads, "cnn_small", "set_a/", class_list=own.withColumn("label", F.lower("label")))
