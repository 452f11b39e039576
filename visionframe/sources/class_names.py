"""Class-list files: one class name per line, the line position being the class index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visionframe.functions.paths import strip_ws


class ClassIndexError(ValueError):
    """A class list disagrees with a model's label index."""


def read_class_names_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a class-list text file into ``line_no, name`` rows (one file is one small task)."""
    whole = spark.read.text(path, wholetext=True)
    return whole.select(F.posexplode(F.split(F.col("value"), "\n")).alias("pos", "name")).select(
        (F.col("pos") + 1).cast("int").alias("line_no"), F.regexp_replace("name", "\r$", "").alias("name")
    )


def class_index_from_lines(lines: DataFrame) -> DataFrame:
    """``label_idx, label`` from class-list lines; a single final empty line is dropped.

    Blank lines inside the file keep their position and give empty labels.
    The last line number is a scalar subquery, evaluated once and inlined.
    """
    last = lines.select(F.max("line_no")).scalar()
    kept = lines.where(~((F.col("line_no") == last) & (F.col("name") == "")))
    return kept.select((F.col("line_no") - 1).cast("int").alias("label_idx"), strip_ws("name").alias("label"))


def compare_class_index(listed: DataFrame, heads: DataFrame) -> DataFrame:
    """Per model and position: the listed label, the head's label and whether they agree.

    The class list (one entry per class) becomes a single array through a
    scalar subquery, and every distinct model explodes it, so the
    model-by-position grid is generated without a join.
    """
    head_idx = heads.select(
        "model", F.col("class_idx").alias("label_idx"), F.col("label").alias("head_label")
    ).distinct()
    listed_array = listed.select(F.collect_list(F.struct("label_idx", "label"))).scalar()
    per_model = (
        heads.select("model")
        .distinct()
        .select("model", F.explode(listed_array).alias("_entry"))
        .select("model", "_entry.label_idx", F.col("_entry.label").alias("file_label"))
    )
    keys = per_model.select("model", "label_idx").unionByName(head_idx.select("model", "label_idx")).distinct()
    return (
        keys.join(per_model, ["model", "label_idx"], "left")
        .join(head_idx, ["model", "label_idx"], "left")
        .select(
            "model",
            "label_idx",
            "file_label",
            "head_label",
            F.coalesce(F.col("file_label") == F.col("head_label"), F.lit(False)).alias("agree"),
        )
    )


def require_agreement(check: DataFrame, model: str) -> None:
    """Fail when the class list disagrees with ``model``'s label index anywhere."""
    bad = check.where((F.col("model") == model) & ~F.col("agree")).orderBy("label_idx").limit(10).collect()
    if bad:
        raise ClassIndexError(
            f"class list disagrees with the label index of {model!r} at positions {[r['label_idx'] for r in bad]}"
        )
