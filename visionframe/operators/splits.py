"""Exact, seeded, stratified train/validation splits and split preparation.

The hold-out has an exact size and keeps class proportions:

1. With N rows and fraction f, ``n_val = ceil(f * N)`` in double arithmetic
   and ``n_train = N - n_val``.
2. Class c with n_c rows gets ``floor(n_c * n_train / N)`` training places;
   the places left over go one each to the classes with the largest
   remainders, ties to the smaller label in code-point order.
3. The other rows of each class are its validation quota: the rows that come
   first in the order of ``md5(seed:key)``.

Quotas are computed on the per-class count table (one row per class).  Row
ranks within a class use :func:`rank_by_hash`, so a class holding a third of
all rows is still ranked by many tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visionframe.functions.paths import relative_to
from visionframe.functions.randomness import draw_hash, hash_to_uniform
from visionframe.operators.manifest import parse_class_list
from visionframe.operators.ordering import rank_by_hash
from visionframe.sources.listing import scan_labeled_folders


class SplitError(ValueError):
    """The input cannot be split as asked."""


def class_quotas(counts: DataFrame, n_total: int, n_train: int) -> DataFrame:
    """Per class: ``n`` rows, ``n_train_c`` training places and ``n_val_c`` validation rows.

    The left-over places and the remainder order are windows over the count
    table itself (one row per class), so no driver round trip is needed.
    """
    # Decimals hold the product of two row counts exactly, however many rows a class has.
    product = f"CAST(n AS DECIMAL(18, 0)) * CAST({n_train} AS DECIMAL(18, 0))"
    total = f"CAST({n_total} AS DECIMAL(18, 0))"
    base = counts.withColumns({"_floor": F.expr(f"({product}) div {total}"), "_rem": F.expr(f"({product}) % {total}")})
    everything = Window.partitionBy()
    order = Window.orderBy(F.col("_rem").desc(), F.col("label"))
    leftover = F.lit(n_train) - F.sum("_floor").over(everything)
    return (
        base.withColumn("_leftover", leftover)
        .withColumn("_place", F.row_number().over(order))
        .withColumn("n_train_c", F.col("_floor") + F.when(F.col("_place") <= F.col("_leftover"), 1).otherwise(0))
        .withColumn("n_val_c", F.col("n") - F.col("n_train_c"))
        .select("label", "n", "n_train_c", "n_val_c")
    )


def split_sizes(n_total: int, fraction: float) -> tuple[int, int]:
    """``(n_train, n_val)`` for ``n_total`` rows and hold-out ``fraction``."""
    n_val = math.ceil(float(fraction) * float(n_total))
    return n_total - n_val, n_val


def stratified_split(
    rows: DataFrame,
    fraction: float = 0.1,
    seed: int = 42,
    key: str = "path",
    label: str = "label",
    hex_digits: int = 3,
    check_classes: bool = True,
    check_sides: bool = True,
) -> DataFrame:
    """Add ``split`` (``train`` or ``val``) to ``rows`` with an exact stratified hold-out.

    Errors: fraction outside (0, 1); a null or repeated key; and, with
    ``check_classes``, a class with fewer than 2 rows or, with ``check_sides``
    too, either side with fewer rows than there are classes.  Without ``check_classes`` the quota
    rule still applies, so a one-row class may keep its row in train.
    """
    if not 0.0 < float(fraction) < 1.0:
        raise SplitError(f"fraction must lie in (0, 1), got {fraction}")
    keyed = rows.withColumnRenamed(label, "label") if label != "label" else rows
    stats = keyed.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct(F.col(key)).alias("n_keys"),
        F.count(F.col(key)).alias("n_nonnull"),
    ).first()
    n_total = stats["n"]
    if stats["n_nonnull"] != n_total:
        raise SplitError(f"null key in column {key!r}")
    if stats["n_keys"] != n_total:
        raise SplitError(f"repeated key in column {key!r}")
    counts = keyed.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    shape = counts.agg(
        F.count(F.lit(1)).alias("n_classes"),
        F.slice(F.array_sort(F.collect_list(F.when(F.col("n") < 2, F.col("label")))), 1, 10).alias("small"),
    ).first()
    n_classes = shape["n_classes"]
    if check_classes and shape["small"]:
        raise SplitError(f"classes with fewer than 2 rows: {list(shape['small'])}")
    n_train, n_val = split_sizes(n_total, fraction)
    if check_classes and check_sides and (n_train < n_classes or n_val < n_classes):
        raise SplitError(
            f"{n_train} training and {n_val} validation rows cannot hold {n_classes} classes each"
        )
    quotas = class_quotas(counts, n_total, n_train).select("label", "n_val_c")
    hashed = keyed.withColumn("_split_hash", draw_hash(seed, F.col(key)))
    ranked = rank_by_hash(hashed, "_split_hash", [key], ["label"], out_col="_class_pos", hex_digits=hex_digits)
    out = ranked.join(quotas, on="label", how="inner").withColumn(
        "split", F.when(F.col("_class_pos") < F.col("n_val_c"), "val").otherwise("train")
    )
    out = out.drop("_split_hash", "_class_pos", "n_val_c")
    return out.withColumnRenamed("label", label) if label != "label" else out


def prepare_splits(
    files: DataFrame,
    root: str,
    classes: str | None = None,
    fraction: float = 0.1,
    seed: int = 42,
    train_folder: str = "train",
    test_folder: str = "val",
    check_classes: bool = True,
    base: str | None = None,
) -> DataFrame:
    """Turn a labelled image tree into ``path, label, split`` rows.

    Folder ``train_folder`` is split into train and val by
    :func:`stratified_split`; folder ``test_folder`` becomes the test split.
    ``path`` is relative to ``base``, by default ``root``.  Either folder yielding no image, before
    or after the class filter, is an error.
    """
    train = scan_labeled_folders(files, f"{root}{train_folder}/")
    test = scan_labeled_folders(files, f"{root}{test_folder}/")
    for name, part in ((train_folder, train), (test_folder, test)):
        if part.isEmpty():
            raise SplitError(f"folder {name!r} yields no image")
    items = parse_class_list(classes)
    if items:
        train = train.where(F.col("label").isin(*items))
        test = test.where(F.col("label").isin(*items))
        for name, part in ((train_folder, train), (test_folder, test)):
            if part.isEmpty():
                raise SplitError(f"folder {name!r} yields no image of classes {items!r}")
    split_train = stratified_split(train, fraction=fraction, seed=seed, check_classes=check_classes, check_sides=False)
    test_rows = test.withColumn("split", F.lit("test"))
    both = split_train.unionByName(test_rows)
    return both.select(relative_to("path", base or root).alias("path"), "label", "split")


def planned_counts(
    files: DataFrame, root: str, fraction: float = 0.1, train_folder: str = "train", test_folder: str = "val"
) -> DataFrame:
    """``split, label, n`` of what :func:`prepare_splits` gives, from the files' numbers per class alone."""
    counts = []
    for folder in (train_folder, test_folder):
        counted = scan_labeled_folders(files, f"{root}{folder}/").groupBy("label").agg(F.count(F.lit(1)).alias("n"))
        counts.append(counted.checkpoint(eager=True))
        if counts[-1].isEmpty():
            raise SplitError(f"folder {folder!r} yields no image")
    train, test = counts
    total = train.agg(F.sum("n")).first()[0]
    quotas = class_quotas(train, total, split_sizes(total, fraction)[0])
    sides = F.array(*[F.struct(F.lit(split).alias("split"), F.col(c).alias("n")) for split, c in (("train", "n_train_c"), ("val", "n_val_c"))])
    parts = quotas.select("label", F.inline(sides)).select("split", "label", F.col("n").cast("long").alias("n")).where("n > 0")
    return parts.unionByName(test.select(F.lit("test").alias("split"), "label", "n"))


def split_report(splits: DataFrame) -> DataFrame:
    """Rows per split, with the number of distinct training labels repeated on each row."""
    n_train_labels = splits.where(F.col("split") == "train").agg(F.count_distinct("label")).first()[0]
    per_split = splits.groupBy("split").agg(F.count(F.lit(1)).alias("n_rows"))
    return per_split.withColumn("n_train_labels", F.lit(n_train_labels))


def incremental_split(
    train_files: DataFrame,
    cutoff,
    fraction: float = 0.1,
    seed: int = 42,
    time_col: str = "modification_time",
) -> DataFrame:
    """Split files before ``cutoff`` exactly; give each later file val with probability ``fraction``.

    A cutoff given as text is in UTC.  Later files are drawn one by one from ``md5(seed:path)``, so adding files
    never moves a file already assigned.  Returns ``path, label, split, is_new``.
    """
    cut = F.lit(f"{cutoff}+00:00" if isinstance(cutoff, str) else cutoff).cast("timestamp")
    old = train_files.where(F.col(time_col) < cut).select("path", "label")
    new = train_files.where(F.col(time_col) >= cut).select("path", "label")
    old_split = stratified_split(old, fraction=fraction, seed=seed, check_classes=False).withColumn(
        "is_new", F.lit(False)
    )
    new_split = new.withColumn(
        "split",
        F.when(hash_to_uniform(draw_hash(seed, F.col("path"))) < F.lit(float(fraction)), "val").otherwise("train"),
    ).withColumn("is_new", F.lit(True))
    return old_split.select("path", "label", "split", "is_new").unionByName(new_split)
