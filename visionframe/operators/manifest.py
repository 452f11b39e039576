"""Operators on split manifests: cleaning, filtering, checking and joining to files.

A manifest table has one row per CSV data line: ``manifest`` (file name,
whose stem is the split), ``line_no``, ``path``, ``label`` and optional extra
columns.  Paths are relative to an image root, may use backslashes and may
carry white space; labels may carry white space.  Everything here is built
from Spark expressions, joins and aggregations; nothing is collected.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visionframe.functions.paths import (
    clean_path,
    file_name,
    forward_slashes,
    is_image_path,
    manifest_split,
    split_folder_and_class,
    starts_with,
    strip_ws,
)
from visionframe.session import checkpoint_root


class ManifestError(ValueError):
    """A manifest row would stop a run (null field, missing file, unknown label)."""


def _describe_rows(rows: DataFrame, limit: int = 20) -> str:
    sample = rows.select("manifest", "line_no").orderBy("manifest", "line_no").limit(limit).collect()
    return ", ".join(f"{r['manifest']}:{r['line_no']}" for r in sample)


def with_clean_fields(rows: DataFrame) -> DataFrame:
    """Add ``split`` (file stem), ``clean_path`` and ``clean_label``."""
    return rows.withColumns(
        {
            "split": manifest_split("manifest"),
            "clean_path": clean_path("path"),
            "clean_label": strip_ws("label"),
        }
    )


def normalize_paths(rows: DataFrame) -> DataFrame:
    """Replace every backslash in ``path`` by a forward slash; nothing else changes."""
    return rows.withColumn("path", forward_slashes("path"))


def read_manifest(rows: DataFrame, manifest: str | None = None, strict: bool = False) -> DataFrame:
    """Rows of one manifest (of all when ``manifest`` is None), path and label stripped.

    A null path or label is an empty field and is read as empty text.  With
    ``strict``, a row with an empty field is an error that names its manifest
    and line; :func:`empty_field_rows` lists such rows.
    """
    picked = rows if manifest is None else rows.where(F.col("manifest") == manifest)
    out = picked.select(
        "manifest", "line_no", *[F.coalesce(strip_ws(c), F.lit("")).alias(c) for c in ("path", "label")]
    )
    if strict and not (bad := empty_field_rows(out)).isEmpty():
        raise ManifestError(f"empty path or label at {_describe_rows(bad)}")
    return out


def empty_field_rows(read: DataFrame) -> DataFrame:
    """Manifest and line of the rows from :func:`read_manifest` whose path or label is empty."""
    return read.where((F.col("path") == "") | (F.col("label") == "")).select("manifest", "line_no")


def filter_classes(rows: DataFrame, classes: str | Iterable[str] | None, strict: bool = True) -> DataFrame:
    """Keep rows whose stripped label is one of ``classes`` (a comma list or an iterable).

    Items are stripped and empty items dropped; a list that is blank after
    that keeps every row with a label.  Case matters.  With ``strict``, a
    filter that keeps no row is an error.
    """
    items = parse_class_list(classes)
    out = rows.withColumn("label", strip_ws("label")).where(F.col("label").isNotNull())
    if items:
        out = out.where(F.col("label").isin(*items))
    if strict and out.isEmpty():
        raise ManifestError(f"the class filter {items!r} keeps no row")
    return out


def parse_class_list(classes: str | Iterable[str] | None) -> list[str]:
    """Split a comma list, strip the items and drop empty ones."""
    if classes is None:
        return []
    parts = classes.split(",") if isinstance(classes, str) else list(classes)
    return [p.strip() for p in parts if p is not None and p.strip()]


def resolve_paths(rows: DataFrame, root: str) -> DataFrame:
    """Add ``full_path`` (under ``root`` unless already absolute) and ``file_name``."""
    cpath = clean_path("path")
    absolute = cpath.startswith("/") | cpath.rlike(r"^[A-Za-z][A-Za-z0-9+.\-]*:")
    relative = F.regexp_replace(cpath, r"^(\./)+", "")
    return rows.where(F.col("path").isNotNull()).withColumns(
        {
            "full_path": F.when(absolute, cpath).otherwise(F.concat(F.lit(root), relative)),
            "file_name": file_name(cpath),
        }
    )


def split_summary(rows: DataFrame) -> DataFrame:
    """Rows and distinct stripped labels per split (repeats count as rows)."""
    return (
        rows.withColumn("split", manifest_split("manifest"))
        .groupBy("split")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct(strip_ws("label")).alias("n_labels"))
    )


def assign_batches(rows: DataFrame, batch_size: int) -> DataFrame:
    """Cut each manifest, in line order, into batches of ``batch_size``; the last may be short."""
    if batch_size < 1:
        raise ValueError("batch_size must be at least 1")
    zero_based = F.col("line_no").cast("long") - 1
    return rows.select(
        "manifest",
        "line_no",
        F.floor(zero_based / batch_size).cast("long").alias("batch_id"),
        F.pmod(zero_based, F.lit(batch_size)).cast("int").alias("pos_in_batch"),
    )


def attach_images(rows: DataFrame, files: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Join manifest rows to their files' bytes.

    Returns ``(attached, missing)``.  ``attached`` has one row per manifest
    row whose file exists (repeated rows stay repeated); ``missing`` lists
    the manifest rows that name no file.  Paths match byte for byte after
    cleaning, so spaces, ``+``, ``%`` and non-ASCII letters are kept.
    """
    clean = (
        rows.where(F.col("path").isNotNull() & F.col("label").isNotNull())
        .select(
            "manifest",
            "line_no",
            clean_path("path").alias("path"),
            strip_ws("label").alias("label"),
        )
        .withColumn("_file_path", F.concat(F.lit(root), F.col("path")))
    )
    file_side = files.select(F.col("path").alias("_file_path"), "length", "content")
    attached = clean.join(file_side, on="_file_path", how="inner").drop("_file_path")
    missing = clean.join(file_side.select("_file_path"), on="_file_path", how="left_anti").drop("_file_path")
    return attached, missing


def require_files(missing: DataFrame) -> None:
    """Fail when any manifest row names no file, listing the first offenders."""
    if not missing.isEmpty():
        raise ManifestError(f"manifest rows name missing files: {_describe_rows(missing)}")


def unlisted_images(
    files: DataFrame, rows: DataFrame, root: str, tree: str, folders: Iterable[str]
) -> DataFrame:
    """Image files in class folders of ``tree``/<folder>/ that no manifest row names.

    Manifest paths are relative to ``root``; ``tree`` is the folder holding
    the split folders.
    """
    cands = class_folder_images(files, tree, folders)
    named = rows.where(F.col("path").isNotNull()).select(
        F.concat(F.lit(root), clean_path("path")).alias("path")
    )
    return cands.join(named, on="path", how="left_anti").select("path", "folder", "label")


def class_folder_images(files: DataFrame, root: str, folders: Iterable[str]) -> DataFrame:
    """Image files that lie inside a class folder of one of ``root``/<folder>/.

    Adds ``folder`` and ``label`` (the first folder below the split folder).
    """
    folders = list(folders)
    folder, label = split_folder_and_class("path", root)
    return (
        files.where(starts_with("path", root) & is_image_path("path"))
        .withColumns({"folder": folder, "label": label})
        .where(F.col("folder").isin(*folders) & F.col("label").isNotNull())
    )


def merge_manifests(rows: DataFrame) -> DataFrame:
    """One row per clean path: lines naming it, sorted distinct splits and labels, conflict flag."""
    clean = with_clean_fields(rows.where(F.col("path").isNotNull()))
    return (
        clean.groupBy(F.col("clean_path").alias("path"))
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.array_sort(F.collect_set("split")).alias("splits"),
            F.array_sort(F.collect_set("clean_label")).alias("labels"),
        )
        .withColumn("conflict", (F.size("splits") > 1) | (F.size("labels") > 1))
    )


REASONS = ("null_path", "null_label", "no_file", "repeat", "label_not_in_train", "label_mismatch")
"""Manifest check rules, in the order they are tried."""


def check_manifests(rows: DataFrame, files: DataFrame, root: str) -> DataFrame:
    """Every manifest row with ``reason``: the first rule it fails, or null when it passes.

    Repeats are found with a grouped minimum and a join rather than a
    window, so one line repeated a million times is still spread over tasks.
    """
    clean = with_clean_fields(rows)
    file_paths = files.select(F.col("path").alias("_file_path")).withColumn("_has_file", F.lit(True))
    with_file = clean.withColumn("_file_path", F.concat(F.lit(root), F.col("clean_path"))).join(
        file_paths, on="_file_path", how="left"
    )
    first_line = clean.groupBy("manifest", "clean_path", "clean_label").agg(
        F.min("line_no").alias("_first_line")
    )
    with_first = with_file.join(
        first_line, on=["manifest", "clean_path", "clean_label"], how="left"
    )
    train_labels = (
        clean.where((F.col("split") == "train") & F.col("clean_label").isNotNull())
        .select(F.col("clean_label").alias("_train_label"))
        .distinct()
        .withColumn("_in_train", F.lit(True))
    )
    with_train = with_first.join(
        train_labels, with_first["clean_label"] == train_labels["_train_label"], how="left"
    )
    path_class = F.regexp_extract(F.col("clean_path"), r"(?:^|/)(?:train|val)/([^/]+)/", 1)
    reason = (
        F.when(F.col("path").isNull(), "null_path")
        .when(F.col("label").isNull(), "null_label")
        .when(F.col("_has_file").isNull(), "no_file")
        .when(F.col("line_no") > F.col("_first_line"), "repeat")
        .when(F.col("_in_train").isNull(), "label_not_in_train")
        .when(F.col("clean_label") != path_class, "label_mismatch")
    )
    return with_train.select(
        "manifest", "line_no", "path", "label", "split", "clean_path", "clean_label",
        reason.alias("reason"),
    )


def validate_manifests(rows: DataFrame, files: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Split manifest rows into ``(good, quarantined)``.

    ``good`` holds clean ``split, path, label`` rows ready to write as
    manifests; ``quarantined`` holds ``manifest, line_no, path, label,
    reason`` for each failing row.
    """
    checkpoint_root(rows.sparkSession)
    checked = check_manifests(rows, files, root).checkpoint(eager=True)
    good = checked.where(F.col("reason").isNull()).select(
        "manifest", "line_no", "split", F.col("clean_path").alias("path"), F.col("clean_label").alias("label")
    )
    bad = checked.where(F.col("reason").isNotNull()).select("manifest", "line_no", "path", "label", "reason")
    return good, bad
