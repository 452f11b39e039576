"""Listings of image files, and what they hold.

A listing has ``path, modification_time, length`` and optionally ``content``.
:func:`visionframe.sources.dataset_files.list_files` makes one of a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visionframe.functions.paths import class_folder, is_image_path, starts_with
from visionframe.operators.ordering import rank_in_order


def _as_folder(root: str) -> str:
    return root if root.endswith("/") else root + "/"


def scan_labeled_folders(files: DataFrame, root: str) -> DataFrame:
    """Images at any depth below a class folder of ``root``; ``label`` is that folder's name.

    Files directly in ``root`` have no class and are left out.
    """
    root = _as_folder(root)
    label = class_folder("path", root)
    return (
        files.where(starts_with("path", root) & is_image_path("path"))
        .select("path", label.alias("label"))
        .where(F.col("label").isNotNull())
    )


def scan_image_files(files: DataFrame, folder: str) -> DataFrame:
    """Images under ``folder`` at any depth, loose files included, with ``pos`` by path from 1."""
    folder = _as_folder(folder)
    images = files.where(starts_with("path", folder) & is_image_path("path")).select("path")
    return rank_in_order(images, ["path"], out_col="pos", start=1)
