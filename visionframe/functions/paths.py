"""Column expressions for file paths, labels and extensions.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

IMAGE_EXTENSIONS = ("jpg", "jpeg", "png", "bmp", "webp")
"""File extensions treated as images, compared in lower case."""

WHITESPACE_CLASS = r"[\t\n\x0B\f\r\x{85}\p{Z}]"
"""Unicode white space: the ASCII controls tab to carriage return, NEL and every separator."""

_STRIP_PATTERN = rf"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove Unicode white space at both ends; inner spaces are kept. Null stays null."""
    return F.regexp_replace(_col(c), _STRIP_PATTERN, "")


def forward_slashes(c) -> Column:
    """Replace every backslash by a forward slash. Null stays null."""
    return F.translate(_col(c), "\\", "/")


def clean_path(c) -> Column:
    """Manifest path as used for lookups: forward slashes, white space stripped."""
    return strip_ws(forward_slashes(c))


def file_name(c) -> Column:
    """Text after the last slash."""
    return F.regexp_extract(_col(c), r"([^/]*)$", 1)


def extension(c) -> Column:
    """Lower-cased text after the last dot of the file name; empty when the name has no dot."""
    return F.lower(F.regexp_extract(_col(c), r"\.([^./]*)$", 1))


def is_image_path(c) -> Column:
    """True when the file name ends in an image extension, in any letter case."""
    return extension(c).isin(*IMAGE_EXTENSIONS)


def manifest_split(manifest) -> Column:
    """Split name of a manifest file: its stem (``splits_00/train.csv`` gives ``train``)."""
    return F.regexp_extract(_col(manifest), r"([^/\\]*?)(\.[^./\\]*)?$", 1)


def relative_to(c, root: str) -> Column:
    """Path with the literal prefix ``root`` removed (callers check the prefix first)."""
    return F.substring(_col(c), len(root) + 1, 1 << 30)


def starts_with(c, prefix: str) -> Column:
    return F.startswith(_col(c), F.lit(prefix))


def class_folder(c, root: str) -> Column:
    """First folder below ``root`` for a path under it, or null for a file directly in ``root``."""
    rest = relative_to(c, root)
    return F.when(F.instr(rest, "/") > 0, F.substring_index(rest, "/", 1))


def split_folder_and_class(c, root: str) -> tuple[Column, Column]:
    """For ``<root><folder>/<class>/...`` give (folder, class); class is null for loose files."""
    rest = relative_to(c, root)
    folder = F.substring_index(rest, "/", 1)
    below = F.substring(rest, F.length(folder) + 2, 1 << 30)
    label = F.when(F.instr(below, "/") > 0, F.substring_index(below, "/", 1))
    return folder, label
