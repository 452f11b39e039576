"""Datasets as plain files: image folders, one CSV file per manifest, and a class list.

Spark writes part files with names of its own, hides files whose names start with
``_`` or ``.``, and drops empty ones.  Here tasks write and list files themselves,
under any name, through Arrow's file systems (local or shared folders, HDFS, S3 and
others by their URI).  Writing a file again replaces it, so a task that is repeated
does no harm.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visionframe.session import ship_package

CLASS_LIST = "classes.txt"
LISTING_DEPTH = 3
"""Folders this deep below the root are listed by a task each."""


def _opened(root: str):
    """The file system of ``root`` and its path there."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(root)


def write_files(files: DataFrame, root: str) -> int:
    """Write each row's ``content`` to ``path`` below ``root``; returns the number of files."""
    ship_package(files.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, base = _opened(root)
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                target = f"{base}/{path}"
                system.create_dir(posixpath.dirname(target), recursive=True)
                with system.open_output_stream(target) as out:
                    out.write(content or b"")
            yield pd.DataFrame({"n": [len(batch)]})

    return files.select("path", "content").mapInPandas(run, "n long").agg(F.sum("n")).first()[0] or 0


def write_lines(lines: DataFrame, root: str) -> None:
    """Write text files below ``root``: ``file, place, text`` rows, each ``text`` as it is, in order of ``place``.

    One task writes a file from its first line to its last and holds only a batch of lines.
    """
    ship_package(lines.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, base = _opened(root)
        name, out = None, None
        for batch in batches:
            for file, part in batch.groupby("file", sort=False):
                if file != name:
                    if out is not None:
                        out.close()
                    name = file
                    system.create_dir(posixpath.dirname(f"{base}/{file}"), recursive=True)
                    out = system.open_output_stream(f"{base}/{file}")
                out.write("".join(part["text"]).encode())
        if out is not None:
            out.close()
        yield pd.DataFrame({"done": [True]})

    ordered = lines.repartition("file").sortWithinPartitions("file", "place").select("file", "text")
    ordered.mapInPandas(run, "done boolean").count()


def csv_field(text: str) -> Column:
    """A CSV field: null is empty, and text with quotes, commas or line breaks, or without any character, is quoted."""
    quoted = F.concat(F.lit('"'), F.replace(F.col(text), F.lit('"'), F.lit('""')), F.lit('"'))
    plain = (F.col(text) != "") & ~F.col(text).rlike('[",\\r\\n]')
    return F.when(F.col(text).isNull(), "").when(plain, F.col(text)).otherwise(quoted)


def write_manifest_files(rows: DataFrame, root: str) -> None:
    """Write each ``manifest`` under its own name as a headed CSV file of ``path, label, comment`` in line order."""
    fields = [csv_field(c) for c in ("path", "label", "comment")]
    lines = rows.select(F.col("manifest").alias("file"), F.col("line_no").alias("place"), F.concat(F.concat_ws(",", *fields), F.lit("\n")).alias("text"))
    heads = rows.select(F.col("manifest").alias("file")).distinct().select("file", F.lit(0).alias("place"), F.lit("path,label,comment\n").alias("text"))
    write_lines(heads.unionByName(lines), root)


def write_class_list(names: DataFrame, root: str) -> None:
    """Write ``line_no, name`` as one text file in line order; the last line has no line break."""
    last = names.select(F.max("line_no")).scalar()
    text = F.concat("name", F.when(F.col("line_no") < last, "\n").otherwise(""))
    write_lines(names.select(F.lit(CLASS_LIST).alias("file"), F.col("line_no").alias("place"), text.alias("text")), root)


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """``path`` below ``root``, ``length`` and ``modification_time`` of every file, whatever its name."""
    from pyarrow import fs

    ship_package(spark)
    system, base = _opened(root)
    found, folders = [], [""]
    for _ in range(LISTING_DEPTH):
        below = []
        for folder in folders:
            for entry in system.get_file_info(fs.FileSelector(f"{base}/{folder}".rstrip("/"))):
                path = entry.path[len(base) :].lstrip("/")
                if entry.type == fs.FileType.Directory:
                    below.append(path)
                else:
                    found.append((path, entry.size, entry.mtime))
        folders = below
    schema = "path string, length long, modification_time timestamp"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, base = _opened(root)
        for batch in batches:
            for folder in batch["folder"]:
                entries = system.get_file_info(fs.FileSelector(f"{base}/{folder}", recursive=True))
                files = [(e.path[len(base) :].lstrip("/"), e.size, e.mtime) for e in entries if e.type != fs.FileType.Directory]
                yield pd.DataFrame(files, columns=["path", "length", "modification_time"])

    shallow = spark.createDataFrame(found, schema)
    deep = spark.createDataFrame([(folder,) for folder in folders], "folder string").repartition(max(1, len(folders)))
    return shallow.unionByName(deep.mapInPandas(run, schema))
