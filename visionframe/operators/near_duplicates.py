"""Near-duplicate images by perceptual hash, without comparing all pairs.

Each decoded image gets a 64-bit difference hash: the image is shrunk to
9 x 8, turned grey, and each bit says whether a pixel is brighter than its
left neighbour.  Similar-looking images have hashes a few bits apart.

Exact copies (identical hashes) are first collapsed into one group per hash
with a grouped aggregation, so a group of copies holding a third of all
images costs one row.  Distinct hashes up to a Hamming distance of 2 are then
paired exactly: each is filed under itself and its one-bit neighbours, and two
hashes meet in a file when each is at most one bit away from it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visionframe.functions import imaging
from visionframe.operators.images import ROWS_PER_BATCH
from visionframe.session import ship_package


def difference_hash(img: np.ndarray) -> int:
    """64-bit difference hash of an RGB image, as a signed 64-bit integer."""
    small = imaging.resize(img, 8, 9)
    grey = imaging.grey_level(small)
    bits = (grey[:, 1:] > grey[:, :-1]).ravel()
    value = 0
    for b in bits:
        value = (value << 1) | int(b)
    return value - (1 << 64) if value >= (1 << 63) else value


def hash_images(images: DataFrame, keep: list[str]) -> DataFrame:
    """Add ``dhash`` (long) to decoded images, keeping ``path`` and ``keep`` columns."""
    ship_package(images.sparkSession)
    keep = [c for c in keep if c != "path"]
    src = images.select("path", *keep, "height", "width", "data")
    ddl = ", ".join(["path string", *[f"{c} {src.schema[c].dataType.simpleString()}" for c in keep], "dhash long"])
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    schema = to_arrow_schema(_parse_datatype_string(ddl))

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_PER_BATCH):
                out = []
                for r in batch.slice(at, ROWS_PER_BATCH).to_pylist():
                    img = np.frombuffer(r["data"], dtype=np.uint8).reshape(r["height"], r["width"], 3)
                    out.append({"path": r["path"], **{c: r[c] for c in keep}, "dhash": difference_hash(img)})
                yield pa.RecordBatch.from_pylist(out, schema=schema)

    return src.mapInArrow(run, ddl)


def hash_groups(hashed: DataFrame) -> DataFrame:
    """One row per distinct hash: ``dhash, n_images, group_path, labels`` (sorted distinct)."""
    return hashed.groupBy("dhash").agg(
        F.count(F.lit(1)).alias("n_images"),
        F.min("path").alias("group_path"),
        F.array_sort(F.collect_set("label")).alias("labels"),
    )


def near_pairs(groups: DataFrame) -> DataFrame:
    """Pairs of distinct hashes at Hamming distance 1 or 2: ``dhash_a < dhash_b`` and ``distance``.

    Every hash is filed under itself and its 64 one-bit neighbours.  Two
    hashes share a file exactly when they are within distance 2, and no file
    holds more than 65 hashes.
    """
    flips = F.array(*[F.lit(x).cast("long") for x in [0, *(1 << i for i in range(63)), -(1 << 63)]])
    filed = groups.select("dhash", F.explode(flips).alias("flip")).select("dhash", F.col("dhash").bitwiseXOR(F.col("flip")).alias("key"))
    other = filed.select(F.col("dhash").alias("other"), "key")
    cands = filed.join(other, "key").where(F.col("dhash") < F.col("other"))
    distance = F.bit_count(F.col("dhash").bitwiseXOR(F.col("other")))
    return (
        cands.select(F.col("dhash").alias("dhash_a"), F.col("other").alias("dhash_b"), distance.cast("int").alias("distance"))
        .distinct()
    )


def near_duplicate_report(hashed: DataFrame) -> DataFrame:
    """Near-duplicate groups: exact-copy groups (distance 0) and pairs of near hash groups.

    Columns: ``path_a, path_b`` (each group's smallest path), ``distance``,
    ``n_a, n_b`` (images per group) and ``cross_label`` (the two groups, or
    the copies of one group, carry more than one class label).
    """
    groups = hash_groups(hashed)
    same = groups.where(F.col("n_images") > 1).select(
        F.col("group_path").alias("path_a"),
        F.col("group_path").alias("path_b"),
        F.lit(0).alias("distance"),
        F.col("n_images").alias("n_a"),
        F.col("n_images").alias("n_b"),
        (F.size("labels") > 1).alias("cross_label"),
    )
    a = groups.select(F.col("dhash").alias("dhash_a"), F.col("group_path").alias("path_a"),
                      F.col("n_images").alias("n_a"), F.col("labels").alias("labels_a"))
    b = groups.select(F.col("dhash").alias("dhash_b"), F.col("group_path").alias("path_b"),
                      F.col("n_images").alias("n_b"), F.col("labels").alias("labels_b"))
    near = near_pairs(groups).join(a, "dhash_a").join(b, "dhash_b").select(
        "path_a", "path_b", "distance", "n_a", "n_b",
        (F.size(F.array_union("labels_a", "labels_b")) > 1).alias("cross_label"),
    )
    return same.unionByName(near)
