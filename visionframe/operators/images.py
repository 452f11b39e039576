"""Image-table jobs: decode, resize, augment and turn images into tensors.

An image table has ``path, height, width, data`` with ``data`` the RGB bytes
(rows top to bottom).  Pixel work runs per Arrow batch in ``mapInArrow`` on
executors.  Random parameters -- whether to flip, the angle, the crop box,
the jitter factors and their order -- are computed before that as ordinary
columns from :mod:`visionframe.functions.randomness`, so they are stored
with the result, can be audited, and do not change when a task is retried.

Output batches are cut to :data:`ROWS_PER_BATCH` rows because resized images
and float tensors are large (a 3 x 224 x 224 float tensor is 588 KiB).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visionframe.functions import imaging
from visionframe.functions.paths import is_image_path
from visionframe.functions.randomness import uniform
from visionframe.session import ship_package

ROWS_PER_BATCH = 64
"""Rows per Arrow batch produced by the pixel jobs."""

SPREAD_BYTES = 32 << 20
"""Inputs with fewer bytes a core than this are dealt out over all cores."""

IMAGE_SCHEMA = "path string, height int, width int, data binary"
TENSOR_SCHEMA = "path string, shape array<int>, tensor array<float>"
JITTER_ORDER = ("brightness", "contrast", "saturation", "hue")


class ImageDecodeError(ValueError):
    """An image file does not decode."""


def _chunks(batch: pa.RecordBatch) -> Iterator[list[dict]]:
    for i in range(0, batch.num_rows, ROWS_PER_BATCH):
        yield batch.slice(i, ROWS_PER_BATCH).to_pylist()


def _batch(schema: pa.Schema, rows: list[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, schema=schema)


def _arrow_schema(df: DataFrame, ddl: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    return to_arrow_schema(_parse_datatype_string(ddl))


def _ddl(df: DataFrame, cols: list[str]) -> str:
    return ", ".join(f"{c} {df.schema[c].dataType.simpleString()}" for c in cols)


def spread_for_pixels(df: DataFrame) -> DataFrame:
    """Give pixel work at least as many tasks as the cluster has cores.

    Large inputs already arrive in many partitions and are left alone.  An
    input that Spark estimates at less than :data:`SPREAD_BYTES` a core may be
    a single Parquet row group, so it is dealt out round-robin.
    """
    ship_package(df.sparkSession)
    cores = df.sparkSession.sparkContext.defaultParallelism
    size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    return df.repartition(cores) if size < cores * SPREAD_BYTES else df


def decode_attempts(
    files: DataFrame, keep: list[str] | None = None, decode: Callable[[bytes], np.ndarray] = imaging.decode_image
) -> DataFrame:
    """Every image-named file with ``height, width, data`` or the ``reason`` it did not decode.

    ``keep`` names extra columns carried through unchanged (for example the
    manifest key of joined rows).  ``decode`` turns file bytes into RGB bytes of
    shape (height, width, 3) and raises a ValueError or OSError where it cannot;
    give one of an imaging library for formats other than PNG and BMP.
    """
    keep = [c for c in (keep or []) if c != "path"]
    cands = spread_for_pixels(files.where(is_image_path("path")).select("path", "content", *keep))
    out_ddl = ", ".join(x for x in ("path string", _ddl(cands, keep), "height int, width int, data binary, reason string") if x)
    schema = _arrow_schema(cands, out_ddl)

    def run(batches):
        for batch in batches:
            for rows in _chunks(batch):
                out = []
                for r in rows:
                    row = {"path": r["path"], **{c: r[c] for c in keep}}
                    try:
                        img = decode(r["content"])
                        row.update(height=img.shape[0], width=img.shape[1], data=img.tobytes(), reason=None)
                    except (ValueError, OSError) as exc:
                        row.update(height=None, width=None, data=None, reason=str(exc))
                    out.append(row)
                yield _batch(schema, out)

    return cands.mapInArrow(run, out_ddl)


def decodable_files(files: DataFrame, decode: Callable[[bytes], np.ndarray] = imaging.decode_image) -> DataFrame:
    """``path`` of every image-named file that ``decode`` (see :func:`decode_attempts`) takes; pixels stay in the task."""
    cands = spread_for_pixels(files.where(is_image_path("path")).select("path", "content"))

    def decodes(content: bytes) -> bool:
        try:
            decode(content)
        except (ValueError, OSError):
            return False
        return True

    def run(batches):
        for batch in batches:
            good = pa.array([decodes(content.as_py()) for content in batch["content"]], pa.bool_())
            yield pa.RecordBatch.from_arrays([batch["path"].filter(good)], ["path"])

    return cands.mapInArrow(run, "path string")


def decode_images(files: DataFrame, strict: bool = False) -> tuple[DataFrame, DataFrame]:
    """Decode image files to RGB; returns ``(images, quarantine)``.

    ``quarantine`` has ``path, reason`` for each file that does not decode.
    With ``strict``, any such file is an error naming the first path.
    Callers that use both outputs should persist the attempts first.
    """
    attempts = decode_attempts(files)
    images = attempts.where(F.col("reason").isNull()).select("path", "height", "width", "data")
    quarantine = attempts.where(F.col("reason").isNotNull()).select("path", "reason")
    if strict:
        first = quarantine.orderBy("path").limit(1).collect()
        if first:
            raise ImageDecodeError(f"{first[0]['path']}: {first[0]['reason']}")
    return images, quarantine


def map_pixels(
    images: DataFrame,
    kernel: Callable[[np.ndarray, dict], np.ndarray],
    param_cols: list[str],
    out_ddl: str,
) -> DataFrame:
    """Apply ``kernel(image, params)`` to every image; keeps ``path`` and the parameter columns.

    ``out_ddl`` is the output schema; it must start with ``path`` and the
    parameter columns and end with ``height int, width int, data binary``.
    """
    ship_package(images.sparkSession)
    schema = _arrow_schema(images, out_ddl)

    def run(batches):
        for batch in batches:
            for rows in _chunks(batch):
                out = []
                for r in rows:
                    img = np.frombuffer(r["data"], dtype=np.uint8).reshape(r["height"], r["width"], 3)
                    res = kernel(img, r)
                    row = {"path": r["path"], **{c: r[c] for c in param_cols}}
                    row.update(height=res.shape[0], width=res.shape[1], data=res.tobytes())
                    out.append(row)
                yield _batch(schema, out)

    return images.select("path", *param_cols, "height", "width", "data").mapInArrow(run, out_ddl)


def resize_images(images: DataFrame, size: int = 224) -> DataFrame:
    """Stretch every image to ``size`` x ``size`` (bilinear with antialiasing)."""
    return map_pixels(images, lambda img, _r: imaging.resize(img, size, size), [], IMAGE_SCHEMA)


def flip_flags(images: DataFrame, seed: int, epoch: int, p: float = 0.5) -> DataFrame:
    return images.withColumn("flipped", uniform(seed, epoch, "hflip", F.col("path")) < F.lit(p))


def random_hflip(images: DataFrame, seed: int = 42, epoch: int = 1, p: float = 0.5) -> DataFrame:
    """Mirror left to right where a reproducible draw per (seed, epoch, path) says so."""
    flagged = flip_flags(images, seed, epoch, p)
    return map_pixels(
        flagged,
        lambda img, r: imaging.hflip(img) if r["flipped"] else img,
        ["flipped"],
        "path string, flipped boolean, height int, width int, data binary",
    )


def rotation_angles(images: DataFrame, degrees: float, seed: int, epoch: int) -> DataFrame:
    u = uniform(seed, epoch, "rotation", F.col("path"))
    return images.withColumn("angle", (u * 2.0 - 1.0) * F.lit(float(degrees)))


def random_rotation(images: DataFrame, degrees: float = 15.0, seed: int = 42, epoch: int = 1) -> DataFrame:
    """Rotate by a uniform angle within plus or minus ``degrees`` per (seed, epoch, path)."""
    return map_pixels(
        rotation_angles(images, degrees, seed, epoch),
        lambda img, r: imaging.rotate(img, r["angle"]),
        ["angle"],
        "path string, angle double, height int, width int, data binary",
    )


def jitter_factors(images: DataFrame, seed: int, epoch: int, strength: float = 0.15, hue: float = 0.02) -> DataFrame:
    """Brightness, contrast and saturation factors in [1-s, 1+s], a hue shift and a random order."""

    def draw(name: str) -> Column:
        return uniform(seed, epoch, f"jitter_{name}", F.col("path"))

    keyed = F.array(*[F.struct(draw(f"order_{n}").alias("k"), F.lit(n).alias("name")) for n in JITTER_ORDER])
    return images.withColumns(
        {
            "brightness": F.lit(1.0 - strength) + draw("brightness") * (2 * strength),
            "contrast": F.lit(1.0 - strength) + draw("contrast") * (2 * strength),
            "saturation": F.lit(1.0 - strength) + draw("saturation") * (2 * strength),
            "hue": F.lit(-hue) + draw("hue") * (2 * hue),
            "order": F.transform(F.array_sort(keyed), lambda s: s["name"]),
        }
    )


def _jitter_kernel(img, r):
    return imaging.color_jitter(img, {n: r[n] for n in JITTER_ORDER}, list(r["order"]))


def color_jitter(images: DataFrame, seed: int = 42, epoch: int = 1) -> DataFrame:
    """Perturb brightness, contrast, saturation and hue, in a random order per image."""
    return map_pixels(
        jitter_factors(images, seed, epoch),
        _jitter_kernel,
        ["brightness", "contrast", "saturation", "hue", "order"],
        "path string, brightness double, contrast double, saturation double, hue double, "
        "order array<string>, height int, width int, data binary",
    )


def crop_boxes(
    images: DataFrame,
    seed: int,
    epoch: int,
    scale: tuple[float, float] = (0.8, 1.0),
    ratio: tuple[float, float] = (3 / 4, 4 / 3),
    tries: int = 10,
) -> DataFrame:
    """Add ``top, left, box_h, box_w``: the first of ``tries`` random boxes that fits, else a centre crop.

    Each try draws an area share uniformly from ``scale`` and an aspect
    ratio log-uniformly from ``ratio``; a box fits when it lies inside the
    image and its area share stays within ``scale`` after rounding.
    """
    h = F.col("height").cast("double")
    w = F.col("width").cast("double")
    area = h * w
    lr0, lr1 = math.log(ratio[0]), math.log(ratio[1])

    def attempt(t):
        tag = t.cast("string")
        share = F.lit(scale[0]) + (scale[1] - scale[0]) * uniform(seed, epoch, F.concat(F.lit("crop_area:"), tag), F.col("path"))
        aspect = F.exp(F.lit(lr0) + (lr1 - lr0) * uniform(seed, epoch, F.concat(F.lit("crop_ratio:"), tag), F.col("path")))
        bw = F.bround(F.sqrt(area * share * aspect)).cast("int")
        bh = F.bround(F.sqrt(area * share / aspect)).cast("int")
        return F.struct(t.alias("t"), bh.alias("bh"), bw.alias("bw"))

    def fits(s):
        box = s["bh"].cast("double") * s["bw"].cast("double")
        return (
            (s["bh"] > 0) & (s["bw"] > 0) & (s["bh"] <= F.col("height")) & (s["bw"] <= F.col("width"))
            & (box >= area * scale[0]) & (box <= area * scale[1])
        )

    tried = F.filter(F.transform(F.sequence(F.lit(1), F.lit(tries)), attempt), fits)
    found = F.get(tried, 0)
    in_ratio = w / h
    centre_w = F.when(in_ratio < ratio[0], F.col("width")).when(
        in_ratio > ratio[1], F.bround(h * ratio[1]).cast("int")
    ).otherwise(F.col("width"))
    centre_h = F.when(in_ratio < ratio[0], F.bround(w / ratio[0]).cast("int")).when(
        in_ratio > ratio[1], F.col("height")
    ).otherwise(F.col("height"))
    centre_h = F.least(centre_h, F.col("height"))
    with_box = images.withColumn("_found", found).withColumns(
        {
            "box_h": F.coalesce(F.col("_found.bh"), centre_h),
            "box_w": F.coalesce(F.col("_found.bw"), centre_w),
        }
    )
    u_top = uniform(seed, epoch, "crop_top", F.col("path"))
    u_left = uniform(seed, epoch, "crop_left", F.col("path"))
    return with_box.withColumns(
        {
            "top": F.when(
                F.col("_found").isNotNull(), F.floor(u_top * (F.col("height") - F.col("box_h") + 1))
            ).otherwise(F.floor((F.col("height") - F.col("box_h")) / 2)).cast("int"),
            "left": F.when(
                F.col("_found").isNotNull(), F.floor(u_left * (F.col("width") - F.col("box_w") + 1))
            ).otherwise(F.floor((F.col("width") - F.col("box_w")) / 2)).cast("int"),
        }
    ).drop("_found")


def random_resized_crop(images: DataFrame, size: int = 224, seed: int = 42, epoch: int = 1) -> DataFrame:
    """Crop a random box of 80 to 100 percent of the area and resize it to ``size`` x ``size``."""

    def kernel(img, r):
        box = img[r["top"] : r["top"] + r["box_h"], r["left"] : r["left"] + r["box_w"]]
        return imaging.resize(box, size, size)

    return map_pixels(
        crop_boxes(images, seed, epoch),
        kernel,
        ["top", "left", "box_h", "box_w"],
        "path string, top int, left int, box_h int, box_w int, height int, width int, data binary",
    )


def _stored_pixels(r: dict) -> np.ndarray:
    return np.frombuffer(r["data"], dtype=np.uint8).reshape(r["height"], r["width"], 3)


def _map_tensors(rows: DataFrame, pixels, kernel, keep: list[str]) -> DataFrame:
    """``path``, ``keep``, ``reason``, ``shape`` and ``tensor`` of ``kernel(pixels(row), row)``.

    Where ``pixels`` fails, ``reason`` says why and the tensor is null.
    """
    ship_package(rows.sparkSession)
    ddl = ", ".join(x for x in ("path string", _ddl(rows, keep), "reason string, shape array<int>, tensor array<float>") if x)
    schema = _arrow_schema(rows, ddl)

    def run(batches):
        for batch in batches:
            for chunk in _chunks(batch):
                cols = {c: [r[c] for r in chunk] for c in ["path", *keep]} | {"reason": [], "shape": []}
                tensors = []
                for r in chunk:
                    try:
                        img, reason = pixels(r), None
                    except (ValueError, OSError) as exc:
                        img, reason = None, str(exc)
                    tensor, shape = (np.empty(0, np.float32), None) if img is None else kernel(img, r)
                    cols["reason"].append(reason)
                    cols["shape"].append(shape)
                    tensors.append(tensor)
                offsets = np.cumsum([0, *[len(t) for t in tensors]], dtype=np.int32)
                absent = pa.array([s is None for s in cols["shape"]])
                arrays = [pa.array(cols[f.name], f.type) for f in list(schema)[:-1]]
                values = pa.array(np.concatenate(tensors), pa.float32())
                arrays.append(pa.ListArray.from_arrays(pa.array(offsets), values, mask=absent))
                yield pa.RecordBatch.from_arrays(arrays, schema=schema)

    return rows.mapInArrow(run, ddl)


def to_tensor(images: DataFrame) -> DataFrame:
    """Channel-first floats in [0, 1] with ``shape = [3, height, width]``."""

    def kernel(img, _r):
        return imaging.to_tensor(img), [3, img.shape[0], img.shape[1]]

    found = _map_tensors(images.select("path", "height", "width", "data"), _stored_pixels, kernel, [])
    return found.drop("reason")


def normalize_channels(tensors: DataFrame) -> DataFrame:
    """Standardise each channel with the ImageNet means and deviations."""
    ship_package(tensors.sparkSession)
    schema = _arrow_schema(tensors, TENSOR_SCHEMA)
    mean, std = (np.array(v, np.float64)[:, None] for v in (imaging.IMAGENET_MEAN, imaging.IMAGENET_STD))

    def run(batches):
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_PER_BATCH):
                batch = whole.slice(at, ROWS_PER_BATCH)
                lists = batch["tensor"]
                # The values of a list array are one block; every tensor has three channels of equal size.
                values = [t.values.to_numpy(zero_copy_only=False).astype(np.float64).reshape(3, -1) if t.is_valid else None for t in lists]
                scaled = [None if v is None else ((v - mean) / std).astype(np.float32).ravel() for v in values]
                yield pa.RecordBatch.from_arrays([batch["path"], batch["shape"], pa.array(scaled, schema.field("tensor").type)], schema=schema)

    return tensors.select("path", "shape", "tensor").mapInArrow(run, TENSOR_SCHEMA)


def _with_draws(rows: DataFrame, preset: str, size: int, seed: int, epoch: int) -> DataFrame:
    """Add ``draws``: the random choices of a preset for each path.

    Every preset resizes first, so no choice depends on the size of the file's own image.
    """
    names = {
        "eval": [],
        "light": ["flipped", "angle"],
        "strong": ["top", "left", "box_h", "box_w", "flipped", "angle", *JITTER_ORDER, "order"],
    }
    if preset not in names:
        raise ValueError(f"unknown preset {preset!r}")
    drawn = rows.select("path", F.struct("*").alias("row"), F.lit(size).alias("height"), F.lit(size).alias("width"))
    if preset == "strong":
        drawn = jitter_factors(crop_boxes(drawn, seed, epoch), seed, epoch)
    if preset != "eval":
        drawn = rotation_angles(flip_flags(drawn, seed, epoch), 15.0 if preset == "light" else 10.0, seed, epoch)
    return drawn.select("row.*", F.struct(F.lit(size).alias("size"), *names[preset]).alias("draws"))


def _render(img: np.ndarray, r: dict) -> tuple[np.ndarray, list[int]]:
    """One image through its preset: resize, then crop, flip, rotate and jitter as drawn, then normalise."""
    draws = r["draws"]
    size = draws["size"]
    img = imaging.resize(img, size, size)
    if "box_h" in draws:
        top, left = draws["top"], draws["left"]
        img = imaging.resize(img[top : top + draws["box_h"], left : left + draws["box_w"]], size, size)
    if draws.get("flipped"):
        img = imaging.hflip(img)
    if "angle" in draws:
        img = imaging.rotate(img, draws["angle"])
    if "order" in draws:
        img = _jitter_kernel(img, draws)
    return imaging.normalize(imaging.to_tensor(img), size, size), [3, size, size]


def preprocess_eval(images: DataFrame, size: int = 224, extra_cols: list[str] | None = None) -> DataFrame:
    """Evaluation preset of decoded images: resize, scale to [0, 1], normalise per channel."""
    keep = [c for c in extra_cols or [] if c != "path"]
    rows = _with_draws(images.select("path", *keep, "height", "width", "data"), "eval", size, 0, 0)
    return _map_tensors(rows, _stored_pixels, _render, keep).drop("reason")


def files_to_render(
    files: DataFrame, preset: str = "eval", size: int = 224, seed: int = 42, epoch: int = 1, keep: list[str] | None = None
) -> DataFrame:
    """Image files with the ``draws`` of a preset, for :func:`rendered_file`: ``path``, ``content``, ``keep`` and ``draws``."""
    keep = [c for c in keep or [] if c != "path"]
    spread = spread_for_pixels(files.where(is_image_path("path")).select("path", "content", *keep))
    return _with_draws(spread, preset, size, seed, epoch)


def rendered_file(decode: Callable[[bytes], np.ndarray] = imaging.decode_image) -> Callable[[dict], np.ndarray | None]:
    """What turns a row of :func:`files_to_render` into its normalised tensor, or None if the file does not decode."""

    def render(row: dict) -> np.ndarray | None:
        try:
            img = decode(row["content"])
        except (ValueError, OSError):
            return None
        return _render(img, row)[0]

    return render


def preprocess_files(
    files: DataFrame,
    preset: str = "eval",
    size: int = 224,
    seed: int = 42,
    epoch: int = 1,
    keep: list[str] | None = None,
    decode: Callable[[bytes], np.ndarray] = imaging.decode_image,
) -> DataFrame:
    """Image files to normalised tensors in one pass: ``path``, ``keep``, ``reason``, ``shape``, ``tensor``.

    Presets: ``eval`` resizes; ``light`` also flips and rotates up to 15 degrees;
    ``strong`` also crops, flips, rotates up to 10 degrees and jitters colours.
    A file that ``decode`` (see :func:`decode_attempts`) refuses has a ``reason`` and no tensor.
    """
    keep = [c for c in keep or [] if c != "path"]
    rows = files_to_render(files, preset, size, seed, epoch, keep)
    return _map_tensors(rows, lambda r: decode(r["content"]), _render, keep)
