"""Image kernels and image jobs: exact round trips, brute-force resampling and augmentation laws."""

from __future__ import annotations

import math
import struct
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from visionframe.functions import imaging
from visionframe.operators import images as ops


def _png(img: np.ndarray, color: int, filters: list[int]) -> bytes:
    """A minimal PNG encoder for the tests (8-bit, not interlaced)."""
    h, w = img.shape[:2]
    px = img.reshape(h, -1).astype(np.int32)
    bpp = {0: 1, 2: 3, 4: 2, 6: 4}[color]
    raw = bytearray()
    prior = np.zeros(px.shape[1], dtype=np.int32)
    for y in range(h):
        kind = filters[y % len(filters)]
        row = px[y]
        left = np.concatenate([np.zeros(bpp, np.int32), row[:-bpp]])
        up_left = np.concatenate([np.zeros(bpp, np.int32), prior[:-bpp]])
        if kind == 0:
            f = row
        elif kind == 1:
            f = row - left
        elif kind == 2:
            f = row - prior
        elif kind == 3:
            f = row - (left + prior) // 2
        else:
            p = left + prior - up_left
            pa, pb, pc = abs(p - left), abs(p - prior), abs(p - up_left)
            pred = np.where((pa <= pb) & (pa <= pc), left, np.where(pb <= pc, prior, up_left))
            f = row - pred
        raw.append(kind)
        raw.extend((f & 0xFF).astype(np.uint8).tobytes())
        prior = row

    def chunk(kind, body):
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body))

    ihdr = struct.pack(">IIBBBBB", w, h, 8, color, 0, 0, 0)
    return imaging.PNG_SIGNATURE + chunk(b"IHDR", ihdr) + chunk(b"IDAT", zlib.compress(bytes(raw))) + chunk(b"IEND", b"")


def _bmp(img: np.ndarray) -> bytes:
    """A minimal bottom-up 24-bit BMP encoder for the tests."""
    h, w = img.shape[:2]
    stride = (w * 3 + 3) & ~3
    body = bytearray()
    for y in range(h - 1, -1, -1):
        row = img[y, :, ::-1].tobytes()
        body.extend(row + b"\0" * (stride - len(row)))
    header = struct.pack("<2sIHHI", b"BM", 54 + len(body), 0, 0, 54)
    info = struct.pack("<IiiHHIIiiII", 40, w, h, 1, 24, 0, len(body), 2835, 2835, 0, 0)
    return header + info + bytes(body)


def _pattern(h: int, w: int, seed: int = 7) -> np.ndarray:
    y, x, c = np.mgrid[0:h, 0:w, 0:3]
    return ((7 * seed + 31 * y + 17 * x + 53 * c) % 256).astype(np.uint8)


@pytest.mark.parametrize("filters", [[0], [1], [2], [3], [4], [0, 1, 2, 3, 4]])
def test_png_round_trip_rgb(filters):
    img = _pattern(6, 9)
    assert np.array_equal(imaging.decode_image(_png(img, 2, filters)), img)


def test_png_grey_and_alpha_become_rgb():
    img = _pattern(5, 8)
    grey = img[:, :, :1]
    assert np.array_equal(imaging.decode_image(_png(grey, 0, [4])), np.repeat(grey, 3, axis=2))
    rgba = np.concatenate([img, np.full((5, 8, 1), 9, np.uint8)], axis=2)
    assert np.array_equal(imaging.decode_image(_png(rgba, 6, [1, 3])), img)


def test_bmp_round_trip():
    img = _pattern(7, 5)
    assert np.array_equal(imaging.decode_image(_bmp(img)), img)


@pytest.mark.parametrize("data", [b"", b"\x01\x02", b"RIFF\x00\x00\x00\x00WEBPVP8 ", None])
def test_undecodable_bytes_raise(data):
    with pytest.raises(imaging.DecodeError):
        imaging.decode_image(data)


def test_truncated_png_raises():
    data = _png(_pattern(20, 20), 2, [0])
    with pytest.raises(imaging.DecodeError):
        imaging.decode_image(data[: len(data) // 2])


def _brute_axis(values: np.ndarray, out: int) -> np.ndarray:
    """Direct per-sample definition of the antialiased triangle filter along one axis."""
    n = len(values)
    scale = n / out
    fs = max(scale, 1.0)
    res = np.zeros(out)
    for i in range(out):
        c = (i + 0.5) * scale
        ws = [max(0.0, 1 - abs((j + 0.5 - c) / fs)) for j in range(n)]
        ws = [wj if int(c - fs + 0.5) <= j < min(int(c + fs + 0.5), n) else 0.0 for j, wj in enumerate(ws)]
        res[i] = sum(wj * v for wj, v in zip(ws, values)) / sum(ws)
    return res


@pytest.mark.parametrize("shape,out", [((7, 11), (5, 4)), ((5, 8), (13, 9)), ((9, 9), (9, 3))])
def test_resize_matches_brute_force(shape, out):
    img = _pattern(*shape)
    got = imaging.resize(img, *out).astype(int)
    mid = np.stack([[_brute_axis(img[y, :, c].astype(float), out[1]) for c in range(3)] for y in range(shape[0])])
    mid = np.clip(np.floor(mid + 0.5), 0, 255).transpose(0, 2, 1)
    want = np.stack([[_brute_axis(mid[:, x, c], out[0]) for c in range(3)] for x in range(out[1])])
    want = np.clip(np.floor(want + 0.5), 0, 255).transpose(2, 0, 1)
    assert np.abs(got - want).max() <= 1


def test_white_and_black_stay_so_at_any_size():
    for side in range(1, 60):
        for level in (0, 255):
            assert (imaging.resize(np.full((side, 60 - side, 3), level, np.uint8), 224, 37) == level).all()


def test_flat_image_stays_flat():
    img = np.full((9, 14, 3), (12, 200, 77), np.uint8)
    out = imaging.resize(img, 224, 224)
    assert out.shape == (224, 224, 3) and (out == np.array([12, 200, 77], np.uint8)).all()


def test_flip_twice_and_rotation_laws():
    img = _pattern(6, 8)
    assert np.array_equal(imaging.hflip(imaging.hflip(img)), img)
    assert np.array_equal(imaging.hflip(img)[:, 0], img[:, -1])
    assert np.array_equal(imaging.rotate(img, 0.0), img)
    square = _pattern(6, 6)
    assert np.array_equal(imaging.rotate(square, 90.0), np.rot90(square, 1))


def test_tensor_layout_and_normalisation():
    img = _pattern(3, 4)
    t = imaging.to_tensor(img)
    c, y, x = 2, 1, 3
    assert t[c * 12 + y * 4 + x] == pytest.approx(img[y, x, c] / 255.0)
    n = imaging.normalize(t, 3, 4)
    assert n[c * 12 + y * 4 + x] == pytest.approx((img[y, x, c] / 255.0 - 0.406) / 0.225, rel=1e-6)


def test_jitter_steps_follow_their_definitions():
    img = _pattern(5, 5)
    grey = imaging.grey_level(img)
    out = imaging.adjust_saturation(img, 1.1)
    want = np.clip(np.floor(1.1 * img + (1 - 1.1) * grey[:, :, None] + 0.5), 0, 255)
    assert np.abs(out.astype(int) - want).max() <= 1
    assert np.abs(imaging.adjust_hue(img, 0.0).astype(int) - img.astype(int)).max() <= 1


def _image_rows(spark, n: int):
    rows = []
    for i in range(n):
        img = _pattern(5 + i % 3, 8 + i % 4, seed=i)
        rows.append((f"file:/made/up/c{i % 3}/{i}.png", img.shape[0], img.shape[1], img.tobytes()))
    return spark.createDataFrame(rows, ops.IMAGE_SCHEMA)


def test_decode_images_sets_bad_files_aside(spark):
    good = _pattern(4, 6)
    files = spark.createDataFrame(
        [
            ("file:/t/a/1.PNG", _png(good, 2, [0])),
            ("file:/t/a/2.bmp", _bmp(good)),
            ("file:/t/a/3.jpg", b"\x00\x01"),
            ("file:/t/a/4.webp", b""),
            ("file:/t/a/notes.txt", b"text"),
        ],
        "path string, content binary",
    )
    images, bad = ops.decode_images(files)
    assert sorted(r["path"] for r in images.collect()) == ["file:/t/a/1.PNG", "file:/t/a/2.bmp"]
    assert sorted(r["path"] for r in bad.collect()) == ["file:/t/a/3.jpg", "file:/t/a/4.webp"]
    with pytest.raises(ops.ImageDecodeError, match="3.jpg"):
        ops.decode_images(files, strict=True)


def test_hflip_share_and_reproducibility(spark):
    images = _image_rows(spark, 1200)
    flipped = ops.random_hflip(images, 42, 1).select("path", "flipped", "data")
    rows = {r["path"]: r for r in flipped.collect()}
    share = sum(r["flipped"] for r in rows.values()) / len(rows)
    assert 0.45 <= share <= 0.55
    again = {r["path"]: r["flipped"] for r in ops.random_hflip(images.repartition(7), 42, 1).collect()}
    assert all(again[p] == r["flipped"] for p, r in rows.items())
    other = {r["path"]: r["flipped"] for r in ops.random_hflip(images, 42, 2).collect()}
    assert any(other[p] != r["flipped"] for p, r in rows.items())


def test_crop_boxes_follow_their_laws(spark):
    images = _image_rows(spark, 300).withColumns({"height": F.lit(224), "width": F.lit(224)})
    boxes = ops.crop_boxes(images, 42, 1).select("top", "left", "box_h", "box_w").collect()
    for b in boxes:
        assert 0 <= b["top"] and b["top"] + b["box_h"] <= 224
        assert 0 <= b["left"] and b["left"] + b["box_w"] <= 224
        share = b["box_h"] * b["box_w"] / (224 * 224)
        assert 0.8 <= share <= 1.0


def test_jitter_factors_in_range(spark):
    images = _image_rows(spark, 200)
    rows = ops.jitter_factors(images, 42, 1).collect()
    for r in rows:
        for name in ("brightness", "contrast", "saturation"):
            assert 0.85 <= r[name] <= 1.15
        assert -0.02 <= r["hue"] <= 0.02
        assert sorted(r["order"]) == sorted(ops.JITTER_ORDER)


def test_rotation_given_angle_is_applied(spark):
    images = _image_rows(spark, 20)
    out = ops.random_rotation(images, 15.0, 42, 1).collect()
    src = {r["path"]: r for r in images.collect()}
    for r in out:
        s = src[r["path"]]
        img = np.frombuffer(s["data"], np.uint8).reshape(s["height"], s["width"], 3)
        assert -15 <= r["angle"] <= 15
        assert r["data"] == imaging.rotate(img, r["angle"]).tobytes()
    assert math.isfinite(out[0]["angle"])


def test_files_are_decoded_by_the_function_given(spark):
    def grey_square(content):
        if content != b"grey":
            raise OSError("not grey")
        return np.full((5, 5, 3), 128, np.uint8)

    files = spark.createDataFrame([("a.webp", bytearray(b"grey")), ("b.jpg", bytearray(b"?")), ("c.txt", None)], "path string, content binary")
    for preset in ("eval", "light", "strong"):
        rows = {r["path"]: r for r in ops.preprocess_files(files, preset, 8, decode=grey_square).collect()}
        assert set(rows) == {"a.webp", "b.jpg"}
        assert list(rows["a.webp"]["shape"]) == [3, 8, 8] and len(rows["a.webp"]["tensor"]) == 192
        assert rows["b.jpg"]["tensor"] is None and rows["b.jpg"]["reason"] == "not grey"
    attempts = {r["path"]: r["reason"] for r in ops.decode_attempts(files, decode=grey_square).collect()}
    assert attempts == {"a.webp": None, "b.jpg": "not grey"}
