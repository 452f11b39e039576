"""Per-image kernels used inside Arrow batches: decoding, resampling and pixel transforms.

Images are ``(height, width, 3)`` uint8 arrays, rows top to bottom, pixels
left to right, channels R, G, B.  The functions are small NumPy helpers; the
DataFrame operators in :mod:`visionframe.operators.images` run them per
Arrow batch on executors, with every random parameter computed beforehand
by Spark as an ordinary column.

Decoding covers the formats image trees are made of here: PNG (8 and 16 bit;
grey, grey with alpha, RGB, RGBA and palette; not interlaced) and
uncompressed BMP (24 and 32 bit, bottom-up or top-down).  Grey is copied into
three channels, alpha is dropped without blending and no orientation tag is
applied.  Anything else raises :class:`DecodeError` with a reason.
"""

from __future__ import annotations

import functools
import math
import struct
import zlib

import numpy as np

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"

IMAGENET_MEAN = (0.485, 0.456, 0.406)
"""Per-channel means (R, G, B) used to standardise tensors."""

IMAGENET_STD = (0.229, 0.224, 0.225)
"""Per-channel standard deviations (R, G, B) used to standardise tensors."""


class DecodeError(ValueError):
    """The bytes are not an image this module can decode."""


def _paeth(a: int, b: int, c: int) -> int:
    p = a + b - c
    pa, pb, pc = abs(p - a), abs(p - b), abs(p - c)
    if pa <= pb and pa <= pc:
        return a
    return b if pb <= pc else c


def _unfilter(raw: bytes, height: int, stride: int, bpp: int) -> np.ndarray:
    """Undo PNG row filters; returns ``(height, stride)`` uint8."""
    if len(raw) < height * (stride + 1):
        raise DecodeError("image data is cut short")
    out = np.zeros((height, stride), dtype=np.uint8)
    prior = np.zeros(stride, dtype=np.int32)
    for y in range(height):
        start = y * (stride + 1)
        kind = raw[start]
        row = np.frombuffer(raw, dtype=np.uint8, count=stride, offset=start + 1).astype(np.int32)
        if kind == 0:
            cur = row
        elif kind == 2:
            cur = (row + prior) & 0xFF
        elif kind == 1:
            cur = row.reshape(-1, bpp).cumsum(axis=0).ravel() & 0xFF
        elif kind == 3:
            cur = row.copy()
            for x in range(stride):
                left = cur[x - bpp] if x >= bpp else 0
                cur[x] = (cur[x] + ((left + prior[x]) >> 1)) & 0xFF
        elif kind == 4:
            cur = row.copy()
            for x in range(stride):
                left = cur[x - bpp] if x >= bpp else 0
                up_left = prior[x - bpp] if x >= bpp else 0
                cur[x] = (cur[x] + _paeth(int(left), int(prior[x]), int(up_left))) & 0xFF
        else:
            raise DecodeError(f"unknown PNG filter {kind}")
        out[y] = cur
        prior = cur
    return out


def decode_png(data: bytes) -> np.ndarray:
    pos = len(PNG_SIGNATURE)
    header = None
    palette = None
    idat = []
    while pos + 8 <= len(data):
        (length,) = struct.unpack(">I", data[pos : pos + 4])
        kind = data[pos + 4 : pos + 8]
        body = data[pos + 8 : pos + 8 + length]
        if len(body) < length:
            raise DecodeError("chunk is cut short")
        if kind == b"IHDR":
            header = struct.unpack(">IIBBBBB", body[:13])
        elif kind == b"PLTE":
            palette = np.frombuffer(body, dtype=np.uint8).reshape(-1, 3)
        elif kind == b"IDAT":
            idat.append(body)
        elif kind == b"IEND":
            break
        pos += 12 + length
    if header is None or not idat:
        raise DecodeError("PNG without header or image data")
    width, height, depth, color, _comp, _filter, interlace = header
    if interlace:
        raise DecodeError("interlaced PNG is not supported")
    channels = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}.get(color)
    if channels is None or depth not in (1, 2, 4, 8, 16) or width == 0 or height == 0:
        raise DecodeError(f"unsupported PNG colour type {color} or depth {depth}")
    try:
        raw = zlib.decompressobj().decompress(b"".join(idat))
    except zlib.error as exc:
        raise DecodeError(f"corrupt PNG data: {exc}") from None
    bits = channels * depth
    stride = (width * bits + 7) // 8
    rows = _unfilter(raw, height, stride, max(1, bits // 8))
    if depth == 16:
        samples = rows.reshape(height, width * channels, 2)[:, :, 0]
    elif depth == 8:
        samples = rows
    else:
        unpacked = np.unpackbits(rows, axis=1).reshape(height, -1, depth)
        weights = (1 << np.arange(depth - 1, -1, -1)).astype(np.uint8)
        samples = (unpacked * weights).sum(axis=2).astype(np.uint8)[:, : width * channels]
        if color == 0:
            samples = (samples.astype(np.uint16) * 255 // ((1 << depth) - 1)).astype(np.uint8)
    pixels = samples.reshape(height, width, channels)
    if color == 3:
        if palette is None:
            raise DecodeError("palette PNG without palette")
        idx = pixels[:, :, 0]
        if idx.max(initial=0) >= len(palette):
            raise DecodeError("palette index out of range")
        return palette[idx]
    if channels in (1, 2):
        return np.repeat(pixels[:, :, :1], 3, axis=2)
    return np.ascontiguousarray(pixels[:, :, :3])


def decode_bmp(data: bytes) -> np.ndarray:
    if len(data) < 54:
        raise DecodeError("BMP header is cut short")
    (offset,) = struct.unpack("<I", data[10:14])
    (header_size,) = struct.unpack("<I", data[14:18])
    width, height = struct.unpack("<ii", data[18:26])
    (bpp,) = struct.unpack("<H", data[28:30])
    (compression,) = struct.unpack("<I", data[30:34])
    if header_size < 40 or compression not in (0, 3) or bpp not in (24, 32) or width <= 0 or height == 0:
        raise DecodeError(f"unsupported BMP ({bpp} bit, compression {compression})")
    top_down = height < 0
    height = abs(height)
    bytes_pp = bpp // 8
    stride = (width * bytes_pp + 3) & ~3
    if offset + stride * height > len(data):
        raise DecodeError("BMP pixel data is cut short")
    rows = np.frombuffer(data, dtype=np.uint8, count=stride * height, offset=offset).reshape(height, stride)
    pixels = rows[:, : width * bytes_pp].reshape(height, width, bytes_pp)[:, :, 2::-1]
    if not top_down:
        pixels = pixels[::-1]
    return np.ascontiguousarray(pixels)


def decode_image(data: bytes | None) -> np.ndarray:
    """Decode PNG or BMP bytes (recognised from the bytes, not the name) to RGB."""
    if not data:
        raise DecodeError("empty file")
    data = bytes(data)
    if data.startswith(PNG_SIGNATURE):
        return decode_png(data)
    if data[:2] == b"BM":
        return decode_bmp(data)
    if data[:4] == b"RIFF" and data[8:12] == b"WEBP":
        raise DecodeError("WebP has no decoder")
    raise DecodeError("unknown image format")


@functools.lru_cache(maxsize=4096)
def _resample_weights(in_size: int, out_size: int) -> np.ndarray:
    """``(out_size, in_size)`` triangle-filter weights, widened by the scale when shrinking."""
    scale = in_size / out_size
    filter_scale = max(scale, 1.0)
    centers = (np.arange(out_size) + 0.5) * scale
    lo = np.maximum(np.trunc(centers - filter_scale + 0.5), 0)[:, None]
    hi = np.minimum(np.trunc(centers + filter_scale + 0.5), in_size)[:, None]
    js = np.arange(in_size)[None, :]
    w = np.clip(1.0 - np.abs((js - centers[:, None] + 0.5) / filter_scale), 0.0, None)
    w = np.where((js >= lo) & (js < hi), w, 0.0)
    total = w.sum(axis=1, keepdims=True)
    return np.where(total > 0, w / np.where(total > 0, total, 1.0), 0.0)


def _to_u8(a: np.ndarray) -> np.ndarray:
    rounded = a + 0.5
    return np.clip(rounded, 0, 255, out=rounded).astype(np.uint8)  # cuts off the fraction


def _mean_to_u8(a: np.ndarray) -> np.ndarray:
    """Round weighted means of bytes, which need no clipping; changes ``a``."""
    a += 0.5
    return a.astype(np.uint8)


def resize(img: np.ndarray, out_h: int, out_w: int) -> np.ndarray:
    """Bilinear resize with antialiasing: horizontal pass, 8-bit rounding, vertical pass."""
    h, w, _ = img.shape
    mid = img
    if w != out_w:
        horiz = np.tensordot(img.astype(np.float64), _resample_weights(w, out_w), axes=([1], [1]))
        mid = _mean_to_u8(horiz).transpose(0, 2, 1)
    if h == out_h:
        return np.ascontiguousarray(mid)
    lines = mid.astype(np.float64, order="C").reshape(h, -1)
    return _mean_to_u8(_resample_weights(h, out_h) @ lines).reshape(out_h, out_w, 3)


def hflip(img: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(img[:, ::-1])


def rotate(img: np.ndarray, degrees: float) -> np.ndarray:
    """Turn counter-clockwise about the centre, nearest pixel, same size, black outside."""
    if degrees == 0:
        return img
    h, w, _ = img.shape
    theta = math.radians(degrees)
    cos, sin = math.cos(theta), math.sin(theta)
    dx = np.arange(w)[None, :] + 0.5 - w / 2.0
    dy = np.arange(h)[:, None] + 0.5 - h / 2.0
    src_x = np.floor(cos * dx - sin * dy + w / 2.0)
    src_y = np.floor(sin * dx + cos * dy + h / 2.0)
    inside = (src_x >= 0) & (src_x < w) & (src_y >= 0) & (src_y < h)
    black = h * w  # one more pixel, after those of the image
    source = np.where(inside, src_y * w + src_x, black).astype(np.intp)
    return np.stack([np.append(img[:, :, c], np.uint8(0)).take(source) for c in range(3)], axis=2)


def grey_level(img: np.ndarray) -> np.ndarray:
    """Per-pixel grey ``0.299 R + 0.587 G + 0.114 B``, as floats."""
    f = img.astype(np.float64)
    return 0.299 * f[:, :, 0] + 0.587 * f[:, :, 1] + 0.114 * f[:, :, 2]


def _blend(img: np.ndarray, base, factor: float) -> np.ndarray:
    return _to_u8(factor * img.astype(np.float64) + (1.0 - factor) * base)


def adjust_brightness(img: np.ndarray, factor: float) -> np.ndarray:
    return _blend(img, 0.0, factor)


def adjust_contrast(img: np.ndarray, factor: float) -> np.ndarray:
    return _blend(img, float(grey_level(img).mean()), factor)


def adjust_saturation(img: np.ndarray, factor: float) -> np.ndarray:
    return _blend(img, grey_level(img)[:, :, None], factor)


def adjust_hue(img: np.ndarray, shift: float) -> np.ndarray:
    """Move the hue by ``shift`` of a turn in HSV space."""
    f = img.astype(np.float64) / 255.0
    r, g, b = f[:, :, 0], f[:, :, 1], f[:, :, 2]
    mx = f.max(axis=2)
    mn = f.min(axis=2)
    delta = mx - mn
    safe = np.where(delta > 0, delta, 1.0)
    hue = np.where(
        mx == r, ((g - b) / safe) % 6.0, np.where(mx == g, (b - r) / safe + 2.0, (r - g) / safe + 4.0)
    )
    hue = np.where(delta > 0, hue / 6.0, 0.0)
    sat = np.where(mx > 0, delta / np.where(mx > 0, mx, 1.0), 0.0)
    hue = (hue + shift) % 1.0
    h6 = hue * 6.0
    sector = np.floor(h6).astype(np.int64) % 6
    frac = h6 - np.floor(h6)
    v = mx
    p = v * (1 - sat)
    q = v * (1 - sat * frac)
    t = v * (1 - sat * (1 - frac))
    choices_r = [v, q, p, p, t, v]
    choices_g = [t, v, v, q, p, p]
    choices_b = [p, p, t, v, v, q]
    out = np.stack(
        [np.choose(sector, choices_r), np.choose(sector, choices_g), np.choose(sector, choices_b)], axis=2
    )
    return _to_u8(out * 255.0)


JITTER_STEPS = {
    "brightness": adjust_brightness,
    "contrast": adjust_contrast,
    "saturation": adjust_saturation,
    "hue": adjust_hue,
}


def color_jitter(img: np.ndarray, factors: dict[str, float], order: list[str]) -> np.ndarray:
    """Apply brightness, contrast, saturation and hue changes in the given order."""
    for step in order:
        img = JITTER_STEPS[step](img, factors[step])
    return img


def to_tensor(img: np.ndarray) -> np.ndarray:
    """Channel-first float32 values in [0, 1], flattened."""
    tensor = np.ascontiguousarray(np.transpose(img, (2, 0, 1))).astype(np.float32)
    tensor /= np.float32(255.0)
    return tensor.ravel()


def normalize(tensor: np.ndarray, height: int, width: int) -> np.ndarray:
    """``(v - mean[c]) / std[c]`` per channel of a flat channel-first tensor."""
    t = tensor.reshape(3, height * width).astype(np.float32)
    mean = np.asarray(IMAGENET_MEAN, dtype=np.float32)[:, None]
    std = np.asarray(IMAGENET_STD, dtype=np.float32)[:, None]
    t -= mean
    t /= std
    return t.ravel()
