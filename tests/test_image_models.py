"""Training from image files to predictions, with networks of any kind, and training of all weights."""

from __future__ import annotations

import uuid
from dataclasses import replace

import numpy as np
import pytest

from visionframe.functions import imaging
from visionframe.operators.inference import apply_model
from visionframe.session import checkpoint_root


@pytest.fixture
def folder(spark):
    return f"{checkpoint_root(spark)}/images-{uuid.uuid4().hex}"


def colour_tokens():
    """Three tokens of five numbers per image; the first has the mean colour."""

    def predict(batch):
        means = batch.mean(axis=(2, 3))
        first = np.column_stack([means, means[:, :2] ** 2])
        return np.stack([first, first * 0, first + 1], axis=1)

    return predict


def raw_or_decoded(content):
    """A made-up format: ``RGB!`` and three bytes stand for an image of one colour."""
    if content[:4] == b"RGB!":
        return np.full((4, 4, 3), list(content[4:7]), np.uint8)
    return imaging.decode_image(content)


def colours(spark):
    """Made-up images of two colours in the made-up format, two broken ones, and manifests that list them."""
    draw, files, rows = np.random.default_rng(2), [], []
    for i in range(90):
        split, label = ("train", "val", "test")[i % 3 if i < 60 else 0], ("red", "blue")[i % 2]
        colour = np.clip(([210, 40, 40] if i % 2 == 0 else [40, 40, 210]) + draw.integers(-30, 30, 3), 0, 255)
        files.append((f"file:/data/imgsets/{i}.webp", b"RGB!" + bytes(colour.tolist())))
        rows.append((f"{split}.csv", i, f" {i}.webp", label))
    files.append(("file:/data/imgsets/broken.png", b"xx"))
    rows += [("test.csv", 90, "2.webp", "never seen"), ("test.csv", 91, "broken.png", "red"), ("test.csv", 92, "gone.png", "red"), ("test.csv", 93, None, "red")]
    return (
        spark.createDataFrame(rows, "manifest string, line_no int, path string, label string"),
        spark.createDataFrame(files, "path string, content binary"),
    )


def test_token_matrices(spark):
    batch = np.random.default_rng(1).random((5, 3, 4, 4)).astype(np.float32)
    table = spark.createDataFrame([(i, b.ravel().tolist()) for i, b in enumerate(batch)], "id int, tensor array<float>")
    told = apply_model(table, colour_tokens, (3, 4, 4), tokens=True, out_dim=5).orderBy("id").collect()
    assert np.allclose([r["features"] for r in told], colour_tokens()(batch), atol=1e-6)
    with pytest.raises(Exception, match="tokens=False"):
        apply_model(table, colour_tokens, (3, 4, 4)).collect()
