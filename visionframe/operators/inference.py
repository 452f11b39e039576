"""Running a backbone network over image tensors, and scoring images end to end.

:func:`apply_model` runs a user-supplied predict function in ``mapInArrow``: the
function is built once per Python worker and called on batches of ``batch_size``
tensors.  Any network exported to a
runtime such as onnxruntime fits (see :func:`onnx_backbone`).  With no
exported network at hand, :func:`pooled_statistics_backbone` is a small
deterministic feature extractor.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, FloatType, StructField, StructType

from visionframe.session import ship_package

POOLED_DIM = 32


def pooled_statistics_backbone() -> Callable[[np.ndarray], np.ndarray]:
    """Features from a ``(B, 3, H, W)`` batch: per channel, the mean and deviation of each
    quadrant (24 values), the global minimum and maximum (6), and the mean and deviation of
    the channel means (2) -- 32 values per image."""

    def predict(batch: np.ndarray) -> np.ndarray:
        b, c, h, w = batch.shape
        hh, hw = h // 2, w // 2
        feats = []
        for top in (0, hh):
            for left in (0, hw):
                q = batch[:, :, top : top + hh, left : left + hw].reshape(b, c, -1)
                feats.append(q.mean(axis=2))
                feats.append(q.std(axis=2))
        flat = batch.reshape(b, c, -1)
        feats.append(flat.min(axis=2))
        feats.append(flat.max(axis=2))
        means = flat.mean(axis=2)
        feats.append(np.stack([means.mean(axis=1), means.std(axis=1)], axis=1))
        return np.concatenate(feats, axis=1).astype(np.float32)

    return predict


def onnx_backbone(model_path: str, input_name: str | None = None) -> Callable[[], Callable]:
    """A predict-function factory for an ONNX network, loaded once per worker with onnxruntime.

    The network may give a vector or a token matrix per image.
    """

    def make():
        import onnxruntime as ort

        session = ort.InferenceSession(model_path)
        name = input_name or session.get_inputs()[0].name
        return lambda batch: session.run(None, {name: batch.astype(np.float32)})[0]

    return make


_BUILT: dict[str, Callable] = {}


def _built(key: str, make: Callable[[], Callable]) -> Callable:
    """What ``make`` gives, built once per Python worker; a worker holds the last two."""
    if key not in _BUILT:
        for old in [*_BUILT][:-1]:
            del _BUILT[old]
        _BUILT[key] = make()
    return _BUILT[key]


def _stacked(tensors: pa.Array, shape: tuple[int, int, int]) -> np.ndarray:
    if tensors.null_count:
        raise ValueError("the network got a null tensor")
    return tensors.flatten().to_numpy(zero_copy_only=False).reshape(-1, *shape)


def apply_model(
    tensors: DataFrame,
    make_predict_fn: Callable[[], Callable[[np.ndarray], np.ndarray]],
    shape: tuple[int, int, int] = (3, 224, 224),
    out_dim: int | None = None,
    batch_size: int = 64,
    input_col: str = "tensor",
    output_col: str = "features",
    tokens: bool = False,
    keep: list[str] | None = None,
    render: Callable[[dict], np.ndarray | None] | None = None,
) -> DataFrame:
    """Add ``output_col`` by running the network over ``input_col`` tensors.

    It is an ``array<float>``, or with ``tokens`` an ``array<array<float>>`` with
    the vectors of a token matrix.  Every row is returned, whatever the network's
    width.  With ``out_dim``, vectors of another width are an error, as is a network
    that gives matrices where ``tokens`` is not set, or the reverse.  ``keep`` names
    the columns to return besides (default: all).

    With ``render``, tensors are made from the rows just before the network takes
    them, so that these large arrays never leave the task (see
    :func:`visionframe.operators.images.rendered_file`); rows for which it gives
    None are left out.
    """
    ship_package(tensors.sparkSession)
    key = uuid.uuid4().hex
    keep = [c for c in (tensors.columns if keep is None else keep) if c != output_col]
    told = StructType([*[tensors.schema[c] for c in keep], StructField(output_col, ArrayType(ArrayType(FloatType()) if tokens else FloatType()))])
    arrow = to_arrow_schema(told)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        predict = None
        for whole in batches:
            for at in range(0, whole.num_rows, batch_size):
                predict = predict or _built(key, make_predict_fn)
                batch = whole.slice(at, batch_size)
                if render is None:
                    given = _stacked(batch[input_col], shape)
                else:
                    made = [render(row) for row in batch.to_pylist()]
                    batch = batch.filter(pa.array([tensor is not None for tensor in made]))
                    if not batch.num_rows:
                        continue
                    given = np.stack([tensor for tensor in made if tensor is not None]).reshape(-1, *shape)
                out = np.asarray(predict(given), dtype=np.float32)
                if out.ndim != 2 + tokens:
                    raise ValueError(f"the network gave results of shape {out.shape[1:]}, which does not fit tokens={tokens}")
                if out_dim is not None and out.shape[-1] != out_dim:
                    raise ValueError(f"expected {out_dim} features, the network gave {out.shape[-1]}")
                features = pa.array(out.tolist(), arrow.field(output_col).type)
                yield pa.RecordBatch.from_arrays([*[batch[c].cast(arrow.field(c).type) for c in keep], features], schema=arrow)

    rows = tensors if render else tensors.select(*dict.fromkeys([*keep, input_col]))
    return rows.mapInArrow(run, told)
