"""Training all weights of a small image network: its own layers and the head on top.

A network is given by its start weights and by two functions over batches, forward and
backward (see :class:`TrainableNetwork`).  Training runs in one task per variant over
one bounded sample of images and returns the weights after each epoch.  Validation and
prediction are forward passes in all tasks.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visionframe.operators import training as T
from visionframe.session import ship_package

SAMPLE_ROWS = 20_000
VALIDATED_VALUES = 4_000_000
"""Epochs are validated together up to this many weights."""
TRAINING = T.TrainConfig(epochs=12, batch_size=32, lr=2e-3, patience=0, max_train_rows=SAMPLE_ROWS)
HISTORY = "run_id string, epoch int, lr double, train_loss double, train_acc double, val_loss double, val_acc double"
WEIGHTS = "network string, size int, labels array<string>, layers array<struct<name: string, shape: array<int>, values: array<double>>>"
HEAD = ("head_weights", "head_bias")

Arrays = dict[str, np.ndarray]


class NetworkError(ValueError):
    """Stored weights belong to another network."""


@dataclass(frozen=True)
class TrainableNetwork:
    """A network below the head.

    ``make_input_fn`` gives the fixed function from image tensors of ``size`` to
    ``inputs`` numbers.  ``start(seed)`` gives the first weights of the layers.
    ``forward(weights, X)`` gives their ``outputs`` numbers per row and whatever
    ``backward(weights, d_out, kept)`` needs for the gradients by layer name.
    """

    name: str
    size: int
    inputs: int
    outputs: int
    make_input_fn: Callable[[], Callable[[np.ndarray], np.ndarray]]
    start: Callable[[int], Arrays]
    forward: Callable[[Arrays, np.ndarray], tuple[np.ndarray, object]]
    backward: Callable[[Arrays, np.ndarray, object], Arrays]


def _small_pixels() -> Callable[[np.ndarray], np.ndarray]:
    """Mean colour of each of 16 x 16 fields."""

    def shrink(batch: np.ndarray) -> np.ndarray:
        n, c, h, w = batch.shape
        return batch.reshape(n, c, 16, h // 16, 16, w // 16).mean(axis=(3, 5)).reshape(n, -1)

    return shrink


def _start(seed: int) -> Arrays:
    draw = np.random.default_rng(seed)
    return {"hidden_weights": draw.normal(scale=(2 / 768) ** 0.5, size=(96, 768)), "hidden_bias": np.zeros(96)}


def _forward(weights: Arrays, X: np.ndarray) -> tuple[np.ndarray, object]:
    out = np.maximum(X @ weights["hidden_weights"].T + weights["hidden_bias"], 0)
    return out, (X, out)


def _backward(weights: Arrays, d_out: np.ndarray, kept: object) -> Arrays:
    X, out = kept
    d_out = d_out * (out > 0)
    return {"hidden_weights": d_out.T @ X, "hidden_bias": d_out.sum(axis=0)}


PIXEL_LAYER = TrainableNetwork("pixel_layer", 224, 768, 96, _small_pixels, _start, _forward, _backward)


@dataclass
class _Trained:
    """The weights that a training changes, with their AdamW moments."""

    weights: Arrays
    m: Arrays = field(default_factory=dict)
    v: Arrays = field(default_factory=dict)
    step: int = 0

    def __post_init__(self) -> None:
        self.m = {name: np.zeros_like(w) for name, w in self.weights.items()}
        self.v = {name: np.zeros_like(w) for name, w in self.weights.items()}

    def named(self) -> Arrays:
        return self.weights


def logits(network: TrainableNetwork, weights: Arrays, X: np.ndarray) -> tuple[np.ndarray, np.ndarray, object]:
    out, kept = network.forward(weights, X)
    return out @ weights["head_weights"].T + weights["head_bias"], out, kept


def train_weights(network: TrainableNetwork, weights: Arrays, X: np.ndarray, y: np.ndarray, cfg: T.TrainConfig, all_layers: bool) -> Iterator[dict]:
    """Train a copy of ``weights``, only the head or all of them; gives them after each epoch with the epoch's metrics."""
    weights = {name: w.copy() for name, w in weights.items()}
    # The trained arrays are the network's own, so updates in place reach it.
    trained = _Trained({name: w for name, w in weights.items() if all_layers or name in HEAD})
    for epoch in range(1, cfg.epochs + 1):
        lr, loss, hits = T.epoch_lr(cfg, epoch), 0.0, 0
        order = np.random.default_rng([cfg.seed & 0xFFFFFFFF, epoch]).permutation(len(y))
        for at in range(0, len(y), cfg.batch_size):
            batch = order[at : at + cfg.batch_size]
            Z, out, kept = logits(network, weights, X[batch])
            loss += float(T.cross_entropy_rows(Z, y[batch]).sum())
            hits += int((Z.argmax(axis=1) == y[batch]).sum())
            d = T.softmax_rows(Z)
            d[np.arange(len(batch)), y[batch]] -= 1
            d /= len(batch)
            grads = {"head_weights": d.T @ out, "head_bias": d.sum(axis=0)}
            if all_layers:
                grads |= network.backward(weights, d @ weights["head_weights"], kept)
            T.adamw_update(trained, grads, lr, cfg.weight_decay, cfg.grad_clip)
        yield {"epoch": epoch, "lr": lr, "train_loss": loss / max(len(y), 1), "train_acc": hits / max(len(y), 1), "weights": weights}


def _packed(weights: Arrays) -> list[tuple]:
    return [(name, list(w.shape), w.ravel().tolist()) for name, w in weights.items()]


def _unpacked(layers) -> Arrays:
    return {layer["name"]: np.array(layer["values"]).reshape([int(n) for n in layer["shape"]]) for layer in layers}


def fit_both(
    spark: SparkSession, train: DataFrame, val: DataFrame, network: TrainableNetwork, labels: list[str],
    trainings: dict[str, T.TrainConfig], out_dir: str, start: Arrays | None = None,
) -> tuple[list[tuple], list[tuple]]:
    """Train the head alone (``head``) and every weight (``full``), each in its own task, and store the best epoch's weights.

    Gives the history rows of both trainings, and how far each layer moved relative to its start.
    """
    ship_package(spark)
    seed = trainings["full"].seed
    sample = T.bounded_sample(train, trainings["full"].max_train_rows, seed).toPandas().sort_values("sample_id")
    X = np.stack(sample["x"].to_numpy()).astype(np.float32) if len(sample) else np.zeros((0, network.inputs), np.float32)
    first = (start or network.start(seed)) | {"head_weights": np.zeros((len(labels), network.outputs)), "head_bias": np.zeros(len(labels))}
    shared = spark.sparkContext.broadcast((X, sample["label_idx"].to_numpy(np.int64), first, trainings))
    layers = WEIGHTS.rpartition("layers ")[2]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        X, y, first, trainings = shared.value
        for names in batches:
            for name in names["training"]:
                for told in train_weights(network, first, X.astype(np.float64), y, trainings[name], name == "full"):
                    packed = [dict(zip(("name", "shape", "values"), layer)) for layer in _packed(told.pop("weights"))]
                    yield pd.DataFrame([{"training": name, **told, "layers": packed}])

    names = spark.createDataFrame([(name,) for name in trainings], "training string").repartition(len(trainings))
    schema = f"training string, epoch int, lr double, train_loss double, train_acc double, layers {layers}"
    fitted = names.mapInPandas(run, schema).checkpoint(eager=True)
    histories, moved = [], []
    at_once = max(1, VALIDATED_VALUES // sum(w.size for w in first.values()))
    for name in trainings:
        best = (-1.0, None)
        for rows in itertools.batched(fitted.where(F.col("training") == name).orderBy("epoch").toLocalIterator(), at_once):
            epochs = [_unpacked(row["layers"]) for row in rows]
            for row, weights, (val_loss, val_acc) in zip(rows, epochs, _validated(val, network, epochs)):
                histories.append((name, row["epoch"], row["lr"], row["train_loss"], row["train_acc"], val_loss, val_acc))
                if val_acc > best[0]:
                    best = (val_acc, weights)
        store_weights(spark, network, labels, best[1], f"{out_dir}/{name}")
        moved += [(name, layer, float(np.linalg.norm(w - first[layer]) / max(np.linalg.norm(first[layer]), 1.0))) for layer, w in best[1].items()]
    return histories, moved


def _validated(val: DataFrame, network: TrainableNetwork, epochs: list[Arrays]) -> list[tuple[float, float]]:
    """Mean loss and accuracy of the weights of each epoch, in one pass over ``val``."""
    shared = val.sparkSession.sparkContext.broadcast(epochs)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                X, y = np.stack(batch["x"].to_numpy()).astype(np.float64), batch["label_idx"].to_numpy(np.int64)
                for at, weights in enumerate(shared.value):
                    Z = logits(network, weights, X)[0]
                    yield pd.DataFrame({"at": [at], "n": [len(y)], "loss": [T.cross_entropy_rows(Z, y).sum()], "hits": [(Z.argmax(axis=1) == y).sum()]})

    told = val.select("x", "label_idx").mapInPandas(run, "at int, n long, loss double, hits long")
    sums = {row["at"]: row for row in told.groupBy("at").agg(F.sum("n").alias("n"), F.sum("loss").alias("loss"), F.sum("hits").alias("hits")).collect()}
    return [(sums[at]["loss"] / sums[at]["n"], sums[at]["hits"] / sums[at]["n"]) if at in sums else (0.0, 0.0) for at in range(len(epochs))]


def store_weights(spark: SparkSession, network: TrainableNetwork, labels: list[str], weights: Arrays, folder: str) -> None:
    row = (network.name, network.size, labels, _packed(weights))
    spark.createDataFrame([row], WEIGHTS).coalesce(1).write.parquet(folder)


def predict(spark: SparkSession, rows: DataFrame, network: TrainableNetwork, folder: str) -> DataFrame:
    """``path, pred_label, prob`` of ``path, vector`` rows by stored weights, which must belong to ``network``."""
    ship_package(spark)
    stored = spark.read.schema(WEIGHTS).parquet(folder).first()
    if stored["network"] != network.name:
        raise NetworkError(f"the weights in {folder} belong to {stored['network']!r}, not to {network.name!r}")
    shared = spark.sparkContext.broadcast((stored["labels"], _unpacked(stored["layers"])))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        labels, weights = shared.value
        for batch in batches:
            if len(batch):
                # Rounded, so that equal images get equal numbers in any batch.
                P = T.softmax_rows(logits(network, weights, np.stack(batch["vector"].to_numpy()).astype(np.float64))[0]).round(12)
                best = P.argmax(axis=1)
                yield pd.DataFrame({"path": batch["path"], "pred_label": [labels[i] for i in best], "prob": P[np.arange(len(best)), best]})

    return rows.select("path", "vector").mapInPandas(run, "path string, pred_label string, prob double")
