"""Training states on shared storage: everything a stopped fit needs to go on.

Each finished epoch adds one small Parquet file with one row: the head and its
optimiser moments, the best head so far, the history, and the model, labels and
settings they belong to.  A file appears as a whole or not at all, so a stop in the
middle of a write leaves the epoch before as the newest.
"""

from __future__ import annotations

import json
from dataclasses import asdict

import numpy as np
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from visionframe.operators.training import FitState, HeadParams, TrainConfig

HISTORY = ("epoch", "lr", "train_loss", "train_acc", "val_loss", "val_acc")
SCHEMA = (
    "model string, labels array<string>, width int, settings string, best_epoch int, best_val_acc double, since_best int, "
    "params array<double>, step long, best array<double>, best_step long, "
    "history array<struct<epoch: int, lr: double, train_loss: double, train_acc: double, val_loss: double, val_acc: double>>"
)


class StateError(ValueError):
    """A stored training state does not fit the data or settings it is to go on with."""


def write_state(spark: SparkSession, folder: str, state: FitState, model: str, labels: list[str], cfg: TrainConfig) -> None:
    """Store ``state`` as epoch ``state.epoch`` of the run in ``folder``."""
    row = (
        model, labels, state.params.W.shape[1], json.dumps(asdict(cfg), sort_keys=True),
        state.best_epoch, float(state.best_val_acc), state.since_best,
        state.params.flatten().tolist(), state.params.step, state.best.flatten().tolist(), state.best.step,
        [tuple(record[name] for name in HISTORY) for record in state.history],
    )
    spark.createDataFrame([row], SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{folder}/epoch={state.epoch}")


def read_state(spark: SparkSession, folder: str, model: str, labels: list[str], width: int, cfg: TrainConfig) -> FitState:
    """The newest state in ``folder``; an error unless it was stored for this model, label index, width and settings."""
    row = spark.read.schema(f"{SCHEMA}, epoch int").parquet(folder).orderBy(F.desc("epoch")).first()
    wanted = {"model": model, "labels": labels, "width": width, "settings": json.dumps(asdict(cfg), sort_keys=True)}
    for name, value in wanted.items():
        if row[name] != value:
            raise StateError(f"the state in {folder} has another {name}: {row[name]!r} instead of {value!r}")

    def head(values: list[float], step: int) -> HeadParams:
        params = HeadParams.zeros(len(labels), width, cfg.normalised)
        params.load_flat(np.array(values))
        params.step = step
        return params

    history = [record.asDict() for record in row["history"]]
    return FitState(
        head(row["params"], row["step"]), head(row["best"], row["best_step"]),
        row["epoch"], row["best_epoch"], row["best_val_acc"], row["since_best"], history,
    )
