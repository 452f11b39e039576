"""A quality score for documents from a generalised additive model with pairwise interactions.

The model is a sum of lookup tables, one per feature and one per chosen pair of
features.  Boosting goes round the features in turn; each step fits a shallow
tree to what the sum still gets wrong and adds its leaves to that feature's
table.  Scoring a document is one table look-up per feature.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visionframe.llm.rows import stored, table
from visionframe.session import ship_package

FEATURES = (
    "log_bytes", "capitals", "digits", "spaces", "line_breaks", "sentence_marks", "symbols", "bars", "exclamations",
    "non_ascii", "mean_word", "long_words", "distinct_words", "distinct_lines", "distinct_pairs",
)
COARSE = 8  # bins per axis of a pair


def text_features(text: bytes) -> list[float]:
    """``FEATURES`` of a whole UTF-8 text: mostly shares of its bytes or words; zeros for an empty text."""
    if not text:
        return [0.0] * len(FEATURES)
    n, counts = len(text), np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    words, lines = text.split(), [x for x in text.split(b"\n") if x.strip()]
    lengths = np.fromiter(map(len, words), np.int64, len(words)) if words else np.zeros(1)

    def share(characters: bytes) -> float:
        return float(counts[list(characters)].sum() / n)

    return [
        float(np.log(n)), float(counts[65:91].sum() / n), float(counts[48:58].sum() / n), share(b" \t"), share(b"\n"),
        share(b".,;:?"), share(b"#*$%&<>@{}[]=+~^\\"), share(b"|"), share(b"!"), float(counts[128:].sum() / n),
        float(lengths.mean()), float((lengths > 20).mean()), len(set(words)) / max(1, len(words)),
        len(set(lines)) / max(1, len(lines)), len(set(zip(words, words[1:], strict=False))) / max(1, len(words) - 1),
    ]


def shallow_tree(gradient: np.ndarray, weight: np.ndarray, leaves: int, smoothing: float = 1.0) -> np.ndarray:
    """Values per bin of a regression tree over ordered bins that splits greedily into ``leaves`` leaves."""

    def gain(g, w):
        return g * g / (w + smoothing)

    parts = [(0, len(gradient))]
    for _ in range(leaves - 1):
        best = (1e-9, None, None)
        for part in parts:
            g, w = np.cumsum(gradient[slice(*part)]), np.cumsum(weight[slice(*part)])
            gains = gain(g[:-1], w[:-1]) + gain(g[-1] - g[:-1], w[-1] - w[:-1]) - gain(g[-1], w[-1])
            if len(gains) and gains.max() > best[0]:
                best = (gains.max(), part, part[0] + int(gains.argmax()) + 1)
        if best[1] is None:
            break
        parts.remove(best[1])
        parts += [(best[1][0], best[2]), (best[2], best[1][1])]
    values = np.empty(len(gradient))
    for a, b in parts:
        values[a:b] = gradient[a:b].sum() / (weight[a:b].sum() + smoothing)
    return values


@dataclass
class AdditiveModel:
    """Lookup tables over binned features; ``edges`` are the inner borders of each feature's bins."""

    edges: list[np.ndarray]
    intercept: float = 0.0
    single: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, values: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, values[:, i], "right") for i, e in enumerate(self.edges)], axis=1)

    def _cell(self, bins: np.ndarray, pair: tuple[int, int]) -> np.ndarray:
        a, b = (bins[:, i] * COARSE // (len(self.edges[i]) + 1) for i in pair)
        return a * COARSE + b

    def margin(self, bins: np.ndarray) -> np.ndarray:
        total = np.full(len(bins), self.intercept)
        for i, values in enumerate(self.single):
            total += values[bins[:, i]]
        for pair, values in self.pairs.items():
            total += values[self._cell(bins, pair)]
        return total

    def score(self, values: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.margin(self.bins(values))))


def fit_model(
    values: np.ndarray, labels: np.ndarray, *, bins: int = 32, rounds: int = 150, rate: float = 0.1, n_pairs: int = 6
) -> AdditiveModel:
    """Boost the single tables round by round, then those of the pairs that explain most of the rest."""
    model = AdditiveModel([np.unique(np.quantile(v, np.linspace(0, 1, bins + 1)[1:-1])) for v in values.T])
    share = np.clip(labels.mean(), 0.01, 0.99)
    model.intercept = float(np.log(share / (1 - share)))
    binned = model.bins(values)
    model.single = [np.zeros(len(e) + 1) for e in model.edges]
    margin = model.margin(binned)

    def sums(cell: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-margin))
        return np.bincount(cell, labels - chance, size), np.bincount(cell, chance * (1 - chance), size)

    for _ in range(rounds):
        for i, values_ in enumerate(model.single):
            step = rate * shallow_tree(*sums(binned[:, i], len(values_)), leaves=3)
            values_ += step
            margin += step[binned[:, i]]

    def explained(pair: tuple[int, int]) -> float:
        g, w = sums(model._cell(binned, pair), COARSE**2)
        return float((g * g / (w + 1)).sum())

    best = sorted(combinations(range(values.shape[1]), 2), key=explained, reverse=True)[:n_pairs]
    cells = {pair: model._cell(binned, pair) for pair in best}
    model.pairs = {pair: np.zeros(COARSE**2) for pair in best}
    for _ in range(rounds // 3):
        for pair, cell in cells.items():
            g, w = (x.reshape(COARSE, COARSE) for x in sums(cell, COARSE**2))
            rows = shallow_tree(g.sum(axis=1), w.sum(axis=1), leaves=2)
            upper = rows == rows[0]  # the tree's first cut; each side is cut along the other feature
            step = np.empty((COARSE, COARSE))
            for side in (upper, ~upper):
                if side.any():
                    step[side] = shallow_tree(g[side].sum(axis=0), w[side].sum(axis=0), leaves=2)
            model.pairs[pair] += rate * step.ravel()
            margin += rate * step.ravel()[cell]
    return model


def held_out(doc_id):
    """One document in five, by a checksum of its id; never used to fit."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    *,
    max_train_rows: int = 50_000,
    threshold: float = 0.3,
) -> DataFrame:
    """Every document row's ``score`` (how likely label 1 is) and ``predicted`` label.

    The model sees nothing but the text.  It is fitted on labelled documents
    that are not ``held_out``, at most ``max_train_rows`` of them, chosen by a
    hash of the id; null labels are left out.  Without any labels every score
    is one half.  Null and empty texts are scored like others.
    """
    ship_package(docs.sparkSession)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [text_features(t.as_py() or b"") for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(rows, pa.list_(pa.float64()))], ["doc_id", "features"])

    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    kind = source.schema["doc_id"].dataType.simpleString()
    told = stored(source.mapInArrow(features, f"doc_id {kind}, features array<double>"))
    known = labels.select(F.col(id_col).alias("doc_id"), F.col(label_col).alias("label")).where("label IS NOT NULL").distinct()
    train = told.where(~held_out(F.col("doc_id"))).join(known, "doc_id")
    total = train.count()
    if total > max_train_rows:
        # A threshold on the hash leaves few more rows than wanted, so that what tasks send does not grow with the table.
        share = min(1.0, (max_train_rows + 10 * max_train_rows**0.5 + 10) / total)
        train = train.where(F.xxhash64("doc_id") <= int(-(2**63) + share * (2**64 - 2**11)))
    train = train.orderBy(F.xxhash64("doc_id"), "features", "label").limit(max_train_rows).toPandas()
    model = fit_model(np.stack(train["features"]), train["label"].to_numpy(float)) if len(train) else None

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["features"].flatten().to_numpy().reshape(-1, len(FEATURES))
            found = model.score(values) if model else np.full(len(values), 0.5)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found)], ["doc_id", "score"])

    return told.mapInArrow(scores, f"doc_id {kind}, score double").select(
        F.col("doc_id").alias(id_col),
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )


def run_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score, learnt from the labelled ones."""
    return score_quality(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
