"""Toxicity scores from a logistic regression trained with FTRL-Proximal.

Features are hashed words, neighbouring words and words with one word between
them, each counted once a document. Every coordinate has its own learning rate,
and the L1 term leaves all but a few thousand weights at zero, so the model is
small enough to send to every task whatever the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.hashing import gram_features, kept_rows, labelled_sample, with_scores
from tessera.llm.textbatch import text_blocks

BITS = 20
MAX_TRAINING_ROWS = 12_000
EPOCHS = 6
ALPHA, BETA, L1, L2 = 0.5, 1.0, 10.0, 0.1
THRESHOLD = 0.3


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def ftrl(rows: list[np.ndarray], labels: np.ndarray, epochs: int = EPOCHS) -> tuple[np.ndarray, float]:
    """Weights and bias after passes over rows of distinct feature numbers."""
    z, n = np.zeros(1 << BITS), np.zeros(1 << BITS)
    bias, bias_n = 0.0, 0.0

    def weights(z, n):
        return np.where(np.abs(z) <= L1, 0, (np.sign(z) * L1 - z) / ((BETA + np.sqrt(n)) / ALPHA + L2))

    rng = np.random.default_rng(5)
    for _ in range(epochs):
        for k in rng.permutation(len(rows)):
            at = rows[k]
            zs, ns = z[at], n[at]
            w = weights(zs, ns)
            g = float(_sigmoid(w.sum() + bias) - labels[k])
            z[at] = zs + g - (np.sqrt(ns + g * g) - np.sqrt(ns)) / ALPHA * w
            n[at] = ns + g * g
            bias_n += g * g
            bias -= ALPHA * g / (BETA + np.sqrt(bias_n))
    return weights(z, n), bias


@dataclass
class ToxicityModel:
    """The non-zero weights with their feature numbers, and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability that each text is toxic; texts without known features get the bias alone."""
        doc, feature = gram_features(data, offsets, BITS)
        known = np.zeros(1 << BITS, bool)
        known[self.features] = True
        used = known[feature]
        pairs = np.unique(doc[used] << BITS | feature[used])
        total = np.bincount(pairs >> BITS, self.weights[np.searchsorted(self.features, pairs & ((1 << BITS) - 1))],
                            minlength=len(offsets) - 1)
        return _sigmoid(total + self.bias)


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", max_rows: int = MAX_TRAINING_ROWS,
          id_col: str = "doc_id", text_col: str = "text") -> ToxicityModel:
    """Fit on at most `max_rows` labelled documents; features are made in parallel, learning runs in one task.

    Without any labelled document the model scores every text 0.5.
    """
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_blocks(batch["text"]):
                doc, feature = gram_features(data, offsets, BITS)
                pairs = np.unique(doc << BITS | feature)
                cuts = np.searchsorted(pairs >> BITS, np.arange(end - first + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(first, end - first), batch["label"].slice(first, end - first),
                     pa.ListArray.from_arrays(cuts, (pairs & ((1 << BITS) - 1)).astype(np.int32))],
                    ["doc_id", "label", "features"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, marks = [], []
        for batch in batches:
            flat, at = np.array(batch["features"].flatten()), np.array(batch["features"].offsets)
            rows += np.split(flat, at[1:-1] - at[0]) if batch.num_rows else []
            marks += batch["label"].to_pylist()
        if rows:
            weights, bias = ftrl(rows, np.array(marks) > 0)
            used = np.flatnonzero(weights)
            yield pa.RecordBatch.from_arrays([pa.array(np.r_[-1, used]), pa.array(np.r_[bias, weights[used]])],
                                             ["feature", "weight"])

    sample = labelled_sample(docs, labels, label, max_rows, id_col, text_col)
    made = sample.mapInArrow(features, "doc_id long, label int, features array<int>")
    found = made.repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "label", F.hash("features")).mapInArrow(
        learn, "feature long, weight double").toPandas().sort_values("feature")
    if found.empty:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), 0.0)
    return ToxicityModel(found["feature"].to_numpy()[1:], found["weight"].to_numpy()[1:], float(found["weight"].iloc[0]))


def toxicity_scores(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """doc_id, score from 0 to 1, and predicted (1 from `threshold` on) of every row; null texts count as empty."""
    scored = with_scores(docs, lambda data, offsets: [model.score(data, offsets)], "score double", id_col, text_col)
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD, text_col: str = "text") -> DataFrame:
    """The rows of `docs` that score below `threshold`."""
    return kept_rows(docs, lambda data, offsets: model.score(data, offsets) < threshold, text_col)
