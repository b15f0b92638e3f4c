"""Quality grades from an ordinal regression with a cumulative logit link.

One set of weights over hashed words, token shapes and repetitions gives each
text a single value. Ordered thresholds cut that value into grades, so graded
ratings share all their evidence. The model returns the expected grade and the
probability of reaching a given grade, by which documents are selected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.hashing import kept_rows, labelled_sample, style_features, with_scores
from tessera.llm.textbatch import text_blocks

BITS = 18
MAX_TRAINING_ROWS = 12_000
EPOCHS = 30
BATCH = 128
RATE, DECAY = 0.5, 1e-5
KEEP_FROM = 0.5


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def shares(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document, feature, value): square roots of the features' shares in each text."""
    doc, feature = style_features(data, offsets, BITS)
    pairs, count = np.unique(doc << BITS | feature, return_counts=True)
    doc = pairs >> BITS
    total = np.bincount(doc, count, minlength=len(offsets) - 1)
    return doc, pairs & ((1 << BITS) - 1), np.sqrt(count / total[doc])


def fit(doc: np.ndarray, feature: np.ndarray, value: np.ndarray, grades: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds that maximise the likelihood of the grades, by AdaGrad over batches of documents.

    The gaps between thresholds are exponentials of free parameters, which keeps
    the thresholds in order.
    """
    steps = int(grades.max())
    above = np.cumsum(np.bincount(grades, minlength=steps + 1)[::-1])[::-1][1:] / len(grades)
    start = -np.log(above / (1 - above + 1e-9) + 1e-9)
    free = np.r_[start[:1], np.log(np.maximum(np.diff(start), 1e-2))]
    weights, seen, free_seen = np.zeros(1 << BITS), np.full(1 << BITS, 1e-8), np.full(steps, 1e-8)
    cuts = np.searchsorted(doc, np.arange(len(grades) + 1))
    rng = np.random.default_rng(6)
    for _ in range(EPOCHS):
        order = rng.permutation(len(grades))
        for at in range(0, len(order), BATCH):
            rows = order[at:at + BATCH]
            entries = np.concatenate([np.arange(cuts[r], cuts[r + 1]) for r in rows])
            local = np.repeat(np.arange(len(rows)), cuts[rows + 1] - cuts[rows])
            f, x, y = feature[entries], value[entries], grades[rows]
            limits = np.r_[-np.inf, np.cumsum(np.r_[free[:1], np.exp(free[1:])]), np.inf]
            eta = np.bincount(local, weights[f] * x, minlength=len(rows))
            low, high = _sigmoid(limits[y] - eta), _sigmoid(limits[y + 1] - eta)
            chance = np.maximum(high - low, 1e-9)
            pull_low, pull_high = low * (1 - low) / chance, high * (1 - high) / chance
            slope = (pull_high - pull_low) / len(rows)
            used, back = np.unique(f, return_inverse=True)
            grad = np.bincount(back, slope[local] * x) + DECAY * weights[used]
            seen[used] += grad ** 2
            weights[used] -= RATE * grad / np.sqrt(seen[used])
            moved = np.bincount(y, pull_low, minlength=steps + 1)[1:] - np.bincount(y, pull_high, minlength=steps + 1)[:-1]
            gaps = np.cumsum(moved[::-1])[::-1] / len(rows) * np.r_[1.0, np.exp(free[1:])]
            free_seen += gaps ** 2
            free -= RATE * 0.2 * gaps / np.sqrt(free_seen)
    return weights, np.cumsum(np.r_[free[:1], np.exp(free[1:])])


@dataclass
class GradeModel:
    """Shared weights (a fixed number, whatever the corpus) and ascending thresholds."""

    weights: np.ndarray
    thresholds: np.ndarray

    def reach(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Per text the probability of reaching grade 1, 2, ...; texts without words have value 0."""
        doc, feature, value = shares(data, offsets)
        eta = np.bincount(doc, self.weights[feature] * value, minlength=len(offsets) - 1)
        return _sigmoid(eta[:, None] - self.thresholds)


def train(docs: DataFrame, ratings: DataFrame, grade: str, max_rows: int = MAX_TRAINING_ROWS, id_col: str = "doc_id",
          text_col: str = "text") -> GradeModel:
    """Fit on at most `max_rows` rated documents; grades are whole numbers from 0.

    Features are made in parallel and learning runs in one task. Without ratings
    of two different grades every text reaches grade 1 with probability 0.5.
    """
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_blocks(batch["text"]):
                doc, feature, value = shares(data, offsets)
                cuts = np.searchsorted(doc, np.arange(end - first + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(first, end - first), batch["label"].slice(first, end - first),
                     pa.ListArray.from_arrays(cuts, feature.astype(np.int32)),
                     pa.ListArray.from_arrays(cuts, value.astype(np.float32))], ["doc_id", "label", "features", "values"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches, schema).combine_chunks()
        grades = np.array(rows["label"], np.int64)
        if len(np.unique(grades)) < 2:
            return
        lists = rows["features"].combine_chunks()
        doc = np.repeat(np.arange(len(grades), dtype=np.int32), np.array(lists.value_lengths()))
        weights, thresholds = fit(doc, np.array(lists.flatten()), np.array(rows["values"].combine_chunks().flatten()), grades)
        used = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.r_[-np.arange(len(thresholds)) - 1, used]), pa.array(np.r_[thresholds, weights[used]])],
            ["feature", "weight"])

    schema = pa.schema([("doc_id", pa.int64()), ("label", pa.int32()), ("features", pa.list_(pa.int32())),
                        ("values", pa.list_(pa.float32()))])
    made = labelled_sample(docs, ratings, grade, max_rows, id_col, text_col).mapInArrow(
        features, "doc_id long, label int, features array<int>, values array<float>")
    found = made.repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "label", F.hash("features")).mapInArrow(
        learn, "feature long, weight double").toPandas()
    weights, thresholds = np.zeros(1 << BITS), found[found["feature"] < 0].sort_values("feature", ascending=False)
    own = found[found["feature"] >= 0]
    weights[own["feature"].to_numpy()] = own["weight"].to_numpy()
    return GradeModel(weights, thresholds["weight"].to_numpy() if len(thresholds) else np.zeros(1))


def combined_grade(quality: str = "quality", toxic: str = "toxic") -> Column:
    """A graded rating from two yes-or-no labels: 0 poor, 1 well written but toxic, 2 well written and clean.

    Null if the quality is unknown. Unknown toxicity counts as clean.
    """
    return F.when(F.col(quality) == 0, 0).when(F.col(quality) == 1, F.when(F.col(toxic) == 1, 1).otherwise(2))


def quality_grades(docs: DataFrame, model: GradeModel, grade: int = 1, keep_from: float = KEEP_FROM,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, expected_grade, tail_probability of at least `grade`, and keep (from `keep_from` on) of every row."""
    def score(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        reach = model.reach(data, offsets)
        return [reach.sum(axis=1), reach[:, grade - 1]]

    fields = "expected_grade double, tail_probability double"
    return with_scores(docs, score, fields, id_col, text_col).withColumn("keep", F.col("tail_probability") >= keep_from)


def well_written(docs: DataFrame, model: GradeModel, grade: int = 1, keep_from: float = KEEP_FROM,
                 text_col: str = "text") -> DataFrame:
    """The rows of `docs` that reach `grade` with a probability of at least `keep_from`."""
    return kept_rows(docs, lambda data, offsets: model.reach(data, offsets)[:, grade - 1] >= keep_from, text_col)
