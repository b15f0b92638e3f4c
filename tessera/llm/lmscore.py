"""Language-model scores of documents by masked pseudo-likelihood.

Each word is predicted from the words on both sides of it, and the logarithms of
these probabilities add up to the document's score. Words are counted under
their full 64-bit hash in a Spark table, which grows with the corpus. A network
(`tessera.llm.wordnet`) predicts every word that occurs often enough to be learnt
from its surroundings. The others share one leaf of the network; which of them it
is has the probability that its exact count gives, looked up by a join.

The network learns from all texts, a share of them in each round. Tasks train
copies on their own texts, and the copies are averaged after each round.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.hashing import word_hashes
from tessera.llm.ordering import texts_of
from tessera.llm.textbatch import text_blocks
from tessera.llm.wordnet import SEEN, WordNetwork
from tessera.operators.workdir import stored

FREQUENT = 50
ROUNDS = 4
LEAST_WORDS = 4_000_000  # a smaller corpus is gone through several times, up to MOST_VISITS
MOST_VISITS = 40
COUNTED_AT_ONCE = 1 << 21
PART_ROWS = 256
PARTS_AT_ONCE = 64


def word_counts(texts: DataFrame) -> DataFrame:
    """word (its 64-bit hash as a signed long) and n, its occurrences in column `text`."""
    def counted(words: list[np.ndarray]) -> pa.RecordBatch:
        found, n = np.unique(np.concatenate(words), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for _, _, data, offsets in text_blocks(batch["text"]):
                held.append(word_hashes(data, offsets)[0])
                size += len(held[-1])
                if size >= COUNTED_AT_ONCE:
                    yield counted(held)
                    held, size = [], 0
        if size:
            yield counted(held)

    return texts.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """Frequent words in the order of their hashes, with their leaves in the network; leaf 0 is for all others."""

    words: np.ndarray
    leaves: np.ndarray

    def read(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hash, leaf and document index of every word."""
        words, doc = word_hashes(data, offsets)
        words = words.view(np.int64)
        if not len(self.words):
            return words, np.zeros(len(words), np.int64), doc
        place = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return words, np.where(self.words[place] == words, self.leaves[place], 0), doc


@dataclass
class WordModel:
    """The trained network, its vocabulary, and the table of the other words' counts with their sum."""

    vocabulary: Vocabulary
    network: WordNetwork
    rare: DataFrame
    n_rare: int


def _changes(before: np.ndarray, after: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Parts of the network's table in which training changed a row, with how much each row was taught."""
    for start in range(0, len(after), PART_ROWS * PARTS_AT_ONCE):
        parts = []
        for at in range(start, min(start + PART_ROWS * PARTS_AT_ONCE, len(after)), PART_ROWS):
            change = after[at:at + PART_ROWS] - before[at:at + PART_ROWS]
            if change[:, SEEN].any():
                parts.append({"first": at, "steps": change[:, :SEEN].astype(np.float16).tobytes(),
                              "taught": change[:, SEEN].tobytes()})
        if parts:
            yield pa.RecordBatch.from_pylist(parts)


def _averaged(group: pa.Table) -> pa.Table:
    """The mean change of one part over all copies, each row weighted by how much a copy was taught of it."""
    total, weight = 0.0, 0.0
    for steps, taught in zip(group["steps"], group["taught"]):
        taught = np.frombuffer(taught.as_py(), np.float32).astype(np.float64)[:, None]
        steps = np.frombuffer(steps.as_py(), np.float16).reshape(-1, SEEN)
        total = total + np.concatenate([steps, taught], axis=1) * taught
        weight = weight + taught
    change = (total / np.maximum(weight, 1e-30)).astype(np.float32)
    return pa.table({"first": group["first"][:1], "change": [change.tobytes()]})


def _trained_round(texts: DataFrame, vocabulary: Vocabulary, network: WordNetwork, visits: int) -> WordNetwork:
    """The average of copies that each task has trained on its texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        copy = WordNetwork(network.root, network.below, network.above, network.table.copy())
        for batch in batches:
            for _, _, data, offsets in text_blocks(batch["text"]):
                _, leaves, doc = vocabulary.read(data, offsets)
                for _ in range(visits):
                    copy.train(leaves, doc)
        yield from _changes(network.table, copy.table)

    changes = texts.mapInArrow(run, "first long, steps binary, taught binary")
    parts = stored(changes.groupBy("first").applyInArrow(_averaged, "first long, change binary"), "word-network")
    table = network.table.copy()
    for first, change in parts.toLocalIterator():
        change = np.frombuffer(change, np.float32).reshape(-1, table.shape[1])
        table[first:first + len(change)] += change
    return WordNetwork(network.root, network.below, network.above, table)


def train(docs: DataFrame, text_col: str = "text") -> WordModel:
    """Count all words, then train the network on all texts."""
    texts = docs.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    counts = stored(word_counts(texts), "word-counts")
    often = counts.where(F.col("n") >= FREQUENT).toPandas().sort_values(["n", "word"], ascending=[False, True])
    rare = counts.where(F.col("n") < FREQUENT)
    n_rare = rare.agg(F.sum("n")).first()[0] or 0
    words, n = often["word"].to_numpy(np.int64), often["n"].to_numpy(np.int64)
    order = np.argsort(words)
    vocabulary = Vocabulary(words[order], order + 1)
    network = WordNetwork.untrained(np.r_[n_rare, n])
    visits = min(MOST_VISITS, max(1, LEAST_WORDS // max(1, n_rare + int(n.sum()))))
    for k in range(ROUNDS if len(words) else 0):
        share = texts.where(F.pmod(F.xxhash64("text"), F.lit(ROUNDS)) == k)
        network = _trained_round(share, vocabulary, network, visits)
    return WordModel(vocabulary, network, rare, n_rare)


def pseudo_likelihood(docs: DataFrame, model: WordModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, n_words, log_score and log_score_per_word of every row; texts without words score 0 and null.

    A word that the model has never met counts as one met once.
    """
    vocabulary, network = model.vocabulary, model.network

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_blocks(batch["text"]):
                words, leaves, doc = vocabulary.read(data, offsets)
                n, other = end - first, leaves == 0
                ends = np.r_[0, np.cumsum(np.bincount(doc[other], minlength=n))].astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch["row"].slice(first, n), batch["doc_id"].slice(first, n), pa.array(np.bincount(doc, minlength=n)),
                     pa.array(np.bincount(doc, network.log_probabilities(leaves, doc), minlength=n)),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(words[other]))],
                    ["row", "doc_id", "n_words", "in_network", "others"])

    numbered = texts_of(docs, id_col, text_col).select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    scored = stored(numbered.mapInArrow(
        run, "row long, doc_id long, n_words long, in_network double, others array<long>"), "word-scores")
    share = F.log(F.coalesce("n", F.lit(1)) / F.lit(float(max(1, model.n_rare))))
    others = scored.select("row", F.explode("others").alias("word")).join(model.rare, "word", "left").groupBy("row").agg(
        F.sum(share).alias("among_others"))
    log_score = F.col("in_network") + F.coalesce("among_others", F.lit(0.0))
    return scored.join(others, "row", "left").select("doc_id", "n_words", log_score.alias("log_score")).withColumn(
        "log_score_per_word", F.when(F.col("n_words") > 0, F.col("log_score") / F.col("n_words")))
