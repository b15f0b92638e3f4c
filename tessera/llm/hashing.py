"""Hashed text features of whole Arrow batches, and bounded samples of labelled documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.ordering import texts_of
from tessera.llm.textbatch import LOWER, VISIBLE_BYTES, WORD_BYTES, byte_values, mix, span_hasher, text_blocks, token_spans

_ORDER = np.uint64(0x8CB92BA72F3D8DD7)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(64-bit hash, document index) of every word, A-Z lower-cased."""
    begins, ends, doc = token_spans(data, offsets, WORD_BYTES)
    return span_hasher(data, byte_values(3)[LOWER])(begins, ends), doc


def joined(first: np.ndarray, second: np.ndarray, kind: int) -> np.ndarray:
    """Hashes of ordered pairs; `kind` keeps different sorts of pairs apart."""
    return mix(first * _ORDER + second + np.uint64(kind))


STEM_BYTES = (4, 5, 6)


def gram_features(data: np.ndarray, offsets: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """(document, feature) of single words, neighbouring words and words with one word between them.

    The first bytes of longer words count as words too, so that the endings of an
    inflected language do not hide its stems.
    """
    begins, ends, doc = token_spans(data, offsets, WORD_BYTES)
    hashes = span_hasher(data, byte_values(3)[LOWER])
    words = hashes(begins, ends)
    found, docs = [words], [doc]
    for size in STEM_BYTES:
        longer = ends - begins > size
        found.append(hashes(begins[longer], begins[longer] + size))
        docs.append(doc[longer])
    for gap in (1, 2):
        same = doc[gap:] == doc[:-gap]
        found.append(joined(words[:-gap][same], words[gap:][same], gap))
        docs.append(doc[gap:][same])
    return np.concatenate(docs), (np.concatenate(found) >> np.uint64(64 - bits)).astype(np.int64)


SHAPES = np.arange(256, dtype=np.uint8)
SHAPES[65:91] = 65
SHAPES[97:123] = SHAPES[128:] = 97
SHAPES[48:58] = 48


def style_features(data: np.ndarray, offsets: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """(document, feature) of words, token shapes such as `Aa,`, and words that repeat the one before."""
    words, doc = word_hashes(data, offsets)
    repeats = np.r_[False, (words[1:] == words[:-1]) & (doc[1:] == doc[:-1])] if len(words) else np.zeros(0, bool)
    begins, ends, shaped = token_spans(data, offsets, VISIBLE_BYTES)
    kinds = SHAPES[data]
    changes = np.r_[True, kinds[1:] != kinds[:-1]][:len(data)]
    changes[begins] = True
    place = np.r_[0, np.cumsum(changes)]
    shapes = span_hasher(kinds[changes], byte_values(4))(place[begins], place[ends])
    found = np.concatenate([words, shapes, np.full(int(repeats.sum()), _ORDER)])
    return np.concatenate([doc, shaped, doc[repeats]]), (found >> np.uint64(64 - bits)).astype(np.int64)


def is_held_out(id_col: str = "doc_id"):
    """One document in four, by the CRC-32 of its id, never takes part in training."""
    return F.pmod(F.crc32(F.col(id_col).cast("string")), F.lit(4)) == 2


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """doc_id, text and label of at most `max_rows` labelled documents, the same ones on every run.

    Held-out documents and null labels are left out; of several labels for one
    document the largest holds.
    """
    rated = labels.where(F.col(label).isNotNull() & F.col(id_col).isNotNull() & ~is_held_out(id_col)).groupBy(
        F.col(id_col).cast("long").alias("doc_id")).agg(F.max(label).cast("int").alias("label"))
    chosen = rated.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    return texts_of(docs, id_col, text_col).join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label")


def with_scores(docs: DataFrame, score, fields: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and the columns `fields` that `score(bytes, offsets)` returns for every row's text."""
    names = [f.split()[0] for f in fields.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_blocks(batch["text"]):
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(first, end - first), *map(pa.array, score(data, offsets))], ["doc_id", *names])

    return texts_of(docs, id_col, text_col).select("doc_id", "text").mapInArrow(run, f"doc_id long, {fields}")


def kept_rows(docs: DataFrame, keep, text_col: str = "text") -> DataFrame:
    """The rows of `docs`, all columns unchanged, for whose text `keep(bytes, offsets)` is true."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = docs_columns.index(text_col)
        for batch in batches:
            chosen = [keep(data, offsets) for _, _, data, offsets in text_blocks(batch.column(place))]
            if chosen:
                yield batch.filter(pa.array(np.concatenate(chosen)))

    docs_columns = docs.columns
    return docs.mapInArrow(run, docs.schema)
