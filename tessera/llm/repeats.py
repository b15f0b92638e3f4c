"""Removal of repeated passages: bytes inside a string of fixed length that starts earlier too.

Every window of `length` bytes is assigned to the smallest hash of the short
strings inside it. Equal windows have the same such anchor, so windows that
follow each other with one anchor form a piece, and pieces need comparing only
with pieces of the same anchor. Three steps decide about all windows:

1. Anchors that occur once have nothing to compare. Usually that is most text.
2. Of equal pieces all but the earliest are repeats as a whole.
3. Different pieces of one anchor may share some windows. They are laid end to
   end in shards, whose suffix arrays bring equal windows together.

An anchor with very many different pieces is not gathered in one shard: its
pieces are split into single windows, which are compared as in step 2.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.memory import tidy
from tessera.llm.ordering import NO_ID, keyed_rows, texts_of
from tessera.llm.suffixes import common_prefixes, suffix_order
from tessera.llm.textbatch import byte_values, span_hasher, text_blocks
from tessera.operators.workdir import stored

ANCHOR_BYTES = 24
SHARD_BYTES = 3 << 18
CROWDED = 20_000

PIECE_SCHEMA = "anchor long, piece long, doc_id long, tie int, start long, windows int"
SPAN_SCHEMA = "doc_id long, tie int, start long, stop long"
PLACE = ("doc_id", "tie", "start")


def _smallest(keys: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every `width` neighbouring keys."""
    done = 1
    while done < width:
        step = min(done, width - done)
        keys = np.minimum(keys[:-step], keys[step:])
        done += step
    return keys


def window_pieces(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """(anchor, hash of the bytes, document, first window's start, number of windows) of all pieces."""
    if len(data) < length:
        empty = np.empty(0, np.int64)
        return empty.view(np.uint64), empty.view(np.uint64), empty, empty, empty
    short = min(ANCHOR_BYTES, length)
    hashes = span_hasher(data, byte_values(1))
    at = np.arange(len(data) - short + 1)
    anchors = hashes(at, at + short)
    # the upper half decides, equal ones go to the leftmost place
    best = _smallest(anchors >> np.uint64(32) << np.uint64(32) | at.astype(np.uint64), length - short + 1)
    place = (best & np.uint64(0xFFFFFFFF)).astype(np.int64)
    inside = np.zeros(len(place) + 1, bool)
    long_enough = np.diff(offsets) >= length
    first, last = offsets[:-1][long_enough], offsets[1:][long_enough] - length
    steps = np.zeros(len(place) + 1, np.int8)
    steps[first] += 1
    steps[last + 1] -= 1
    inside = np.cumsum(steps, dtype=np.int8)[:-1] > 0
    new = np.r_[True, place[1:] != place[:-1]]
    new[first] = True
    starts = np.flatnonzero(new & inside)
    ends = np.r_[np.flatnonzero(new[1:] | ~inside[1:]) + 1, len(place)]
    count = ends[np.searchsorted(ends, starts, "right")] - starts
    doc = np.searchsorted(offsets, starts, "right") - 1
    return anchors[place[starts]], hashes(starts, starts + count + length - 1), doc, starts - offsets[doc], count


def _pieces(texts: DataFrame, length: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_blocks(batch["text"]):
                anchor, piece, doc, start, count = window_pieces(data, offsets, length)
                at = pa.array(doc + first)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor.view(np.int64)), pa.array(piece.view(np.int64)), batch["doc_id"].take(at),
                     batch["tie"].take(at), pa.array(start), pa.array(count.astype(np.int32))],
                    ["anchor", "piece", *PLACE, "windows"])

    return texts.mapInArrow(tidy(run), PIECE_SCHEMA)


def _firsts(pieces: DataFrame) -> DataFrame:
    """The earliest of equal pieces: anchor, piece, first (its place), windows."""
    return stored(pieces.groupBy("anchor", "piece").agg(F.min(F.struct(*PLACE)).alias("first"), F.first("windows").alias("windows")),
                  "repeats-first-pieces")


def _copies(pieces: DataFrame, firsts: DataFrame, length: int) -> DataFrame:
    """Spans of pieces that have an equal one earlier."""
    joined = pieces.join(firsts.select("anchor", "piece", "first"), ["anchor", "piece"])
    return joined.where(F.struct(*PLACE) > F.col("first")).select(
        *PLACE, (F.col("start") + F.col("windows") + length - 1).alias("stop"))


def repeated_windows(bodies: list[bytes], rank: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(body, start, stop) of runs of windows that also occur in a body of smaller rank.

    The bodies are laid end to end with separators and sorted by suffix.
    """
    sizes = np.array([len(b) for b in bodies])
    begins = np.cumsum(np.r_[0, sizes + 1])
    text = np.ones(begins[-1] + length + 1, np.uint16)
    filled = np.frombuffer(b"\0".join([*bodies, b""]), np.uint8)
    text[:len(filled)] = filled + np.uint16(2)
    text[begins[1:] - 1] = 1
    text[-1] = 0
    values = np.random.default_rng(2).integers(1, 1 << 63, 258, dtype=np.uint64)
    hashes = span_hasher(text, values)
    windows = np.maximum(sizes - length + 1, 0)
    body = np.repeat(np.arange(len(bodies)), windows)
    start = np.arange(len(body)) - np.repeat(np.cumsum(windows) - windows, windows) + begins[body]
    owner = np.full(len(text), -1)
    owner[start] = body
    order = suffix_order(text, hashes, length)
    order = order[owner[order] >= 0]
    new = common_prefixes(order, hashes, len(text), length)[order] < length
    new[:1] = True
    groups = np.flatnonzero(new)
    ranks = rank[owner[order]]
    earliest = np.minimum.reduceat(ranks, groups)[np.cumsum(new) - 1] if len(order) else ranks
    found = np.sort(order[ranks > earliest])
    runs = np.r_[True, found[1:] != found[:-1] + 1] if len(found) else np.zeros(0, bool)
    first, last = found[runs], found[np.r_[runs[1:], True]] if len(found) else found
    own = owner[first]
    return own, first - begins[own], last - begins[own] + length


def _shards(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    rows: list[tuple] = []
    size = 0

    def solved() -> pa.RecordBatch:
        _, doc_id, tie, start, bodies = zip(*rows)
        ids = np.array([-(1 << 63) if d is None else d for d in doc_id])
        # a document that is given twice has the same places twice, and neither is the earlier one
        rank = np.unique(np.column_stack([ids, tie, start]), axis=0, return_inverse=True)[1].ravel()
        own, first, stop = repeated_windows(list(bodies), rank, length)
        base = np.array(start)[own]
        return pa.RecordBatch.from_arrays(
            [pa.array([doc_id[k] for k in own], pa.int64()), pa.array(np.array(tie, np.int32)[own]),
             pa.array(base + first), pa.array(base + stop)], ["doc_id", "tie", "start", "stop"])

    for batch in batches:
        for row in zip(*(batch[c].to_pylist() for c in ("anchor", *PLACE, "body"))):
            if size > SHARD_BYTES and row[0] != rows[-1][0]:
                yield solved()
                rows, size = [], 0
            rows.append(row)
            size += len(row[-1])
    if rows:
        yield solved()


def repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """doc_id, tie, start and stop of repeated strings in rows of `texts_of`; spans may overlap."""
    anchors = _pieces(texts, length).groupBy("anchor").count().where("count > 1").select("anchor")
    pieces = stored(_pieces(texts, length).join(stored(anchors, "repeats-anchors"), "anchor"), "repeats-pieces")
    firsts = _firsts(pieces)
    several = firsts.groupBy("anchor").agg(F.count(F.lit(1)).alias("different")).where("different > 1")
    asked = firsts.join(stored(several, "repeats-several"), "anchor").select(
        F.col("first.doc_id").alias("doc"), F.col("first.tie").alias("text_tie"),
        F.struct("anchor", "first.start", "windows", (F.col("different") > CROWDED).alias("crowded")).alias("piece"))
    asked = asked.groupBy("doc", "text_tie").agg(F.collect_list("piece").alias("pieces"))
    found = texts.join(asked, texts["doc_id"].eqNullSafe(asked["doc"]) & (texts["tie"] == asked["text_tie"])).select(
        "doc_id", "tie", "text", "pieces")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1)
                data = row["text"][0].as_py().encode()
                out = {c: [] for c in ("anchor", "piece", "start", "windows", "body")}
                hashes = None
                for p in row["pieces"][0].as_py():
                    if p["crowded"]:
                        if hashes is None:
                            hashes = span_hasher(np.frombuffer(data, np.uint8), byte_values(7))
                        at = np.arange(p["start"], p["start"] + p["windows"])
                        new = {"piece": hashes(at, at + length).view(np.int64).tolist(), "start": at.tolist(),
                               "windows": [1] * len(at), "body": [None] * len(at)}
                    else:
                        new = {"piece": [None], "start": [p["start"]], "windows": [p["windows"]],
                               "body": [data[p["start"]:p["start"] + p["windows"] + length - 1]]}
                    out["anchor"] += [p["anchor"]] * len(new["start"])
                    for c, values in new.items():
                        out[c] += values
                n = len(out["start"])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(out["anchor"], pa.int64()), pa.array(out["piece"], pa.int64()), pa.repeat(row["doc_id"][0], n),
                     pa.repeat(row["tie"][0], n), pa.array(out["start"], pa.int64()), pa.array(out["windows"], pa.int32()),
                     pa.array(out["body"], pa.binary())], ["anchor", "piece", *PLACE, "windows", "body"])

    bodies = stored(found.mapInArrow(tidy(cut), PIECE_SCHEMA + ", body binary"), "repeats-bodies")
    sharded = bodies.where("body is not null").select("anchor", *PLACE, "body").repartition("anchor").sortWithinPartitions("anchor")
    shared = sharded.mapInArrow(tidy(lambda batches: _shards(batches, length)), SPAN_SCHEMA)
    windows = bodies.where("body is null").drop("body")
    return _copies(pieces, firsts, length).unionByName(shared).unionByName(_copies(windows, _firsts(windows), length))


def _span_lists(docs: DataFrame, length: int, id_col: str, text_col: str) -> DataFrame:
    """id, tie and spans of every text with repeats."""
    spans = stored(repeated_spans(texts_of(docs, id_col, text_col), length), "repeats-spans")
    return spans.groupBy(F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), "tie").agg(
        F.collect_set(F.struct("start", "stop")).alias("spans"))


def without_repeats(docs: DataFrame, length: int = 100, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and kept (the remaining bytes) of every row.

    A byte goes if a string of `length` bytes that covers it also starts earlier:
    in a document with a smaller doc_id, or further left in its own. Texts count
    as UTF-8 bytes, null ones as empty, and null ids come first. Rows that repeat
    both id and text are one document given twice and get the same result; other
    texts that share an id are ordered by `tie`.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                out = [_kept(text.as_py().encode(), spans.as_py()) for text, spans in zip(part["text"], part["spans"])]
                sizes, removed, runs, kept = zip(*out)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()),
                     pa.array(runs, pa.int64()), pa.array(kept, pa.binary())],
                    ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    texts = texts_of(docs, id_col, text_col).withColumn("id", F.coalesce("doc_id", F.lit(NO_ID)))
    joined = texts.join(_span_lists(docs, length, id_col, text_col), ["id", "tie"], "left")
    return joined.select("doc_id", "text", "spans").mapInArrow(
        tidy(run), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def trimmed(docs: DataFrame, length: int = 100, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of `docs` with repeated passages cut out of their texts, by the rule of `without_repeats`.

    A character of which only some bytes are left goes as a whole. Texts without
    repeats, and null ones, stay as they are.
    """
    place = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text if spans is None else _kept(text.encode(), spans)[3].decode(errors="ignore")
                     for text, spans in zip(batch.column(place).to_pylist(), batch.column(batch.num_columns - 1).to_pylist())]
            columns = batch.columns[:-1]
            columns[place] = pa.array(texts, columns[place].type)
            yield pa.RecordBatch.from_arrays(columns, docs_columns)

    docs_columns, schema = docs.columns, docs.schema
    joined = keyed_rows(docs, id_col, text_col).join(_span_lists(docs, length, id_col, text_col), ["id", "tie"], "left")
    free = "spans" + "_" * max(map(len, docs_columns))  # longer than any name in the table
    return joined.select("row.*", F.col("spans").alias(free)).mapInArrow(tidy(run), schema)


def _kept(data: bytes, spans: list[dict] | None) -> tuple[int, int, int, bytes]:
    """(bytes, removed bytes, maximal removed runs, remaining bytes)."""
    parts, end, runs = [], 0, 0
    for start, stop in sorted((s["start"], s["stop"]) for s in spans or ()):
        if start > end or not runs:
            parts.append(data[end:start])
            runs += 1
        end = max(end, stop)
    kept = b"".join([*parts, data[end:]])
    return len(data), len(data) - len(kept), runs, kept
