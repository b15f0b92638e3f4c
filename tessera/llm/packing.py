"""Best-fit packing of token sequences by minimum bin slack.

A sequence is filled with the combination of remaining lengths that leaves the
least slack, found by subset-sum dynamic programming on a bitset. Lengths are at
most the capacity, so the whole corpus is a histogram of that many counts, and a
combination found once is used as often as the counts allow. The plan is
therefore small for any corpus; the documents get their places in parallel.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.llm.ordering import texts_of
from tessera.llm.pieces import piece_encoder
from tessera.operators.workdir import stored

SLICE_ROWS = 512
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, nth long"


def token_pieces(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int, id_col: str = "doc_id",
                 text_col: str = "text", keep_ids: bool = False) -> DataFrame:
    """The pieces of every document: its ids and an end id, cut only if longer than `capacity`.

    All pieces of a cut document but the first are `capacity` long. `part` and
    `nth` number the pieces of one length within the task that made them.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = piece_encoder(tokenizer_file), np.array([end_id], "<u4").tobytes()
        part, seen = TaskContext.get().partitionId(), Counter()
        for batch in (b.slice(at, SLICE_ROWS) for b in batches for at in range(0, b.num_rows, SLICE_ROWS)):
            rows: list[tuple] = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = encoder.encode(text.as_py()) + end
                n = len(ids) // 4
                cuts = [0, *range(n % capacity or capacity, n + 1, capacity)]
                for piece, (start, stop) in enumerate(zip(cuts, cuts[1:])):
                    own = ids[4 * start:4 * stop]
                    row = (doc_id, piece, start, stop - start, zlib.crc32(own), part, seen[stop - start])
                    rows.append((*row, np.frombuffer(own, "<i4")) if keep_ids else row)
                    seen[stop - start] += 1
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
    fields = [pa.field(c.split()[0], kind) for c, kind in zip(PIECE_SCHEMA.split(", "), kinds)]
    schema = pa.schema(fields + [pa.field("ids", pa.list_(pa.int32()))] * keep_ids)
    return texts_of(docs, id_col, text_col).select("doc_id", "text").mapInArrow(
        run, PIECE_SCHEMA + ", ids array<int>" * keep_ids)


def fullest(counts: dict[int, int], room: int) -> list[int]:
    """The lengths, largest first, whose sum comes closest to `room` from below."""
    reach, steps, wanted = 1, [], (1 << (room + 1)) - 1
    for length in sorted((k for k, n in counts.items() if n and k <= room), reverse=True):
        steps.append((length, reach))
        for _ in range(min(counts[length], room // length)):
            grown = (reach | reach << length) & wanted
            if grown == reach:
                break
            reach = grown
        if reach >> room:
            break
    total, chosen = reach.bit_length() - 1, []
    for length, before in reversed(steps):
        while not before >> total & 1:
            chosen.append(length)
            total -= length
    return chosen[::-1]


def bin_plan(counts: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """(lengths in one sequence, number of such sequences) until every counted length has a place.

    Each sequence starts with the largest length left, which is the hardest to
    place, and the rest of it is filled as fully as possible.
    """
    left, plan = {k: n for k, n in counts.items() if n}, []
    while left:
        largest = max(left)
        left[largest] -= 1
        lengths = [largest, *fullest(left, capacity - largest)]
        left[largest] += 1
        uses = Counter(lengths)
        times = min(left[k] // n for k, n in uses.items())
        plan.append((lengths, times))
        for k, n in uses.items():
            left[k] -= n * times
            if not left[k]:
                del left[k]
    return plan


def _places(plan: list[tuple[list[int], int]]) -> dict[int, tuple[np.ndarray, ...]]:
    """Per length, in order of its running number: first number, uses a sequence, first sequence, offsets."""
    rows: dict[int, list[tuple]] = {}
    taken, sequence = Counter(), 0
    for lengths, times in plan:
        offsets, at = {}, 0
        for length in lengths:
            offsets.setdefault(length, []).append(at)
            at += length
        for length, places in offsets.items():
            rows.setdefault(length, []).append((taken[length], len(places), sequence, places))
            taken[length] += len(places) * times
        sequence += times
    out = {}
    for length, found in rows.items():
        number, uses, first, places = zip(*found)
        out[length] = (np.array(number), np.array(uses), np.array(first), np.concatenate(places),
                       np.cumsum([0, *uses])[:-1])
    return out


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Adds sequence_id and offset to pieces of at most `capacity` tokens, in as few sequences as it finds.

    Needs the columns length, part and nth, as from `token_pieces`, in a stored table.
    """
    counts = stored(pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n")), "packing-counts")
    totals = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = _places(bin_plan(totals, capacity))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select("part", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    numbered = pieces.join(first, ["part", "length"]).withColumn("number", F.col("first") + F.col("nth")).drop(
        "part", "nth", "first")
    fields = [f for f in numbered.schema if f.name != "number"]
    names = [f.name for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = np.array(batch["length"]), np.array(batch["number"])
            sequence, offset = np.zeros_like(length), np.zeros_like(length)
            for value in np.unique(length):
                start, uses, first_sequence, offsets, at = places[int(value)]
                own = length == value
                k = np.searchsorted(start, number[own], "right") - 1
                rest = number[own] - start[k]
                sequence[own] = first_sequence[k] + rest // uses[k]
                offset[own] = offsets[at[k] + rest % uses[k]]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in names), pa.array(sequence), pa.array(offset)],
                                             [*names, "sequence_id", "offset"])

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in fields)
    return numbered.mapInArrow(run, f"{kinds}, sequence_id long, offset long")


def packed_documents(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = 1024, id_col: str = "doc_id",
                     text_col: str = "text", keep_ids: bool = False) -> DataFrame:
    """One row per piece with its place: doc_id, piece, start, length, ids_crc32[, ids], sequence_id, offset.

    Null and empty texts have only the end id. Every row is packed on its own,
    also where rows repeat an id or a text.
    """
    pieces = stored(token_pieces(docs, tokenizer_file, end_id, capacity, id_col, text_col, keep_ids), "packing-pieces")
    return pack(pieces, capacity)
