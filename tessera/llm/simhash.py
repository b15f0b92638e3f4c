"""SimHash near-duplicates over a hierarchical index in Gray order.

Two fingerprints with at most `max_bits` differing bits agree in at least two of
`max_bits + 2` blocks of bits. Distinct fingerprints are therefore grouped by
the value of every pair of blocks, which shards the search. Inside a shard the
fingerprints are sorted by their rank in the reflected Gray code, so neighbours
differ in few bits. Runs of them form the nodes of a tree; a node keeps the bits
that all its members share. Nodes are compared with nodes: if the shared bits
of two nodes already differ in too many places, no member pair is looked at.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.llm.ordering import NO_ID, keyed_rows, texts_of
from tessera.operators.graph import component_roots
from tessera.operators.workdir import stored

FANOUT = 8
PAIRS_AT_ONCE = 1 << 18


def simhash(words: list[bytes], width: int) -> int:
    """64-bit SimHash of the word shingles; a bit is set if over half of the shingle hashes have it."""
    from xxhash import xxh64_intdigest

    if not words:
        return 0
    if len(words) <= width:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*[words[k:] for k in range(width)]))
    hashes = np.fromiter((xxh64_intdigest(s, 42) for s in shingles), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, tie and the fingerprint (a signed long with the same bits) of every row.

    A-Z are lower-cased and words are separated by ASCII white space. Texts with
    fewer words than a shingle count as one shingle; texts without words, empty
    and null ones have fingerprint 0.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [simhash(t.as_py().encode().lower().split(), shingle_words) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["tie"], pa.array(np.array(found, np.uint64).view(np.int64))],
                ["doc_id", "tie", "fingerprint"])

    return texts_of(docs, id_col, text_col).mapInArrow(run, "doc_id long, tie int, fingerprint long")


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Place of each 64-bit code in the reflected Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _levels(codes: np.ndarray, groups: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Tree levels from the leaves up: (first child of each node plus end, shared bits' mask, their values)."""
    full = np.full(len(codes), ~np.uint64(0))
    levels = [(np.arange(len(codes) + 1), full, codes)]
    while True:
        _, mask, value = levels[-1]
        new = np.r_[True, groups[1:] != groups[:-1]]
        if new.all():
            return levels
        place = np.arange(len(groups)) - np.maximum.accumulate(np.where(new, np.arange(len(groups)), 0))
        first = np.flatnonzero(place % FANOUT == 0)
        ones, zeros = np.bitwise_and.reduceat(mask & value, first), np.bitwise_and.reduceat(mask & ~value, first)
        levels.append((np.r_[first, len(groups)], ones | zeros, ones))
        groups = groups[first]


def _children(level: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs (child of a, child of b), each unordered pair once where a is b."""
    n, m = level[a + 1] - level[a], level[b + 1] - level[b]
    count = n * m
    pair = np.repeat(np.arange(len(a)), count)
    k = np.arange(len(pair)) - np.repeat(np.cumsum(count) - count, count)
    left, right = level[a][pair] + k // m[pair], level[b][pair] + k % m[pair]
    keep = left <= right
    return left[keep], right[keep]


def _united(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after joining the sets of a[i] and b[i]; a label is the smallest index of its set."""
    while True:
        x, y = labels[a], labels[b]
        apart = x != y
        if not apart.any():
            return labels
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while (labels[labels] != labels).any():
            labels = labels[labels]


def linked_sets(codes: np.ndarray, groups: np.ndarray, max_bits: int) -> np.ndarray:
    """For codes sorted by (group, Gray rank): the smallest index reachable over links inside the group."""
    labels = np.arange(len(codes))
    levels = _levels(codes, groups)
    top = np.arange(len(levels[-1][1]))
    work = [(len(levels) - 1, top, top)]
    while work:
        depth, a, b = work.pop()
        if len(a) > PAIRS_AT_ONCE:
            half = len(a) // 2
            work += [(depth, a[:half], b[:half]), (depth, a[half:], b[half:])]
            continue
        _, mask, value = levels[depth]
        near = np.bitwise_count((value[a] ^ value[b]) & mask[a] & mask[b]) <= max_bits
        a, b = a[near], b[near]
        if depth == 0:
            labels = _united(labels, a, b)
        elif len(a):
            # a few node pairs at a time, as each may have FANOUT squared pairs of children
            for at in range(0, len(a), PAIRS_AT_ONCE // FANOUT):
                work.append((depth - 1, *_children(levels[depth][0], a[at:at + PAIRS_AT_ONCE // FANOUT],
                                                   b[at:at + PAIRS_AT_ONCE // FANOUT])))
    return labels


def _blocks(count: int) -> list[int]:
    """Masks that cut 64 bits into `count` blocks."""
    cuts = [round(64 * k / count) for k in range(count + 1)]
    return [(1 << hi) - (1 << lo) for lo, hi in zip(cuts, cuts[1:])]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def links(codes: DataFrame, max_bits: int) -> DataFrame:
    """Pairs (a, b) of the distinct fingerprints in column `fingerprint` that join all linked ones.

    Within a shard every set of linked fingerprints gives a link from each
    member to one of them, so a large set gives no more rows than it has members.
    """
    masks = [_signed(x | y) for x, y in combinations(_blocks(max_bits + 2), 2)]
    keyed = codes.select("fingerprint", F.posexplode(F.array(*[F.lit(m) for m in masks])).alias("pair", "mask")).select(
        "pair", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("shared"), "fingerprint")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.empty((3, 0), np.int64)
        for batch in (*batches, None):
            if batch is not None:
                rest = np.concatenate([rest, [np.array(c) for c in batch.columns]], axis=1)
                if rest.shape[1] == 0:
                    continue
                # the last group may go on in the next batch
                open_group = (rest[0] == rest[0, -1]) & (rest[1] == rest[1, -1])
                ready, rest = rest[:, ~open_group], rest[:, open_group]
            else:
                ready = rest
            yield from _shard_links(ready, max_bits)

    sharded = keyed.repartition("pair", "shared").sortWithinPartitions("pair", "shared")
    return sharded.mapInArrow(run, "a long, b long")


def _shard_links(rows: np.ndarray, max_bits: int) -> Iterator[pa.RecordBatch]:
    if rows.shape[1] < 2:
        return
    new = np.r_[True, (rows[:2, 1:] != rows[:2, :-1]).any(axis=0)]
    group = np.cumsum(new) - 1
    shared = np.bincount(group)[group] > 1
    codes, group = rows[2, shared].view(np.uint64), group[shared]
    if len(codes) == 0:
        return
    order = np.lexsort([gray_rank(codes), group])
    codes, group = codes[order], group[order]
    labels = linked_sets(codes, group, max_bits)
    linked = np.flatnonzero(labels != np.arange(len(labels)))
    yield pa.RecordBatch.from_arrays([pa.array(codes[linked].view(np.int64)), pa.array(codes[labels[linked]].view(np.int64))],
                                     ["a", "b"])


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """doc_id, tie, fingerprint, root and component_id of every row.

    Documents are linked when their fingerprints differ in at most `max_bits`
    bits. `root` is the same fingerprint for all documents reachable over links;
    component_id is their smallest doc_id, null if none of them has an id.
    """
    prints = stored(fingerprints(docs, shingle_words, id_col, text_col), "simhash")
    codes = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("lowest")), "simhash-codes")
    roots = component_roots(links(codes, max_bits))
    placed = codes.join(roots, codes["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "lowest", F.coalesce("root", "fingerprint").alias("root"))
    placed = stored(placed, "simhash-roots")
    lowest = placed.groupBy("root").agg(F.min("lowest").alias("component_id"))
    named = stored(placed.join(lowest, "root").select("fingerprint", "root", "component_id"), "simhash-components")
    return prints.join(named, "fingerprint").select("doc_id", "tie", "fingerprint", "root", "component_id")


def one_of_each(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """The rows of `docs`, all columns unchanged, that come first in their group of near-duplicates.

    The smallest id stays (null before all others); of rows that repeat both id
    and text only one does.
    """
    groups = near_duplicates(docs, shingle_words, max_bits, id_col, text_col)
    first = stored(groups.groupBy("root").agg(F.min(F.struct(F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), "tie")).alias("at"))
                   .select("at.*"), "simhash-first")
    rows = keyed_rows(docs, id_col, text_col).join(first, ["id", "tie"])
    same = Window.partitionBy("id", "tie").orderBy(F.xxhash64("row"))
    return rows.withColumn("copy", F.row_number().over(same)).where("copy = 1").select("row.*")
