"""Byte-level BPE encoding and decoding of whole documents.

Long texts are cut into overlapping chunks that are split into pre-tokens in
parallel. Two neighbouring chunks are stitched where both have a pre-token
boundary at the same character: a split pattern that looks only forward gives
the same pre-tokens from there on. The pieces are then encoded by merge rank.
Decoding joins the raw bytes of the ids.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.ordering import texts_of

# The published split pattern of this family of vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_CHARS = 1 << 16
OVERLAP_CHARS = 1 << 10
CACHE_PIECES = 300_000
IDS_SCHEMA = "doc_id long, ids array<int>"


class RankEncoder(dict):
    """Maps pre-tokens to their ids, as unsigned 32-bit integers in a bytes object."""

    def __init__(self, ranks_file: str, pattern: str):
        super().__init__()
        import regex
        import tiktoken

        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.split = regex.compile(pattern).findall
        self.merge = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self.raw = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.raw[rank] = token

    def __missing__(self, piece: str) -> bytes:
        ids = np.array(self.merge.encode_ordinary(piece), "<u4").tobytes()
        if len(piece) <= 64:
            self[piece] = ids
        return ids

    def encode(self, pieces: list[str]) -> bytes:
        if len(self) > CACHE_PIECES:
            self.clear()
        return b"".join(map(self.__getitem__, pieces))


@lru_cache(maxsize=2)
def rank_encoder(ranks_file: str, pattern: str = PATTERN) -> RankEncoder:
    return RankEncoder(ranks_file, pattern)


def _ids_batch(doc_ids: list, encoded: list[bytes]) -> pa.RecordBatch:
    offsets = pa.array([0, *accumulate(len(b) // 4 for b in encoded)], pa.int32())
    ids = pa.array(np.frombuffer(b"".join(encoded), "<i4"))
    return pa.RecordBatch.from_arrays([pa.array(doc_ids, pa.int64()), pa.ListArray.from_arrays(offsets, ids)],
                                      ["doc_id", "ids"])


def _slices(batch: pa.RecordBatch, rows: int = 256) -> Iterator[pa.RecordBatch]:
    return (batch.slice(k, rows) for k in range(0, batch.num_rows, rows))


def joined_pieces(before: list[str], start: int, chunk: list[str], chunk_start: int, split) -> tuple[list[str], list[str], int]:
    """Stitch a chunk's pre-tokens to the pre-tokens `before`, which begin at character `start`.

    Returns the pre-tokens that are settled, those that the next chunk may still
    change, and the character at which the latter begin. Without a common
    boundary in the overlap, as inside one very long pre-token, the text since
    `start` is split again together with the chunk.
    """
    ends = {at: k for k, at in enumerate(accumulate(map(len, before[:-1]), initial=start)) if at > chunk_start}
    for n, at in enumerate(accumulate(map(len, chunk[:-1]), initial=chunk_start)):
        if at in ends:
            return before[:ends[at]], chunk[n:], at
    return [], split("".join(before)[:chunk_start - start] + "".join(chunk)), start


def encode_documents(docs: DataFrame, ranks_file: str, pattern: str = PATTERN, id_col: str = "doc_id",
                     text_col: str = "text", chunk_chars: int = CHUNK_CHARS,
                     overlap_chars: int = OVERLAP_CHARS) -> DataFrame:
    """doc_id and ids of every row, without special tokens; null and empty texts have no ids.

    `pattern` may look ahead but not behind. Rows that repeat both id and text
    each return their ids.
    """
    texts = texts_of(docs, id_col, text_col)

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = rank_encoder(ranks_file, pattern)
        for batch in batches:
            for part in _slices(batch):
                yield _ids_batch(part["doc_id"].to_pylist(),
                                 [encoder.encode(encoder.split(t)) for t in part["text"].to_pylist()])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text, tie in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "tie"))):
                for k, at in enumerate(range(0, len(text), chunk_chars)):
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": pa.array([doc_id], pa.int64()), "tie": pa.array([tie], pa.int32()),
                        "chunk": pa.array([k], pa.int64()), "text": [text[at:at + chunk_chars + overlap_chars]]})

    def pre_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = rank_encoder(ranks_file, pattern).split
        for batch in batches:
            for part in _slices(batch, 8):
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["tie"], part["chunk"],
                     pa.array([split(t) for t in part["text"].to_pylist()], pa.list_(pa.string()))],
                    ["doc_id", "tie", "chunk", "pieces"])

    def stitched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = rank_encoder(ranks_file, pattern)
        chunks = (row for batch in batches for part in _slices(batch, 8) for row in part.to_pylist())
        for doc_id, copies, encoded in _stitch(chunks, encoder, chunk_chars):
            for _ in range(copies):
                yield _ids_batch([doc_id], [encoded])

    short = texts.where(F.length("text") <= chunk_chars).select("doc_id", "text")
    pieces = (texts.where(F.length("text") > chunk_chars)
              .mapInArrow(cut, "doc_id long, tie int, chunk long, text string")
              .repartition("doc_id", "tie", "chunk")
              .mapInArrow(pre_tokens, "doc_id long, tie int, chunk long, pieces array<string>")
              .repartition("doc_id", "tie").sortWithinPartitions("doc_id", "tie", "chunk"))
    return short.mapInArrow(whole, IDS_SCHEMA).unionByName(pieces.mapInArrow(stitched, IDS_SCHEMA))


def _stitch(chunks: Iterator[dict], encoder: RankEncoder, chunk_chars: int) -> Iterator[tuple[int, int, bytes]]:
    """(doc_id, number of equal rows, ids) from chunks in the order of their document and place."""
    key, last, copies, encoded, pieces, start = None, -1, 0, [], [], 0
    for row in chunks:
        if (row["doc_id"], row["tie"]) != key:
            if key is not None:
                yield key[0], copies, b"".join([*encoded, encoder.encode(pieces)])
            key, last, copies, encoded, pieces, start = (row["doc_id"], row["tie"]), 0, 1, [], row["pieces"], 0
        elif row["chunk"] == last:
            copies += last == 0
        else:
            last = row["chunk"]
            settled, pieces, start = joined_pieces(pieces, start, row["pieces"], last * chunk_chars, encoder.split)
            encoded.append(encoder.encode(settled))
    if key is not None:
        yield key[0], copies, b"".join([*encoded, encoder.encode(pieces)])


def decode_documents(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """Adds `decoded`, the raw bytes of each row's ids, to a frame with columns doc_id and ids."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw = rank_encoder(ranks_file).raw
        for batch in batches:
            for part in _slices(batch):
                ids = part["ids"]
                tokens = [raw[i] for i in ids.flatten().tolist()]
                at = (np.array(ids.offsets) - ids.offsets[0].as_py()).tolist()
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], ids, pa.array([b"".join(tokens[a:b]) for a, b in zip(at, at[1:])], pa.binary())],
                    ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(run, IDS_SCHEMA + ", decoded binary")
