"""Whole Arrow batches of texts as byte arrays: slices, token spans and rolling hashes.

A string column is one run of UTF-8 bytes with offsets, so numpy can find and
hash the tokens of thousands of documents at once. Blocks keep the temporary
arrays small; a single document longer than a block is a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_MIX = np.uint64(0xD6E8FEB86659FD93)


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, end row, bytes, offsets) of consecutive rows; null texts count as empty."""
    n = len(column)
    if n == 0:
        return
    column = pc.fill_null(column, "") if column.null_count else column
    _, offsets, values = column.buffers()
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    at = np.frombuffer(offsets, width)[column.offset:column.offset + n + 1].astype(np.int64)
    data = np.frombuffer(values, np.uint8) if values is not None else np.empty(0, np.uint8)
    first = 0
    while first < n:
        end = max(first + 1, int(np.searchsorted(at, at[first] + limit, "right")) - 1)
        end = min(end, n)
        yield first, end, data[at[first]:at[end]], at[first:end + 1] - at[first]
        first = end


def byte_set(members: str | bytes = b"", above: int = 256) -> np.ndarray:
    """A 256-entry table that is true for the given bytes and for all bytes from `above` on."""
    table = np.zeros(256, bool)
    table[list(members.encode() if isinstance(members, str) else members)] = True
    table[above:] = True
    return table


WORD_BYTES = byte_set("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", above=128)
VISIBLE_BYTES = ~byte_set(b"\x20\t\n\x0b\x0c\r")
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def token_spans(data: np.ndarray, offsets: np.ndarray, members: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(begins, ends, document index) of the longest runs of member bytes inside each document."""
    inside = members[data]
    begin, end = inside.copy(), inside.copy()
    begin[1:] &= ~inside[:-1]
    end[:-1] &= ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    begin[cuts] |= inside[cuts]
    end[cuts - 1] |= inside[cuts - 1]
    begins = np.flatnonzero(begin)
    return begins, np.flatnonzero(end) + 1, np.searchsorted(offsets, begins, "right") - 1


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    both = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        both.append(np.multiply.accumulate(steps))
    return both[0], both[1]


@lru_cache(maxsize=8)
def byte_values(seed: int) -> np.ndarray:
    """256 fixed pseudo-random 64-bit numbers, one per byte value."""
    return np.random.default_rng(seed).integers(1, 1 << 63, 256, dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit hashes over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(29))


def span_hasher(data: np.ndarray, values: np.ndarray):
    """A function (begins, ends) -> 64-bit hashes of those spans, equal for equal bytes anywhere."""
    # tables are kept for blocks, and made anew for longer texts
    size = len(data) + 1
    power, inverse = _powers(2 * BLOCK_BYTES) if size <= 2 * BLOCK_BYTES else _powers.__wrapped__(size)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * power[:len(data)], out=sums[1:])

    def hashes(begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((sums[ends] - sums[begins]) * inverse[begins])

    return hashes
