"""Memory of Python workers, which Spark keeps for later tasks.

Large arrays leave freed memory behind that the C library and Arrow hold on to, and
encoders keep the pieces of text they have met. With several workers per executor this
adds up over a long job, so tasks that need much memory themselves hand it back.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa

from tessera.llm.pieces import piece_encoder

Run = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def hand_back() -> None:
    """Drop encoders of earlier tasks, and return freed memory to the system where the C library can."""
    piece_encoder.cache_clear()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def tidy(run: Run) -> Run:
    """`run`, with memory handed back before and after it."""
    def tidied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hand_back()
        try:
            yield from run(batches)
        finally:
            hand_back()

    return tidied
