"""Document fingerprints as quartile bucket digests.

Byte triplets of a sliding five-byte window are hashed into 128 buckets. The
digest tells for each bucket in which quarter of all bucket counts its count
lies, so small edits change few of its two-bit codes. A header holds the text's
length on a logarithmic scale and the ratios of the quartiles.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tessera.llm.ordering import followed, texts_of
from tessera.llm.textbatch import text_blocks

BUCKETS = 128
WINDOW = 5
TRIPLETS = ((0, 1, 2), (0, 1, 3), (0, 2, 3), (0, 1, 4), (0, 2, 4), (0, 3, 4))
# A difference of 3 between two codes means opposite quarters, which chance rarely gives.
CODE_COST = np.array([0, 1, 2, 6])
# From this difference on two texts count as unrelated; one full quarter of the codes lies opposite.
FARTHEST = 6 * BUCKETS // 2


def _permutations() -> np.ndarray:
    rng = np.random.default_rng(20)
    return np.stack([rng.permutation(256).astype(np.uint8) for _ in TRIPLETS])


TABLES = _permutations()


def _counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Triplets per document and bucket."""
    n = len(offsets) - 1
    total = np.zeros((n + 1) * BUCKETS, np.int64)
    if len(data) >= WINDOW:
        doc = np.repeat(np.arange(n), np.diff(offsets))
        m = len(data) - WINDOW + 1
        row = np.where(doc[:m] == doc[WINDOW - 1:], doc[:m], n) * BUCKETS
        for table, (a, b, c) in zip(TABLES, TRIPLETS):
            h = table[table[table[data[a:a + m]] ^ data[b:b + m]] ^ data[c:c + m]]
            total += np.bincount(row + (h & (BUCKETS - 1)), minlength=len(total))
    return total.reshape(n + 1, BUCKETS)[:n]


def digests(texts: pa.Array) -> np.ndarray:
    """One row of header and bucket codes per text: length, two ratios, then 128 codes of 0 to 3."""
    out = [np.empty((0, 3 + BUCKETS), np.uint8)]
    for _, _, data, offsets in text_blocks(texts):
        counts = _counts(data, offsets)
        low, mid, high = np.sort(counts, axis=1)[:, [BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]].T
        codes = (counts > low[:, None]).astype(np.uint8) + (counts > mid[:, None]) + (counts > high[:, None])
        size = np.minimum(255, np.round(8 * np.log2(1 + np.diff(offsets))))
        ratios = [np.minimum(15, 16 * part // np.maximum(high, 1)) for part in (low, mid)]
        out.append(np.column_stack([size, *ratios, codes]).astype(np.uint8))
    return np.concatenate(out)


def to_text(rows: np.ndarray) -> list[str]:
    """Digests as 68 hexadecimal digits: length, both ratios, then four codes a byte."""
    codes = rows[:, 3:].reshape(len(rows), BUCKETS // 4, 4)
    packed = codes[..., 0] << 6 | codes[..., 1] << 4 | codes[..., 2] << 2 | codes[..., 3]
    return [r.tobytes().hex() for r in np.column_stack([rows[:, 0], rows[:, 1] << 4 | rows[:, 2], packed])]


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """1 for equal digests, falling with their difference score to 0 at `FARTHEST` and beyond."""
    apart = np.abs(a.astype(np.int64) - b.astype(np.int64))
    score = apart[:, 0] // 4 + apart[:, 1] + apart[:, 2] + CODE_COST[apart[:, 3:]].sum(axis=1)
    return 1 - np.minimum(score, FARTHEST) / FARTHEST


def fingerprint(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and fingerprint of every row; equal texts have equal fingerprints, null texts count as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(to_text(digests(batch["text"])), pa.string())],
                                             ["doc_id", "fingerprint"])

    return texts_of(docs, id_col, text_col).select("doc_id", "text").mapInArrow(run, "doc_id long, fingerprint string")


EDIT_SCHEMA = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
               "near_edited double, near_next double")


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = None
    for batch in batches:
        if batch.num_rows == 0:
            continue
        ids, texts, extra = (batch[c].to_pylist() for c in ("doc_id", "text", "follower"))
        rows = digests(batch["text"])
        if held is not None:
            ids, texts, extra = [held[0], *ids], [held[1], *texts], [held[2], *extra]
            rows = np.concatenate([held[3], rows])
        held = ids[-1], texts[-1], extra[-1], rows[-1:]
        own = [k for k in range(len(ids) - 1) if not extra[k]]
        edited = [texts[k][:len(texts[k]) - len(texts[k]) // 4] + texts[k + 1][:len(texts[k]) // 4] for k in own]
        changed = digests(pa.array(edited, pa.string()))
        at = np.array(own, dtype=np.int64)
        yield pa.RecordBatch.from_pydict({
            "doc_id": pa.array([ids[k] for k in own], pa.int64()),
            "n_chars": pa.array([len(texts[k]) for k in own], pa.int64()),
            "edited_sha256": pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
            "fingerprint": pa.array(to_text(rows[at]), pa.string()),
            "edited_fingerprint": pa.array(to_text(changed), pa.string()),
            "near_edited": likeness(rows[at], changed),
            "near_next": likeness(rows[at], rows[at + 1]),
        })


def edit_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How far a text's fingerprint moves when its last quarter is replaced by the start of the next text.

    The next text is that of the next larger doc_id, and the first one after the
    last. Null ids come first, and rows that share an id follow each other in a
    fixed order.
    """
    return followed(texts_of(docs, id_col, text_col)).mapInArrow(_edits, EDIT_SCHEMA)
