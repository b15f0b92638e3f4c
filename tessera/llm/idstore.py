"""A store of token ids with constant-time access by document.

Documents are encoded and written in ascending id order as blocks of raw ids,
two bytes an id where the vocabulary allows it. A minimal perfect hash over the
document keys maps each key to its place in a block. The index keeps no keys,
only a 32-bit fingerprint for each, by which keys that were never stored are
told apart. Both parts are Parquet tables that Spark writes and reads, so any
storage works that the cluster can reach.

The hash has levels: a level has as many bits as keys are left, keys that meet
no other key there set their bit, and the others go on to the next level. A
key's number is the count of set bits before its own.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.llm.ordering import NO_ID, range_bounds, range_of, texts_of
from tessera.llm.pieces import piece_encoder
from tessera.llm.textbatch import mix

BLOCK_IDS = 1 << 20
BLOCK_DOCS = 1 << 14
KEYS_PER_INDEX = 20_000
SLICE_ROWS = 512

BLOCK_SCHEMA = ("range int, block int, width int, n_ids long, ids binary, "
                "docs array<struct<key:long,copy:int,offset:long,length:long>>")
PLACE_SCHEMA = "key long, copy int, range int, block int, offset long, length long"


def _key_hash(keys: np.ndarray, copies: np.ndarray, level: int) -> np.ndarray:
    seed = np.uint64(0x9E3779B97F4A7C15 * (level + 1) & ((1 << 64) - 1))
    return mix(mix(keys.astype(np.int64).view(np.uint64) ^ seed) + copies.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F))


def build_hash(keys: np.ndarray, copies: np.ndarray) -> list[np.ndarray]:
    """Bits of each level for distinct (key, copy) pairs."""
    levels = []
    while len(keys):
        at = (_key_hash(keys, copies, len(levels)) % np.uint64(len(keys))).astype(np.int64)
        alone = np.bincount(at, minlength=len(keys)) == 1
        levels.append(alone)
        keys, copies = keys[~alone[at]], copies[~alone[at]]
    return levels


def hash_numbers(levels: list[np.ndarray], keys: np.ndarray, copies: np.ndarray) -> np.ndarray:
    """The number of each stored key; other keys get any number, or -1."""
    number, base, open_keys = np.full(len(keys), -1), 0, np.arange(len(keys))
    for level, bits in enumerate(levels):
        at = (_key_hash(keys[open_keys], copies[open_keys], level) % np.uint64(len(bits))).astype(np.int64)
        hit = bits[at]
        number[open_keys[hit]] = base + np.cumsum(bits)[at[hit]] - 1
        open_keys, base = open_keys[~hit], base + int(bits.sum())
    return number


def _blocks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Join the documents of a sorted range into blocks; equal ids in a row are numbered as copies."""
    ids: list[bytes] = []
    docs: list[dict] = []
    at, block, number, last = 0, 0, None, (None, 0)

    def written() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"range": number, "block": block, "width": width, "n_ids": at,
                                            "ids": b"".join(ids), "docs": docs}], _arrow_blocks())

    for batch in batches:
        for row in (r for at in range(0, batch.num_rows, SLICE_ROWS) for r in batch.slice(at, SLICE_ROWS).to_pylist()):
            size = len(row["ids"]) // width
            if docs and (row["range"] != number or at + size > BLOCK_IDS or len(docs) == BLOCK_DOCS):
                yield written()
                block, at, ids, docs = (block + 1 if row["range"] == number else 0), 0, [], []
            number = row["range"]
            last = (row["key"], last[1] + 1 if row["key"] == last[0] else 0)
            docs.append({"key": row["key"], "copy": last[1], "offset": at, "length": size})
            ids.append(row["ids"])
            at += size
    if docs:
        yield written()


def _arrow_blocks() -> pa.Schema:
    doc = pa.struct([("key", pa.int64()), ("copy", pa.int32()), ("offset", pa.int64()), ("length", pa.int64())])
    return pa.schema([("range", pa.int32()), ("block", pa.int32()), ("width", pa.int32()), ("n_ids", pa.int64()),
                      ("ids", pa.binary()), ("docs", pa.list_(doc))])


def _index(rows: pd.DataFrame) -> pd.DataFrame:
    """One index part: hash levels, and by key number the fingerprint and place."""
    keys, copies = rows["key"].to_numpy(), rows["copy"].to_numpy()
    levels = build_hash(keys, copies)
    order = np.argsort(hash_numbers(levels, keys, copies))
    prints = (_key_hash(keys, copies, -1) >> np.uint64(32)).astype(np.uint32)[order]
    places = rows[["range", "block", "offset", "length"]].to_numpy(np.int64)[order]
    return pd.DataFrame({"part": [rows["part"].iloc[0]], "sizes": [[len(b) for b in levels]],
                         "bits": [np.packbits(np.concatenate(levels)).tobytes()], "prints": [prints.tobytes()],
                         "places": [places.tobytes()]})


def write_store(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, id_col: str = "doc_id",
                text_col: str = "text") -> None:
    """Encode every row, add `end_id`, and write blocks and index below the new folder `path`.

    Null and empty texts have only the end id. Null ids come first, and the n-th
    row with an id has the key (id, n), in the order of the rows' texts.
    """
    spark = docs.sparkSession
    texts = texts_of(docs, id_col, text_col)
    bounds = range_bounds(texts.select("doc_id"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(tokenizer_file)
        narrow = max(end_id, encoder.tokenizer.get_vocab_size() - 1) < 1 << 16
        for batch in (b.slice(at, SLICE_ROWS) for b in batches for at in range(0, b.num_rows, SLICE_ROWS)):
            ids = [np.frombuffer(encoder.encode(t.as_py()), "<u4") for t in batch["text"]]
            ids = [np.append(i, end_id).astype("<u2" if narrow else "<u4").tobytes() for i in ids]
            width = pa.array(np.full(len(ids), 2 if narrow else 4, np.int32))
            yield pa.RecordBatch.from_arrays([batch["range"], batch["key"], batch["tie"], width, pa.array(ids, pa.binary())],
                                             ["range", "key", "tie", "width", "ids"])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = (b for b in batches if b.num_rows)
        for first in batches:
            yield from _blocks((b for part in ([first], batches) for b in part), first["width"][0].as_py())

    ranged = texts.select(range_of(bounds).cast("int").alias("range"), F.coalesce("doc_id", F.lit(NO_ID)).alias("key"),
                          "tie", "text")
    encoded = ranged.mapInArrow(encode, "range int, key long, tie int, width int, ids binary")
    (encoded.repartitionById(len(bounds) + 1, F.col("range")).sortWithinPartitions("range", "key", "tie")
     .mapInArrow(blocks, BLOCK_SCHEMA).write.parquet(os.path.join(path, "blocks")))
    places = spark.read.schema(BLOCK_SCHEMA).parquet(os.path.join(path, "blocks")).select(
        "range", "block", F.explode("docs").alias("doc")).select("doc.*", "range", "block")
    parts = places.count() // KEYS_PER_INDEX + 1
    (places.withColumn("part", _part("key", "copy", parts)).groupBy("part")
     .applyInPandas(_index, "part long, sizes array<int>, bits binary, prints binary, places binary")
     .withColumn("parts", F.lit(parts)).write.parquet(os.path.join(path, "index")))


def _part(key: str, copy: str, parts: int):
    return F.pmod(F.xxhash64(key, copy), F.lit(parts)).cast("long")


def find(spark: SparkSession, path: str, keys: DataFrame) -> DataFrame:
    """Places of the stored ones among `keys` (key, copy): range, block, offset and length."""
    index = spark.read.parquet(os.path.join(path, "index"))
    parts = index.select("parts").first()
    if parts is None:
        return spark.createDataFrame([], PLACE_SCHEMA)

    def look(wanted: pd.DataFrame, part: pd.DataFrame) -> pd.DataFrame:
        names = ["range", "block", "offset", "length"]
        if part.empty or wanted.empty:
            return pd.DataFrame(columns=["key", "copy", *names])
        row = part.iloc[0]
        sizes = np.asarray(row["sizes"])
        bits = np.unpackbits(np.frombuffer(row["bits"], np.uint8), count=int(sizes.sum())).astype(bool)
        levels = np.split(bits, np.cumsum(sizes)[:-1])
        key, copy = wanted["key"].to_numpy(), wanted["copy"].to_numpy()
        number = hash_numbers(levels, key, copy)
        same = (number >= 0) & (np.frombuffer(row["prints"], np.uint32)[number]
                                == (_key_hash(key, copy, -1) >> np.uint64(32)).astype(np.uint32))
        places = np.frombuffer(row["places"], np.int64).reshape(-1, 4)[number[same]]
        return pd.DataFrame({"key": key[same], "copy": copy[same]} | {c: places[:, k] for k, c in enumerate(names)})

    wanted = keys.select("key", F.col("copy").cast("int").alias("copy")).withColumn("part", _part("key", "copy", parts[0]))
    return wanted.groupBy("part").cogroup(index.groupBy("part")).applyInPandas(look, PLACE_SCHEMA)


def read_ids(spark: SparkSession, path: str, keys: DataFrame) -> DataFrame:
    """For the stored ones among `keys`: key, copy, start, n_tokens and ids_crc32, read from the blocks.

    `start` counts the ids of all documents before it. ids_crc32 is taken over
    the ids as little-endian unsigned 32-bit integers.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(os.path.join(path, "blocks"))
    sizes = blocks.groupBy("range").agg(F.sum("n_ids").alias("n")).collect()
    firsts, at = [], 0
    for r in sorted(sizes):
        firsts.append((r["range"], at))
        at += r["n"]
    earlier = Window.partitionBy("range").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("range", "block", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("within")).join(
        F.broadcast(spark.createDataFrame(firsts, "range int, first long")), "range").select(
        "range", "block", (F.col("first") + F.col("within")).alias("first"))
    asked = find(spark, path, keys).groupBy("range", "block").agg(
        F.collect_list(F.struct("key", "copy", "offset", "length")).alias("docs"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                ids = np.frombuffer(row["ids"], f"<u{row['width']}").astype("<u4")
                docs = row["docs"]
                yield pa.RecordBatch.from_pydict({
                    "key": pa.array([d["key"] for d in docs], pa.int64()),
                    "copy": pa.array([d["copy"] for d in docs], pa.int32()),
                    "start": pa.array([row["first"] + d["offset"] for d in docs], pa.int64()),
                    "n_tokens": pa.array([d["length"] for d in docs], pa.int64()),
                    "ids_crc32": pa.array([zlib.crc32(ids[d["offset"]:d["offset"] + d["length"]]) for d in docs], pa.int64())})

    return blocks.select("range", "block", "width", "ids").join(asked, ["range", "block"]).join(
        starts, ["range", "block"]).select("width", "ids", "docs", "first").mapInArrow(
        run, "key long, copy int, start long, n_tokens long, ids_crc32 long")


def document_keys(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The store's keys (key, copy) of all rows of `docs`."""
    ids = docs.groupBy(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("key")).agg(F.count(F.lit(1)).alias("n"))
    return ids.select("key", F.explode(F.sequence(F.lit(0), F.col("n").cast("int") - 1)).alias("copy"))
