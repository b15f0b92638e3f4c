"""Nearest neighbours by inner product with multi-index hashing.

Vectors become binary codes: the signs of their coordinates after a rotation
that is learned on a bounded sample. A code is cut into substrings, each with
its own index. Two codes that differ in at most `radius` bits are close in at
least one substring, so probing every index with its share of the radius finds
every code within it. The found vectors are compared exactly. All rows are
indexed, in blocks, and each block answers each block of queries.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.operators.workdir import stored

SAMPLE_ROWS = 8_000
SAMPLE_QUERIES = 400
SUBSTRING_BITS = 16
INDEX_ROWS = 8_192
QUERY_ROWS = 4_096
ROTATION_STEPS = 30
RECALL_AIM = 0.98


def extended(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Unit vectors whose angle to a query orders them as the inner product does."""
    scaled = vectors / longest
    return np.column_stack([scaled, np.sqrt(np.maximum(0, 1 - (scaled ** 2).sum(axis=1)))])


@dataclass
class Coder:
    """A rotation, the longest vector's norm, and the radius that finds true neighbours."""

    rotation: np.ndarray
    longest: float
    radius: int

    def codes(self, vectors: np.ndarray, queries: bool = False) -> np.ndarray:
        """Codes as rows of 16-bit substrings."""
        rows = np.column_stack([vectors, np.zeros(len(vectors))]) if queries else extended(vectors, self.longest)
        return np.packbits(rows @ self.rotation > 0, axis=1).view(np.uint16)


def learn(sample: np.ndarray, longest: float, k: int) -> Coder:
    """Fit the rotation to the sample and the radius to the nearest neighbours inside it."""
    rows = extended(sample, longest)
    bits = -(-rows.shape[1] // SUBSTRING_BITS) * SUBSTRING_BITS
    rng = np.random.default_rng(8)
    # orthonormal rows: a plain rotation if the bits match the dimensions
    rotation = np.linalg.qr(rng.normal(size=(bits, bits)))[0][:rows.shape[1]]
    for _ in range(ROTATION_STEPS):
        left, _, right = np.linalg.svd(rows.T @ np.sign(rows @ rotation), full_matrices=False)
        rotation = left @ right
    coder = Coder(rotation, longest, bits)
    queries = sample[:SAMPLE_QUERIES]
    products = queries @ sample.T
    np.fill_diagonal(products, -np.inf)
    near = np.argsort(-products, axis=1)[:, :min(k, max(1, len(sample) - 1))]
    own, codes = coder.codes(queries, queries=True), coder.codes(sample)
    apart = np.bitwise_count(own[:, None, :] ^ codes[near]).sum(axis=2)
    coder.radius = int(np.quantile(apart, RECALL_AIM, method="higher"))
    return coder


class SubstringIndex:
    """For each substring the distinct values present and the rows that have them."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.tables = [np.unique(column, return_inverse=True) for column in codes.T]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Rows whose code differs from `code` in at most `radius` bits."""
        parts = len(self.tables)
        found = np.zeros(len(self.codes), bool)
        for j, (values, place) in enumerate(self.tables):
            # of `parts` substrings, one of the first radius % parts + 1 has this share, or another one less
            share = radius // parts - (j > radius % parts)
            if share >= 0:
                found |= (np.bitwise_count(values ^ code[j]) <= share)[place]
        rows = np.flatnonzero(found)
        return rows[np.bitwise_count(self.codes[rows] ^ code).sum(axis=1) <= radius]


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k largest scores, ties to the smaller id."""
    if len(scores) > k:
        places = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
        return places[np.lexsort([ids[places], -scores[places]])[:k]]
    return np.lexsort([ids, -scores])


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten()
    return np.array(flat, np.float64).reshape(len(column), -1)


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """id and vector (doubles) of rows with an id and a finite vector that isn't zero; repeated rows count once."""
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    some = F.exists("vector", lambda x: x != 0)
    return rows.where(F.col("id").isNotNull() & F.col("vector").isNotNull()).where(finite & some).distinct()


def nearest(vectors: DataFrame, is_query, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """query_id, rank, vec_id and score of the k vectors with the largest inner product found for each query.

    `is_query` is a condition on the column `id`. Null ids, and vectors that are
    null, zero or hold null or non-finite components take no part; neither do
    vectors of another length than the most common one. Rows with the query's
    own id are no candidates for it. Ties go to the smaller id.
    """
    rows = usable(vectors, id_col, vector_col).withColumn("size", F.size("vector"))
    common = rows.groupBy("size").count().orderBy(F.desc("count"), "size").first()
    fields = "query_id long, rank int, vec_id long, score double"
    if common is None:
        return vectors.sparkSession.createDataFrame([], fields)
    rows = stored(rows.where(F.col("size") == common["size"]).select("id", "vector"), "neighbour-vectors")
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    longest = rows.agg(F.max(norm)).first()[0]
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).toPandas()
    coder = learn(np.stack(sample["vector"].to_numpy()), longest, k)

    queries = rows.where(is_query)
    index_blocks, query_blocks = common["count"] // INDEX_ROWS + 1, queries.count() // QUERY_ROWS + 1

    def dealt(frame: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        return frame.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(own_blocks)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1))))

    def search(asked: pa.Table, block: pa.Table) -> pa.Table:
        out = {"query_id": [], "vec_id": [], "score": []}
        if asked.num_rows and block.num_rows:
            data, ids = _matrix(block["vector"]), np.array(block["id"])
            wanted, own = _matrix(asked["vector"]), np.array(asked["id"])
            index = SubstringIndex(coder.codes(data))
            for query, query_id, code in zip(wanted, own, coder.codes(wanted, queries=True)):
                found = index.within(code, coder.radius)
                if len(found) < k:
                    found = np.arange(len(ids))
                found = found[ids[found] != query_id]
                scores = (data[found] * query).sum(axis=1)
                top = best(scores, ids[found], k)
                out["query_id"].append(np.full(len(top), query_id))
                out["vec_id"].append(ids[found][top])
                out["score"].append(scores[top])
        kinds = {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
        return pa.table({c: pa.array(np.concatenate(v) if v else [], kinds[c]) for c, v in out.items()})

    asked = dealt(queries, "asked", query_blocks, "block", index_blocks)
    blocks = dealt(rows, "block", index_blocks, "asked", query_blocks)
    found = asked.groupBy("asked", "block").cogroup(blocks.groupBy("asked", "block")).applyInArrow(
        search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
