"""Nearest neighbours against a full comparison of small invented vectors."""

import numpy as np
from pyspark.sql import functions as F

from tessera.llm import neighbours


def test_recall_ties_and_unusable_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 24)) * rng.uniform(0.5, 2, (3000, 1))
    vectors[500:600] = vectors[40]  # one vector that is very common
    rows = [(k, v.tolist(), 1) for k, v in enumerate(vectors)]
    odd = [(3000, None, 1), (3020, [0.0] * 24, 1), (3040, [float("nan")] * 24, 1), (3060, [None] + [1.0] * 23, 1),
           (3080, [1.0, 2.0], 1), (None, [1.0] * 24, 1), rows[7]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, size int").repartition(4)
    found = neighbours.nearest(table, F.col("id") % 20 == 0, k=10).toPandas()
    assert len(found) == 150 * 10
    hits = 0
    for query, part in found.groupby("query_id"):
        scores = (vectors * vectors[query]).sum(axis=1)
        scores[query] = -np.inf
        best = np.lexsort([np.arange(3000), -scores])[:10]
        hits += len(set(best) & set(part["vec_id"]))
        part = part.sort_values("rank")
        assert part["rank"].tolist() == list(range(1, 11))
        assert np.allclose(part["score"], scores[part["vec_id"]], rtol=1e-12)
        assert part["score"].is_monotonic_decreasing
    assert hits >= 0.9 * len(found)
    assert neighbours.nearest(table.where("false"), F.col("id") == 0).count() == 0


def test_every_code_within_the_radius_is_found():
    rng = np.random.default_rng(2)
    codes = rng.integers(0, 1 << 16, (2000, 4)).astype(np.uint16)
    codes[::3] = codes[0] ^ (1 << rng.integers(0, 16, (667, 4))).astype(np.uint16)
    index = neighbours.SubstringIndex(codes)
    for radius in (0, 3, 4, 7, 24):
        want = np.flatnonzero(np.bitwise_count(codes ^ codes[0]).sum(axis=1) <= radius)
        assert index.within(codes[0], radius).tolist() == want.tolist()
