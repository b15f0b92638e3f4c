"""k-means clusters of integer vectors, with exact results from few exact scans.

Every vector keeps its cluster and a lower bound on its distance to all other
centroids. When centroids move, the bounds loosen by less than the full drift.
Seen from the middle of a centroid's step, a cluster's sphere lies at some angle to
the direction of the step, and no point that far off can have come nearer by more
than drift x cos(angle). (Points that came nearer by d lie inside a branch of the
hyperbola around both places, and so inside its asymptotes.) A vector whose own
centroid is nearer than its bound stays; only the others are compared with all
centroids. Distances are whole numbers, so no rounding decides an assignment.

Each pass reads and writes the vectors once, where they lie. Only sums per cluster
are exchanged, and only centroids and radii reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.workdir import stored

LARGEST = 1 << 21  # components below this keep every squared distance of up to 512 dimensions exact in a double
STATE = "vec_id long, units array<int>, cluster int, distance long, bound double"
SLACK = 1e-9  # relative, above any rounding of a bound


def whole_vectors(rows: DataFrame, size: int, scale: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """vec_id and `units`, floor(scale * x) of every component, of the usable vectors.

    Null vectors, other sizes, and null, non-finite or huge components (from
    LARGEST units on) make a vector unusable.
    """
    units = F.transform(F.col("vector"), lambda x: F.floor(x.cast("double") * scale))
    fits = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * scale) < LARGEST - 1))
    return rows.select(rows[id_col].cast("long").alias("vec_id"), rows[vector_col].alias("vector")).where(
        (F.size("vector") == size) & fits).select("vec_id", units.cast("array<int>").alias("units"))


def first_centroids(vectors: DataFrame, k: int, order: Column) -> np.ndarray:
    """The `k` vectors that come first by `order`, or all if there are fewer."""
    found = vectors.orderBy(order, "units").limit(k).collect()
    return np.array([r["units"] for r in found], np.int64)


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact whole numbers, one row per vector."""
    v, c = vectors.astype(np.float64), centroids.astype(np.float64)
    return ((v * v).sum(axis=1)[:, None] - 2 * (v @ c.T) + (c * c).sum(axis=1)).astype(np.int64)


def loosening(before: np.ndarray, after: np.ndarray, radii: np.ndarray) -> np.ndarray:
    """How much nearer any other centroid can have come to a vector of each cluster.

    `radii` bound the distances of the clusters' vectors from the centroids `before`.
    """
    step = (after - before).astype(np.float64)
    drift = np.sqrt((step ** 2).sum(axis=1))
    to_centre = before[:, None] - (before + after) / 2  # [cluster, moved centroid]
    far = np.sqrt((to_centre ** 2).sum(axis=2))
    outside = far > radii[:, None]
    safe = np.where(outside, far, 1.0)
    cosine = np.clip((to_centre * step).sum(axis=2) / (safe * np.where(drift > 0, drift, 1.0)), -1, 1)
    angle = np.arccos(cosine) - np.arcsin(np.where(outside, radii[:, None] / safe, 1.0))
    nearer = drift * np.where(outside, np.cos(np.clip(angle, 0, np.pi / 2)), 1.0)
    np.fill_diagonal(nearer, 0.0)
    return nearer.max(axis=1, initial=0.0) * (1 + SLACK) + SLACK


def _nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nearest centroid (the first of equals), squared distance to it, and distance to the next one."""
    squared = squared_distances(vectors, centroids)
    cluster = squared.argmin(axis=1)
    rows = np.arange(len(vectors))
    best = squared[rows, cluster]
    others = squared.astype(np.float64)
    others[rows, cluster] = np.inf
    return cluster, best, np.sqrt(others.min(axis=1, initial=np.inf))


def assigned(state: DataFrame, centroids: np.ndarray, loosened: np.ndarray | None = None) -> DataFrame:
    """Every vector with its cluster, its squared distance and a lower bound on its distance to other centroids.

    Without `loosened` all vectors are compared with all centroids.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = batch["units"].flatten().to_numpy().reshape(batch.num_rows, -1)
            if loosened is None:
                cluster, distance, bound = _nearest(vectors, centroids)
            else:
                cluster = batch["cluster"].to_numpy().astype(np.int64)
                distance = ((vectors - centroids[cluster]) ** 2).sum(axis=1)
                bound = batch["bound"].to_numpy() - loosened[cluster]
                unsure = np.flatnonzero(np.sqrt(distance) * (1 + SLACK) >= bound)
                cluster[unsure], distance[unsure], scanned = _nearest(vectors[unsure], centroids)
                bound = bound.copy()
                bound[unsure] = scanned
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["units"], pa.array(cluster.astype(np.int32)), pa.array(distance), pa.array(bound)],
                ["vec_id", "units", "cluster", "distance", "bound"])

    return state.mapInArrow(run, STATE)


def _moved(state: DataFrame, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Floored means of the clusters, empty ones unchanged, and each cluster's radius around its old centroid."""
    sums = [F.sum(F.get("units", F.lit(k)).cast("long")) for k in range(centroids.shape[1])]
    found = state.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), F.max("distance").alias("far"), F.array(*sums).alias("sums"))
    after, radii = centroids.copy(), np.zeros(len(centroids))
    for row in found.collect():  # one row per cluster
        after[row["cluster"]] = [total // row["n"] for total in row["sums"]]
        radii[row["cluster"]] = np.sqrt(row["far"]) * (1 + SLACK)
    return after, radii


def clusters(vectors: DataFrame, centroids: np.ndarray, rounds: int) -> DataFrame:
    """vec_id, cluster, distance, cluster_inertia, inertia and centroid of every row of `whole_vectors`.

    In each round every vector joins its nearest centroid (the first of equals) and
    every centroid moves to the floored mean of its vectors; then vectors are
    assigned once more. Repeated rows and null ids count like any other row.
    """
    if not len(centroids):
        return vectors.selectExpr("vec_id", "0 cluster", "0L distance", "0L cluster_inertia", "0L inertia", "units centroid")
    state = stored(assigned(vectors, centroids), "cluster-state")
    for _ in range(rounds):
        after, radii = _moved(state, centroids)
        state = stored(assigned(state, after, loosening(centroids, after, radii)), "cluster-state")
        centroids = after
    totals = {r["cluster"]: r["total"] for r in state.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    summary = [(k, total, sum(totals.values()), centroids[k].tolist()) for k, total in totals.items()]
    about = state.sparkSession.createDataFrame(summary, "cluster int, cluster_inertia long, inertia long, centroid array<int>")
    return state.select("vec_id", "cluster", "distance").join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
