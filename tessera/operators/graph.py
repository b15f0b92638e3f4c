"""Connected components of an edge table, for graphs of any size and shape.

Alternating large-star and small-star rounds (Kiveris et al., "Connected
Components in MapReduce and Beyond", 2014) hang every node below the smallest
node of its component. Rounds run until the edges form stars, however many that
takes. A node with very many neighbours is spread over `SALTS` tasks in the
joins, and its minimum is combined on the map side.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.workdir import stored

SALTS = 8
SQUARES = (11, 14)  # sides of the squares in `cell_roots`, as powers of two: 8 and 64 tiles


def _moved(edges: DataFrame, at: str, low: DataFrame, by: list[str]) -> DataFrame:
    """Add `m`, the entry of `low` (node, m) for the node in column `at`."""
    other = "b" if at == "a" else "a"
    salted = edges.withColumn("salt", F.pmod(F.xxhash64(other), F.lit(SALTS)))
    spread = low.withColumnRenamed("node", at).withColumn(
        "salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))))
    return salted.join(spread, [*by, at, "salt"]).drop("salt")


def _large_star(edges: DataFrame, by: list[str]) -> DataFrame:
    ends = edges.select(*by, F.col("b").alias("node"), F.col("b").alias("m")).unionByName(
        edges.select(*by, F.col("a").alias("node"), F.col("b").alias("m")))
    low = ends.groupBy(*by, "node").agg(F.min("m").alias("m"))
    return _moved(edges, "b", low, by).select(*by, "a", F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame, by: list[str]) -> DataFrame:
    low = edges.groupBy(*by, F.col("a").alias("node")).agg(F.min("b").alias("m"))
    moved = _moved(edges, "a", low, by).where("b > m").select(*by, F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(low.select(*by, F.col("node").alias("a"), F.col("m").alias("b"))).distinct()


def _is_stars(edges: DataFrame, by: list[str]) -> bool:
    """True when every child has one parent and no parent is a child."""
    ends = edges.select(*by, F.col("a").alias("node"), F.col("b").alias("up"), F.lit(False).alias("parent")).unionByName(
        edges.select(*by, F.col("b").alias("node"), F.lit(None).cast(edges.schema["b"].dataType).alias("up"),
                     F.lit(True).alias("parent")))
    nodes = ends.groupBy(*by, "node").agg(F.min("up").alias("lo"), F.max("up").alias("hi"), F.max("parent").alias("parent"))
    return nodes.where("lo < hi or (parent and lo is not null)").isEmpty()


def component_roots(edges: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """(by..., node, root): every non-smallest node of a component with the component's smallest node.

    `edges` has columns a and b (one ordered type, no nulls, either order);
    `by` names columns that keep separate graphs apart. Loops and repeated
    edges are allowed; nodes without an edge to another node are not returned.
    """
    keys = list(by)
    edges = edges.where("a <> b").select(*keys, F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = stored(edges, "component-edges")
    while not _is_stars(edges, keys):
        edges = stored(_small_star(_large_star(edges, keys), keys), "component-edges")
    return edges.select(*keys, F.col("a").alias("node"), F.col("b").alias("root"))


def _firsts(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The smallest number in the component of each of the numbers below n, given edges between a and b."""
    first = np.arange(n)
    while True:
        further, low = first.copy(), np.minimum(first[a], first[b])
        for end in (a, b):
            np.minimum.at(further, first[end], low)
        while not np.array_equal(jump := further[further], further):
            further = jump
        if np.array_equal(further, first):
            return first
        first = further


def _corner(node: str, bits: int) -> Column:
    """The north-west cell of the node's square of 2 ** bits cells a side."""
    low = (1 << bits) - 1
    return F.col(node).bitwiseAND(F.lit(~(low << 32 | low)))


def cell_roots(edges: DataFrame, by: tuple[str, ...] = ("z",), squares: Sequence[int] = SQUARES) -> DataFrame:
    """`component_roots` for nodes that are cells, (gy << 32) | gx, with edges mostly between cells close by.

    Each square of cells joins the edges within it at once. Only edges between
    squares go on to larger squares, with one edge from each cell at their ends to
    the root of its part, and the few beyond the largest squares to the rounds of
    `component_roots`. So an edge is exchanged about once, however large the mosaic.
    """
    if not squares:
        return component_roots(edges, by)
    keys, (bits, *larger) = list(by), squares
    edges = edges.where("a <> b").select(*keys, "a", "b", _corner("a", bits).alias("at"), _corner("b", bits).alias("to"))
    kinds = dict(edges.dtypes)

    def join(group: tuple, pairs: pd.DataFrame) -> pd.DataFrame:
        corner, inside = group[-1], (pairs["at"] == pairs["to"]).to_numpy()
        a, b = pairs["a"].to_numpy(), pairs["b"].to_numpy()
        ends = np.where(pairs["at"] == corner, a, b)[~inside]  # here, of edges that leave the square
        nodes = np.unique(np.concatenate([a[inside], b[inside], ends]))
        first = _firsts(np.searchsorted(nodes, a[inside]), np.searchsorted(nodes, b[inside]), len(nodes))
        found = pd.DataFrame({"node": nodes, "root": nodes[first], "leaves": np.isin(nodes, ends)})
        return found.assign(**dict(zip(keys, group)))[[*keys, "node", "root", "leaves"]]

    sent = edges.withColumn("square", F.explode(F.array_distinct(F.array("at", "to"))))
    fields = ", ".join([*(f"{k} {kinds[k]}" for k in keys), "node long, root long, leaves boolean"])
    parts = stored(sent.groupBy(*keys, "square").applyInPandas(join, fields), "joined-cells")
    between = edges.where("at <> to").select(*keys, "a", "b").unionByName(
        parts.where("leaves").select(*keys, F.col("node").alias("a"), F.col("root").alias("b")))
    whole = cell_roots(between, by, larger).select(*keys, F.col("node").alias("root"), F.col("root").alias("first"))
    found = parts.join(whole, [*keys, "root"], "left").select(*keys, "node", F.coalesce("first", "root").alias("root"))
    return found.where("node <> root")
