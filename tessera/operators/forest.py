"""Sums and roots over forests of any depth, held as tables of pointers.

Every round doubles how far each pointer reaches, so a forest of depth d takes
log2(d) rounds. `by` names columns that keep separate forests apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.workdir import stored


def _next_up(pointers: DataFrame, by: list[str]) -> DataFrame:
    """`node` and `above`, to look up where the pointer of another node's `up` leads."""
    return pointers.where("up is not null").select(*by, F.col("node").alias("up"), F.col("up").alias("above"))


def tree_roots(pointers: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """(by..., node, root) for every node with a pointer `up`; roots have no row."""
    keys = list(by)
    state, moved = stored(pointers.select(*keys, "node", "up"), "tree-pointers"), True
    while moved:
        further = stored(state.join(_next_up(state, keys), [*keys, "up"], "left"), "tree-pointers")
        moved = not further.where("above is not null").isEmpty()
        state = further.select(*keys, "node", F.coalesce("above", "up").alias("up"))
    return state.withColumnRenamed("up", "root")


def subtree_sums(nodes: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """(by..., node, total): the sum of `value` over each node and all nodes below it.

    `nodes` has node, up (null for roots) and value. A node that very many others
    point to is summed on the map side first.
    """
    keys = list(by)
    state = stored(nodes.select(*keys, "node", "up", F.col("value").alias("total")), "tree-sums")
    while not state.where("up is not null").isEmpty():
        gains = state.where("up is not null").groupBy(*keys, F.col("up").alias("node")).agg(F.sum("total").alias("gain"))
        moved = state.join(gains, [*keys, "node"], "left").join(_next_up(state, keys), [*keys, "up"], "left")
        state = stored(moved.select(*keys, "node", F.col("above").alias("up"), (F.col("total") + F.coalesce("gain", F.lit(0))).alias("total")),
                       "tree-sums")
    return state.select(*keys, "node", "total")
