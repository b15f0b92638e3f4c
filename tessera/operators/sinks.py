"""Sinks of the terrain and the ground that drains to them.

Cells of a zoom rank by height, then gy, then gx. Each drains to the lowest-ranked
cell it touches, if that ranks below itself, else it is a sink. A tile follows its
own cells down to a sink or to the first cell outside, and keeps only sums per
end. Ends in other tiles are then merged as connected components of a graph with
at most one edge per edge cell.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.classes import gradient_class
from tessera.functions.elevation import TILE_SIZE
from tessera.operators.graph import cell_roots
from tessera.operators.rims import padded, with_elevation_rims
from tessera.operators.tilepass import Arrays, clamped, per_tile
from tessera.operators.workdir import stored

WIDTH = TILE_SIZE + 2  # of a tile's padded grid
STEPS = [(dy, dx) for dy in (-1, 0, 1) for dx in (-1, 0, 1)]  # by rank among equal heights
FIELDS = "node long, enters long, height double, n_cells long, growth double"


def _shifted(grid: np.ndarray, dy: int, dx: int) -> np.ndarray:
    return grid[1 + dy:WIDTH - 1 + dy, 1 + dx:WIDTH - 1 + dx]


def downhill(height: np.ndarray) -> np.ndarray:
    """For every inner cell of a padded grid, the place in STEPS of the lowest-ranked cell among it and those it touches."""
    known = np.where(np.isnan(height), np.inf, height)
    return np.argmin([_shifted(known, dy, dx) for dy, dx in STEPS], axis=0)


def drained(elevation: np.ndarray, x: int, y: int, rim: list[dict] | None) -> Arrays:
    """Ends of the tile's cells, and the end of every edge cell, where water from other tiles enters.

    A cell's node is (gy << 32) | gx. Rows of ends have n_cells, the sum of
    absolute west-to-east gradients and, for sinks, the height. Rows of edge cells
    have the cell in `enters`.
    """
    height = clamped(padded(elevation[None], rim)[0])
    lowest = downhill(height)
    cell = np.arange(WIDTH * WIDTH).reshape(WIDTH, WIDTH)
    inner = _shifted(cell, 0, 0)
    down = cell.copy()
    down[1:-1, 1:-1] = inner + np.array([dy * WIDTH + dx for dy, dx in STEPS])[lowest]
    down = down.ravel()
    sink = np.zeros(down.shape, bool)
    sink[inner] = down[inner] == inner
    while not np.array_equal(further := down[down], down):
        down = further

    west, here, east = (_shifted(height, 0, dx) for dx in (-1, 0, 1))
    step = np.where(np.isnan(east), here - west, np.where(np.isnan(west), east - here, (east - west) / 2))
    n = np.bincount(down[inner].ravel(), minlength=len(down))
    growth = np.bincount(down[inner].ravel(), np.abs(step).ravel(), minlength=len(down))
    ends = np.flatnonzero(n)
    edge = np.unique(np.concatenate([inner[0], inner[-1], inner[:, 0], inner[:, -1]]))
    edge = edge[down[edge] != edge]

    def node(flat):
        return (flat // WIDTH - 1 + np.int64(y) * TILE_SIZE << 32) | (flat % WIDTH - 1 + np.int64(x) * TILE_SIZE)

    is_edge = np.arange(len(ends) + len(edge)) >= len(ends)
    none = np.zeros(len(edge))
    return {
        "node": node(np.concatenate([ends, down[edge]])),
        "enters": np.ma.array(node(np.concatenate([ends, edge])), mask=~is_edge),
        "height": np.ma.array(np.concatenate([height.ravel()[ends], none]), mask=is_edge | ~np.concatenate([sink[ends], none > 0])),
        "n_cells": np.concatenate([n[ends], none.astype(np.int64)]),
        "growth": np.concatenate([growth[ends], none]),
    }


def sink_groups(tiles: DataFrame) -> DataFrame:
    """z, gx, gy, height of every sink; n_cells, growth (mean absolute gradient) and class_id of what drains to it."""
    local = stored(per_tile(with_elevation_rims(tiles), ["z"], FIELDS, drained, given=["rim"]), "drained-tiles")
    edges = local.where("enters is not null").select("z", F.col("enters").alias("a"), F.col("node").alias("b"))
    ends = local.where("enters is null").join(cell_roots(edges), ["z", "node"], "left")
    basins = ends.groupBy("z", F.coalesce("root", "node").alias("basin")).agg(
        F.max(F.when(F.col("height").isNotNull(), F.struct("node", "height"))).alias("sink"),
        F.sum("n_cells").alias("n_cells"), F.sum("growth").alias("total"))
    growth = F.col("total") / F.col("n_cells")
    return basins.select(
        F.col("z").cast("int"), F.col("sink.node").bitwiseAND(F.lit((1 << 32) - 1)).alias("gx"),
        F.shiftright("sink.node", 32).alias("gy"), F.col("sink.height").alias("height"),
        "n_cells", growth.alias("growth"), gradient_class(growth).alias("class_id"))
