"""Dense groups of points on a grid of cells, without scattered single ones.

Points are near each other within a few cells. A point with enough near ones is
dense; dense points that are near each other share a region, and other points join
the nearest dense one. Each tile also gets the points just outside it, so it can
decide about all of its own. Regions that span tiles are then joined as connected
components, with only dense points close to a border as nodes.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.elevation import TILE_SIZE
from tessera.operators.graph import cell_roots
from tessera.operators.workdir import stored

LOCAL = "z int, gx long, gy long, value double, node long, also long"


def near_steps(radius: int) -> list[tuple[int, int]]:
    """Steps (dy, dx) to all cells within `radius`, nearest first, then by dy and dx."""
    span = range(-radius, radius + 1)
    steps = [(dy, dx) for dy in span for dx in span if dy * dy + dx * dx <= radius * radius]
    return sorted(steps, key=lambda s: (s[0] ** 2 + s[1] ** 2, s))


def _moved(grid: np.ndarray, step: tuple[int, int], edge: int) -> np.ndarray:
    """What lies one step away from every cell but those in the outer `edge`."""
    dy, dx = step
    return grid[edge + dy:len(grid) - edge + dy, edge + dx:len(grid) - edge + dx]


def joined_cells(dense: np.ndarray, radius: int) -> np.ndarray:
    """For every dense cell the number of the first one of its group; the number of cells elsewhere."""
    none = dense.size
    first = np.append(np.where(dense, np.arange(none).reshape(dense.shape), none), none)
    while True:
        around = np.pad(first[:-1].reshape(dense.shape), radius, constant_values=none)
        least = np.minimum.reduce([_moved(around, step, radius) for step in near_steps(radius)])
        further = first[np.append(np.where(dense, least, none), none)]
        if np.array_equal(further, first):
            return first[:-1].reshape(dense.shape)
        first = further


def _tile_regions(points: pd.DataFrame, radius: int, enough: int) -> pd.DataFrame:
    """The tile's own points with the `node` of their region, if any, and pairs (node, also) of one region.

    Nodes are dense points, as (gy << 32) | gx.
    """
    z, x, y = (int(points[c].iloc[0]) for c in ("z", "x", "y"))
    edge = 2 * radius
    px, py = (points[c].to_numpy(np.int64) - at * TILE_SIZE for c, at in (("gx", x), ("gy", y)))
    present = np.zeros((TILE_SIZE + 2 * edge,) * 2, bool)
    present[py + edge, px + edge] = True
    count = sum(_moved(present, step, radius).astype(np.int32) for step in near_steps(radius))
    dense = _moved(present, (0, 0), radius) & (count >= enough)  # of the tile and `radius` cells around it
    first = joined_cells(dense, radius)
    gy, gx = np.indices(dense.shape) - radius
    name = np.append((gy + np.int64(y) * TILE_SIZE << 32) + gx + np.int64(x) * TILE_SIZE, -1)

    nearest = np.full((TILE_SIZE, TILE_SIZE), dense.size)
    for step in near_steps(radius):
        nearest = np.where(nearest == dense.size, _moved(first, step, radius), nearest)
    own = (px >= 0) & (px < TILE_SIZE) & (py >= 0) & (py < TILE_SIZE)
    node = pd.Series(name[nearest[py[own], px[own]]], dtype="Int64")
    rows = points.loc[own, ["gx", "gy", "value"]].reset_index(drop=True).assign(node=node.mask(node == -1), also=None)

    seen_twice = dense.copy()  # by this tile and a neighbour
    seen_twice[edge:-edge, edge:-edge] = False
    pairs = pd.DataFrame({"gx": None, "gy": None, "value": None, "node": name[first[seen_twice]], "also": name[:-1].reshape(dense.shape)[seen_twice]})
    return pd.concat([rows, pairs]).astype({"gx": "Int64", "gy": "Int64", "value": float, "node": "Int64", "also": "Int64"}).assign(
        z=z)[["z", "gx", "gy", "value", "node", "also"]]


def dense_regions(points: DataFrame, radius: int, enough: int) -> DataFrame:
    """z, gx, gy, value, and region_gx and region_gy, the first dense point of the point's region by gy, then gx.

    `points` has z, gx, gy and value, one row per cell. Points are near within
    `radius` cells, and dense with at least `enough` near ones, themselves included.
    """
    def tiles_near(column: str):
        low, high = (F.floor((F.col(column) + d) / TILE_SIZE) for d in (-2 * radius, 2 * radius))
        return F.explode(F.sequence(low, high))

    spread = points.select("z", "gx", "gy", "value").withColumn("x", tiles_near("gx")).withColumn("y", tiles_near("gy"))
    local = stored(spread.groupBy("z", "x", "y").applyInPandas(lambda group: _tile_regions(group, radius, enough), LOCAL), "tile-regions")
    pairs = local.where("also is not null").select("z", F.col("node").alias("a"), F.col("also").alias("b"))
    found = local.where("also is null").join(cell_roots(pairs), ["z", "node"], "left")
    region = F.coalesce("root", "node")
    return found.select("z", "gx", "gy", "value", region.bitwiseAND(F.lit((1 << 32) - 1)).alias("region_gx"),
                        F.shiftright(region, 32).alias("region_gy"))
