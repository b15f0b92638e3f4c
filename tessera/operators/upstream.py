"""How many cells drain through each cell of the terrain.

Every cell drains to the lowest-ranked cell it touches, if that ranks below itself
(see `tessera.operators.sinks`). A tile adds up its own cells along their ways
down. Water that crosses into a tile enters at one of its edge cells and leaves, if
at all, at another one, so the ways between tiles form a forest over the edge cells
where water enters. Its subtree sums are what flows in; each tile then adds that to
its own cells.

Pixels are shuffled once, to meet the edges of their neighbours. After that a tile
is one byte per cell: the direction in which it drains.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.elevation import TILE_CELLS, TILE_SIZE
from tessera.operators.forest import subtree_sums
from tessera.operators.rims import padded, with_elevation_rims
from tessera.operators.sinks import STEPS, downhill
from tessera.operators.tilepass import Arrays, cells, clamped, per_row, per_tile
from tessera.operators.workdir import stored

NONE = TILE_CELLS  # stands for whatever lies below a sink or outside the tile
STEP_Y, STEP_X = np.array(STEPS).T


def node(gx, gy):
    return np.int64(1 << 32) * gy + gx


def _ways(down: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The tile's cell that each cell drains to (NONE if there is none), and the row and column it drains to."""
    step = np.frombuffer(down, np.uint8)
    py, px = np.divmod(np.arange(TILE_CELLS), TILE_SIZE)
    to_y, to_x = py + STEP_Y[step], px + STEP_X[step]
    inside = (to_y >= 0) & (to_y < TILE_SIZE) & (to_x >= 0) & (to_x < TILE_SIZE) & (step != STEPS.index((0, 0)))
    return np.r_[np.where(inside, to_y * TILE_SIZE + to_x, NONE), NONE], to_y, to_x


def _gathered(way: np.ndarray, own: np.ndarray) -> np.ndarray:
    """`own` of every cell plus that of all cells of the tile above it; pointers double their reach each round."""
    total = np.r_[own, 0]
    while (way != NONE).any():
        total = total + np.bincount(way, total, len(total)).astype(np.int64)
        total[NONE] = 0
        way = way[way]
    return total[:-1]


def _last(way: np.ndarray) -> np.ndarray:
    """The last cell of the tile on every cell's way down."""
    end = np.where(way == NONE, np.arange(len(way)), way)
    while not np.array_equal(further := end[end], end):
        end = further
    return end[:-1]


def _crossings(down: bytes, x: int, y: int) -> Arrays:
    """Cells of other tiles that this one drains into, with how many cells do so, and where water that enters at its edge goes.

    `node` is a cell where water enters a tile, `up` the next such cell on its way,
    and `value` what drains into `node` from the cells of one other tile.
    """
    way, to_y, to_x = _ways(down)
    total, last = _gathered(way, np.ones(TILE_CELLS, np.int64)), _last(way)
    outside = (to_y < 0) | (to_y >= TILE_SIZE) | (to_x < 0) | (to_x >= TILE_SIZE)
    target = node(to_x + np.int64(x) * TILE_SIZE, to_y + np.int64(y) * TILE_SIZE)
    leaves = np.flatnonzero(outside)
    grid = np.arange(TILE_CELLS).reshape(TILE_SIZE, TILE_SIZE)
    edge = np.unique(np.concatenate([grid[0], grid[-1], grid[:, 0], grid[:, -1]]))
    place = cells(x, y)
    return {
        "node": np.concatenate([target[leaves], node(place["gx"][edge], place["gy"][edge])]),
        "up": np.ma.array(np.concatenate([target[leaves], target[last[edge]]]),
                          mask=np.concatenate([np.ones(len(leaves), bool), ~outside[last[edge]]])),
        "value": np.concatenate([total[leaves], np.zeros(len(edge), np.int64)]),
    }


def _upstream(down: bytes, x: int, y: int, entering: list[dict] | None) -> Arrays:
    own = np.ones(TILE_CELLS, np.int64)
    for entry in entering or []:
        own[entry["at"]] += entry["total"]
    place = cells(x, y)
    return {"gx": place["gx"], "gy": place["gy"], "n_upstream": _gathered(_ways(down)[0], own)}


def upstream_cells(tiles: DataFrame) -> DataFrame:
    """z, gx, gy and n_upstream, the number of cells that drain through or end in each cell, itself included."""
    def directions(elevation, x, y, rim):
        return {"down": [downhill(clamped(padded(elevation[None], rim)[0])).astype(np.uint8).tobytes()]}

    keys = ["z", "x", "y"]
    ways = stored(per_tile(with_elevation_rims(tiles), keys, "down binary", directions, given=["rim"]), "drain-directions")
    crossings = per_row(ways, ["z"], "node long, up long, value long", _crossings, ["down", "x", "y"])
    entries = crossings.groupBy("z", "node").agg(F.max("up").alias("up"), F.sum("value").alias("value")).where("value > 0")
    gx, gy = F.col("node").bitwiseAND(F.lit((1 << 32) - 1)), F.shiftright("node", 32)
    at = (gy % TILE_SIZE * TILE_SIZE + gx % TILE_SIZE).cast("int")
    entering = subtree_sums(entries, by=("z",)).select(
        "z", F.floor(gx / TILE_SIZE).cast("int").alias("x"), F.floor(gy / TILE_SIZE).cast("int").alias("y"),
        F.struct(at.alias("at"), "total").alias("entry"))
    ways = ways.join(entering.groupBy(*keys).agg(F.collect_list("entry").alias("entering")), keys, "left")
    return per_row(ways, ["z"], "gx long, gy long, n_upstream long", _upstream, ["down", "x", "y", "entering"])
