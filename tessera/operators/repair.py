"""Filling voids and spikes from the ground around them.

In each round every unfilled faulty cell takes the mean of the neighbours sharing
an edge with it that are sound or were filled in an earlier round. A tile runs all
its rounds at once, given the rounds and elevations along its neighbours' edges.
Tiles with faults repeat this until no edge changes any more, so the number of
Spark jobs follows the tiles that a fault spans, not its cells.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.elevation import TERRARIUM_OFFSET
from tessera.operators.rims import PART_FIELDS, padded, parts, with_rims
from tessera.operators.tilepass import Arrays, cells, per_tile
from tessera.operators.workdir import stored

VOID = -32768.0  # elevation of pixels without data
SPIKE = 18000.0  # no ground is as high as this
CELL_FIELDS = "gx long, gy long, fault string, elevation double, filled double, round int"


def is_faulty(elevation: np.ndarray) -> np.ndarray:
    return (elevation == VOID) | (elevation >= SPIKE)


def filled(elevation: np.ndarray, rim: list[dict] | None) -> np.ndarray:
    """[round, elevation] of a tile's cells: round 0 for sound ones, both NaN where nothing reaches."""
    faulty = is_faulty(elevation)
    grid = padded(np.where(faulty, np.nan, [np.zeros_like(elevation), elevation]), rim)
    py, px = np.nonzero(faulty)
    turn = 1
    while len(py):
        rounds, around = grid[:, [py, py + 2, py + 1, py + 1], [px + 1, px + 1, px, px + 2]]
        usable = rounds < turn
        ready = usable.any(axis=0)
        if ready.any():
            mean = np.where(usable, around, 0).sum(axis=0)[ready] / usable.sum(axis=0)[ready]
            grid[:, py[ready] + 1, px[ready] + 1] = np.stack([np.full_like(mean, turn), mean])
            py, px = py[~ready], px[~ready]
            turn += 1
        elif np.isnan(rounds).all():
            break
        else:
            turn = int(np.nanmin(rounds)) + 1  # the next round in which another tile's cell can be used
    return grid[:, 1:-1, 1:-1]


def _faulty_cells(elevation: np.ndarray, x: int, y: int, rim: list[dict] | None) -> Arrays:
    at = np.flatnonzero(is_faulty(elevation))
    turn, new = filled(elevation, rim).reshape(2, -1)[:, at]
    never, stored_as = np.isnan(turn), elevation.ravel()[at]
    place = cells(x, y)
    return {"gx": place["gx"][at], "gy": place["gy"][at], "fault": np.where(stored_as == VOID, "void", "spike"),
            "elevation": stored_as, "filled": np.ma.array(new, mask=never),
            "round": np.ma.array(np.where(never, 0, turn).astype(np.int32), mask=never)}


def _repaired_buffer(elevation: np.ndarray, x: int, y: int, rim: list[dict] | None, n_channels: int, data: bytes) -> Arrays:
    new = filled(elevation, rim)[1]
    units = np.round((np.where(np.isnan(new), elevation, new) + TERRARIUM_OFFSET) * 256).astype(np.int64)
    pixels = np.frombuffer(data, np.uint8).reshape(*elevation.shape, n_channels).copy()
    pixels[..., :3] = np.stack([units & 255, units >> 8 & 255, units >> 16], axis=-1)
    return {"data": [pixels.tobytes()]}


def surrounded_faulty_tiles(tiles: DataFrame) -> DataFrame:
    """Tiles with faulty cells, with the final rounds and elevations along their neighbours' edges in `rim`."""
    def send(elevation, x, y):
        found = parts(filled(elevation, None), x, y)
        return found | {"faulty": np.full(len(found["x"]), is_faulty(elevation).any())}

    keys = ["z", "x", "y"]
    marks = per_tile(tiles, keys, "faulty boolean", lambda elevation, x, y: {"faulty": [bool(is_faulty(elevation).any())]})
    faulty = stored(tiles.select(*keys, "n_channels", "data").join(marks.where("faulty").drop("faulty"), keys), "faulty-tiles")
    sent = per_tile(tiles, ["z"], f"{PART_FIELDS}, faulty boolean", send)
    sent = stored(sent.join(faulty.select(*keys), keys, "left_semi").select("z", "x", "y", "side", "part", "faulty"), "tile-edges")
    sound, edges = sent.where("not faulty").drop("faulty"), sent.where("faulty").drop("faulty")
    while True:
        around = with_rims(faulty, sound.unionByName(edges))
        again = per_tile(around, ["z"], PART_FIELDS, lambda elevation, x, y, rim: parts(filled(elevation, rim), x, y), given=["rim"])
        again = stored(again.join(faulty.select(*keys), keys, "left_semi").select(*edges.columns), "tile-edges")
        if again.exceptAll(edges).isEmpty():
            return around
        edges = again


def faulty_cells(around: DataFrame) -> DataFrame:
    """z, gx, gy, fault, elevation, filled and round of every faulty cell."""
    return per_tile(around, ["z"], CELL_FIELDS, _faulty_cells, given=["rim"]).withColumn("z", F.col("z").cast("int"))


def repaired_tiles(around: DataFrame) -> DataFrame:
    """z, x, y, n_channels and the mended pixels of every tile that had faulty cells."""
    return per_tile(around, ["z", "x", "y", "n_channels"], "data binary", _repaired_buffer, given=["rim", "n_channels", "data"])
