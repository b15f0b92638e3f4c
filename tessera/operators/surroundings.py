"""Mean height of the ground around every cell, at a cost that doesn't grow with the window.

Tiles are gathered in blocks of 8 x 8 with as many tiles around them as the widest
window reaches. Within a block, running sums along rows and then down columns give
the sum over any window as a few differences, so a window of 2001 x 2001 cells costs
as much as one of 21 x 21. Heights are summed as whole numbers of 1/256 metre, which
is what tiles store, so all means are exact but for one division.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.elevation import TILE_SIZE
from tessera.operators.tilepass import cells, clamped, per_tile
from tessera.operators.workdir import stored

BLOCK = 8  # tiles along a block's side
UNITS = 256  # per metre


def _spread(column: str, reach: int):
    """The blocks that need a tile: its own and those it lies within `reach` tiles of."""
    return F.explode(F.sequence(F.floor((F.col(column) - reach) / BLOCK), F.floor((F.col(column) + reach) / BLOCK)))


def _windowed(grid: np.ndarray, radius: int, margin: int) -> np.ndarray:
    """Sums of the (2 radius + 1)^2 cells around every cell but those in the outer `margin`."""
    size = len(grid) - 2 * margin
    rows = np.zeros((len(grid) + 1, size), np.int64)
    for at in range(0, len(grid), TILE_SIZE):  # strip by strip, to keep only the inner columns
        sums = np.zeros((TILE_SIZE, len(grid) + 1), np.int64)
        np.cumsum(grid[at:at + TILE_SIZE], axis=1, out=sums[:, 1:])
        rows[at + 1:at + TILE_SIZE + 1] = (sums[:, margin + radius + 1:margin + radius + 1 + size]
                                           - sums[:, margin - radius:margin - radius + size])
    np.cumsum(rows, axis=0, out=rows)
    return rows[margin + radius + 1:margin + radius + 1 + size] - rows[margin - radius:margin - radius + size]


def packed_heights(elevation: np.ndarray) -> bytes:
    """A tile's clamped heights in 1/256 metres, compressed: steps from cell to cell, byte by byte, as most are small."""
    units = (clamped(elevation) * UNITS).astype(np.int32)
    whole, part = units >> 8, units & 255
    steps = np.diff(whole, axis=1, prepend=0)
    steps[1:, 0] = np.diff(whole[:, 0])
    steps = (steps << 1 ^ steps >> 31).astype(np.uint32)  # small numbers for small steps of either sign
    planes = [steps & 255, steps >> 8 & 255, steps >> 16, part]
    return zlib.compress(np.stack(planes).astype(np.uint8).tobytes(), 1)


def unpacked_heights(packed: bytes) -> np.ndarray:
    """Inverse of `packed_heights`, in 1/256 metres."""
    low, middle, high, part = np.frombuffer(zlib.decompress(packed), np.uint8).reshape(4, TILE_SIZE, TILE_SIZE).astype(np.int32)
    steps = low | middle << 8 | high << 16
    steps = steps >> 1 ^ -(steps & 1)
    steps[:, 0] = np.cumsum(steps[:, 0])
    return np.cumsum(steps, axis=1, dtype=np.int32) << 8 | part


def surroundings(tiles: DataFrame, radii: Sequence[int]) -> DataFrame:
    """z, gx, gy, height and mean_<radius> of every cell.

    A mean covers all cells of the zoom that lie at most `radius` columns and rows
    away, itself included; absent ones don't count.
    """
    reach = -(-max(radii) // TILE_SIZE)
    margin, side = reach * TILE_SIZE, BLOCK + 2 * reach
    names = ["z", "gx", "gy", "height", *(f"mean_{r}" for r in radii)]

    def means(z: int, bx: int, by: int, members: list[tuple]) -> Iterator[pa.RecordBatch]:
        own = [(x, y) for x, y, *_ in members if x // BLOCK == bx and y // BLOCK == by]
        if not own:
            return
        ground, known = np.zeros((side * TILE_SIZE,) * 2, np.int32), np.zeros((side * TILE_SIZE,) * 2, np.uint8)

        def place(x: int, y: int, edge: int) -> tuple[slice, slice]:
            left, top = (x - bx * BLOCK) * TILE_SIZE + edge, (y - by * BLOCK) * TILE_SIZE + edge
            return slice(top, top + TILE_SIZE), slice(left, left + TILE_SIZE)

        for x, y, heights in members:
            ground[place(x, y, margin)] = unpacked_heights(heights)
            known[place(x, y, margin)] = 1
        found = []
        for radius in radii:
            n = np.maximum(_windowed(known, radius, margin), 1)
            found.append(_windowed(ground, radius, margin) / n / UNITS)
        for x, y in own:
            at = cells(x, y)
            columns = [np.full(TILE_SIZE ** 2, z, np.int32), at["gx"], at["gy"], ground[place(x, y, margin)].ravel() / UNITS,
                       *(mean[place(x, y, 0)].ravel() for mean in found)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, members = None, []
        for batch in batches:
            for z, bx, by, *tile in zip(*(column.to_pylist() for column in batch.columns)):
                if (z, bx, by) != block:
                    if members:
                        yield from means(*block, members)
                    block, members = (z, bx, by), []
                members.append(tuple(tile))
        if members:
            yield from means(*block, members)

    used = stored(tiles.select("z", F.floor(F.col("x") / BLOCK).alias("bx"), F.floor(F.col("y") / BLOCK).alias("by")).distinct(), "used-blocks")
    packed = per_tile(tiles, ["z", "x", "y"], "heights binary", lambda elevation, x, y: {"heights": [packed_heights(elevation)]})
    spread = packed.withColumn("bx", _spread("x", reach)).withColumn("by", _spread("y", reach)).join(F.broadcast(used), ["z", "bx", "by"])
    blocks = spread.repartition("z", "bx", "by").sortWithinPartitions("z", "bx", "by")
    kinds = ", ".join(f"{name} double" for name in names[3:])
    return blocks.select("z", "bx", "by", "x", "y", "heights").mapInArrow(run, f"z int, gx long, gy long, {kinds}")
