"""Contour lines of the terrain, unbroken across tile borders.

Between two cells that share an edge, one below a level and one not, lies a crossing.
Every square of 2 x 2 cells joins its crossings in pairs. Seen clockwise around the
square, a segment leads from where the ground falls below the level to where it next
rises again. The neighbouring square sees the same crossing the other way round, so
segments follow one another, and each tile strings its own together by following
pointers that double their reach.

Pieces in different tiles that share an end are then joined as connected components.
A line of any length stays one piece per tile, and only ends meet.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.elevation import TILE_SIZE
from tessera.operators.graph import component_roots
from tessera.operators.rims import padded, with_elevation_rims
from tessera.operators.tilepass import Arrays, clamped, per_tile
from tessera.operators.workdir import stored

STEP = 100  # metres between levels
FIELDS = ("level int, piece long, first long, n long, length double, tail long, head long, "
          "xs array<double>, ys array<double>")
CORNERS = [(0, 0), (0, 1), (1, 1), (1, 0)]  # (dy, dx) of a square's cells, clockwise
SIDES = [(0, 0, 0), (0, 1, 1), (1, 0, 0), (0, 0, 1)]  # (dy, dx) of the cell, and 0 for its east or 1 for its south side
GRID = TILE_SIZE + 1


def _segments(height: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Level of every segment on a GRID x GRID grid, and the side and the position along it for its two ends.

    A side's number is 2 * (py * GRID + px), plus 1 for the south side of that cell.
    """
    corners = np.stack([height[dy:dy + TILE_SIZE, dx:dx + TILE_SIZE] for dy, dx in CORNERS]).reshape(4, -1)
    low, high = np.floor(corners.min(axis=0) / STEP), np.floor(corners.max(axis=0) / STEP)  # NaN where a cell is absent
    n = np.where(np.isnan(low), 0, high - low).astype(np.int64)
    square = np.repeat(np.arange(len(n)), n)
    level = (low[square] + 1 + np.arange(len(square)) - np.repeat(np.cumsum(n) - n, n)) * STEP
    ground = corners[:, square]
    below = ground < level
    falls = ~below & np.roll(below, -1, axis=0)
    crosses = below != np.roll(below, -1, axis=0)
    py, px = np.divmod(square, TILE_SIZE)

    side, at = np.empty(crosses.shape, np.int64), np.empty(crosses.shape)
    for k, (dy, dx, south) in enumerate(SIDES):
        side[k] = 2 * ((py + dy) * GRID + px + dx) + south
        here, there = (ground[k], ground[(k + 1) % 4]) if k < 2 else (ground[(k + 1) % 4], ground[k])  # along the side, not around
        with np.errstate(divide="ignore", invalid="ignore"):
            at[k] = (level - here) / (there - here)
    start, which = np.nonzero(falls)
    following = np.select([crosses[(start + k) % 4, which] for k in (1, 2)], [(start + k) % 4 for k in (1, 2)], (start + 3) % 4)
    both = np.stack([start, following])
    return level[which].astype(np.int64), side[both, which], at[both, which]


def _strung(follower: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(string, place) of every node, given the node that follows it (itself for a last one); rings start at their least node."""
    n = len(follower)
    least, reach = np.arange(n), follower
    for _ in range(max(n - 1, 0).bit_length()):
        least, reach = np.minimum(least, least[reach]), reach[reach]
    in_ring = follower[reach] != reach
    last = np.where(in_ring & (follower == least), np.arange(n), follower)  # rings are cut before their least node
    left = (last != np.arange(n)).astype(np.int64)
    for _ in range(max(n - 1, 0).bit_length()):
        left, last = left + left[last], last[last]
    return last, -left


def _pieces(elevation: np.ndarray, x: int, y: int, rim: list[dict] | None) -> Arrays:
    """The pieces of contour lines in the squares whose north-west cell is the tile's, as FIELDS.

    A crossing's name ascends with gy, gx and side. `piece` is the name of the first
    crossing, and whether its cell is another tile's: two tiles can share a first crossing.
    """
    level, side, at = _segments(clamped(padded(elevation[None], rim)[0])[1:, 1:])
    width = 2 * GRID * GRID
    nodes, place, ends = np.unique(level * width + side, return_index=True, return_inverse=True)
    ends = ends.reshape(2, -1)
    follower = np.arange(len(nodes))
    follower[ends[0]] = ends[1]
    string, order = _strung(follower)

    py, px = np.divmod(nodes % width // 2, GRID)
    south = nodes % 2
    along = at.ravel()[place]
    xs, ys = px + np.where(south, 0, along), py + np.where(south, along, 0)
    name = 2 * ((py + np.int64(y) * TILE_SIZE << 32) + px + np.int64(x) * TILE_SIZE) + south
    length = np.zeros(len(nodes))
    length[ends[0]] = np.hypot(xs[ends[0]] - xs[ends[1]], ys[ends[0]] - ys[ends[1]])

    sequence = np.lexsort((order, string))
    begins = np.flatnonzero(np.r_[True, string[sequence][1:] != string[sequence][:-1]][:len(nodes)])
    stops = np.r_[begins[1:], len(nodes)][:len(begins)]
    tail, head = sequence[begins], sequence[stops - 1]
    closed = follower[head] != head
    if len(begins):
        first = np.minimum.reduceat(name[sequence] * 2 + (np.maximum(px, py) == TILE_SIZE)[sequence], begins)
        total = np.add.reduceat(length[sequence], begins)
    else:
        first, total = np.zeros(0, np.int64), np.zeros(0)
    offsets = pa.array(np.r_[begins, len(nodes)] if len(begins) else [0], pa.int32())

    def course(values: np.ndarray, shift: int) -> pa.Array:
        return pa.ListArray.from_arrays(offsets, pa.array(values[sequence] + shift * TILE_SIZE))

    return {
        "level": (nodes[tail] // width).astype(np.int32), "piece": first, "first": first // 2, "n": stops - begins, "length": total,
        "tail": np.ma.array(name[tail], mask=closed), "head": np.ma.array(name[head], mask=closed),
        "xs": course(xs, x), "ys": course(ys, y),
    }


def contour_pieces(tiles: DataFrame) -> DataFrame:
    """z and FIELDS for every stretch of a contour line within a tile; xs and ys are its course in world cells."""
    return per_tile(with_elevation_rims(tiles), ["z"], FIELDS, _pieces, given=["rim"])


def joined_pieces(pieces: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All lines, and the line (z, level, piece, root) of every piece that is not its line's first.

    Lines have z, level, gx, gy and side of their first crossing, n_crossings,
    length in cells and closed.
    """
    by = ["z", "level"]
    ends = pieces.select(*by, "piece", F.explode(F.array("tail", "head")).alias("end")).where("end is not null")
    ends = ends.groupBy(*by, "end").agg(F.min("piece").alias("a"), F.max("piece").alias("b"), F.count(F.lit(1)).alias("meeting"))
    ends = stored(ends, "contour-ends")
    roots = component_roots(ends.where("meeting = 2").select(*by, "a", "b"), by=tuple(by))
    # a crossing where two pieces meet has been counted twice
    notes = ends.select(*by, F.col("a").alias("piece"), F.lit(None).cast("long").alias("first"), (1 - F.col("meeting")).alias("n"),
                        F.lit(0.0).alias("length"), (F.col("meeting") == 1).alias("loose"))
    parts = pieces.select(*by, "piece", "first", "n", "length", F.lit(False).alias("loose")).unionByName(notes)
    whole = parts.join(roots.withColumnRenamed("node", "piece"), [*by, "piece"], "left").groupBy(
        *by, F.coalesce("root", "piece").alias("line")).agg(
        F.min("first").alias("first"), F.sum("n").alias("n_crossings"), F.sum("length").alias("length"), (~F.bool_or("loose")).alias("closed"))
    cell = F.shiftright("first", 1)
    lines = whole.select(
        *by, cell.bitwiseAND(F.lit((1 << 32) - 1)).alias("gx"), F.shiftright(cell, 32).alias("gy"),
        F.when(F.col("first") % 2 == 0, "E").otherwise("S").alias("side"), "n_crossings", "length", "closed")
    return lines, roots.withColumnRenamed("node", "piece")
