"""Finite-difference gradients of clamped heights, in metres per pixel.

Central differences inside, one-sided where only one neighbour exists and
NULL where none does:  d = (E - W)/2, E - h or h - W.

Seamless gradients cross tile borders. Cells away from a tile's edge take
both neighbours from their own tile's buffer (no shuffle). Only the edge
cells go through an exchange: a window over the two cells that face each
other across a seam, keyed by (scope, zoom, line, seam). That moves 2 of
every 256 cells instead of the whole mosaic.

Per-tile gradients treat every tile on its own and need no exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.classes import GRADIENT_BOUNDS, gradient_class
from tessera.functions.elevation import TILE_SIZE
from tessera.operators.cells import decode, explode_pixels, world_xy
from tessera.operators.tilepass import CELL_FIELDS, cells, clamped, class_counts, per_tile

LAST = TILE_SIZE - 1

OUT = ["z", "x", "y", "px", "py", "gx", "gy", "elevation", "height", "gradient"]


def central(ahead: Column | None, behind: Column | None, here: Column) -> Column:
    """coalesce((ahead - behind)/2, ahead - here, here - behind)."""
    return F.coalesce((ahead - behind) / 2.0, ahead - here, here - behind)


def _axis(axis: str) -> tuple[str, str, str, int]:
    """(along, across, tile index along, index step) for axis 'x' or 'y'."""
    if axis == "x":
        return "px", "gy", "x", 1
    if axis == "y":
        return "py", "gx", "y", TILE_SIZE
    raise ValueError(f"axis must be 'x' or 'y', not {axis!r}")


def _picked(axis: str, inner: bool) -> dict[str, slice | list[int]]:
    """Columns or rows of a tile with both neighbours inside it, or its two edge lines."""
    return {"columns" if axis == "x" else "rows": slice(1, LAST) if inner else [0, LAST]}


def inner_gradient(height: np.ndarray, axis: str) -> np.ndarray:
    """Signed central differences away from the tile's edges."""
    return (height[:, 2:] - height[:, :-2]) / 2 if axis == "x" else (height[2:] - height[:-2]) / 2


def edge_gradient(tiles: DataFrame, axis: str, scope: Sequence[str] = ()) -> DataFrame:
    """scope, z, x, y, px, py, gx, gy, elevation, height and signed d of the cells at tile edges across `axis`."""
    along, across, tile_idx, _ = _axis(axis)
    carry = [*scope, "z", "x", "y"]
    keep = [*carry, "px", "py", "gx", "gy"]

    def make(elevation, x, y):
        height = clamped(elevation)
        edge, inward = ((np.s_[:, [0, LAST]], np.s_[:, [1, LAST - 1]]) if axis == "x"
                        else (np.s_[[0, LAST]], np.s_[[1, LAST - 1]]))
        return cells(x, y, **_picked(axis, False)) | {
            "elevation": elevation[edge].ravel(), "height": height[edge].ravel(), "inward": height[inward].ravel()}

    edge = per_tile(tiles, carry, f"{CELL_FIELDS}, elevation double, height double, inward double", make)
    # both cells facing one seam share its index
    edge = edge.withColumn("seam", F.col(tile_idx) + F.when(F.col(along) == 0, 0).otherwise(1))
    pos = "gx" if axis == "x" else "gy"
    w = Window.partitionBy(*scope, "z", across, "seam").orderBy(pos)
    prev_h = F.when(F.lag(pos).over(w) == F.col(pos) - 1, F.lag("height").over(w))
    next_h = F.when(F.lead(pos).over(w) == F.col(pos) + 1, F.lead("height").over(w))
    edge = edge.select(*keep, "elevation", "height", "inward", prev_h.alias("before"), next_h.alias("after"))
    return edge.select(
        *keep, "elevation", "height",
        F.when(F.col(along) == 0, central(F.col("inward"), F.col("before"), F.col("height")))
        .otherwise(central(F.col("after"), F.col("inward"), F.col("height")))
        .alias("d"),
    )


def seamless_gradient(
    tiles: DataFrame,
    axis: str = "x",
    scope: Sequence[str] = (),
    signed: bool = False,
) -> DataFrame:
    """Gradient along `axis` across the whole mosaic of each zoom (and scope).

    `tiles` holds one row per kept tile with z, x, y, n_channels, data and the
    `scope` columns; neighbours are looked up only within the same scope
    (for example a request), so a scope never sees cells outside itself.
    Returns scope columns plus z, x, y, px, py, gx, gy, elevation, height,
    gradient (absolute unless `signed`).
    """
    def make(elevation, x, y):
        height, own = clamped(elevation), np.s_[:, 1:LAST] if axis == "x" else np.s_[1:LAST]
        return cells(x, y, **_picked(axis, True)) | {
            "elevation": elevation[own].ravel(), "height": height[own].ravel(), "d": inner_gradient(height, axis).ravel()}

    inner = per_tile(tiles, [*scope, "z", "x", "y"], f"{CELL_FIELDS}, elevation double, height double, d double", make)
    both = inner.unionByName(edge_gradient(tiles, axis, scope))
    grad = F.col("d") if signed else F.abs(F.col("d"))
    return both.select(*scope, *OUT[:-1], grad.alias("gradient"))


def seamless_class_counts(tiles: DataFrame, axis: str = "x", land_only: bool = False, scope: Sequence[str] = ("z",)) -> DataFrame:
    """scope, class_id and n_cells of the seamless absolute gradient.

    Tiles count their inner cells; only edge cells become rows. `scope` must
    tell zooms apart, and neighbours are looked up within it.
    """
    def values(elevation):
        own = elevation[:, 1:LAST] if axis == "x" else elevation[1:LAST]
        found = np.abs(inner_gradient(clamped(elevation), axis))
        return found[own > 0] if land_only else found

    edge = edge_gradient(tiles, axis, [c for c in scope if c != "z"])
    edge = edge.where(F.col("elevation") > 0) if land_only else edge
    edge = edge.select(*scope, gradient_class(F.abs("d")).alias("class_id"), F.lit(1).cast("long").alias("n"))
    both = class_counts(tiles, GRADIENT_BOUNDS, values, scope).unionByName(edge)
    return both.groupBy(*scope, "class_id").agg(F.sum("n").alias("n_cells"))


def own_gradient(elevation: np.ndarray, axis: str) -> np.ndarray:
    """Absolute gradient of a tile on its own: one-sided at its edges."""
    return np.abs(np.gradient(clamped(elevation), axis=1 if axis == "x" else 0))


def tile_gradient(tiles: DataFrame, axis: str = "y", carry: Sequence[str] = ("z", "x", "y")) -> DataFrame:
    """Gradient along `axis` of every tile on its own: one-sided at its edges."""
    def make(elevation, x, y):
        return cells(x, y) | {"elevation": elevation.ravel(), "height": clamped(elevation).ravel(),
                              "gradient": own_gradient(elevation, axis).ravel()}

    return per_tile(tiles, carry, f"{CELL_FIELDS}, elevation double, height double, gradient double", make)


def seam_differences(tiles: DataFrame, axis: str = "y") -> DataFrame:
    """Edge cells whose seamless and per-tile gradients differ (absolute values).

    Only cells on a tile edge across `axis` can differ, so only those are
    generated.
    """
    along, across, tile_idx, step = _axis(axis)
    carry = ["z", "x", "y"]
    edges_kw = {"columns": [0, LAST]} if axis == "x" else {"rows": [0, LAST]}
    edge = world_xy(explode_pixels(tiles, carry, **edges_kw))
    is_first = F.col(along) == 0
    edge = edge.withColumn("seam", F.col(tile_idx) + F.when(is_first, 0).otherwise(1))
    inward_off = F.when(is_first, F.lit(step)).otherwise(F.lit(-step))
    keep = [*carry, "px", "py", "gx", "gy", "seam"]
    edge = decode(edge, keep, {"c": 0, "in": inward_off}).select(
        *keep, F.col("h_c").alias("height"), F.col("h_in").alias("inward")
    )
    pos = "gx" if axis == "x" else "gy"
    w = Window.partitionBy("z", across, "seam").orderBy(pos)
    prev_h = F.when(F.lag(pos).over(w) == F.col(pos) - 1, F.lag("height").over(w))
    next_h = F.when(F.lead(pos).over(w) == F.col(pos) + 1, F.lead("height").over(w))
    edge = edge.select(*keep, "height", "inward", prev_h.alias("before"), next_h.alias("after"))
    h = F.col("height")
    inward = F.col("inward")
    seamless = F.when(is_first, central(inward, F.col("before"), h)).otherwise(central(F.col("after"), inward, h))
    per_tile = F.when(is_first, inward - h).otherwise(h - inward)
    out = edge.select(
        "z", "gx", "gy", F.abs(seamless).alias("seamless"), F.abs(per_tile).alias("per_tile")
    )
    differ = (F.col("seamless") != F.col("per_tile")) | (
        F.col("seamless").isNull() != F.col("per_tile").isNull()
    )
    return out.where(F.coalesce(differ, F.lit(False)))


def seam_steps(tiles: DataFrame) -> DataFrame:
    """Height jumps across every shared border of touching tiles.

    One row per tile pair: the first tile's key, direction 'east' (x+1) or
    'south' (y+1), mean and largest absolute height step over the border.
    """
    out = []
    for direction, cols_kw, dx, dy in (
        ("east", {"columns": [0, LAST]}, 1, 0),
        ("south", {"rows": [0, LAST]}, 0, 1),
    ):
        along = "px" if direction == "east" else "py"
        cells = decode(explode_pixels(tiles, ["z", "x", "y"], **cols_kw), ["z", "x", "y", "px", "py"], {"c": 0})
        cells = cells.select("z", "x", "y", "px", "py", F.col(along).alias("pos"), F.col("h_c").alias("height"))
        line = "py" if direction == "east" else "px"
        near = cells.where(F.col("pos") == LAST).select(
            "z", "x", "y", F.col(line).alias("line"), F.col("height").alias("h1")
        )
        far = cells.where(F.col("pos") == 0).select(
            "z",
            (F.col("x") - dx).alias("x"),
            (F.col("y") - dy).alias("y"),
            F.col(line).alias("line"),
            F.col("height").alias("h2"),
        )
        step = F.abs(F.col("h1") - F.col("h2"))
        pairs = near.join(far, ["z", "x", "y", "line"], "inner")
        out.append(
            pairs.groupBy("z", "x", "y").agg(
                F.avg(step).alias("mean_step"), F.max(step).alias("max_step")
            ).withColumn("direction", F.lit(direction))
        )
    return out[0].unionByName(out[1]).select("z", "x", "y", "direction", "mean_step", "max_step")
