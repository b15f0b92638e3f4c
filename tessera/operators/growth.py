"""Growth over ten points: the mean absolute west-to-east gradient over the
ten cells gx-4 .. gx+5 of a mosaic row, defined only where all ten cells
exist with a gradient.

Cells at least five columns from both tile edges find all twelve heights
they need in their own tile's buffer and are computed without a shuffle.
The others sit in a narrow band around each seam (ten columns on each
side); those band cells go through one exchange keyed by (zoom, row, seam)
and a ten-row window frame.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.classes import GRADIENT_BOUNDS, gradient_class
from tessera.functions.elevation import TILE_SIZE
from tessera.operators.gradient import edge_gradient, inner_gradient
from tessera.operators.tilepass import CELL_FIELDS, cells, clamped, class_counts, per_tile

BEHIND = 4
AHEAD = 5
SPAN = BEHIND + AHEAD + 1
LAST = TILE_SIZE - 1


LOW, HIGH = AHEAD, LAST - AHEAD - 1  # columns whose ten gradients need no other tile


def inner_growth(elevation: np.ndarray) -> np.ndarray:
    """Growth of the columns LOW to HIGH of a tile."""
    steps = np.abs(inner_gradient(clamped(elevation), "x"))
    return sum(steps[:, k:k + HIGH - LOW + 1] for k in range(SPAN)) / SPAN


def growth_cells(tiles: DataFrame) -> DataFrame:
    """z, x, y, px, py, gx, gy, growth (NULL where undefined) for every cell."""
    def make(elevation, x, y):
        return cells(x, y, columns=slice(LOW, HIGH + 1)) | {"growth": inner_growth(elevation).ravel()}

    inner = per_tile(tiles, ["z", "x", "y"], f"{CELL_FIELDS}, growth double", make)
    return inner.unionByName(seam_growth(tiles))


def growth_class_counts(tiles: DataFrame) -> DataFrame:
    """z, class_id and n_cells of growth; tiles count their inner cells themselves."""
    seam = seam_growth(tiles).select("z", gradient_class(F.col("growth")).alias("class_id"), F.lit(1).cast("long").alias("n"))
    both = class_counts(tiles, GRADIENT_BOUNDS, inner_growth).unionByName(seam)
    return both.groupBy("z", "class_id").agg(F.sum("n").alias("n_cells"))


def _band_gradient(tiles: DataFrame) -> DataFrame:
    """Seamless gradients of the cells within SPAN columns of a seam."""
    def make(elevation, x, y):
        found = np.abs(inner_gradient(clamped(elevation), "x"))
        near = [*range(1, SPAN), *range(LAST - SPAN + 1, LAST)]
        return cells(x, y, columns=near) | {"gradient": found[:, np.array(near) - 1].ravel()}

    inner = per_tile(tiles, ["z", "x", "y"], f"{CELL_FIELDS}, gradient double", make)
    edge = edge_gradient(tiles, "x").withColumn("gradient", F.abs("d"))
    return inner.unionByName(edge.select(*inner.columns))


def seam_growth(tiles: DataFrame) -> DataFrame:
    """Growth of the cells whose ten gradients reach the tile's edge or beyond."""
    keep = ["z", "x", "y", "px", "py", "gx", "gy"]
    grads = _band_gradient(tiles)
    grads = grads.withColumn("seam", F.col("x") + F.when(F.col("px") < SPAN, 0).otherwise(1))
    frame = Window.partitionBy("z", "gy", "seam").orderBy("gx").rowsBetween(-BEHIND, AHEAD)
    ok = (F.count("gradient").over(frame) == SPAN) & (
        F.max("gx").over(frame) - F.min("gx").over(frame) == SPAN - 1
    )
    band = grads.select(*keep, F.when(ok, F.avg("gradient").over(frame)).alias("growth"))
    return band.where((F.col("px") < LOW) | (F.col("px") > HIGH))
