"""Coarser zoom levels of the height map.

A tile reduces its own cells step by step to a single value, without a shuffle.
Only cells that cover whole tiles or more are combined between tiles.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.elevation import TILE_SIZE
from tessera.operators.tilepass import clamped, per_tile

STEPS = TILE_SIZE.bit_length() - 1
FIELDS = "up int, gx long, gy long, n_cells long, total double, max_height double"


def coarser_cells(tiles: DataFrame) -> DataFrame:
    """source_zoom, z, gx, gy, n_cells, mean_height, max_height of all levels below each zoom with tiles."""
    def reduce(elevation, x, y):
        total = top = clamped(elevation)
        parts = []
        for up in range(1, STEPS + 1):
            total = total[::2, ::2] + total[1::2, ::2] + total[::2, 1::2] + total[1::2, 1::2]
            top = np.maximum(np.maximum(top[::2, ::2], top[1::2, ::2]), np.maximum(top[::2, 1::2], top[1::2, 1::2]))
            size = TILE_SIZE >> up
            gy, gx = np.indices((size, size)).reshape(2, -1)
            parts.append((np.full(size * size, up, np.int32), gx + x * size, gy + y * size,
                          np.full(size * size, 4 ** up), total.ravel(), top.ravel()))
        return dict(zip((f.split()[0] for f in FIELDS.split(", ")), map(np.concatenate, zip(*parts))))

    within = per_tile(tiles, ["z"], FIELDS, reduce)
    whole = within.where(F.col("up") == STEPS)
    more = F.explode(F.sequence(F.lit(1), F.col("z") - STEPS))
    beyond = whole.where(F.col("z") > STEPS).withColumn("more", more).select(
        "z", (F.col("up") + F.col("more")).alias("up"), F.expr("shiftright(gx, more)").alias("gx"),
        F.expr("shiftright(gy, more)").alias("gy"), "n_cells", "total", "max_height")
    beyond = beyond.groupBy("z", "up", "gx", "gy").agg(
        F.sum("n_cells").alias("n_cells"), F.sum("total").alias("total"), F.max("max_height").alias("max_height"))
    return within.where(F.col("up") <= F.col("z")).unionByName(beyond).select(
        F.col("z").cast("int").alias("source_zoom"), (F.col("z") - F.col("up")).cast("int").alias("z"), "gx", "gy",
        F.col("n_cells").cast("long"), (F.col("total") / F.col("n_cells")).alias("mean_height"), "max_height")
