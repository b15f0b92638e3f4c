"""A store of tiles that is searched by height without opening low ground.

Tiles are written in the order of a quadtree, each with its lowest and highest
height, and a few dozen to a row group. A row group is then a square of the map or
a few that touch, and its minima and maxima, which Parquet keeps anyway, rule out
the whole square. Boxes find their tiles over the quadtree too: a box is given as a
few squares of about its own size, so that a continent costs no more rows than a
village.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.elevation import TILE_SIZE
from tessera.operators.tilepass import Arrays, clamped, per_tile

TILES_PER_GROUP = 64
SPREADS = [(16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)]


def _spread(number: Column) -> Column:
    """The bits of a number with a gap after each."""
    spread = number.cast("long")
    for by, mask in SPREADS:
        spread = spread.bitwiseOR(F.shiftleft(spread, by)).bitwiseAND(F.lit(mask))
    return spread


def quadtree_order(x: Column, y: Column) -> Column:
    """A number that sorts tiles so that those of every quadtree square follow each other."""
    return _spread(x).bitwiseOR(F.shiftleft(_spread(y), 1))


def write_height_store(tiles: DataFrame, path: str, tiles_per_group: int = TILES_PER_GROUP) -> None:
    """Write tiles (z, x, y, n_channels, data) with their lowest and highest heights, partitioned by zoom."""
    def extent(elevation, x, y, n_channels, data) -> Arrays:
        height = clamped(elevation)
        return {"n_channels": np.array([n_channels], np.int32), "lowest": [height.min()], "highest": [height.max()], "data": [data]}

    known = per_tile(tiles, ["z", "x", "y"], "n_channels int, lowest double, highest double, data binary", extent, given=["n_channels", "data"])
    place = quadtree_order(F.col("x"), F.col("y"))
    (known.withColumn("place", place).repartitionByRange("z", "place").sortWithinPartitions("z", "place").drop("place")
     .write.option("parquet.block.row.count.limit", tiles_per_group).partitionBy("z").parquet(path))


def _square_of(at: Column) -> Column:
    """The quadtree square of `side` cells that holds a cell."""
    return F.floor(at / F.col("side"))


def _squares(boxes: DataFrame) -> DataFrame:
    """Each box with the quadtree squares it touches, of a size at which these are at most five by five."""
    width = F.greatest(F.col("gx_max") - F.col("gx_min"), F.col("gy_max") - F.col("gy_min")) + 1
    side = TILE_SIZE * F.pow(F.lit(2.0), F.greatest(F.lit(0), F.ceil(F.log2(width / (4 * TILE_SIZE)))))
    return boxes.withColumn("side", side.cast("long")).withColumn(
        "sx", F.explode(F.sequence(_square_of(F.col("gx_min")), _square_of(F.col("gx_max"))))).withColumn(
        "sy", F.explode(F.sequence(_square_of(F.col("gy_min")), _square_of(F.col("gy_max")))))


def boxes_of_tiles(tiles: DataFrame, boxes: DataFrame) -> DataFrame:
    """Every (tile, box) that share a cell. `boxes` has z and gx_min, gx_max, gy_min, gy_max, ends included."""
    squares = _squares(boxes)
    sizes = squares.select("z", "side").distinct()  # one row per zoom and doubling of the size at most
    west, north = F.col("x").cast("long") * TILE_SIZE, F.col("y").cast("long") * TILE_SIZE
    on = tiles.join(F.broadcast(sizes), "z").withColumn("sx", _square_of(west)).withColumn("sy", _square_of(north))
    return on.join(squares, ["z", "side", "sx", "sy"]).where(
        (F.col("gx_min") < west + TILE_SIZE) & (F.col("gx_max") >= west)
        & (F.col("gy_min") < north + TILE_SIZE) & (F.col("gy_max") >= north)).drop("side", "sx", "sy")


def cells_from(spark: SparkSession, path: str, boxes: DataFrame, height: float) -> DataFrame:
    """The cells of a height store at or above `height` in each box: box_id, gx, gy and height.

    `boxes` has box_id, z, gx_min, gx_max, gy_min and gy_max. Pixels are read
    only of tiles that lie in a box and reach that height.
    """
    high = spark.read.parquet(path).where(F.col("highest") >= height)
    wanted = boxes_of_tiles(high.select("z", "x", "y"), boxes)

    def cells(elevation, x, y, gx_min, gx_max, gy_min, gy_max) -> Arrays:
        west, north = x * TILE_SIZE, y * TILE_SIZE
        columns, rows = slice(max(gx_min - west, 0), gx_max - west + 1), slice(max(gy_min - north, 0), gy_max - north + 1)
        part = clamped(elevation[rows, columns])
        py, px = np.nonzero(part >= height)
        return {"gx": px + np.int64(west + columns.start), "gy": py + np.int64(north + rows.start), "height": part[py, px]}

    tiles = high.join(wanted, ["z", "x", "y"])
    return per_tile(tiles, ["box_id"], "gx long, gy long, height double", cells, given=["gx_min", "gx_max", "gy_min", "gy_max"])
