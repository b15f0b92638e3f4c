"""Slope in metres per metre of ground, by one-degree square.

A Mercator pixel covers less ground towards the poles, so metres per pixel can't be
compared between latitudes and zooms. Tiles sum up the squares of their inner cells
themselves; only the outermost cells, whose neighbours lie in other tiles, become rows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.elevation import TILE_SIZE
from tessera.functions.mercator import EQUATOR_METRES, cell_centre_lat, cell_centre_lon, world_size
from tessera.operators.gradient import LAST, edge_gradient, inner_gradient
from tessera.operators.tilepass import Arrays, clamped, per_tile

SQUARE_FIELDS = "lat_deg int, lon_deg int, n_cells long, total double, max_slope double"


def _inner_squares(elevation: np.ndarray, x: int, y: int, z: int) -> Arrays:
    """Sums over the cells of a tile that have all four neighbours in it."""
    height, pixels = clamped(elevation), TILE_SIZE * 2.0 ** z
    at = np.arange(1, LAST) + 0.5
    lon = 360 * (x * TILE_SIZE + at) / pixels - 180
    lat = np.arctan(np.sinh(np.pi * (1 - 2 * (y * TILE_SIZE + at) / pixels)))
    rise = np.hypot(inner_gradient(height, "x")[1:-1], inner_gradient(height, "y")[:, 1:-1])
    slope = rise / (EQUATOR_METRES * np.cos(lat) / pixels)[:, None]
    squares, place = np.unique(
        np.stack(np.meshgrid(np.floor(np.degrees(lat)), np.floor(lon), indexing="ij"), axis=-1).reshape(-1, 2).astype(np.int32),
        axis=0, return_inverse=True)
    place = place.ravel()
    top = np.zeros(len(squares))
    np.maximum.at(top, place, slope.ravel())
    return {"lat_deg": squares[:, 0], "lon_deg": squares[:, 1], "n_cells": np.bincount(place),
            "total": np.bincount(place, slope.ravel()), "max_slope": top}


def _outer_own(elevation: np.ndarray, x: int, y: int) -> Arrays:
    """The gradients of a tile's outermost cells that need no other tile: along the edge they lie on."""
    height, along = clamped(elevation), np.arange(1, LAST, dtype=np.int64)
    west_east, north_south = inner_gradient(height, "x")[[0, LAST]], inner_gradient(height, "y")[:, [0, LAST]].T
    sides, none = np.repeat(np.array([0, LAST], np.int64), LAST - 1), np.zeros(2 * (LAST - 1))
    return {
        "gx": np.concatenate([np.tile(along, 2), sides]) + x * TILE_SIZE,
        "gy": np.concatenate([sides, np.tile(along, 2)]) + y * TILE_SIZE,
        "dx": np.ma.array(np.concatenate([west_east.ravel(), none]), mask=np.arange(4 * (LAST - 1)) >= 2 * (LAST - 1)),
        "dy": np.ma.array(np.concatenate([none, north_south.ravel()]), mask=np.arange(4 * (LAST - 1)) < 2 * (LAST - 1)),
    }


def _outer_squares(tiles: DataFrame) -> DataFrame:
    nothing, z = F.lit(None).cast("double"), F.col("z")
    # a tile's edge columns hold all that x gradients need of other tiles, its edge rows all that y gradients need
    found = per_tile(tiles, ["z"], "gx long, gy long, dx double, dy double", _outer_own).unionByName(
        edge_gradient(tiles, "x").select("z", "gx", "gy", F.col("d").alias("dx"), nothing.alias("dy"))).unionByName(
        edge_gradient(tiles, "y").select("z", "gx", "gy", nothing.alias("dx"), F.col("d").alias("dy")))
    cells = found.groupBy("z", "gx", "gy").agg(F.max("dx").alias("dx"), F.max("dy").alias("dy"))
    cells = cells.withColumn("lat", cell_centre_lat(F.col("gy"), z)).withColumn("lon", cell_centre_lon(F.col("gx"), z))
    metres = F.lit(EQUATOR_METRES) * F.cos(F.radians("lat")) / (world_size(z) * TILE_SIZE)
    slope = F.sqrt(F.col("dx") * F.col("dx") + F.col("dy") * F.col("dy")) / metres
    return cells.select("z", F.floor("lat").cast("int").alias("lat_deg"), F.floor("lon").cast("int").alias("lon_deg"),
                        F.lit(1).cast("long").alias("n_cells"), slope.alias("total"), slope.alias("max_slope"))


def slope_squares(tiles: DataFrame) -> DataFrame:
    """z, lat_deg, lon_deg, n_cells, mean_slope and max_slope of every one-degree square with cells."""
    inner = per_tile(tiles, ["z"], SQUARE_FIELDS, _inner_squares, given=["z"])
    squares = inner.unionByName(_outer_squares(tiles)).groupBy(F.col("z").cast("int").alias("z"), "lat_deg", "lon_deg")
    return squares.agg(F.sum("n_cells").alias("n_cells"), (F.sum("total") / F.sum("n_cells")).alias("mean_slope"),
                       F.max("max_slope").alias("max_slope"))
