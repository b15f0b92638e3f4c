"""Tile folders read with Spark's image source.

The image source yields a struct with origin, height, width, nChannels,
mode and data (bytes B, G, R[, A], row-major). We flatten it to the tile
table schema used everywhere else, with the request id taken from a
`request_id=<id>` folder and the file time from the file metadata.

Given bounds, files outside them are left out while the scan is planned, by their
names alone: a condition on `_metadata.file_path` prunes files, while one on the
image's `origin` would open them all.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.names import tile_key
from tessera.operators.cover import cover_ranges

TILE_COLUMNS = ["origin", "request_id", "height", "width", "n_channels", "mode", "data", "modified_at"]


class TileRange(NamedTuple):
    """A rectangle of tiles of one zoom, ends included."""

    z: int
    x_min: int
    x_max: int
    y_min: int
    y_max: int


def box_range(spark: SparkSession, lat1: float, lon1: float, lat2: float, lon2: float, zoom: int) -> TileRange:
    """The tiles that cover a box given by two opposite corners."""
    box = spark.createDataFrame([(0, lat1, lon1, lat2, lon2, zoom)],
                                "request_id long, lat1 double, lon1 double, lat2 double, lon2 double, zoom int")
    return TileRange(*cover_ranges(box).select(*TileRange._fields).first())


def _in_ranges(path: Column, bounds: Sequence[TileRange]) -> Column:
    key = tile_key(path)
    return reduce(Column.__or__, [(key["z"] == r.z) & key["x"].between(r.x_min, r.x_max) & key["y"].between(r.y_min, r.y_max)
                                  for r in bounds], F.lit(False))


def read_tile_folder(spark: SparkSession, path: str, drop_invalid: bool = False,
                     bounds: Sequence[TileRange] | None = None) -> DataFrame:
    """Read every file under `path` recursively as a tile table row.

    With `drop_invalid=False` files that are not images stay as rows with
    -1 sizes and empty data, so the ingest can quarantine them with a reason.
    With `bounds` only files named for a tile in one of these ranges are opened.
    """
    df = (
        spark.read.format("image")
        .option("dropInvalid", str(drop_invalid).lower())
        .option("recursiveFileLookup", "true")
        .load(path)
    )
    if bounds is not None:
        df = df.where(_in_ranges(F.col("_metadata.file_path"), bounds))
    img = F.col("image")
    return df.select(
        img.origin.alias("origin"),
        F.regexp_extract(img.origin, r"request_id=([0-9]+)/", 1).try_cast("bigint").alias("request_id"),
        img.height.alias("height"),
        img.width.alias("width"),
        img.nChannels.alias("n_channels"),
        img.mode.alias("mode"),
        img.data.alias("data"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
    )
