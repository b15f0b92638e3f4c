"""Tile ingest: parse keys, validate files, keep one file per tile.

A file row is accepted when its path ends in a tile key, it holds a 3- or
4-channel 256 x 256 image and (optionally) its buffer has the full size.
Among accepted files of one key the latest file time wins, then the
smallest origin. The choice is made on metadata only: pixel buffers are
never shuffled to deduplicate; they are joined to the winners by origin.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.elevation import TILE_SIZE
from tessera.functions.names import tile_key

META_COLUMNS = ["origin", "request_id", "height", "width", "n_channels", "modified_at"]


def reject_reason(check_length: bool = True) -> Column:
    """First failing check of a file row, or NULL when it is acceptable."""
    key = tile_key(F.col("origin"))
    size_ok = (F.col("height") == TILE_SIZE) & (F.col("width") == TILE_SIZE)
    if check_length:
        size_ok = size_ok & (
            F.octet_length("data") == F.col("height") * F.col("width") * F.col("n_channels")
        )
    return (
        F.when(F.col("n_channels") <= -1, F.lit("not_image"))
        .when(key.z.isNull(), F.lit("bad_name"))
        .when(~F.col("n_channels").isin(3, 4), F.lit("bad_channels"))
        .when(~size_ok, F.lit("bad_size"))
    )


def with_key(files: DataFrame) -> DataFrame:
    key = tile_key(F.col("origin"))
    return files.withColumn("z", key.z).withColumn("x", key.x).withColumn("y", key.y)


def accepted_files(files: DataFrame, check_length: bool = False) -> DataFrame:
    """Accepted file rows with their key; metadata only unless `check_length`."""
    cols = META_COLUMNS + (["data"] if check_length else [])
    return (
        with_key(files.select(*cols))
        .where(reject_reason(check_length).isNull())
        .drop("data")
    )


def _win_order() -> Column:
    """Smallest value = kept file: latest time first, then smallest origin."""
    return F.struct(
        (-F.unix_micros("modified_at")).alias("neg_time"),
        F.col("origin").alias("origin"),
    )


def tile_winners(accepted: DataFrame) -> DataFrame:
    """One row per (z, x, y): the kept file's metadata and `n_files`.

    A grouped min over a struct: partial aggregation combines copies on
    the map side, so a key held by very many files is no hot spot.
    """
    best = F.min(
        F.struct(
            _win_order().alias("o"),
            F.col("origin"),
            F.col("request_id"),
            F.col("n_channels"),
            F.col("modified_at"),
        )
    )
    return (
        accepted.groupBy("z", "x", "y")
        .agg(best.alias("w"), F.count(F.lit(1)).alias("n_files"))
        .select(
            "z", "x", "y",
            F.col("w.origin").alias("origin"),
            F.col("w.request_id").alias("request_id"),
            F.col("w.n_channels").alias("n_channels"),
            F.col("w.modified_at").alias("modified_at"),
            "n_files",
        )
    )


def with_pixels(meta: DataFrame, files: DataFrame) -> DataFrame:
    """Attach pixel buffers to metadata rows keyed by `origin`.

    Adaptive execution broadcasts the metadata where it is small.
    """
    return files.select("origin", "data").join(meta, "origin", "inner")


def kept_tile_meta(files: DataFrame, check_length: bool = False) -> DataFrame:
    return tile_winners(accepted_files(files, check_length))


def kept_tiles(files: DataFrame, check_length: bool = False) -> DataFrame:
    """Kept tiles with buffers: z, x, y, origin, request_id, n_channels, modified_at, n_files, data."""
    return with_pixels(kept_tile_meta(files, check_length), files)


def quarantine(files: DataFrame) -> DataFrame:
    """Every file row that is not kept, with the first reason that applies."""
    checked = with_key(files.select(*META_COLUMNS, "data")).withColumn("reason", reject_reason(True)).drop("data")
    rejected = checked.where(F.col("reason").isNotNull()).select("origin", "reason")
    accepted = checked.where(F.col("reason").isNull())
    winners = tile_winners(accepted).select("origin")
    dupes = accepted.select("origin").join(winners, "origin", "left_anti").withColumn("reason", F.lit("duplicate"))
    return rejected.unionByName(dupes)


def ingest_summary(files: DataFrame) -> DataFrame:
    """One row per kept tile: key, kept file and how many accepted files share the key."""
    return kept_tile_meta(files, check_length=True).select(
        F.col("z").cast("int"), F.col("x").cast("int"), F.col("y").cast("int"),
        "origin", "request_id", "n_channels", "modified_at", F.col("n_files").cast("bigint"),
    )
