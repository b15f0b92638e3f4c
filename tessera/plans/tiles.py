"""Tile bookkeeping jobs: key parsing, ingest, quarantine, duplicates,
mosaic layout, holes and canonical names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.names import canonical_name, file_name, tile_key
from tessera.operators.cover import expand_ranges
from tessera.operators.ingest import (
    accepted_files,
    ingest_summary,
    kept_tile_meta,
    kept_tiles,
    quarantine,
)
from tessera.operators.workdir import fresh_dir
from tessera.sources.tables import TERRAIN_TILES, read_table


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TERRAIN_TILES)


def tile_key_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Integer tile keys recovered from every file path, whatever the naming style."""
    key = tile_key(F.col("origin"))
    return _files(spark, tables_dir).select("origin", key.z.alias("z"), key.x.alias("x"), key.y.alias("y"))


def write_tile_store(kept: DataFrame, path: str) -> None:
    """Kept tiles with their pixel bytes, partitioned by zoom and split into files by tile range."""
    (
        kept.repartitionByRange("z", "x", "y")
        .sortWithinPartitions("z", "x", "y")
        .write.partitionBy("z")
        .parquet(path)
    )


def tile_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean tile table: one kept file per tile key, with the number of accepted copies.

    Writes the kept tiles with their pixel bytes, partitioned by zoom, and
    the quarantined files with their reason, under the checkpoint folder.
    """
    files = _files(spark, tables_dir)
    root = fresh_dir(spark, "tile_ingest")
    write_tile_store(kept_tiles(files, check_length=True), f"{root}/tiles")
    quarantine(files).write.parquet(f"{root}/quarantine")
    return ingest_summary(files)


def tile_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every file the ingest rejects or drops as a duplicate, with the reason.

    The list is written to its own table and returned read back.
    """
    out = fresh_dir(spark, "tile_quarantine")
    quarantine(_files(spark, tables_dir)).write.parquet(out)
    return spark.read.parquet(out)


def bgr_digest(data: F.Column, n_channels: F.Column) -> F.Column:
    """SHA-256 of a buffer's B, G, R bytes, alpha bytes removed."""
    hx = F.hex(data)
    bgr = F.when(n_channels == 4, F.regexp_replace(hx, "(.{6})..", "$1")).otherwise(hx)
    return F.sha2(bgr, 256)


def tile_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tiles stored under several file names, whether the copies' pixels agree,
    and which copy is kept. Only the copies of duplicated keys are hashed."""
    files = _files(spark, tables_dir)
    acc = accepted_files(files)
    winners = kept_tile_meta(files).where(F.col("n_files") > 1)
    dup_files = acc.join(winners.select("z", "x", "y"), ["z", "x", "y"], "left_semi").select(
        "origin", "z", "x", "y", "n_channels"
    )
    hashed = (
        files.select("origin", "data")
        .join(dup_files, "origin")
        .select("z", "x", "y", bgr_digest(F.col("data"), F.col("n_channels")).alias("digest"))
    )
    same = hashed.groupBy("z", "x", "y").agg((F.countDistinct("digest") == 1).alias("same_pixels"))
    return winners.join(same, ["z", "x", "y"]).select(
        "z", "x", "y", F.col("n_files").cast("bigint"), "same_pixels", F.col("origin").alias("kept_origin")
    )


def _extent(meta: DataFrame) -> DataFrame:
    return meta.groupBy("z").agg(
        F.min("x").alias("x_min"), F.max("x").alias("x_max"),
        F.min("y").alias("y_min"), F.max("y").alias("y_max"),
        F.count(F.lit(1)).alias("n_tiles"),
    )


def tile_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each kept tile's place in its zoom's mosaic: column, row and column-major ordinal."""
    meta = kept_tile_meta(_files(spark, tables_dir)).select("z", "x", "y")
    ext = _extent(meta)
    n_rows = F.col("y_max") - F.col("y_min") + 1
    return meta.join(ext, "z").select(
        "z", "x", "y",
        (F.col("x") - F.col("x_min")).alias("col"),
        (F.col("y") - F.col("y_min")).alias("row"),
        ((F.col("x") - F.col("x_min")).cast("bigint") * n_rows + (F.col("y") - F.col("y_min"))).alias("ordinal"),
        F.col("n_tiles").cast("bigint"),
        (F.col("x_max") - F.col("x_min") + 1).alias("n_cols"),
        n_rows.alias("n_rows"),
    )


def mosaic_holes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tiles missing inside each zoom's mosaic rectangle."""
    meta = kept_tile_meta(_files(spark, tables_dir)).select("z", "x", "y")
    grid = expand_ranges(_extent(meta), [])
    return grid.join(meta, ["z", "x", "y"], "left_anti").select("z", "x", "y")


def canonical_names(files: DataFrame) -> DataFrame:
    key = tile_key(F.col("origin"))
    name = canonical_name(key.z, key.x, key.y)
    return files.select(
        "origin", key.z.alias("z"), key.x.alias("x"), key.y.alias("y"), name.alias("canonical_name"),
        F.when(name.isNotNull(), name != file_name(F.col("origin"))).alias("changed"),
    )


def tile_names_canonical(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Old-to-new name mapping that makes name order equal numeric tile order.

    The mapping is written for the renaming step; a repeated run over the
    renamed files maps every name to itself.
    """
    out = fresh_dir(spark, "tile_names_canonical")
    canonical_names(_files(spark, tables_dir)).write.parquet(out)
    return spark.read.parquet(out)
