"""Terrain jobs over the kept tiles of a tile table.

Every job reads the tile table, keeps one file per tile key, decodes
pixels to clamped heights and derives cells, blocks, gradients and class
counts. Each function takes (spark, tables_dir) and returns a lazy
DataFrame.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.classes import GRADIENT_BOUNDS, HEIGHT_BOUNDS, gradient_class, height_class
from tessera.functions.elevation import TILE_CELLS
from tessera.operators.cells import elevation_cells as _elevation_cells
from tessera.operators.cells import rgb_pixels
from tessera.operators.gradient import (
    own_gradient,
    seam_differences,
    seam_steps,
    seamless_class_counts,
    seamless_gradient,
    tile_gradient,
)
from tessera.operators.ingest import kept_tiles
from tessera.operators.pooling import block_mean
from tessera.operators.repair import faulty_cells, repaired_tiles, surrounded_faulty_tiles
from tessera.operators.steepness import slope_squares
from tessera.operators.tilepass import clamped, class_counts, per_tile
from tessera.operators.workdir import fresh_dir
from tessera.sources.tables import TERRAIN_TILES, read_table

# Elevation of pixels without data, and from which on a pixel counts as a spike, in metres.
VOID, SPIKE = -32768.0, 8000.0


def load_kept_tiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kept_tiles(read_table(spark, tables_dir, TERRAIN_TILES), check_length=True)


def _cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _elevation_cells(load_kept_tiles(spark, tables_dir))


def _zoom_counts(df: DataFrame, name: str = "n_cells") -> DataFrame:
    return df.groupBy(F.col("z").cast("int").alias("z"), "class_id").agg(
        F.count(F.lit(1)).cast("bigint").alias(name)
    )


def tile_pixels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pixel of every kept tile with its red, green and blue values."""
    return rgb_pixels(load_kept_tiles(spark, tables_dir)).select(
        *[F.col(c).cast("int") for c in ("z", "x", "y", "px", "py", "r", "g", "b")]
    )


def elevation_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded elevation and sea-level-clamped height of every cell."""
    return _cells(spark, tables_dir).select(
        F.col("z").cast("int"), "gx", "gy", "elevation", "height"
    )


def tile_elevation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per kept tile: elevation range, mean height, sea, void and spike counts."""
    def summary(e, x, y):
        found = {"min_elevation": e.min(), "max_elevation": e.max(), "mean_height": clamped(e).sum() / TILE_CELLS,
                 "n_below_sea": (e < 0).sum(), "n_void": (e == VOID).sum(), "n_high": (e >= SPIKE).sum()}
        return {c: np.array([v]) for c, v in found.items()}

    return per_tile(
        load_kept_tiles(spark, tables_dir), ["z", "x", "y", "origin"],
        "min_elevation double, max_elevation double, mean_height double, n_below_sea long, n_void long, n_high long", summary)


def height_class_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cell with its height class (six fixed height bands)."""
    return _cells(spark, tables_dir).select(
        F.col("z").cast("int"), "gx", "gy", "height", height_class(F.col("height")).alias("class_id")
    )


def height_class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells per zoom and height class: the height-class map as a table."""
    counts = class_counts(load_kept_tiles(spark, tables_dir), HEIGHT_BOUNDS, clamped)
    return counts.groupBy("z", "class_id").agg(F.sum("n").alias("n_cells"))


def _pooled(spark: SparkSession, tables_dir: str, edge: str) -> DataFrame:
    tiles = load_kept_tiles(spark, tables_dir)
    origin = (
        tiles.groupBy("z")
        .agg((F.min("x").cast("bigint") * 256).alias("gx0"), (F.min("y").cast("bigint") * 256).alias("gy0"))
    )
    cells = _elevation_cells(tiles)
    return block_mean(cells, origin, "height", 3, edge).select(
        F.col("z").cast("int"), "bcol", "brow", F.col("n_cells").cast("bigint"), "value"
    )


def height_pooled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """3x3 block means from each zoom's north-west corner; absent cells count as 0."""
    return _pooled(spark, tables_dir, "zero_pad")


def height_pooled_valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """3x3 block means over present cells only."""
    return _pooled(spark, tables_dir, "valid")


def height_pooled_class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blocks per zoom and height class of their zero-padded 3x3 mean."""
    blocks = _pooled(spark, tables_dir, "zero_pad").select("z", height_class(F.col("value")).alias("class_id"))
    return _zoom_counts(blocks, "n_blocks")


def _gradient(spark: SparkSession, tables_dir: str, axis: str) -> DataFrame:
    return seamless_gradient(load_kept_tiles(spark, tables_dir), axis)


def gradient_x_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Absolute west-to-east gradient of every cell, across tile borders."""
    return _gradient(spark, tables_dir, "x").select(F.col("z").cast("int"), "gx", "gy", "gradient")


def gradient_y_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Absolute north-to-south gradient of every cell, across tile borders."""
    return _gradient(spark, tables_dir, "y").select(F.col("z").cast("int"), "gx", "gy", "gradient")


def gradient_x_class_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cell with its growth class from the west-to-east gradient."""
    return _gradient(spark, tables_dir, "x").select(
        F.col("z").cast("int"), "gx", "gy", "gradient", gradient_class(F.col("gradient")).alias("class_id")
    )


def gradient_x_class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells per zoom and growth class: the headline growth map as a table."""
    return seamless_class_counts(load_kept_tiles(spark, tables_dir), "x")


def gradient_y_class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells per zoom and growth class of the north-to-south gradient across tile borders."""
    return seamless_class_counts(load_kept_tiles(spark, tables_dir), "y")


def land_gradient_class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Growth classes over land only (elevation above 0); sea still feeds gradients."""
    return seamless_class_counts(load_kept_tiles(spark, tables_dir), "x", land_only=True)


def tile_gradient_y_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """North-to-south gradient of each tile on its own."""
    g = tile_gradient(load_kept_tiles(spark, tables_dir), "y")
    return g.select(F.col("z").cast("int"), "gx", "gy", "gradient")


def tile_gradient_y_class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells per zoom and growth class of the per-tile north-to-south gradient."""
    counts = class_counts(load_kept_tiles(spark, tables_dir), GRADIENT_BOUNDS, lambda e: own_gradient(e, "y"))
    return counts.groupBy("z", "class_id").agg(F.sum("n").alias("n_cells"))


def seam_gradient_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells where seamless and per-tile north-to-south gradients disagree."""
    d = seam_differences(load_kept_tiles(spark, tables_dir), "y")
    return d.select(F.col("z").cast("int"), "gx", "gy", "seamless", "per_tile")


def tile_seam_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and largest height step across each shared border of touching tiles."""
    s = seam_steps(load_kept_tiles(spark, tables_dir))
    return s.select(
        F.col("z").cast("int"), F.col("x").cast("int"), F.col("y").cast("int"),
        "direction", "mean_step", "max_step",
    )


def height_percentiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 1st, 50th and 99th height percentiles per zoom (exact count)."""
    cells = _cells(spark, tables_dir)
    q = F.percentile_approx("height", F.array(F.lit(0.01), F.lit(0.5), F.lit(0.99)), 10000)
    return cells.groupBy(F.col("z").cast("int").alias("z")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_cells"), q.alias("q")
    ).select("z", "n_cells", F.col("q")[0].alias("p01"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p99"))


def layer_value_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per zoom, min and max of the height and west-to-east gradient layers."""
    g = _gradient(spark, tables_dir, "x")
    stacked = g.select(
        "z",
        F.explode(
            F.array(
                F.struct(F.lit("height").alias("layer"), F.col("height").alias("v")),
                F.struct(F.lit("gradient_x").alias("layer"), F.col("gradient").alias("v")),
            )
        ).alias("s"),
    ).select("z", "s.layer", "s.v").where(F.col("v").isNotNull())
    return stacked.groupBy(F.col("z").cast("int").alias("z"), "layer").agg(
        F.min("v").alias("lo"), F.max("v").alias("hi"), F.count(F.lit(1)).cast("bigint").alias("n_cells")
    )


def layer_colorize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every height cell coloured with the relief ramp, stretched per zoom."""
    from tessera.operators.colorize import colorize, palette_table, value_range

    cells = _cells(spark, tables_dir)
    ranges = value_range(cells, ["z"], "height")
    ramp = palette_table(spark, tables_dir, "relief")
    out = colorize(cells, ranges, ramp, ["z"], "height")
    return out.select(F.col("z").cast("int"), "gx", "gy", "idx", "r", "g", "b")


def ground_slope_atlas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and largest slope in metres per metre of ground, per zoom and one-degree square."""
    return slope_squares(load_kept_tiles(spark, tables_dir))


def terrain_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every void and spike was filled with from the ground around it; the mended tiles are written."""
    around = surrounded_faulty_tiles(load_kept_tiles(spark, tables_dir))
    repaired_tiles(around).write.parquet(fresh_dir(spark, "terrain_repair"))
    return faulty_cells(around)
