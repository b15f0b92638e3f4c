"""Zoom-level jobs: overview levels of the height map, and what finer zooms add."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.cells import elevation_cells
from tessera.operators.levels import coarser_cells
from tessera.operators.workdir import stored
from tessera.plans.terrain import load_kept_tiles


def overview_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and largest height of every coarser cell above the kept tiles, written for later maps."""
    return stored(coarser_cells(load_kept_tiles(spark, tables_dir)), "overview_levels")


def zoom_precision(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far heights of one zoom are from the mean of all finer cells inside them, per pair of zooms."""
    tiles = load_kept_tiles(spark, tables_dir)
    complete = F.col("n_cells") == F.expr("shiftleft(1L, 2 * (source_zoom - z))")
    fine = coarser_cells(tiles).where(complete).select("source_zoom", "z", "gx", "gy", "mean_height")
    diff = F.abs(F.col("height") - F.col("mean_height"))
    both = elevation_cells(tiles).select("z", "gx", "gy", "height").join(fine, ["z", "gx", "gy"])
    return both.groupBy(F.col("z").cast("int").alias("coarse_zoom"), F.col("source_zoom").alias("fine_zoom")).agg(
        F.count(F.lit(1)).alias("n_cells"), F.avg(diff).alias("mean_diff"), F.max(diff).alias("max_diff"))
