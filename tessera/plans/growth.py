"""Growth jobs: ten-point mean gradients, their classes and hot spots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.mercator import cell_centre_lat, cell_centre_lon
from tessera.operators.growth import growth_cells, growth_class_counts
from tessera.plans.terrain import load_kept_tiles

HOTSPOTS = 100
# Absolute west-east gradient from which a cell counts as steep, metres per pixel.
STEEP = 150.0
# Mean absolute gradient over ten points from which growth counts as fast, metres per pixel.
FAST_GROWTH = 10.0


def _growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return growth_cells(load_kept_tiles(spark, tables_dir))


def growth_10_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean absolute west-to-east gradient over ten consecutive cells of a row."""
    return _growth(spark, tables_dir).select(F.col("z").cast("int"), "gx", "gy", "growth")


def growth_group_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells per zoom and growth class of their ten-point mean gradient."""
    return growth_class_counts(load_kept_tiles(spark, tables_dir))


def growth_hotspots_top(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 cells of highest ten-point growth per zoom, with their position.

    The rank filter lets Spark keep only the best rows of each task before
    the per-zoom exchange, so no zoom's cells meet in one task.
    """
    g = _growth(spark, tables_dir)
    # NULL growth sorts last, so ranks of defined values are unaffected by it
    w = Window.partitionBy("z").orderBy(F.desc_nulls_last("growth"), F.asc("gy"), F.asc("gx"))
    top = g.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= HOTSPOTS)
    top = top.where(F.col("growth").isNotNull())
    return top.select(
        F.col("z").cast("int"), F.col("rank").cast("int"), "gx", "gy", "growth",
        cell_centre_lat(F.col("gy"), F.col("z")).alias("lat"),
        cell_centre_lon(F.col("gx"), F.col("z")).alias("lon"),
    )


def steep_area_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected areas of steep cells (|west-east gradient| >= 150 m per pixel).

    The area table is written for the map and returned read back.
    """
    from tessera.operators.components import connected_areas
    from tessera.operators.gradient import seamless_gradient
    from tessera.operators.workdir import fresh_dir

    g = seamless_gradient(load_kept_tiles(spark, tables_dir), "x")
    steep = g.where(F.col("gradient") >= STEEP).select("z", "gx", "gy", F.col("gradient").alias("value"))
    areas = connected_areas(spark, steep).withColumnRenamed("max_value", "max_gradient")
    out = fresh_dir(spark, "steep_area_components")
    areas.write.parquet(out)
    return spark.read.parquet(out)


def growth_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense groups of cells whose height grows by ten metres a cell or more over ten points; their map is written.

    A cell is near others within three cells, and dense with ten of them. Cells
    near no dense one belong to no region and stay clear on the map.
    """
    from tessera.operators.regions import dense_regions
    from tessera.operators.render import render_tiles
    from tessera.operators.workdir import fresh_dir, stored

    points = _growth(spark, tables_dir).where(F.col("growth") >= FAST_GROWTH).withColumnRenamed("growth", "value")
    found = stored(dense_regions(points, radius=3, enough=10), "growth_regions")
    shade = F.when(F.col("region_gx").isNotNull(), F.xxhash64("region_gx", "region_gy"))  # a colour of its own per region
    colours = [F.shiftright(shade, 8 * k).bitwiseAND(F.lit(255)).cast("int").alias(c) for k, c in enumerate("rgb")]
    render_tiles(found.select("z", "gx", "gy", *colours)).write.parquet(fresh_dir(spark, "growth_region_maps"))
    return found.select(F.col("z").cast("int"), "gx", "gy", F.col("value").alias("growth"), "region_gx", "region_gy")


def growth_kmeans_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Six groups of west-east gradients per zoom learned by one-dimensional k-means."""
    from tessera.operators.gradient import seamless_gradient
    from tessera.operators.kmeans import lloyd

    g = seamless_gradient(load_kept_tiles(spark, tables_dir), "x").select("z", "gradient")
    res = lloyd(g, "z", "gradient", k=6)
    return res.select(
        F.col("z").cast("int"), F.col("group_id").cast("int"), "centre",
        F.col("n_cells").cast("bigint"), F.col("min_v").alias("min_g"), F.col("max_v").alias("max_g"),
    )
