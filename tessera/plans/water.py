"""Water jobs: where it gathers, and where it would leave the sinks of the terrain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import outlets, upstream
from tessera.plans.terrain import load_kept_tiles


def sink_outlets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sink with the cell over which it would overflow and its depth below that."""
    return outlets.sink_outlets(load_kept_tiles(spark, tables_dir))


def upstream_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many cells drain through every cell on their way to a sink."""
    return upstream.upstream_cells(load_kept_tiles(spark, tables_dir)).withColumn("z", F.col("z").cast("int"))
