"""Parquet tables of a tables folder, one file or folder per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TERRAIN_TILES = "terrain_tiles"
AREA_REQUESTS = "area_requests"
FETCH_LOG = "fetch_log"
SURVEY_POINTS = "survey_points"
PALETTES = "palettes"
TILE_STORE = "tile_store"


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def is_folder(spark: SparkSession, path: str) -> bool:
    """True if `path` is an existing folder of any file system the session can reach."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.exists(place) and files.getFileStatus(place).isDirectory()


def stream_files(spark: SparkSession, folder: str, schema, pattern: str = "*.parquet", max_files: int | None = None) -> DataFrame:
    """Rows of the Parquet files that land in a folder or below it; new files are new batches."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern).option("recursiveFileLookup", "true")
    return (reader.option("maxFilesPerTrigger", max_files) if max_files else reader).parquet(folder)


def stream_table(spark: SparkSession, tables_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """A table of a tables folder as a stream, whether it is one file or a folder of part files."""
    path, schema = table_path(tables_dir, name), read_table(spark, tables_dir, name).schema
    if is_folder(spark, path):
        return stream_files(spark, path, schema, max_files=max_files)
    return stream_files(spark, tables_dir, schema, f"{name}.parquet", max_files)
