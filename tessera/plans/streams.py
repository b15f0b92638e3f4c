"""Streaming jobs run to completion over what has landed so far.

Each job starts a Structured Streaming query over a table of the
tables folder, processes everything available (restartable from its
checkpoint), and returns the table it maintains.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession

from tessera.operators.workdir import fresh_dir
from tessera.sources.tables import FETCH_LOG, TERRAIN_TILES, stream_table
from tessera.streaming import fetchlog as log_streams
from tessera.streaming import layers as layer_streams
from tessera.streaming import tiles as tile_streams


def _drain(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def tile_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current file per tile key from tile files ingested as a stream."""
    out = fresh_dir(spark, "tile_stream_ingest")
    _drain(tile_streams.run_tile_stream(spark, stream_table(spark, tables_dir, TERRAIN_TILES), out))
    return tile_streams.tile_table(spark, out)


def tile_stream_class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live cells per per-tile north-south gradient class over the current files."""
    out = fresh_dir(spark, "tile_stream_class_counts")
    stream = stream_table(spark, tables_dir, TERRAIN_TILES)
    _drain(tile_streams.run_tile_stream(spark, stream, out, histograms=True))
    return tile_streams.class_counts(spark, out)


def fetch_log_stream_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state of every requested tile, following the log as a stream."""
    out = fresh_dir(spark, "fetch_log_stream_status")
    _drain(log_streams.run_status_stream(spark, stream_table(spark, tables_dir, FETCH_LOG), out))
    return log_streams.status_table(spark, out)


def fetch_log_stream_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly attempts, outcomes and bytes, following the log as a stream."""
    out = fresh_dir(spark, "fetch_log_stream_hourly")
    _drain(log_streams.run_hourly_stream(spark, stream_table(spark, tables_dir, FETCH_LOG), out))
    return log_streams.hourly_table(spark, out)




def layers_incremental_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """West-to-east growth classes of every cell, kept up to date as tile files arrive."""
    out = fresh_dir(spark, "layers_incremental_merge")
    _drain(layer_streams.run_layer_stream(spark, stream_table(spark, tables_dir, TERRAIN_TILES, max_files=1), out))
    return layer_streams.layer_table(spark, out)
