"""Streaming jobs: batches in any order, restarts, equality with batch jobs."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from tessera.operators.ingest import ingest_summary
from tessera.plans import fetch, streams, terrain
from tessera.sources.tables import stream_files
from tessera.streaming import fetchlog as log_streams
from tessera.streaming import tiles as tile_streams
from tessera.streaming.layers import layer_table
from tessera.streaming.upsert import SNAPSHOT_EVERY, current, versions, write_batch
from tests.oracle import assert_same_rows


def _land(df, folder, name, parts):
    """Write `df` as several files landing one after another in `folder`."""
    os.makedirs(folder, exist_ok=True)
    for k, part in enumerate(parts):
        part.coalesce(1).write.parquet(os.path.join(folder, f"land-{k}"))
    return folder


def _split(df, n, key):
    h = F.abs(F.hash(key)) % n
    return [df.where(h == k) for k in range(n)]


def test_tile_stream_restart_equals_batch(spark, sf01, scratch_dir):
    files = spark.read.parquet(os.path.join(sf01, "terrain_tiles.parquet"))
    # newest files first, so older copies arrive late
    by_age = files.withColumn("age", F.ntile(3).over(Window.orderBy(F.desc("modified_at"))))
    parts = [by_age.where(F.col("age") == k).drop("age") for k in (1, 2, 3)]
    land = os.path.join(scratch_dir, "landing")
    _land(files, land, "tiles", parts[:2])
    out = os.path.join(scratch_dir, "state")
    stream = stream_files(spark, land, files.schema, max_files=1)
    tile_streams.run_tile_stream(spark, stream, out).awaitTermination()
    # a stop, then more files land and the job resumes from its checkpoint
    parts[2].coalesce(1).write.parquet(os.path.join(land, "land-2"))
    stream = stream_files(spark, land, files.schema, max_files=1)
    tile_streams.run_tile_stream(spark, stream, out).awaitTermination()
    got = tile_streams.tile_table(spark, out)
    want = ingest_summary(files).select(
        "z", "x", "y", "origin", "request_id", "modified_at", F.col("n_files").alias("n_versions")
    )
    assert_same_rows(got, want.toPandas())


def test_tile_stream_ingest_job(spark, sf01):
    got = streams.tile_stream_ingest(spark, sf01)
    files = spark.read.parquet(os.path.join(sf01, "terrain_tiles.parquet"))
    want = ingest_summary(files).select(
        "z", "x", "y", "origin", "request_id", "modified_at", F.col("n_files").alias("n_versions")
    )
    assert_same_rows(got, want.toPandas())


def test_class_counts_stream_equals_batch(spark, sf001):
    got = streams.tile_stream_class_counts(spark, sf001)
    assert_same_rows(got, terrain.tile_gradient_y_class_counts(spark, sf001).toPandas())


def test_log_streams_equal_batch(spark, odd, scratch_dir):
    log = spark.read.parquet(os.path.join(odd, "fetch_log.parquet"))
    land = os.path.join(scratch_dir, "log")
    # the same log landing in three files, copies spread across them
    _land(log, land, "log", _split(log, 3, F.col("ended_at")) + [log.limit(3)])
    out = os.path.join(scratch_dir, "status")
    log_streams.run_status_stream(spark, stream_files(spark, land, log.schema, max_files=1), out).awaitTermination()
    want = fetch.fetch_latest_status(spark, odd).drop("first_started_at", "last_ended_at")
    assert_same_rows(log_streams.status_table(spark, out), want.toPandas())

    out = os.path.join(scratch_dir, "hourly")
    log_streams.run_hourly_stream(spark, stream_files(spark, land, log.schema, max_files=1), out).awaitTermination()
    want = fetch.fetch_hourly_throughput(spark, odd).drop("mean_duration_ms")
    assert_same_rows(log_streams.hourly_table(spark, out), want.toPandas())


def test_streams_read_tables_of_several_part_files(spark, odd, scratch_dir):
    for name in ("terrain_tiles", "fetch_log"):
        spark.read.parquet(os.path.join(odd, f"{name}.parquet")).repartition(3).write.parquet(
            os.path.join(scratch_dir, f"{name}.parquet"))
    want = fetch.fetch_latest_status(spark, odd).drop("first_started_at", "last_ended_at")
    assert_same_rows(streams.fetch_log_stream_status(spark, scratch_dir), want.toPandas())
    want = fetch.fetch_hourly_throughput(spark, odd).drop("mean_duration_ms")
    assert_same_rows(streams.fetch_log_stream_hourly(spark, scratch_dir), want.toPandas())
    # the layer grows file by file and still equals a computation over all of them
    layer = streams.layers_incremental_merge(spark, scratch_dir)
    full = terrain.gradient_x_class_cells(spark, odd)
    assert layer.exceptAll(full).isEmpty() and full.exceptAll(layer).isEmpty()


def test_snapshots_replace_older_batches(spark, scratch_dir):
    table = os.path.join(scratch_dir, "table")
    for batch in range(SNAPSHOT_EVERY + 2):
        write_batch(spark.createDataFrame([(batch % 5, batch)], "k int, v int").coalesce(1), table, batch, ["k"])
    read = versions(spark, table)
    assert read.where("batch_id < 19").isEmpty()
    assert {(r.k, r.v) for r in current(spark, table, ["k"]).collect()} == {(0, 20), (1, 21), (2, 17), (3, 18), (4, 19)}


def test_reading_the_layer_moves_no_cells(spark, scratch_dir):
    for batch, gradient in ((0, 1.0), (1, 7.0)):  # the tile is replaced
        cell = spark.createDataFrame([(9, 4, 7, 1024, 1792, gradient, 0)], "z int, x int, y int, gx long, gy long, gradient double, class_id int")
        write_batch(cell, os.path.join(scratch_dir, "layer"), batch)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for a large layer
    try:
        layer = layer_table(spark, scratch_dir)
        assert [r.gradient for r in layer.collect()] == [7.0]
        assert "SortMergeJoin" not in layer._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
