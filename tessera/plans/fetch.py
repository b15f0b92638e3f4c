"""Download-log jobs: cleaning, tile states, reports, retries and monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.names import object_key_tile
from tessera.operators.fetchlog import clean_log, distinct_attempts, duration_ms, hourly, tile_states
from tessera.operators.ingest import accepted_files
from tessera.operators.workdir import fresh_dir
from tessera.sources.tables import FETCH_LOG, TERRAIN_TILES, read_table


def _attempts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_attempts(read_table(spark, tables_dir, FETCH_LOG))


def clean_fetch_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log with one row per attempt and the tile key parsed from the object key."""
    return clean_log(read_table(spark, tables_dir, FETCH_LOG))


def fetch_log_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the cleaned log as a table and return it read back."""
    out = fresh_dir(spark, "fetch_log_clean")
    clean_fetch_log(spark, tables_dir).write.parquet(out)
    return spark.read.parquet(out)


def fetch_latest_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state of every requested tile from all of its attempts."""
    s = tile_states(_attempts(spark, tables_dir))
    return s.select(
        "request_id", "object_key", F.col("n_attempts").cast("bigint"), "last_status", "state",
        "first_started_at", "last_ended_at",
    )


def request_fetch_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request: tiles fetched, missing and failed, attempts, retries and bytes."""
    a = _attempts(spark, tables_dir)
    per_tile = tile_states(a)
    tiles = per_tile.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("n_tiles"),
        F.count(F.when(F.col("state") == "fetched", 1)).alias("n_fetched"),
        F.count(F.when(F.col("state") == "missing", 1)).alias("n_missing"),
        F.count(F.when(F.col("state") == "failed", 1)).alias("n_failed"),
        F.sum("n_attempts").alias("n_attempts"),
        F.min("first_started_at").alias("first_started_at"),
        F.max("last_ended_at").alias("last_ended_at"),
    )
    bytes_ = a.groupBy("request_id").agg(
        F.coalesce(F.sum(F.when(F.col("status") == 200, F.col("n_bytes"))), F.lit(0)).alias("bytes")
    )
    return tiles.join(bytes_, "request_id").select(
        "request_id",
        F.col("n_tiles").cast("bigint"), F.col("n_fetched").cast("bigint"),
        F.col("n_missing").cast("bigint"), F.col("n_failed").cast("bigint"),
        F.col("n_attempts").cast("bigint"),
        (F.col("n_attempts") - F.col("n_tiles")).cast("bigint").alias("n_retries"),
        F.col("bytes").cast("bigint"),
        "first_started_at", "last_ended_at",
    )


def retry_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = tile_states(_attempts(spark, tables_dir)).where(F.col("state") == "failed")
    return s.select("request_id", "object_key", F.col("n_attempts").cast("bigint"), "last_status", "last_ended_at")


def fetch_retry_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tiles to download again: never fetched and never reported missing.

    The list is written for the next run and returned read back.
    """
    out = fresh_dir(spark, "fetch_retry_queue")
    retry_queue(spark, tables_dir).write.parquet(out)
    return spark.read.parquet(out)


def fetch_tile_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetched tiles without a valid file and valid files no fetch explains."""
    a = _attempts(spark, tables_dir).where(F.col("status") == 200)
    key = object_key_tile(F.col("object_key"))
    logged = a.select(
        "request_id", key.z.alias("z"), key.x.alias("x"), key.y.alias("y")
    ).where(F.col("z").isNotNull()).distinct()
    files = accepted_files(read_table(spark, tables_dir, TERRAIN_TILES)).select(
        "request_id", "z", "x", "y"
    ).distinct()
    k = ["request_id", "z", "x", "y"]
    no_file = logged.join(files.where(F.col("request_id").isNotNull()), k, "left_anti").withColumn(
        "issue", F.lit("fetched_no_file")
    )
    not_fetched = files.join(logged, k, "left_anti").withColumn("issue", F.lit("file_not_fetched"))
    return no_file.unionByName(not_fetched).select(
        "request_id", F.col("z").cast("int"), F.col("x").cast("int"), F.col("y").cast("int"), "issue"
    )


def fetch_hourly_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attempts, outcomes, bytes and mean duration per UTC hour of attempt end."""
    h = hourly(_attempts(spark, tables_dir))
    return h.select(
        "hour_start", F.col("n_attempts").cast("bigint"), F.col("n_ok").cast("bigint"),
        F.col("n_not_found").cast("bigint"), F.col("n_error").cast("bigint"), "bytes", "mean_duration_ms",
    )


def fetch_duration_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 95th and 99th percentile attempt duration per worker."""
    a = _attempts(spark, tables_dir).withColumn("d", duration_ms())
    q = F.percentile_approx("d", F.array(F.lit(0.5), F.lit(0.95), F.lit(0.99)), 10000)
    return a.groupBy("worker").agg(F.count(F.lit(1)).cast("bigint").alias("n_attempts"), q.alias("q")).select(
        "worker", "n_attempts",
        F.col("q")[0].alias("p50_ms"), F.col("q")[1].alias("p95_ms"), F.col("q")[2].alias("p99_ms"),
    )
