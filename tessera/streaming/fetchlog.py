"""Streaming views of the download log.

Rows arrive late and some twice (exact copies sharing attempt_id). No row
is ever dropped for lateness, so nothing relies on a watermark:

* Tile states are a streaming aggregation per (request, object key). The
  set of attempt ids per tile de-duplicates copies; it stays small because
  a tile has only a handful of attempts.
* Hourly counts de-duplicate each micro-batch against the attempts already
  seen in the same hours (copies share ended_at, hence the hour), stored in
  folders by hour so that only those hours need reading, and add the new
  attempts' counts to per-hour deltas.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.fetchlog import LOG_COLUMNS, utc_hour
from tessera.streaming.upsert import current, versions, write_batch

TILE_KEY = ["request_id", "object_key"]


def status_updates(stream: DataFrame) -> DataFrame:
    latest = F.max(F.struct("started_at", "attempt_id", "status"))
    return stream.groupBy(*TILE_KEY).agg(
        F.size(F.collect_set("attempt_id")).cast("bigint").alias("n_attempts"),
        latest.status.alias("last_status"),
        F.max((F.col("status") == 200).cast("int")).alias("any_ok"),
        F.max((F.col("status") == 404).cast("int")).alias("any_404"),
    ).select(
        *TILE_KEY, "n_attempts", "last_status",
        F.when(F.col("any_ok") == 1, F.lit("fetched"))
        .when(F.col("any_404") == 1, F.lit("missing"))
        .otherwise(F.lit("failed"))
        .alias("state"),
    )


def run_status_stream(spark: SparkSession, stream: DataFrame, out: str, once: bool = True):
    """Keep the state table keyed by request and object key up to date."""
    table = os.path.join(out, "states")
    writer = (
        status_updates(stream)
        .writeStream.outputMode("update")
        .option("checkpointLocation", os.path.join(out, "checkpoint"))
        .foreachBatch(lambda df, i: write_batch(df, table, i, TILE_KEY))
    )
    if once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def status_table(spark: SparkSession, out: str) -> DataFrame:
    return current(spark, os.path.join(out, "states"), TILE_KEY)


def _hour_batch(spark: SparkSession, out: str, batch: DataFrame, batch_id: int) -> None:
    seen_table = os.path.join(out, "seen")
    rows = batch.select(*LOG_COLUMNS).dropDuplicates(["attempt_id"]).withColumn("hour_start", utc_hour("ended_at"))
    rows = rows.withColumn("hour", F.unix_seconds("hour_start"))
    seen = versions(spark, seen_table, before=batch_id)
    if seen is not None:
        hours = [r["hour"] for r in rows.select("hour").distinct().collect()]
        seen = seen.where(F.col("hour").isin(hours))  # opens the folders of these hours only
        rows = rows.join(seen.select("hour", "attempt_id"), ["hour", "attempt_id"], "left_anti")
    rows = rows.persist()
    write_batch(rows.select("attempt_id", "hour"), seen_table, batch_id, by=["hour"])
    st = F.col("status")
    deltas = rows.groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("n_attempts"),
        F.count(F.when(st == 200, 1)).alias("n_ok"),
        F.count(F.when(st == 404, 1)).alias("n_not_found"),
        F.count(F.when(st.isNull() | ~st.isin(200, 404), 1)).alias("n_error"),
        F.coalesce(F.sum(F.when(st == 200, F.col("n_bytes"))), F.lit(0)).alias("bytes"),
    )
    write_batch(deltas, os.path.join(out, "hourly"), batch_id)
    rows.unpersist()


def run_hourly_stream(spark: SparkSession, stream: DataFrame, out: str, once: bool = True):
    """Emit per-hour count deltas for every micro-batch of log rows."""
    writer = stream.writeStream.option("checkpointLocation", os.path.join(out, "checkpoint")).foreachBatch(
        lambda df, i: _hour_batch(spark, out, df, i)
    )
    if once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def hourly_table(spark: SparkSession, out: str) -> DataFrame:
    d = spark.read.parquet(os.path.join(out, "hourly"))
    return d.groupBy("hour_start").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("n_attempts", "n_ok", "n_not_found", "n_error", "bytes")]
    )
