"""Download log bookkeeping.

Each log row is one attempt to fetch one tile for one request. Rows can be
logged late (out of order) or twice (exact copies sharing attempt_id); an
attempt counts once. A tile of a request is 'fetched' when any attempt got
200, else 'missing' when any got 404 (final), else 'failed'.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.names import object_key_tile

LOG_COLUMNS = ["attempt_id", "request_id", "object_key", "status", "n_bytes", "started_at", "ended_at", "worker"]


def distinct_attempts(log: DataFrame) -> DataFrame:
    """One row per attempt_id. Copies are identical, so any one is kept."""
    return log.select(*LOG_COLUMNS).dropDuplicates(["attempt_id"])


def duration_ms(start: str = "started_at", end: str = "ended_at") -> Column:
    return ((F.unix_micros(end) - F.unix_micros(start)) / 1000.0).cast("double")


def clean_log(log: DataFrame) -> DataFrame:
    key = object_key_tile(F.col("object_key"))
    return distinct_attempts(log).select(
        "attempt_id", "request_id",
        key.z.alias("z"), key.x.alias("x"), key.y.alias("y"),
        "status", "n_bytes", "started_at", "ended_at",
        duration_ms().alias("duration_ms"),
        "worker",
    )


def _state(n_ok: Column, n_404: Column) -> Column:
    return F.when(n_ok > 0, F.lit("fetched")).when(n_404 > 0, F.lit("missing")).otherwise(F.lit("failed"))


def tile_states(attempts: DataFrame) -> DataFrame:
    """Per (request_id, object_key): attempts, latest status, state and times.

    The latest attempt has the greatest started_at, then attempt_id; it is
    picked with a grouped max over a struct, which combines partially on
    the map side.
    """
    latest = F.max(F.struct("started_at", "attempt_id", "status"))
    return attempts.groupBy("request_id", "object_key").agg(
        F.count(F.lit(1)).alias("n_attempts"),
        latest.status.alias("last_status"),
        F.count(F.when(F.col("status") == 200, 1)).alias("n_ok"),
        F.count(F.when(F.col("status") == 404, 1)).alias("n_404"),
        F.min("started_at").alias("first_started_at"),
        F.max("ended_at").alias("last_ended_at"),
    ).withColumn("state", _state(F.col("n_ok"), F.col("n_404")))


def utc_hour(time: str) -> Column:
    """Start of the UTC hour, whatever the session's time zone."""
    return F.timestamp_seconds(F.unix_seconds(time) - F.pmod(F.unix_seconds(time), F.lit(3600)))


def hourly(attempts: DataFrame) -> DataFrame:
    st = F.col("status")
    return attempts.groupBy(utc_hour("ended_at").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n_attempts"),
        F.count(F.when(st == 200, 1)).alias("n_ok"),
        F.count(F.when(st == 404, 1)).alias("n_not_found"),
        F.count(F.when(st.isNull() | ~st.isin(200, 404), 1)).alias("n_error"),
        F.coalesce(F.sum(F.when(st == 200, F.col("n_bytes"))), F.lit(0)).cast("bigint").alias("bytes"),
        F.avg(duration_ms()).alias("mean_duration_ms"),
    )
