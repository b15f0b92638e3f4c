"""Streaming tile ingest: files land in any order and any batches; the tile
table always holds, per tile key, the accepted file with the latest file
time (then smallest origin), however late an older copy arrives.

Progress is checkpointed by Structured Streaming; every micro-batch writes
its tile updates (and its rejected files) under its own batch folder, so a
restart neither loses nor repeats files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.classes import GRADIENT_BOUNDS
from tessera.operators.gradient import own_gradient
from tessera.operators.ingest import META_COLUMNS, reject_reason, with_key
from tessera.operators.tilepass import class_counts as count_classes
from tessera.streaming.upsert import current, write_batch

KEY = ["z", "x", "y"]


def _order(df: DataFrame):
    return F.struct((-F.unix_micros("modified_at")).alias("t"), F.col("origin").alias("o"))


def merge_files(spark: SparkSession, table: str, batch_id: int, updates: DataFrame, extra: list[str]) -> None:
    """Combine this batch's accepted files with the stored winners of their keys."""
    cols = ["origin", "request_id", "modified_at", *extra]
    fresh = updates.select(*KEY, *cols, F.lit(1).cast("bigint").alias("n_versions"))
    before = current(spark, table, KEY, before=batch_id, wanted=fresh.select(*KEY).distinct())
    if before is not None:
        fresh = fresh.unionByName(before.select(*KEY, *cols, "n_versions"))
    best = F.min(F.struct(_order(fresh).alias("k"), *[F.col(c) for c in cols]))
    merged = fresh.groupBy(*KEY).agg(best.alias("w"), F.sum("n_versions").alias("n_versions")).select(
        *KEY, *[F.col(f"w.{c}").alias(c) for c in cols], "n_versions"
    )
    write_batch(merged, table, batch_id, KEY)


def ingest_batch(spark: SparkSession, out: str, batch: DataFrame, batch_id: int, histograms: bool = False) -> None:
    checked = with_key(batch.select(*META_COLUMNS, "data")).withColumn("reason", reject_reason(True))
    rejected = checked.where(F.col("reason").isNotNull()).select("origin", "reason")
    write_batch(rejected, os.path.join(out, "quarantine"), batch_id)
    accepted = checked.where(F.col("reason").isNull())
    extra: list[str] = []
    if histograms:
        # per-file class histogram of the per-tile north-south gradient
        counts = count_classes(accepted, GRADIENT_BOUNDS, lambda e: own_gradient(e, "y"), carry=("origin",))
        hist = counts.groupBy("origin").agg(F.collect_list(F.struct("class_id", "n")).alias("hist"))
        accepted = accepted.join(hist, "origin")
        extra = ["hist"]
    merge_files(spark, os.path.join(out, "tiles"), batch_id, accepted.drop("data"), extra)


def run_tile_stream(
    spark: SparkSession,
    stream: DataFrame,
    out: str,
    histograms: bool = False,
    once: bool = True,
):
    """Start (or resume, from `out`/checkpoint) the ingest of a tile stream."""
    writer = (
        stream.writeStream.option("checkpointLocation", os.path.join(out, "checkpoint"))
        .foreachBatch(lambda df, i: ingest_batch(spark, out, df, i, histograms))
    )
    if once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def tile_table(spark: SparkSession, out: str) -> DataFrame:
    t = current(spark, os.path.join(out, "tiles"), KEY)
    return t.select(
        F.col("z").cast("int"), F.col("x").cast("int"), F.col("y").cast("int"),
        "origin", "request_id", "modified_at", F.col("n_versions").cast("bigint"),
    )


def class_counts(spark: SparkSession, out: str) -> DataFrame:
    t = current(spark, os.path.join(out, "tiles"), KEY)
    h = t.select("z", F.explode("hist").alias("h")).select("z", "h.class_id", "h.n")
    return h.groupBy(F.col("z").cast("int").alias("z"), "class_id").agg(F.sum("n").cast("bigint").alias("n_cells"))


def quarantined(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(os.path.join(out, "quarantine")).drop("batch_id")
