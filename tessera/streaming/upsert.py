"""Keyed tables updated by micro-batches, without a transactional table format.

Each micro-batch writes the new version of every key it touches into its own
folder `batch_id=<n>` (overwriting that folder if the batch is run again after a
failure, so a retry never doubles anything). The current table is the newest
version of each key. Every SNAPSHOT_EVERY batches the whole current table is
written too, and later reads start from there. Reads of "what was there before
batch n" only look at folders below n, so a retried batch sees the same past as
its first attempt.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import is_folder

SNAPSHOT_EVERY = 20


def batch_path(table: str, batch_id: int) -> str:
    return os.path.join(table, f"batch_id={batch_id}")


def versions(spark: SparkSession, table: str, before: int | None = None) -> DataFrame | None:
    """Stored versions (with batch_id) since the last snapshot, optionally only of earlier batches."""
    if not is_folder(spark, table):
        return None
    rows, full = spark.read.parquet(table), f"{table}-snapshots"
    if before is not None:
        rows = rows.where(F.col("batch_id") < before)
    if not is_folder(spark, full):
        return rows
    snapshots = spark.read.parquet(full)
    if before is not None:
        snapshots = snapshots.where(F.col("batch_id") < before)
    last = snapshots.agg(F.max("batch_id")).first()[0]
    if last is None:
        return rows
    return rows.where(F.col("batch_id") > last).unionByName(snapshots.where(F.col("batch_id") == last))


def current(spark: SparkSession, table: str, keys: Sequence[str], before: int | None = None,
            wanted: DataFrame | None = None) -> DataFrame | None:
    """The newest stored version of every key, or of the `wanted` keys only."""
    v = versions(spark, table, before)
    if v is None:
        return None
    if wanted is not None:
        v = v.join(wanted, list(keys), "left_semi")
    cols = [c for c in v.columns if c not in (*keys, "batch_id")]
    newest = F.max_by(F.struct(*cols), "batch_id")
    return v.groupBy(*keys).agg(newest.alias("v")).select(*keys, *[F.col(f"v.{c}").alias(c) for c in cols])


def write_batch(df: DataFrame, table: str, batch_id: int, keys: Sequence[str] = (), by: Sequence[str] = ()) -> None:
    """Write one batch's rows, in folders of the columns `by`; with `keys`, now and then a snapshot of the table."""
    df.write.mode("overwrite").partitionBy(*by).parquet(batch_path(table, batch_id))
    if keys and batch_id % SNAPSHOT_EVERY == SNAPSHOT_EVERY - 1:
        current(df.sparkSession, table, keys, before=batch_id + 1).write.mode("overwrite").parquet(
            batch_path(f"{table}-snapshots", batch_id))
