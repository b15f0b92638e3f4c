"""Shared output folders under the cluster's checkpoint directory.

Jobs that write tables (stores, quarantines, retry lists, stream state,
intermediate rounds) write below the folder the session names in
`spark.checkpoint.dir`, which every executor can reach. A local session may
leave it unset; its warehouse folder is used then. Each run takes a fresh
sub-folder.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"  # folders a task may write to at once, without sorting its rows by folder


def checkpoint_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    if spark.sparkContext.master.split("[")[0] != "local":
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the driver and all executors")
    return spark.conf.get("spark.sql.warehouse.dir")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path `<checkpoint root>/tessera/<name>/<run id>`."""
    return os.path.join(checkpoint_root(spark), "tessera", name, uuid.uuid4().hex)


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Change a setting of the session for the time of a block."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to a new shared folder and read it back: computed once, with its lineage cut.

    The shuffle files of the write are dropped at its end, as nothing reads them again.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    with setting(spark, SHUFFLE_CLEANUP, "true"):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
