"""Incremental maintenance of the stored west-to-east growth-class layer.

When tiles arrive or are replaced, only their own cells and the facing edges of
their west and east neighbours can change. Each micro-batch keeps the winning
file of every tile key with its pixels, computes the layer anew for changed tiles
and those neighbours, and writes them as new versions of these tiles. All other
stored tiles stay as they are, and old versions of replaced tiles are no longer
read. The result always equals a full computation over the files so far.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.classes import gradient_class
from tessera.operators.gradient import seamless_gradient
from tessera.operators.ingest import META_COLUMNS, reject_reason, with_key
from tessera.streaming.tiles import KEY, merge_files
from tessera.streaming.upsert import current, versions, write_batch

CELL_COLUMNS = ["gx", "gy", "gradient", "class_id"]


def _near(tiles: DataFrame, reach: int) -> DataFrame:
    """Keys of the tiles and of those up to `reach` columns west or east of them."""
    steps = F.explode(F.array(*[F.lit(k) for k in range(-reach, reach + 1)]))
    return tiles.select("z", "x", "y", steps.alias("step")).select("z", (F.col("x") + F.col("step")).alias("x"), "y").distinct()


def layer_batch(spark: SparkSession, out: str, batch: DataFrame, batch_id: int) -> None:
    """Merge one micro-batch of tile files into the layer below `out`."""
    files, layer = os.path.join(out, "tiles"), os.path.join(out, "layer")
    accepted = with_key(batch.select(*META_COLUMNS, "data")).where(reject_reason(True).isNull())
    merge_files(spark, files, batch_id, accepted, ["n_channels", "data"])
    landed = spark.read.parquet(files).where(F.col("batch_id") == batch_id).select(*KEY, "origin")
    changed = landed.join(accepted.select(*KEY, "origin"), [*KEY, "origin"], "left_semi")
    # a neighbour's other edge needs the tile beyond it
    tiles = current(spark, files, KEY, before=batch_id + 1, wanted=_near(changed, 2))
    # one key per 65,536 cells, so the keys go to the cells
    cells = seamless_gradient(tiles, "x").join(F.broadcast(_near(changed, 1)), KEY, "left_semi")
    write_batch(cells.select(*KEY, "gx", "gy", "gradient", gradient_class(F.col("gradient")).alias("class_id")), layer, batch_id)


def run_layer_stream(spark: SparkSession, stream: DataFrame, out: str, once: bool = True):
    """Start (or resume, from `out`/checkpoint) the upkeep of the layer over a stream of tile files."""
    writer = stream.writeStream.option("checkpointLocation", os.path.join(out, "checkpoint")).foreachBatch(
        lambda df, i: layer_batch(spark, out, df, i))
    return (writer.trigger(availableNow=True) if once else writer).start()


def layer_table(spark: SparkSession, out: str) -> DataFrame:
    """z, gx, gy, gradient, class_id of every cell: each tile's newest version."""
    cells = versions(spark, os.path.join(out, "layer"))
    newest = cells.groupBy(*KEY).agg(F.max("batch_id").alias("batch_id"))
    return cells.join(F.broadcast(newest), [*KEY, "batch_id"], "left_semi").select(F.col("z").cast("int"), *CELL_COLUMNS)
