"""Height profiles along straight lines over the mosaic.

A line is cut into runs, one per tile it crosses, of at most as many steps as a tile
is wide. Each run reads its heights and adds up its own rises; only the first and last
height of the runs are then put in order per line.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.elevation import TILE_SIZE
from tessera.operators.tilepass import Arrays, clamped, per_tile

CHUNK = 4096  # steps that one row is expanded to at once
RUN = ("steps array<long>, gxs array<long>, gys array<long>, heights array<double>, climbs array<double>, "
       "step long, enters double, leaves double, climb double")


def line_steps(lines: DataFrame) -> DataFrame:
    """line_id, z, step, gx and gy from (gx1, gy1) to (gx2, gy2): one step per column or row, whichever are more."""
    across, down = F.col("gx2") - F.col("gx1"), F.col("gy2") - F.col("gy1")
    sized = lines.select("line_id", "z", "gx1", "gy1", across.alias("across"), down.alias("down"),
                         F.greatest(F.abs(across), F.abs(down)).alias("n"))
    chunks = sized.withColumn("from", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n"), F.lit(CHUNK).cast("long"))))
    # long lines are spread over tasks before their steps exist
    steps = chunks.repartition("line_id", "from").withColumn("step", F.explode(F.sequence("from", F.least(F.col("from") + CHUNK - 1, "n"))))

    def at(start: str, change: str) -> Column:
        n = F.greatest("n", F.lit(1))
        return F.col(start) + F.floor((2 * F.col("step") * F.col(change) + n) / (2 * n))

    return steps.select("line_id", "z", "step", at("gx1", "across").alias("gx"), at("gy1", "down").alias("gy"))


def _run(elevation: np.ndarray, x: int, y: int, points: list[dict]) -> Arrays:
    steps, gxs, gys = (np.array([p[name] for p in points]) for name in ("step", "gx", "gy"))
    order = np.argsort(steps)
    steps, gxs, gys = steps[order], gxs[order], gys[order]
    heights = clamped(elevation)[gys - y * TILE_SIZE, gxs - x * TILE_SIZE]
    climbs = np.r_[0.0, np.cumsum(np.maximum(np.diff(heights), 0))]
    lists = {"steps": steps, "gxs": gxs, "gys": gys, "heights": heights, "climbs": climbs}
    return {name: pa.array([values]) for name, values in lists.items()} | {
        "step": steps[:1], "enters": heights[:1], "leaves": heights[-1:], "climb": climbs[-1:]}


def profiles(tiles: DataFrame, lines: DataFrame) -> DataFrame:
    """line_id, step, gx, gy, height and climb for every step of a line that lies on a tile.

    `lines` has line_id, z, gx1, gy1, gx2 and gy2. `climb` is the sum of all rises
    from one row of the line to the next; gaps between tiles are bridged.
    """
    steps = line_steps(lines).withColumn("x", F.floor(F.col("gx") / TILE_SIZE).cast("int")).withColumn(
        "y", F.floor(F.col("gy") / TILE_SIZE).cast("int"))
    runs = steps.join(tiles.select("z", "x", "y"), ["z", "x", "y"], "left_semi").groupBy("line_id", "z", "x", "y").agg(
        F.collect_list(F.struct("step", "gx", "gy")).alias("points"))
    runs = per_tile(tiles.join(runs, ["z", "x", "y"]), ["line_id"], RUN, _run, given=["points"])
    line = Window.partitionBy("line_id").orderBy("step")
    into = F.coalesce(F.greatest(F.col("enters") - F.lag("leaves").over(line), F.lit(0.0)), F.lit(0.0))
    runs = runs.withColumn("into", into)
    runs = runs.withColumn("before", F.sum(F.col("into") + F.col("climb")).over(line) - F.col("climb"))
    rows = runs.select("line_id", "before", F.explode(F.arrays_zip("steps", "gxs", "gys", "heights", "climbs")).alias("r"))
    return rows.select("line_id", F.col("r.steps").alias("step"), F.col("r.gxs").alias("gx"), F.col("r.gys").alias("gy"),
                       F.col("r.heights").alias("height"), (F.col("before") + F.col("r.climbs")).alias("climb"))
