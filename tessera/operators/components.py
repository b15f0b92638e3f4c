"""Connected areas of marked cells (4-neighbour connectivity) across tiles.

1. Inside each tile, cells are labelled with the smallest cell of their
   local area (numpy, one tile per group, at most 65,536 cells).
2. Local areas that touch across a tile border become graph edges.
3. Areas spanning tiles are merged as the connected components of those
   edges (`tessera.operators.graph`).
4. Per-area sums, minima and maxima are combined from local summaries.

Node ids are (gy << 32) | gx of an area's first cell, so the smallest id of
an area is its cell with the smallest gy, then the smallest gx.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.elevation import TILE_SIZE
from tessera.operators.graph import cell_roots
from tessera.operators.workdir import stored

BIG = np.int64(1) << 62

LOCAL_SCHEMA = (
    "z int, kind string, node long, gx long, gy long, n_cells long, "
    "gx_min long, gx_max long, gy_min long, gy_max long, max_value double"
)


def _node(gx, gy):
    return (np.asarray(gy, dtype=np.int64) << 32) | np.asarray(gx, dtype=np.int64)


def label_grid(mask: np.ndarray) -> np.ndarray:
    """Smallest flat index of each marked cell's 4-connected area (BIG elsewhere)."""
    h, w = mask.shape
    idx = np.arange(h * w, dtype=np.int64).reshape(h, w)
    lab = np.where(mask, idx, BIG)
    while True:
        new = lab.copy()
        both = mask[:, 1:] & mask[:, :-1]
        new[:, 1:] = np.where(both, np.minimum(new[:, 1:], lab[:, :-1]), new[:, 1:])
        new[:, :-1] = np.where(both, np.minimum(new[:, :-1], lab[:, 1:]), new[:, :-1])
        both = mask[1:, :] & mask[:-1, :]
        new[1:, :] = np.where(both, np.minimum(new[1:, :], lab[:-1, :]), new[1:, :])
        new[:-1, :] = np.where(both, np.minimum(new[:-1, :], lab[1:, :]), new[:-1, :])
        flat = new.ravel()
        marked = flat < BIG
        # pointer jumping: follow each label to its own label
        flat[marked] = flat[flat[marked]]
        new = flat.reshape(h, w)
        if np.array_equal(new, lab):
            return lab
        lab = new


def _local(pdf: pd.DataFrame) -> pd.DataFrame:
    z = int(pdf["z"].iloc[0])
    x0 = int(pdf["x"].iloc[0]) * TILE_SIZE
    y0 = int(pdf["y"].iloc[0]) * TILE_SIZE
    px = pdf["gx"].to_numpy(np.int64) - x0
    py = pdf["gy"].to_numpy(np.int64) - y0
    mask = np.zeros((TILE_SIZE, TILE_SIZE), dtype=bool)
    mask[py, px] = True
    lab = label_grid(mask)[py, px]
    rep_gx = lab % TILE_SIZE + x0
    rep_gy = lab // TILE_SIZE + y0
    node = _node(rep_gx, rep_gy)
    cells = pd.DataFrame({"node": node, "gx": pdf["gx"].to_numpy(np.int64), "gy": pdf["gy"].to_numpy(np.int64),
                          "v": pdf["value"].to_numpy(np.float64)})
    summary = cells.groupby("node").agg(
        n_cells=("gx", "size"), gx_min=("gx", "min"), gx_max=("gx", "max"),
        gy_min=("gy", "min"), gy_max=("gy", "max"), max_value=("v", "max"),
    ).reset_index()
    summary["kind"] = "area"
    summary["gx"] = None
    summary["gy"] = None
    border = (px == 0) | (px == TILE_SIZE - 1) | (py == 0) | (py == TILE_SIZE - 1)
    edge = cells[border].copy()
    edge["kind"] = "border"
    for c in ("n_cells", "gx_min", "gx_max", "gy_min", "gy_max", "max_value"):
        edge[c] = None
    out = pd.concat([summary, edge.drop(columns=["v"])], ignore_index=True)
    out["z"] = z
    return out[["z", "kind", "node", "gx", "gy", "n_cells", "gx_min", "gx_max", "gy_min", "gy_max", "max_value"]]


def local_areas(cells: DataFrame) -> DataFrame:
    """Per tile: one 'area' row per local area, one 'border' row per marked edge cell."""
    tiled = cells.select(
        "z", "gx", "gy", "value",
        F.floor(F.col("gx") / TILE_SIZE).cast("int").alias("x"),
        F.floor(F.col("gy") / TILE_SIZE).cast("int").alias("y"),
    )
    return tiled.groupBy("z", "x", "y").applyInPandas(_local, LOCAL_SCHEMA)


def border_edges(local: DataFrame) -> DataFrame:
    """(z, a, b) for local areas of different tiles touching across a border."""
    b = local.where(F.col("kind") == "border").select("z", "node", "gx", "gy")
    east = b.alias("l").join(
        b.alias("r"),
        (F.col("l.z") == F.col("r.z")) & (F.col("r.gy") == F.col("l.gy")) & (F.col("r.gx") == F.col("l.gx") + 1)
        & (F.col("l.gx") % TILE_SIZE == TILE_SIZE - 1),
    )
    south = b.alias("l").join(
        b.alias("r"),
        (F.col("l.z") == F.col("r.z")) & (F.col("r.gx") == F.col("l.gx")) & (F.col("r.gy") == F.col("l.gy") + 1)
        & (F.col("l.gy") % TILE_SIZE == TILE_SIZE - 1),
    )
    cols = [F.col("l.z").alias("z"), F.col("l.node").alias("a"), F.col("r.node").alias("b")]
    return east.select(*cols).unionByName(south.select(*cols)).distinct()


def connected_areas(spark: SparkSession, cells: DataFrame) -> DataFrame:
    """z, first_gx, first_gy, n_cells, extents and max value per connected area.

    `cells` holds the marked cells: z, gx, gy, value.
    """
    local = stored(local_areas(cells), "areas-local")
    roots = cell_roots(border_edges(local))
    areas = local.where(F.col("kind") == "area").join(roots, ["z", "node"], "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    merged = areas.groupBy("z", "root").agg(
        F.sum("n_cells").alias("n_cells"),
        F.min("gx_min").alias("gx_min"), F.max("gx_max").alias("gx_max"),
        F.min("gy_min").alias("gy_min"), F.max("gy_max").alias("gy_max"),
        F.max("max_value").alias("max_value"),
    )
    mask32 = (F.lit(1).cast("bigint") * 4294967296) - 1
    return merged.select(
        F.col("z").cast("int"),
        F.col("root").bitwiseAND(mask32).alias("first_gx"),
        F.shiftright(F.col("root"), 32).alias("first_gy"),
        F.col("n_cells").cast("bigint"), "gx_min", "gx_max", "gy_min", "gy_max", "max_value",
    )
