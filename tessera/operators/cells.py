"""Tiles to cells.

Each kept tile row carries its pixel buffer. Exploding a sequence of pixel
indices next to the buffer and decoding in a plain projection keeps all
the work in generated code; the buffer is referenced, never copied per
cell. Neighbouring pixels of the same tile are decoded straight from the
buffer too, so operators that look at nearby cells inside a tile need no
shuffle at all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.elevation import (
    TILE_CELLS,
    TILE_SIZE,
    packed_bgr,
    sea_level_clamp,
    terrarium,
    unpack_rgb,
)
from tessera.operators.tilepass import CELL_FIELDS, cells, clamped, per_tile


def _i() -> Column:
    return F.col("i")


def explode_pixels(
    tiles: DataFrame,
    carry: Sequence[str] = ("z", "x", "y"),
    columns: Sequence[int] | None = None,
    rows: Sequence[int] | None = None,
) -> DataFrame:
    """One row per pixel: carried columns, n_channels, data, i, px, py.

    `columns` restricts to the given px values (all rows), `rows` to the
    given py values (all columns); neither means the whole tile.
    """
    base = list(carry) + ["n_channels", "data"]
    if columns is None and rows is None:
        df = tiles.select(*base, F.explode(F.sequence(F.lit(0), F.lit(TILE_CELLS - 1))).alias("i"))
        return df.withColumn("px", _i() % TILE_SIZE).withColumn("py", F.floor(_i() / TILE_SIZE).cast("int"))
    picks = list(columns if columns is not None else rows)
    k = F.explode(F.sequence(F.lit(0), F.lit(len(picks) * TILE_SIZE - 1))).alias("k")
    df = tiles.select(*base, k)
    pick = F.element_at(F.array(*[F.lit(p) for p in picks]), (F.col("k") % len(picks)) + 1)
    line = F.floor(F.col("k") / len(picks)).cast("int")
    if columns is not None:
        df = df.withColumn("px", pick).withColumn("py", line)
    else:
        df = df.withColumn("px", line).withColumn("py", pick)
    return df.drop("k").withColumn("i", F.col("py") * TILE_SIZE + F.col("px"))


def world_xy(df: DataFrame) -> DataFrame:
    """Add gx = 256x + px and gy = 256y + py (BIGINT)."""
    return df.withColumn("gx", F.col("x").cast("bigint") * TILE_SIZE + F.col("px")).withColumn(
        "gy", F.col("y").cast("bigint") * TILE_SIZE + F.col("py")
    )


def decode(df: DataFrame, keep: Sequence[str], offsets: dict[str, Column | int], elevations: bool = False) -> DataFrame:
    """Decode pixels at `i + offset` of each row's buffer into height columns.

    For every name in `offsets` the result holds `h_<name>` (clamped
    height) and, with `elevations`, `e_<name>`. Each pixel is unpacked once
    into an int, then turned into metres in a later projection, so no
    decode is repeated however often a height is used; the buffer is
    dropped after unpacking.
    """
    packed = df.select(
        *keep,
        *[
            packed_bgr(F.col("data"), F.col("n_channels"), _i() + off).alias(f"p_{name}")
            for name, off in offsets.items()
        ],
    )
    metres = []
    for name in offsets:
        r, g, b = unpack_rgb(F.col(f"p_{name}"))
        metres.append(terrarium(r, g, b).alias(f"e_{name}"))
    elev = packed.select(*keep, *metres)
    heights = [sea_level_clamp(F.col(f"e_{name}")).alias(f"h_{name}") for name in offsets]
    extra = [f"e_{name}" for name in offsets] if elevations else []
    return elev.select(*keep, *extra, *heights)


def rgb_pixels(tiles: DataFrame) -> DataFrame:
    """z, x, y, px, py, r, g, b for every pixel (alpha dropped)."""
    px = explode_pixels(tiles).select(
        "z", "x", "y", "px", "py", packed_bgr(F.col("data"), F.col("n_channels"), _i()).alias("p")
    )
    r, g, b = unpack_rgb(F.col("p"))
    return px.select("z", "x", "y", "px", "py", r.alias("r"), g.alias("g"), b.alias("b"))


def elevation_cells(tiles: DataFrame, carry: Sequence[str] = ("z", "x", "y")) -> DataFrame:
    """Carried columns, px, py, gx, gy, elevation and clamped height per pixel."""
    def make(elevation, x, y):
        return cells(x, y) | {"elevation": elevation.ravel(), "height": clamped(elevation).ravel()}

    return per_tile(tiles, carry, f"{CELL_FIELDS}, elevation double, height double", make)
