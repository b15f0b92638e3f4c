"""Terrarium elevation encoding.

A pixel's metres are R*256 + G + B/256 - 32768, exact in steps of 1/256,
so doubles hold every value exactly. Tiles store bytes B, G, R (then alpha
for 4-channel images) row-major from the north-west corner.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TILE_SIZE = 256
TILE_CELLS = TILE_SIZE * TILE_SIZE

# Offset of the Terrarium encoding, in metres.
TERRARIUM_OFFSET = 32768.0


def terrarium(r: Column, g: Column, b: Column) -> Column:
    """Metres from unsigned red, green and blue channel values."""
    return r * 256 + g + b.cast("double") / 256.0 - TERRARIUM_OFFSET


def sea_level_clamp(elevation: Column) -> Column:
    """Negative heights become 0 and the cell stays; NULL stays NULL."""
    return F.when(elevation < 0, F.lit(0.0)).otherwise(elevation)


def packed_bgr(data: Column, n_channels: Column, index: Column) -> Column:
    """The three bytes B, G, R of pixel `index` as one int B<<16 | G<<8 | R.

    One hex/conv round trip per pixel keeps the work inside generated code;
    binary columns cannot be cast to numbers directly.
    """
    raw = F.substring(data, index * n_channels + 1, 3)
    return F.conv(F.hex(raw), 16, 10).cast("int")


def unpack_rgb(packed: Column) -> tuple[Column, Column, Column]:
    """(r, g, b) from an int made by `packed_bgr`."""
    r = packed.bitwiseAND(F.lit(255))
    g = F.shiftright(packed, 8).bitwiseAND(F.lit(255))
    b = F.shiftright(packed, 16)
    return r, g, b


def elevation_at(data: Column, n_channels: Column, index: Column) -> Column:
    """Unclamped metres of pixel `index` of a tile buffer."""
    r, g, b = unpack_rgb(packed_bgr(data, n_channels, index))
    return terrarium(r, g, b)


def height_at(data: Column, n_channels: Column, index: Column) -> Column:
    """Sea-level-clamped metres of pixel `index` of a tile buffer."""
    return sea_level_clamp(elevation_at(data, n_channels, index))
