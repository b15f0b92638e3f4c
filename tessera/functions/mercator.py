"""Web Mercator tile arithmetic as column expressions.

The world at zoom z is 2^z tiles wide; x grows east and y grows south.
Latitudes are clamped to the projection's limit and indices to the grid, so
longitude 180 and polar boxes stay on the map.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Latitude limit of the square Web Mercator world, in degrees.
MAX_LATITUDE = 85.0511

# Length of the equator, in metres.
EQUATOR_METRES = 40_075_016.686


def _clamp(col: Column, lo: Column | float, hi: Column | float) -> Column:
    lo_c = lo if isinstance(lo, Column) else F.lit(lo)
    hi_c = hi if isinstance(hi, Column) else F.lit(hi)
    return F.when(col < lo_c, lo_c).when(col > hi_c, hi_c).otherwise(col)


def world_size(zoom: Column) -> Column:
    """2^zoom as a double."""
    return F.pow(F.lit(2.0), zoom.cast("double"))


def tile_fraction_x(lon: Column, zoom: Column) -> Column:
    """Fractional tile column: n(lon + 180)/360."""
    return world_size(zoom) * (lon + 180.0) / 360.0


def tile_fraction_y(lat: Column, zoom: Column) -> Column:
    """Fractional tile row: n(1 - ln(tan φ + sec φ)/π)/2 with φ clamped."""
    phi = _clamp(lat, -MAX_LATITUDE, MAX_LATITUDE) * F.lit(math.pi) / 180.0
    merc = F.log(F.tan(phi) + F.lit(1.0) / F.cos(phi))
    return world_size(zoom) * (F.lit(1.0) - merc / F.lit(math.pi)) / 2.0


def tile_index(fraction: Column, zoom: Column) -> Column:
    """floor(fraction) clamped to [0, 2^zoom - 1], as INT."""
    top = world_size(zoom) - 1.0
    return _clamp(F.floor(fraction).cast("double"), 0.0, top).cast("int")


def pixel_index(fraction: Column, tile: Column, size: int = 256) -> Column:
    """Pixel inside a tile: floor(size(fraction - tile)) clamped to [0, size-1]."""
    raw = F.floor(F.lit(float(size)) * (fraction - tile.cast("double"))).cast("double")
    return _clamp(raw, 0.0, float(size - 1)).cast("int")


def world_pixel(fraction: Column, zoom: Column, size: int = 256) -> Column:
    """Global pixel coordinate floor(size*fraction) clamped to the world, as BIGINT."""
    top = world_size(zoom) * size - 1.0
    raw = F.floor(F.lit(float(size)) * fraction).cast("double")
    return _clamp(raw, 0.0, top).cast("bigint")


def point_to_tile(lat: Column, lon: Column, zoom: Column) -> Column:
    """struct(x, y) of the tile holding a point; NULL fields for NULL input."""
    return F.struct(
        tile_index(tile_fraction_x(lon, zoom), zoom).alias("x"),
        tile_index(tile_fraction_y(lat, zoom), zoom).alias("y"),
    )


def cell_centre_lon(gx: Column, zoom: Column, size: int = 256) -> Column:
    """Longitude of the centre of world pixel column gx."""
    return F.lit(360.0) * (gx.cast("double") + 0.5) / (F.lit(float(size)) * world_size(zoom)) - 180.0


def cell_centre_lat(gy: Column, zoom: Column, size: int = 256) -> Column:
    """Latitude of the centre of world pixel row gy (inverse Mercator)."""
    t = F.lit(math.pi) * (F.lit(1.0) - F.lit(2.0) * (gy.cast("double") + 0.5) / (F.lit(float(size)) * world_size(zoom)))
    return F.degrees(F.atan(F.sinh(t)))
