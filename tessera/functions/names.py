"""Tile names and keys.

Tile files are named `z-x-y.png`, `z-xx-yy.png` (padded) or nested
`z/x/y.png`; the remote store uses `terrarium/{z}/{x}/{y}.png`. Keys are
integers, so padded and unpadded names give the same key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A path ends in three digit groups joined by '-' or '/', then '.png'.
TILE_NAME_PATTERN = r"([0-9]+)[-/]([0-9]+)[-/]([0-9]+)\.png\z"

# Remote object keys of the tile store.
OBJECT_KEY_PATTERN = r"^terrarium/([0-9]+)/([0-9]+)/([0-9]+)\.png\z"
OBJECT_KEY_FORMAT = "terrarium/%d/%d/%d.png"
LOCAL_NAME_FORMAT = "%d-%d-%d.png"
CANONICAL_NAME_FORMAT = "%d-%02d-%02d.png"


def _groups(text: Column, pattern: str) -> Column:
    """struct(z, x, y) of INT; all NULL unless all three groups parse."""
    matched = text.rlike(pattern)
    parts = [F.regexp_extract(text, pattern, i).try_cast("int") for i in (1, 2, 3)]
    ok = matched & parts[0].isNotNull() & parts[1].isNotNull() & parts[2].isNotNull()
    return F.struct(*[F.when(ok, p).alias(n) for p, n in zip(parts, ("z", "x", "y"))])


def tile_key(path: Column) -> Column:
    """struct(z, x, y) parsed from the end of a tile file path."""
    return _groups(path, TILE_NAME_PATTERN)


def object_key_tile(key: Column) -> Column:
    """struct(z, x, y) parsed from a remote object key."""
    return _groups(key, OBJECT_KEY_PATTERN)


def object_key(z: Column, x: Column, y: Column) -> Column:
    return F.format_string(OBJECT_KEY_FORMAT, z, x, y)


def local_name(z: Column, x: Column, y: Column) -> Column:
    return F.format_string(LOCAL_NAME_FORMAT, z, x, y)


def canonical_name(z: Column, x: Column, y: Column) -> Column:
    """`z-xx-yy.png`; NULL when the key is NULL (format_string would print 'null')."""
    return F.when(z.isNotNull(), F.format_string(CANONICAL_NAME_FORMAT, z, x, y))


def file_name(path: Column) -> Column:
    """Last path segment."""
    return F.regexp_extract(path, r"([^/]*)$", 1)
