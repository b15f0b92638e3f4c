"""Small mosaics of tiles for tests, built from arrays of heights."""

import numpy as np

SCHEMA = "z int, x int, y int, n_channels int, data binary"
SIZE = 256


def buffer(heights, channels=3):
    units = np.round((heights + 32768) * 256).astype(np.int64)
    parts = [units & 255, units >> 8 & 255, units >> 16] + [np.full_like(units, 77)] * (channels - 3)
    return bytearray(np.stack(parts, axis=-1).astype(np.uint8).tobytes())


def hills(columns, rows, seed=5):
    """Invented hills with a sea, a level plain and noise, in steps of 1/4 metre, for columns x rows tiles."""
    rng = np.random.default_rng(seed)
    gy, gx = np.indices((rows * SIZE, columns * SIZE))
    ground = 300 * np.sin(gx / 60) + 200 * np.cos(gy / 45) + 150 + rng.normal(0, 8, gx.shape)
    ground = np.where((gx - 256) ** 2 + (gy - 250) ** 2 < 60 ** 2, -20, ground)
    ground[300:340, 100:400] = 77
    return np.round(ground * 4) / 4


def tiles(spark, heights, z, x, y, without=()):
    """The tiles of a mosaic whose north-west tile is (x, y), but for those at the (column, row) places `without`."""
    rows = [(z, x + i, y + j, 3 + (i + j) % 2, buffer(heights[SIZE * j:SIZE * j + SIZE, SIZE * i:SIZE * i + SIZE], 3 + (i + j) % 2))
            for i in range(heights.shape[1] // SIZE) for j in range(heights.shape[0] // SIZE) if (i, j) not in without]
    return spark.createDataFrame(rows, SCHEMA)


def present(heights, without=()):
    """Clamped heights, NaN where a tile is left out."""
    found = np.maximum(heights, 0.0)
    for i, j in without:
        found[SIZE * j:SIZE * j + SIZE, SIZE * i:SIZE * i + SIZE] = np.nan
    return found
