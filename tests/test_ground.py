"""Sinks, repair and slopes of a mosaic of four tiles built here, against plain computations on the whole mosaic."""

import math
import os

import numpy as np
import pytest
from tessera.operators.repair import faulty_cells, repaired_tiles, surrounded_faulty_tiles
from tessera.operators.sinks import sink_groups
from tessera.operators.steepness import slope_squares
from tessera.operators.tilepass import elevations

Z, X, Y, SIZE = 8, 131, 87, 512
SCHEMA = "z int, x int, y int, n_channels int, data binary"


def _buffer(heights, channels):
    units = np.round((heights + 32768) * 256).astype(np.int64)
    parts = [units & 255, units >> 8 & 255, units >> 16] + [np.full_like(units, 77)] * (channels - 3)
    return bytearray(np.stack(parts, axis=-1).astype(np.uint8).tobytes())


def _tiles(spark, mosaic, more=()):
    rows = [(Z, X + i, Y + j, 3 + i, _buffer(mosaic[256 * j:256 * j + 256, 256 * i:256 * i + 256], 3 + i))
            for i in (0, 1) for j in (0, 1)]
    return spark.createDataFrame([*rows, *more], SCHEMA)


@pytest.fixture(scope="module")
def mosaic():
    """Invented hills with a sea that spans all four tiles."""
    rng = np.random.default_rng(5)
    gy, gx = np.indices((SIZE, SIZE))
    hills = 300 * np.sin(gx / 60) + 200 * np.cos(gy / 45) + rng.normal(0, 15, (SIZE, SIZE))
    return np.round(np.where((gx - 256) ** 2 + (gy - 250) ** 2 < 90 ** 2, -20, hills) * 256) / 256


def test_every_cell_drains_to_its_sink(spark, mosaic):
    height = np.maximum(mosaic, 0)
    growth = np.abs(np.gradient(height, axis=1))
    rank = {}
    order = np.lexsort((np.arange(SIZE * SIZE), height.ravel())).tolist()
    for k, cell in enumerate(order):
        rank[cell] = k
    end, basins = {}, {}
    for cell in order:
        y, x = divmod(cell, SIZE)
        near = [b * SIZE + a for b in range(max(y - 1, 0), min(y + 2, SIZE)) for a in range(max(x - 1, 0), min(x + 2, SIZE))]
        low = min(near, key=rank.get)
        end[cell] = cell if low == cell else end[low]
        n, total = basins.get(end[cell], (0, 0.0))
        basins[end[cell]] = n + 1, total + growth[y, x]
    found = sink_groups(_tiles(spark, mosaic)).collect()
    assert len(found) == len(basins)
    for r in found:
        y, x = r.gy - Y * 256, r.gx - X * 256
        n, total = basins[y * SIZE + x]
        assert (r.n_cells, r.height) == (n, height[y, x])
        assert r.growth == pytest.approx(total / n)
        assert r.class_id == np.searchsorted((2, 10, 50, 150, 500, 5000), r.growth, "right")


def test_faults_are_filled_round_by_round(spark, mosaic):
    broken = mosaic.copy()
    broken[200:300, 240:330] = -32768  # over all four tiles
    broken[0, 0], broken[5, 255:258] = 20000, 18000
    sound, value = (broken > -32768) & (broken < 18000), np.where(broken >= 18000, 0, broken)
    turn = np.where(sound, 0, -1)
    faulty = ~sound
    while not sound.all():
        known, held = np.pad(sound, 1).astype(float), np.pad(np.where(sound, value, 0), 1)
        n, total = (g[:-2, 1:-1] + g[2:, 1:-1] + g[1:-1, :-2] + g[1:-1, 2:] for g in (known, held))
        new = ~sound & (n > 0)
        value[new], turn[new] = total[new] / n[new], turn.max() + 1
        sound = sound | new
    lost = (Z + 1, 0, 0, 3, _buffer(np.full((256, 256), -32768.0), 3))
    around = surrounded_faulty_tiles(_tiles(spark, broken, [lost]))
    found = faulty_cells(around).toPandas()
    alone = found[found["z"] == Z + 1]
    assert len(alone) == 65536 and alone["filled"].isna().all() and alone["round"].isna().all()
    found = found[found["z"] == Z]
    at = found["gy"] - Y * 256, found["gx"] - X * 256
    assert len(found) == faulty.sum() and set(found["fault"]) == {"void", "spike"}
    assert (found["round"].to_numpy() == turn[at]).all()
    assert np.allclose(found["filled"], value[at])
    mended = next(r for r in repaired_tiles(around).collect() if (r.z, r.x, r.y) == (Z, X + 1, Y))
    assert np.abs(elevations(bytes(mended.data), 4) - value[:256, 256:]).max() <= 1 / 512
    assert set(bytes(mended.data)[3::4]) == {77}


def test_no_faults(spark, mosaic):
    assert faulty_cells(surrounded_faulty_tiles(_tiles(spark, mosaic))).count() == 0


def test_slopes_by_degree(spark, mosaic):
    height, pixels = np.maximum(mosaic, 0), 256 * 2 ** Z
    rise = np.hypot(np.gradient(height, axis=1), np.gradient(height, axis=0))
    want = {}
    for j in range(SIZE):
        lat = math.atan(math.sinh(math.pi * (1 - 2 * (Y * 256 + j + 0.5) / pixels)))
        slope = rise[j] / (40075016.686 * math.cos(lat) / pixels)
        lon = np.floor(360 * (X * 256 + np.arange(SIZE) + 0.5) / pixels - 180).astype(int)
        for d in np.unique(lon):
            want.setdefault((math.floor(math.degrees(lat)), int(d)), []).append(slope[lon == d])
    found = {(r.lat_deg, r.lon_deg): r for r in slope_squares(_tiles(spark, mosaic)).collect()}
    assert found.keys() == want.keys()
    for square, slopes in want.items():
        slopes = np.concatenate(slopes)
        r = found[square]
        assert (r.z, r.n_cells) == (Z, len(slopes))
        assert (r.mean_slope, r.max_slope) == pytest.approx((slopes.mean(), slopes.max()))
