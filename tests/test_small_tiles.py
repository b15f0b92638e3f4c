"""Terrain jobs on tiles built here, against numpy and hand-worked results."""

import os

import numpy as np
import pytest

from tessera.functions.names import tile_key
from tessera.operators.cells import elevation_cells
from tessera.operators.fetchlog import hourly
from tessera.operators.gradient import seamless_class_counts
from tessera.operators.growth import growth_cells, growth_class_counts
from tessera.operators.kmeans import lloyd
from tessera.operators.levels import coarser_cells

BOUNDS = (2, 10, 50, 150, 500, 5000)


def _buffer(heights, channels=3):
    units = np.round((heights + 32768) * 256).astype(np.int64)
    parts = [units & 255, units >> 8 & 255, units >> 16] + [np.full_like(units, 255)] * (channels - 3)
    return np.stack(parts, axis=-1).astype(np.uint8).tobytes()


@pytest.fixture(scope="module")
def mosaic():
    """Two neighbouring tiles of rough invented terrain with sea and a cliff."""
    rng = np.random.default_rng(1)
    heights = np.round(np.cumsum(rng.normal(0, 20, (256, 512)), axis=1) * 256) / 256
    heights[100, 300] = 12000
    return heights


@pytest.fixture(scope="module")
def tiles(spark, mosaic):
    rows = [(9, 4, 7, 3, bytearray(_buffer(mosaic[:, :256]))), (9, 5, 7, 4, bytearray(_buffer(mosaic[:, 256:], 4)))]
    return spark.createDataFrame(rows, "z int, x int, y int, n_channels int, data binary")


def test_gradients_and_growth_match_numpy(tiles, mosaic):
    slope = np.abs(np.gradient(np.maximum(mosaic, 0), axis=1))
    want = np.bincount(np.searchsorted(BOUNDS, slope.ravel(), "right"), minlength=7)
    found = {r.class_id: r.n_cells for r in seamless_class_counts(tiles).collect()}
    assert found == {None if k == 6 else k: n for k, n in enumerate(want.tolist()) if n}
    growth = np.full(mosaic.shape, np.nan)
    growth[:, 4:507] = np.lib.stride_tricks.sliding_window_view(slope, 10, axis=1).mean(axis=2)
    cells = growth_cells(tiles).toPandas()
    assert len(cells) == 2 * 65536
    assert np.allclose(cells["growth"], growth[cells["gy"] - 7 * 256, cells["gx"] - 4 * 256], equal_nan=True)
    counts = growth_class_counts(tiles).toPandas()["n_cells"]
    assert counts.sum() == len(cells)


def test_coarser_levels(tiles, mosaic):
    levels = coarser_cells(tiles)
    top = levels.where("z = 0").collect()
    assert [(r.n_cells, r.max_height) for r in top] == [(2 * 65536, 12000.0)]
    assert top[0].mean_height == pytest.approx(np.maximum(mosaic, 0).mean())
    assert {r["sum(n_cells)"] for r in levels.groupBy("z").sum("n_cells").collect()} == {2 * 65536}
    assert elevation_cells(tiles).count() == 2 * 65536


def test_kmeans_keeps_six_groups(spark):
    counts = {6: 1, 9: 5, 11: 1, 12: 1, 14: 40, 16: 1, 29: 1, 35: 40, 43: 1, 47: 40, 48: 40, 50: 1, 51: 40, 58: 1}
    cells = spark.createDataFrame([(1, float(v)) for v, n in counts.items() for _ in range(n)], "z int, g double")
    groups = sorted(lloyd(cells, "z", "g").collect(), key=lambda r: r.group_id)
    assert len(groups) == 6 and sum(r.n_cells for r in groups) == sum(counts.values())
    centres = [r.centre for r in groups]
    for r in groups:
        own = {v: n for v, n in counts.items() if min(range(6), key=lambda k: (abs(v - centres[k]), k)) == r.group_id}
        assert r.centre == pytest.approx(sum(v * n for v, n in own.items()) / sum(own.values()))


def test_hours_are_utc_in_any_session(spark):
    log = spark.sql("select timestamp '2026-01-05 10:40:00+00:00' ended_at, timestamp '2026-01-05 10:39:00+00:00' started_at, "
                    "200 status, 5L n_bytes")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "+05:30")
    try:
        assert hourly(log).selectExpr("unix_seconds(hour_start) % 3600 as rest").first().rest == 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_names_end_with_the_extension(spark):
    names = spark.createDataFrame([("a/9-04-07.png",), ("a/9-4-7.png\n",)], "name string")
    assert [r.key.x for r in names.select(tile_key(names["name"]).alias("key")).collect()] == [4, None]
