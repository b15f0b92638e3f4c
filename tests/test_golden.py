"""Golden vectors for the column functions and small operators."""

import pytest
from pyspark.sql import functions as F

from tessera.functions.classes import gradient_class, height_class
from tessera.functions.elevation import sea_level_clamp, terrarium
from tessera.functions.mercator import point_to_tile
from tessera.functions.names import canonical_name, tile_key


def test_point_to_tile_zoom5(spark):
    rows = [(0.0, 0.0, 16, 16), (72.0, -168.0, 1, 6), (-54.0, -25.0, 13, 21), (10.0, 180.0, 31, 15), (-86.0, 0.0, 16, 31)]
    df = spark.createDataFrame(rows, "lat double, lon double, ex int, ey int")
    t = df.select(point_to_tile(F.col("lat"), F.col("lon"), F.lit(5)).alias("t"), "ex", "ey").collect()
    assert [(r.t.x, r.t.y) for r in t] == [(r.ex, r.ey) for r in t]


def test_names(spark):
    rows = ["5-1-6.png", "5-01-06.png", "terrarium/5/13/21.png", "8-123-7.png", "all.png", "5-005-006.png",
            "x/request_id=7/9-150-200.png", "5-1-6.PNG", "9-99999999999-1.png"]
    df = spark.createDataFrame([(r,) for r in rows], "name string")
    k = tile_key(F.col("name"))
    got = df.select(k.z, k.x, k.y, canonical_name(k.z, k.x, k.y).alias("c")).collect()
    assert [tuple(r) for r in got] == [
        (5, 1, 6, "5-01-06.png"), (5, 1, 6, "5-01-06.png"), (5, 13, 21, "5-13-21.png"), (8, 123, 7, "8-123-07.png"),
        (None, None, None, None), (5, 5, 6, "5-05-06.png"), (9, 150, 200, "9-150-200.png"),
        (None, None, None, None), (None, None, None, None),
    ]


def test_decode_and_clamp(spark):
    rows = [(0, 0, 0), (127, 255, 128), (128, 0, 0), (128, 0, 1), (128, 100, 64), (162, 144, 0), (255, 255, 255)]
    df = spark.createDataFrame(rows, "r int, g int, b int")
    e = terrarium(F.col("r"), F.col("g"), F.col("b"))
    got = [(r[0], r[1]) for r in df.select(e, sea_level_clamp(e)).collect()]
    assert got == [(-32768.0, 0.0), (-0.5, 0.0), (0.0, 0.0), (0.00390625, 0.00390625), (100.25, 100.25),
                   (8848.0, 8848.0), (32767.99609375, 32767.99609375)]


def test_classes(spark):
    hv = [0.0, 4.99, 5.0, 100.0, 500.0, 1200.0, 2800.0, 7999.0, 8000.0, None]
    gv = [0.0, 1.99, 2.0, 10.0, 50.0, 150.0, 500.0, 4999.0, 5000.0, None]
    df = spark.createDataFrame(list(zip(hv, gv)), "h double, g double")
    got = df.select(height_class(F.col("h")), gradient_class(F.col("g")), height_class(F.col("h"), overflow=0)).collect()
    assert [r[0] for r in got] == [0, 0, 1, 2, 3, 4, 5, 5, None, None]
    assert [r[1] for r in got] == [0, 0, 1, 2, 3, 4, 5, 5, None, None]
    assert [r[2] for r in got] == [0, 0, 1, 2, 3, 4, 5, 5, 0, None]
