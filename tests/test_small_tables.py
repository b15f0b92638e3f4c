"""Bookkeeping and request jobs on a small tables folder built here, against results worked out by hand.

Zoom 4 holds tiles of level ground at (3, 5), (3, 7) and (12, 5): a wide mosaic with
holes. One tile is there twice, one file was cut off, one is no image.
"""

from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.plans import tiles
from tests.mosaics import buffer

FILES = "origin string, request_id long, height int, width int, n_channels int, mode int, data binary, modified_at timestamp"
REQUESTS = "request_id long, label string, lat1 double, lon1 double, lat2 double, lon2 double, zoom int, requested_at timestamp"
POINTS = "point_id long, label string, lat double, lon double, zoom int, recorded_at timestamp"
LOG = "attempt_id long, request_id long, object_key string, status int, n_bytes long, started_at timestamp, ended_at timestamp, worker string"


def _level(metres):
    return buffer(np.full((256, 256), float(metres)))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    early, late = datetime(2026, 1, 1), datetime(2026, 2, 1)
    files = [
        ("r/request_id=1/4-3-5.png", 1, 256, 256, 3, 16, _level(100), early),
        ("r/request_id=1/4-03-05.png", 1, 256, 256, 3, 16, _level(200), late),
        ("r/request_id=1/4/3/7.png", 1, 256, 256, 3, 16, _level(-5), early),
        ("r/unsorted/4-12-5.png", None, 256, 256, 3, 16, _level(300), early),
        ("r/request_id=1/4-3-6.png", 1, 256, 256, 3, 16, _level(9)[:1000], late),
        ("r/request_id=1/notes.txt", 1, -1, -1, -1, -1, bytearray(), late),
    ]
    # tile columns are 22.5 degrees wide; request 1 covers (3, 5) to (4, 7), request 2 overlaps it in (3, 5)
    boxes = [(1, "a", 54.0, -112.0, 1.0, -68.0, 4, late), (2, "b", 50.0, -111.0, 49.0, -110.0, 4, early), (3, "c", None, 0.0, 1.0, 1.0, 4, early)]
    points = [(1, "in", 50.0, -111.0, 4, early), (2, "no tile", 50.0, 0.0, 4, early), (3, "nowhere", None, 0.0, 4, early)]
    log = [(1, 1, "terrarium/4/4/5.png", 404, None, early, early, "w")]
    for name, rows, schema in (("terrain_tiles", files, FILES), ("area_requests", boxes, REQUESTS), ("survey_points", points, POINTS), ("fetch_log", log, LOG)):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def _rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def test_layout_counts_down_the_columns_of_the_whole_rectangle(spark, tables):
    """The cut-off file still has a name and a size, so it has a place."""
    found = _rows(tiles.tile_layout(spark, tables), "x", "y", "col", "row", "ordinal", "n_tiles", "n_cols", "n_rows")
    assert found == [(12, 5, 9, 0, 27, 4, 10, 3), (3, 5, 0, 0, 0, 4, 10, 3), (3, 6, 0, 1, 1, 4, 10, 3), (3, 7, 0, 2, 2, 4, 10, 3)]
    holes = _rows(tiles.mosaic_holes(spark, tables), "x", "y")
    assert len(holes) == 26 and (12, 6) in holes and (3, 6) not in holes


def test_rejected_and_repeated_files(spark, tables):
    assert _rows(tiles.tile_quarantine(spark, tables), F.element_at(F.split("origin", "/"), -1), "reason") == [
        ("4-3-5.png", "duplicate"), ("4-3-6.png", "bad_size"), ("notes.txt", "not_image")]
    assert _rows(tiles.tile_duplicates(spark, tables), "x", "y", "n_files", "same_pixels") == [(3, 5, 2, False)]
    changed = {r.origin.split("/")[-1]: r.changed for r in tiles.tile_names_canonical(spark, tables).collect()}
    assert (changed["4-03-05.png"], changed["4-3-5.png"], changed["notes.txt"]) == (False, True, None)
