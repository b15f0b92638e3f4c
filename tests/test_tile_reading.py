"""Reading and fetching only the tiles that a box needs."""

import os

import numpy as np
from tessera.sources.images import TileRange, box_range

PIXELS = np.full((256, 256, 4), 128, np.uint8)
REQUEST = "request_id long, lat1 double, lon1 double, lat2 double, lon2 double, zoom int"


def _files_opened(df):
    """Images that a scan has read, by its own count."""
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().get("numFiles").get().value()


def test_tiles_of_a_box(spark):
    assert box_range(spark, 72.0, -168.0, -54.0, -25.0, 5) == TileRange(5, 1, 13, 6, 21)
