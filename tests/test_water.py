"""Ways of water over mosaics built here, against plain walks and a priority flood."""

import heapq

import numpy as np
import pytest

from tessera.operators.outlets import sink_outlets
from tessera.operators.upstream import upstream_cells
from tests.mosaics import hills, present, tiles

Z, X, Y = 8, 131, 87
HOLES = [(), ((1, 0),)]


def _neighbours(height):
    rows, columns = height.shape

    def touching(cell):
        y, x = divmod(cell, columns)
        return [b * columns + a for b in range(max(y - 1, 0), min(y + 2, rows)) for a in range(max(x - 1, 0), min(x + 2, columns))
                if (b, a) != (y, x) and not np.isnan(height[b, a])]

    return touching


@pytest.mark.parametrize("without", HOLES)
def test_upstream_cells_equal_a_walk(spark, without):
    ground = hills(2, 2)
    height = present(ground, without)
    touching, flat = _neighbours(height), height.ravel()
    count = np.where(np.isnan(flat), 0, 1)
    for cell in sorted(np.flatnonzero(count).tolist(), key=lambda c: (flat[c], c), reverse=True):
        low = min(touching(cell), key=lambda c: (flat[c], c))
        if (flat[low], low) < (flat[cell], cell):
            count[low] += count[cell]
    found = upstream_cells(tiles(spark, ground, Z, X, Y, without)).toPandas()
    assert len(found) == (count > 0).sum() and count.max() > 3000
    assert (found["n_upstream"] == count.reshape(height.shape)[found["gy"] - Y * 256, found["gx"] - X * 256]).all()


def _flooded(height):
    """Outlet of every sink: water rises from the open cells inwards, lowest cells first."""
    touching, flat = _neighbours(height), height.ravel()
    cells = np.flatnonzero(~np.isnan(flat)).tolist()
    queue = [((flat[c], c), c) for c in cells if len(touching(c)) < 8]
    heapq.heapify(queue)
    level = {}
    while queue:
        over, cell = heapq.heappop(queue)
        if cell in level:
            continue
        level[cell] = over
        for c in touching(cell):
            if c not in level:
                heapq.heappush(queue, (max(over, (flat[c], c)), c))
    return {c: level[c] for c in cells if all((flat[c], c) < (flat[d], d) for d in touching(c))}


@pytest.mark.parametrize("without", HOLES)
def test_outlets_equal_a_flood(spark, without):
    ground = hills(2, 2)
    height = present(ground, without)
    want = _flooded(height)
    found = sink_outlets(tiles(spark, ground, Z, X, Y, without)).collect()
    assert len(found) == len(want) > 1000
    for r in found:
        level, outlet = want[(r.gy - Y * 256) * 512 + r.gx - X * 256]
        assert (r.outlet_gy - Y * 256, r.outlet_gx - X * 256) == divmod(outlet, 512)
        assert (r.height, r.depth) == (height[r.gy - Y * 256, r.gx - X * 256], level - r.height)


def test_no_tiles(spark):
    nothing = tiles(spark, hills(1, 2), Z, X, Y).limit(0)
    assert upstream_cells(nothing).count() == sink_outlets(nothing).count() == 0


def test_one_tile_alone(spark):
    ground = hills(1, 2)[:256]
    want = {divmod(c, 256): divmod(over[1], 256) for c, over in _flooded(present(ground)).items()}
    found = sink_outlets(tiles(spark, ground, Z, 0, 0)).collect()
    assert {(r.gy, r.gx): (r.outlet_gy, r.outlet_gx) for r in found} == want
