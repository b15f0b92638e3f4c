"""Connected areas and k-means against brute force on cells the tests build."""

import random
from collections import deque

import numpy as np
import pytest

from tessera.operators import graph
from tessera.operators.components import connected_areas, label_grid
from tessera.operators.kmeans import lloyd


def _bfs_areas(cells):
    cells = set(cells)
    seen, out = set(), []
    for c in sorted(cells, key=lambda t: (t[0], t[2], t[1])):
        if c in seen:
            continue
        z = c[0]
        comp, q = [], deque([c])
        seen.add(c)
        while q:
            cz, gx, gy = q.popleft()
            comp.append((gx, gy))
            for nx, ny in ((gx + 1, gy), (gx - 1, gy), (gx, gy + 1), (gx, gy - 1)):
                n = (cz, nx, ny)
                if n in cells and n not in seen:
                    seen.add(n)
                    q.append(n)
        first = min(comp, key=lambda p: (p[1], p[0]))
        xs = [p[0] for p in comp]
        ys = [p[1] for p in comp]
        out.append((z, first[0], first[1], len(comp), min(xs), max(xs), min(ys), max(ys)))
    return sorted(out)


def test_label_grid_snake():
    mask = np.zeros((8, 8), dtype=bool)
    mask[0, :] = True
    mask[:, 7] = True
    mask[7, :] = True
    mask[3, 2] = True
    lab = label_grid(mask)
    assert len(set(lab[mask & (lab != lab[3, 2])].tolist())) == 1
    assert lab[3, 2] == 3 * 8 + 2


@pytest.mark.parametrize("seed", [1, 2])
def test_connected_areas_cross_tiles(spark, seed):
    rnd = random.Random(seed)
    cells = set()
    # random blobs straddling the tile borders at gx = 256 and gy = 256, two zooms
    for z in (7, 8):
        for _ in range(400):
            gx = rnd.randrange(240, 272)
            gy = rnd.randrange(240, 272)
            cells.add((z, gx, gy))
        # a long path that leaves and re-enters a tile
        for gx in range(250, 520):
            cells.add((z, gx, 300))
        for gy in range(300, 520):
            cells.add((z, 519, gy))
    rows = [(z, gx, gy, float(gx % 7)) for z, gx, gy in cells]
    df = spark.createDataFrame(rows, "z int, gx long, gy long, value double")
    got = connected_areas(spark, df).collect()
    got = sorted((r.z, r.first_gx, r.first_gy, r.n_cells, r.gx_min, r.gx_max, r.gy_min, r.gy_max) for r in got)
    assert got == _bfs_areas(cells)


def test_kmeans_fixed_point(spark):
    rnd = random.Random(3)
    vals = [round(rnd.expovariate(0.1) * 512) / 512 for _ in range(3000)] + [0.0] * 500
    rows = [(9, v) for v in vals] + [(10, float(v)) for v in (1, 2, 3)]
    df = spark.createDataFrame(rows, "z int, g double")
    res = {(r.z, r.group_id): r for r in lloyd(df, "z", "g", k=6).collect()}
    centres = sorted((gid, r.centre) for (z, gid), r in res.items() if z == 9)
    assert len(centres) == 6
    c = [v for _, v in centres]
    assert c == sorted(c)
    # every value sits with its nearest centre (ties to the lower) and centres are means
    for gid, centre in centres:
        members = [v for v in vals if min(range(6), key=lambda k: (abs(v - c[k]), k)) == gid]
        assert res[(9, gid)].n_cells == len(members)
        assert res[(9, gid)].centre == pytest.approx(sum(members) / len(members), rel=1e-12)
    # fewer distinct values than groups: one group per value
    assert sorted(r.centre for (z, _), r in res.items() if z == 10) == [1.0, 2.0, 3.0]


def test_cells_are_joined_within_squares(spark, monkeypatch):
    """Random short edges and a snake through squares of 8 and 32 cells, in two zooms: only edges between large squares go through rounds."""
    rnd = random.Random(3)
    node = lambda gx, gy: gy << 32 | gx
    edges = [(z, node(x, y), node(x + rnd.randrange(2), y + rnd.randrange(2)))
             for z in (7, 8) for x, y in ((rnd.randrange(100), rnd.randrange(100)) for _ in range(4000))]
    snake = [(x if y % 2 else 99 - x, y) for y in range(200, 240, 4) for x in range(100)]
    edges += [(8, node(*b), node(*a)) for a, b in zip(snake, snake[1:])]
    table = spark.createDataFrame(edges, "z int, a long, b long")
    want = {tuple(r) for r in graph.component_roots(table, by=("z",)).collect()}

    rounds, whole = [], graph.component_roots
    monkeypatch.setattr(graph, "component_roots", lambda left, by: rounds.append(left.count()) or whole(left, by))
    found = [tuple(r) for r in graph.cell_roots(table, squares=(3, 5)).collect()]
    assert len(found) == len(want) and set(found) == want
    assert rounds[0] < len(edges) / 5
