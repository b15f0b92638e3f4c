"""Contours and other relief jobs on mosaics built here, against plain versions on the whole mosaic."""

import math
from collections import Counter

import numpy as np
import pytest

from tessera.operators.contours import contour_pieces, joined_pieces
from tessera.operators.heightstore import cells_from, write_height_store
from tessera.operators.profiles import profiles
from tessera.operators.regions import dense_regions
from tessera.operators.surroundings import packed_heights, surroundings, unpacked_heights
from tests.mosaics import hills, present, tiles

Z, X, Y = 8, 131, 87
HOLES = [(), ((1, 0),)]


def _contours(height):
    """(level, first crossing, crossings, length, closed) of all lines, by walking every square and joining what touches."""
    rows, columns = height.shape
    leader, segments = {}, []

    def find(k):
        while leader.setdefault(k, k) != k:
            k = leader[k]
        return k

    for y in range(rows - 1):
        for x in range(columns - 1):
            a, b, c, d = height[y, x], height[y, x + 1], height[y + 1, x], height[y + 1, x + 1]
            if math.isnan(a + b + c + d):
                continue
            for level in range(int(min(a, b, c, d) // 100 + 1) * 100, int(max(a, b, c, d) // 100) * 100 + 1, 100):
                top, left = (y, x, "E", a, b), (y, x, "S", a, c)
                bottom, right = (y + 1, x, "E", c, d), (y, x + 1, "S", b, d)
                cut = [s for s in (top, left, bottom, right) if (s[3] < level) != (s[4] < level)]
                pairs = [cut] if len(cut) == 2 else [(top, left), (bottom, right)] if a < level else [(top, right), (bottom, left)]
                for pair in pairs:
                    points = [(py, px + (level - h) / (g - h)) if side == "E" else (py + (level - h) / (g - h), px) for py, px, side, h, g in pair]
                    ends = [(level, *s[:3]) for s in pair]
                    segments.append((ends, math.dist(*points)))
                    one, other = map(find, ends)
                    leader[max(one, other)] = min(one, other)
    used, length = Counter(), Counter()
    for ends, long in segments:
        used.update(ends)
        length[find(ends[0])] += long
    n, loose = Counter(map(find, used)), {find(k) for k, times in used.items() if times == 1}
    return {line: (n[line], length[line], line not in loose) for line in n}


@pytest.mark.parametrize("without", HOLES)
def test_contours_run_across_tiles(spark, without):
    ground = hills(2, 2)
    ground[100:140, 200:300] = 400  # a level terrace exactly on a contour
    want = _contours(present(ground, without))
    pieces = contour_pieces(tiles(spark, ground, Z, X, Y, without)).cache()
    found = {(r.level, r.gy - Y * 256, r.gx - X * 256, r.side): (r.n_crossings, pytest.approx(r.length), r.closed)
             for r in joined_pieces(pieces)[0].collect()}
    assert found == want
    assert any(not closed for *_, closed in want.values()) and max(n for n, *_ in want.values()) > 1000
    courses = pieces.select("length", "xs", "ys", "tail").toPandas()
    steps = [np.hypot(np.diff(xs), np.diff(ys)) for xs, ys in zip(courses["xs"], courses["ys"])]
    assert max(s.max(initial=0) for s in steps) < 1.5
    open_ones = courses["tail"].notna()
    assert np.allclose(courses["length"][open_ones], [s.sum() for s, o in zip(steps, open_ones) if o])


def test_high_ground_is_found_without_opening_low_ground(spark, scratch_dir):
    ground = np.minimum(hills(4, 2), 600)
    ground[300, 700:900] = 2900
    path = f"{scratch_dir}/store"
    write_height_store(tiles(spark, ground, Z, X, Y), path, tiles_per_group=1)
    west, north = X * 256, Y * 256
    boxes = [(1, Z, west + 750, west + 10 ** 4, north, north + 300), (2, Z, 0, 65535, 0, 65535), (3, Z, west, west + 699, north, north + 511),
             (4, Z + 1, 0, 65535, 0, 65535), (5, Z, west + 700, west + 700, north + 300, north + 300)]
    boxes = spark.createDataFrame(boxes, "box_id long, z int, gx_min long, gx_max long, gy_min long, gy_max long")
    found = sorted(tuple(r) for r in cells_from(spark, path, boxes, 2800).collect())
    want = [(1, x) for x in range(750, 900)] + [(2, x) for x in range(700, 900)] + [(5, 700)]
    assert found == [(k, west + x, north + 300, 2900.0) for k, x in want]
    high = spark.read.parquet(path).where("highest >= 2800").select("data")
    high.collect()
    scan = high._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().get("numOutputRows").get().value() == 2  # of eight tiles


def test_profiles_cross_tiles_and_gaps(spark):
    ground, hole = hills(3, 2), ((1, 0),)
    height = present(ground, hole)
    corners = [(1, 5, 3, 760, 500), (2, 760, 500, 5, 3), (3, 300, 511, 100, 0), (4, 9, 9, 9, 9), (5, -300, 40, 900, 41)]
    want = []
    for line, x1, y1, x2, y2 in corners:
        n = max(abs(x2 - x1), abs(y2 - y1))
        climb, last = 0.0, None
        for i in range(n + 1):
            gx, gy = x1 + (2 * i * (x2 - x1) + n) // max(2 * n, 1), y1 + (2 * i * (y2 - y1) + n) // max(2 * n, 1)
            if 0 <= gx < 768 and not math.isnan(height[gy, gx]):
                climb += max(height[gy, gx] - last, 0) if last is not None else 0
                last = height[gy, gx]
                want.append((line, i, gx + X * 256, gy + Y * 256, last, pytest.approx(climb)))
    west, north = X * 256, Y * 256
    lines = spark.createDataFrame([(k, Z, a + west, b + north, c + west, d + north) for k, a, b, c, d in corners],
                                  "line_id long, z int, gx1 long, gy1 long, gx2 long, gy2 long")
    assert sorted(tuple(r) for r in profiles(tiles(spark, ground, Z, X, Y, hole), lines).collect()) == want


@pytest.mark.parametrize("without", HOLES)
def test_surroundings_equal_direct_means(spark, without):
    """Two far tiles lie in other blocks, one of them within reach of the widest window."""
    ground = hills(2, 2)
    height = np.full((512, 11 * 256), np.nan)
    height[:, :512] = present(ground, without)
    height[:256, 4 * 256:5 * 256] = height[:256, 10 * 256:] = 1000
    far = tiles(spark, np.full((256, 256), 1000.0), Z, X + 4, Y).unionByName(tiles(spark, np.full((256, 256), 1000.0), Z, X + 10, Y))
    found = surroundings(tiles(spark, ground, Z, X, Y, without).unionByName(far), (2, 900)).toPandas()
    at = found["gy"].to_numpy() - Y * 256, found["gx"].to_numpy() - X * 256
    assert len(found) == (~np.isnan(height)).sum() and (found["height"] == height[at]).all()
    for k in [*range(0, len(found), 40009), len(found) - 1]:
        y, x = at[0][k], at[1][k]
        for radius in (2, 900):
            near = height[max(y - radius, 0):y + radius + 1, max(x - radius, 0):x + radius + 1]
            assert found[f"mean_{radius}"][k] == pytest.approx(np.nanmean(near))


def test_regions_are_dense_groups(spark):
    """Invented points: sparse noise, and thick bands across the borders of four tiles."""
    rng = np.random.default_rng(9)
    cells = {(int(y), int(x)) for y, x in rng.integers(0, 512, (4000, 2))}
    cells |= {(y, x) for y in range(100, 400) for x in (y + 20, y + 21, y + 22) if rng.random() < 0.8}
    cells |= {(255 + dy, x) for x in range(30, 90) for dy in (0, 1, 2)}
    steps = [(dy, dx) for dy in range(-3, 4) for dx in range(-3, 4) if dy * dy + dx * dx <= 9]
    near = {c: [(c[0] + dy, c[1] + dx) for dy, dx in steps if (c[0] + dy, c[1] + dx) in cells] for c in cells}
    dense = {c for c in cells if len(near[c]) >= 10}
    region = {}
    for start in sorted(dense):
        todo = [start] if start not in region else []
        while todo:
            c = todo.pop()
            if region.setdefault(c, start) == start:
                todo += [d for d in near[c] if d in dense and d not in region]
    want = {}
    for c in cells:
        close = sorted(((d[0] - c[0]) ** 2 + (d[1] - c[1]) ** 2, d) for d in near[c] if d in dense)
        want[c] = region[close[0][1]] if close else None
    west, north = X * 256, Y * 256
    points = spark.createDataFrame([(Z, x + west, y + north, 1.0) for y, x in cells], "z int, gx long, gy long, value double")
    found = {(r.gy - north, r.gx - west): None if r.region_gx is None else (r.region_gy - north, r.region_gx - west)
             for r in dense_regions(points, 3, 10).collect()}
    assert found == want and len(set(want.values())) > 5
    assert dense_regions(points.limit(0), 3, 10).count() == 0


def test_packed_heights_keep_every_value():
    ground = np.random.default_rng(2).integers(-32768 * 256, 32768 * 256, (256, 256)) / 256
    assert (unpacked_heights(packed_heights(ground)) == np.maximum(ground, 0) * 256).all()
    smooth = np.add.outer(np.arange(256.0), np.arange(256.0))
    assert len(packed_heights(smooth)) < 5000
