"""Reference SQL (DuckDB dialect) for the terrain jobs.

Each constant states a job's result in plain SQL over the tables
registered as views under their own names. Cells are generated by a join
with a range of pixel indices and gradients by window functions over whole
mosaic rows: a direct, slow statement of the meaning, used to test the
Spark jobs, which compute the same rows without shuffling every cell.
"""

from __future__ import annotations

from tessera.functions.classes import GRADIENT_BOUNDS, HEIGHT_BOUNDS, classify_sql

# Kept tiles: parsed key, valid 256x256 3/4-channel image, latest file wins.
KEPT_TILES_CTE = r"""
files AS (
  SELECT origin, request_id, height, width, n_channels, modified_at, data,
         regexp_matches(origin, '([0-9]+)[-/]([0-9]+)[-/]([0-9]+)\.png$') AS name_ok,
         TRY_CAST(regexp_extract(origin, '([0-9]+)[-/]([0-9]+)[-/]([0-9]+)\.png$', 1) AS INTEGER) AS z0,
         TRY_CAST(regexp_extract(origin, '([0-9]+)[-/]([0-9]+)[-/]([0-9]+)\.png$', 2) AS INTEGER) AS x0,
         TRY_CAST(regexp_extract(origin, '([0-9]+)[-/]([0-9]+)[-/]([0-9]+)\.png$', 3) AS INTEGER) AS y0
  FROM terrain_tiles
),
accepted AS (
  SELECT z0 AS z, x0 AS x, y0 AS y, origin, request_id, n_channels, modified_at, data
  FROM files
  WHERE name_ok AND z0 IS NOT NULL AND x0 IS NOT NULL AND y0 IS NOT NULL
    AND n_channels IN (3, 4) AND height = 256 AND width = 256
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY z, x, y ORDER BY modified_at DESC, origin ASC) AS rn,
         count(*) OVER (PARTITION BY z, x, y) AS n_files
  FROM accepted
),
kept AS (
  SELECT z, x, y, origin, request_id, n_channels, modified_at, n_files, hex(data) AS hx
  FROM ranked WHERE rn = 1
)"""

# One row per pixel of the kept tiles with decoded elevation and height.
CELLS_CTE = KEPT_TILES_CTE + r""",
parts AS (
  SELECT z, x, y, origin,
         regexp_extract_all(hx, CASE WHEN n_channels = 3 THEN '(.{6})' ELSE '(.{6})..' END, 1) AS px_hex
  FROM kept
),
pix0 AS (
  SELECT z, x, y, origin, unnest(px_hex) AS bgr, unnest(range(0, len(px_hex))) AS i FROM parts
),
pix AS (
  SELECT z, x, y, origin, CAST(i % 256 AS INTEGER) AS px, CAST(i // 256 AS INTEGER) AS py, bgr FROM pix0
),
cells AS (
  SELECT z, x, y, origin, px, py,
         CAST(x AS BIGINT) * 256 + px AS gx, CAST(y AS BIGINT) * 256 + py AS gy,
         ('0x' || substr(bgr, 5, 2))::INTEGER AS r,
         ('0x' || substr(bgr, 3, 2))::INTEGER AS g,
         ('0x' || substr(bgr, 1, 2))::INTEGER AS b,
         ('0x' || substr(bgr, 5, 2))::INTEGER * 256 + ('0x' || substr(bgr, 3, 2))::INTEGER
           + CAST(('0x' || substr(bgr, 1, 2))::INTEGER AS DOUBLE) / 256 - 32768 AS elevation
  FROM pix
),
hcells AS (
  SELECT *, CASE WHEN elevation < 0 THEN 0.0 ELSE elevation END AS height FROM cells
)"""

# Seamless west-to-east gradient by a window over each mosaic row.
GRADIENT_X_CTE = CELLS_CTE + r""",
gx_nb AS (
  SELECT *,
    CASE WHEN lead(gx) OVER w = gx + 1 THEN lead(height) OVER w END AS e_h,
    CASE WHEN lag(gx) OVER w = gx - 1 THEN lag(height) OVER w END AS w_h
  FROM hcells WINDOW w AS (PARTITION BY z, gy ORDER BY gx)
),
gxc AS (
  SELECT z, x, y, px, py, gx, gy, elevation, height,
         abs(coalesce((e_h - w_h) / 2, e_h - height, height - w_h)) AS gradient
  FROM gx_nb
)"""

GRADIENT_Y_CTE = CELLS_CTE + r""",
gy_nb AS (
  SELECT *,
    CASE WHEN lead(gy) OVER w = gy + 1 THEN lead(height) OVER w END AS s_h,
    CASE WHEN lag(gy) OVER w = gy - 1 THEN lag(height) OVER w END AS n_h
  FROM hcells WINDOW w AS (PARTITION BY z, gx ORDER BY gy)
),
gyc AS (
  SELECT z, x, y, px, py, gx, gy, elevation, height,
         abs(coalesce((s_h - n_h) / 2, s_h - height, height - n_h)) AS gradient
  FROM gy_nb
)"""

TILE_GRADIENT_Y_CTE = CELLS_CTE + r""",
ty_nb AS (
  SELECT *,
    lead(height) OVER w AS s_h, lag(height) OVER w AS n_h
  FROM hcells WINDOW w AS (PARTITION BY z, x, y, px ORDER BY py)
),
tyc AS (
  SELECT z, x, y, px, py, gx, gy, height,
         abs(coalesce((s_h - n_h) / 2, s_h - height, height - n_h)) AS gradient
  FROM ty_nb
)"""

_HC = classify_sql("height", HEIGHT_BOUNDS)
_GC = classify_sql("gradient", GRADIENT_BOUNDS)

ELEVATION_CELLS_SQL = "WITH " + CELLS_CTE + """
SELECT z, gx, gy, elevation, height FROM hcells"""

TILE_PIXELS_SQL = "WITH " + CELLS_CTE + """
SELECT z, x, y, px, py, r, g, b FROM cells"""

HEIGHT_CLASS_CELLS_SQL = "WITH " + CELLS_CTE + f"""
SELECT z, gx, gy, height, {_HC} AS class_id FROM hcells"""

HEIGHT_CLASS_COUNTS_SQL = "WITH " + CELLS_CTE + f"""
SELECT z, {_HC} AS class_id, count(*) AS n_cells FROM hcells GROUP BY ALL"""

TILE_ELEVATION_SUMMARY_SQL = "WITH " + CELLS_CTE + """
SELECT z, x, y, origin, min(elevation) AS min_elevation, max(elevation) AS max_elevation,
       sum(height) / 65536 AS mean_height,
       count(*) FILTER (WHERE elevation < 0) AS n_below_sea,
       count(*) FILTER (WHERE elevation = -32768) AS n_void,
       count(*) FILTER (WHERE elevation >= 8000) AS n_high
FROM hcells GROUP BY z, x, y, origin"""

_POOL = CELLS_CTE + """,
corner AS (SELECT z, min(gx) AS gx0, min(gy) AS gy0 FROM hcells GROUP BY z),
blocks AS (
  SELECT c.z, CAST(floor((gx - gx0) / 3) AS BIGINT) AS bcol, CAST(floor((gy - gy0) / 3) AS BIGINT) AS brow,
         count(*) AS n_cells, sum(height) AS total
  FROM hcells c JOIN corner USING (z) GROUP BY ALL
)"""

HEIGHT_POOLED_SQL = "WITH " + _POOL + """
SELECT z, bcol, brow, n_cells, total / 9 AS value FROM blocks"""

HEIGHT_POOLED_VALID_SQL = "WITH " + _POOL + """
SELECT z, bcol, brow, n_cells, total / n_cells AS value FROM blocks"""

HEIGHT_POOLED_CLASS_COUNTS_SQL = "WITH " + _POOL + f"""
SELECT z, {classify_sql("(total / 9)", HEIGHT_BOUNDS)} AS class_id, count(*) AS n_blocks FROM blocks GROUP BY ALL"""

GRADIENT_X_CELLS_SQL = "WITH " + GRADIENT_X_CTE + """
SELECT z, gx, gy, gradient FROM gxc"""

GRADIENT_Y_CELLS_SQL = "WITH " + GRADIENT_Y_CTE + """
SELECT z, gx, gy, gradient FROM gyc"""

GRADIENT_X_CLASS_CELLS_SQL = "WITH " + GRADIENT_X_CTE + f"""
SELECT z, gx, gy, gradient, {_GC} AS class_id FROM gxc"""

GRADIENT_X_CLASS_COUNTS_SQL = "WITH " + GRADIENT_X_CTE + f"""
SELECT z, {_GC} AS class_id, count(*) AS n_cells FROM gxc GROUP BY ALL"""

LAND_GRADIENT_CLASS_COUNTS_SQL = "WITH " + GRADIENT_X_CTE + f"""
SELECT z, {_GC} AS class_id, count(*) AS n_cells FROM gxc WHERE elevation > 0 GROUP BY ALL"""

TILE_GRADIENT_Y_CELLS_SQL = "WITH " + TILE_GRADIENT_Y_CTE + """
SELECT z, gx, gy, gradient FROM tyc"""

TILE_GRADIENT_Y_CLASS_COUNTS_SQL = "WITH " + TILE_GRADIENT_Y_CTE + f"""
SELECT z, {_GC} AS class_id, count(*) AS n_cells FROM tyc GROUP BY ALL"""

SEAM_GRADIENT_DIFFERENCES_SQL = "WITH " + GRADIENT_Y_CTE + """,
""" + TILE_GRADIENT_Y_CTE.split(CELLS_CTE + ",", 1)[1] + """
SELECT s.z, s.gx, s.gy, s.gradient AS seamless, t.gradient AS per_tile
FROM gyc s JOIN tyc t USING (z, gx, gy)
WHERE s.gradient IS DISTINCT FROM t.gradient"""

TILE_SEAM_MISMATCH_SQL = "WITH " + CELLS_CTE + """,
pairs AS (
  SELECT a.z, a.x, a.y, 'east' AS direction, abs(a.height - b.height) AS step
  FROM hcells a JOIN hcells b ON b.z = a.z AND b.x = a.x + 1 AND b.y = a.y AND a.px = 255 AND b.px = 0 AND a.py = b.py
  UNION ALL
  SELECT a.z, a.x, a.y, 'south', abs(a.height - b.height)
  FROM hcells a JOIN hcells b ON b.z = a.z AND b.x = a.x AND b.y = a.y + 1 AND a.py = 255 AND b.py = 0 AND a.px = b.px
)
SELECT z, x, y, direction, avg(step) AS mean_step, max(step) AS max_step FROM pairs GROUP BY ALL"""

LAYER_VALUE_RANGE_SQL = "WITH " + GRADIENT_X_CTE + """
SELECT z, 'height' AS layer, min(height) AS lo, max(height) AS hi, count(*) AS n_cells FROM gxc GROUP BY z
UNION ALL
SELECT z, 'gradient_x', min(gradient), max(gradient), count(gradient) FROM gxc WHERE gradient IS NOT NULL GROUP BY z"""

LAYER_COLORIZE_SQL = "WITH " + CELLS_CTE + """,
rng AS (SELECT z, min(height) AS lo, max(height) AS hi FROM hcells GROUP BY z),
ix AS (
  SELECT c.z, gx, gy,
         CASE WHEN hi = lo THEN 0 ELSE CAST(least(floor(256 * (height - lo) / (hi - lo)), 255) AS INTEGER) END AS idx
  FROM hcells c JOIN rng USING (z)
)
SELECT ix.z, gx, gy, ix.idx, p.r, p.g, p.b
FROM ix LEFT JOIN (SELECT DISTINCT idx, r, g, b FROM palettes WHERE palette = 'relief') p USING (idx)"""

GROWTH_CTE = GRADIENT_X_CTE + """,
gr AS (
  SELECT z, gx, gy,
    CASE WHEN count(gradient) OVER w = 10 AND max(gx) OVER w - min(gx) OVER w = 9
         THEN avg(gradient) OVER w END AS growth
  FROM gxc WINDOW w AS (PARTITION BY z, gy ORDER BY gx ROWS BETWEEN 4 PRECEDING AND 5 FOLLOWING)
)"""

GROWTH_10_POINTS_SQL = "WITH " + GROWTH_CTE + """
SELECT z, gx, gy, growth FROM gr"""

GROWTH_GROUP_COUNTS_SQL = "WITH " + GROWTH_CTE + f"""
SELECT z, {classify_sql("growth", GRADIENT_BOUNDS)} AS class_id, count(*) AS n_cells FROM gr GROUP BY ALL"""

GROWTH_HOTSPOTS_TOP_SQL = "WITH " + GROWTH_CTE + """,
hot AS (
  SELECT z, CAST(row_number() OVER (PARTITION BY z ORDER BY growth DESC, gy, gx) AS INTEGER) AS rank, gx, gy, growth
  FROM gr WHERE growth IS NOT NULL
)
SELECT z, rank, gx, gy, growth,
       degrees(atan(sinh(pi() * (1.0 - 2.0 * (gy + 0.5) / (256.0 * pow(2.0, z)))))) AS lat,
       360.0 * (gx + 0.5) / (256.0 * pow(2.0, z)) - 180.0 AS lon
FROM hot WHERE rank <= 100"""
