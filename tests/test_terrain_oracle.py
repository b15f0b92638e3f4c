"""Terrain jobs against their reference SQL over the shared small tables."""

import pytest

from tessera.plans import terrain, terrain_sql
from tests.oracle import assert_same_rows, duckdb_frame

CASES = [
    ("elevation_cells", terrain_sql.ELEVATION_CELLS_SQL),
    ("tile_pixels", terrain_sql.TILE_PIXELS_SQL),
    ("height_class_counts", terrain_sql.HEIGHT_CLASS_COUNTS_SQL),
    ("tile_elevation_summary", terrain_sql.TILE_ELEVATION_SUMMARY_SQL),
    ("height_pooled", terrain_sql.HEIGHT_POOLED_SQL),
    ("height_pooled_valid", terrain_sql.HEIGHT_POOLED_VALID_SQL),
    ("height_pooled_class_counts", terrain_sql.HEIGHT_POOLED_CLASS_COUNTS_SQL),
    ("gradient_x_cells", terrain_sql.GRADIENT_X_CELLS_SQL),
    ("gradient_y_cells", terrain_sql.GRADIENT_Y_CELLS_SQL),
    ("gradient_x_class_counts", terrain_sql.GRADIENT_X_CLASS_COUNTS_SQL),
    ("land_gradient_class_counts", terrain_sql.LAND_GRADIENT_CLASS_COUNTS_SQL),
    ("tile_gradient_y_cells", terrain_sql.TILE_GRADIENT_Y_CELLS_SQL),
    ("tile_gradient_y_class_counts", terrain_sql.TILE_GRADIENT_Y_CLASS_COUNTS_SQL),
    ("seam_gradient_differences", terrain_sql.SEAM_GRADIENT_DIFFERENCES_SQL),
    ("tile_seam_mismatch", terrain_sql.TILE_SEAM_MISMATCH_SQL),
    ("layer_value_range", terrain_sql.LAYER_VALUE_RANGE_SQL),
    ("layer_colorize", terrain_sql.LAYER_COLORIZE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, sql):
    df = getattr(terrain, name)(spark, sf001)
    assert_same_rows(df, duckdb_frame(sf001, sql))
