"""Ten-point growth jobs against their reference SQL."""

import pytest

from tessera.plans import growth, terrain_sql
from tests.oracle import assert_same_rows, duckdb_frame

CASES = [
    ("growth_10_points", terrain_sql.GROWTH_10_POINTS_SQL),
    ("growth_group_counts", terrain_sql.GROWTH_GROUP_COUNTS_SQL),
    ("growth_hotspots_top", terrain_sql.GROWTH_HOTSPOTS_TOP_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, sql):
    df = getattr(growth, name)(spark, sf001)
    assert_same_rows(df, duckdb_frame(sf001, sql))
