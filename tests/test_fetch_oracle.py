"""Download-log and tile-key jobs against their reference SQL, on the odd tables."""

import pytest

from tessera.plans import fetch, fetch_sql, tiles
from tests.oracle import assert_same_rows, duckdb_frame

CASES = [
    (fetch.fetch_latest_status, fetch_sql.FETCH_LATEST_STATUS_SQL),
    (fetch.request_fetch_report, fetch_sql.REQUEST_FETCH_REPORT_SQL),
    (fetch.fetch_hourly_throughput, fetch_sql.FETCH_HOURLY_THROUGHPUT_SQL),
    (tiles.tile_key_parse, fetch_sql.TILE_KEY_PARSE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("where", ["odd", "sf01"])
def test_matches_reference_sql(spark, request, where, job, sql):
    tables = request.getfixturevalue(where)
    assert_same_rows(job(spark, tables), duckdb_frame(tables, sql))
