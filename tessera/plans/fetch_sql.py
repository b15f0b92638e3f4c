"""Reference SQL (DuckDB dialect) for download-log and tile-key jobs, used in tests."""

from __future__ import annotations

_ATTEMPTS = """a AS (SELECT DISTINCT * FROM fetch_log),
r AS (SELECT *, row_number() OVER (PARTITION BY request_id, object_key
                                  ORDER BY started_at DESC, attempt_id DESC) AS rn FROM a)"""

_STATE = """CASE WHEN count(*) FILTER (WHERE status = 200) > 0 THEN 'fetched'
            WHEN count(*) FILTER (WHERE status = 404) > 0 THEN 'missing' ELSE 'failed' END"""

FETCH_LATEST_STATUS_SQL = f"""WITH {_ATTEMPTS}
SELECT request_id, object_key, count(*) AS n_attempts, max(CASE WHEN rn = 1 THEN status END) AS last_status,
       {_STATE} AS state, min(started_at) AS first_started_at, max(ended_at) AS last_ended_at
FROM r GROUP BY request_id, object_key"""

REQUEST_FETCH_REPORT_SQL = f"""WITH {_ATTEMPTS},
t AS (SELECT request_id, object_key, count(*) AS n, {_STATE} AS state FROM r GROUP BY ALL),
q AS (SELECT request_id, count(*) AS n_tiles,
             count(*) FILTER (WHERE state = 'fetched') AS n_fetched,
             count(*) FILTER (WHERE state = 'missing') AS n_missing,
             count(*) FILTER (WHERE state = 'failed') AS n_failed,
             sum(n) AS n_attempts FROM t GROUP BY request_id),
b AS (SELECT request_id, coalesce(sum(n_bytes) FILTER (WHERE status = 200), 0) AS bytes,
             min(started_at) AS first_started_at, max(ended_at) AS last_ended_at FROM a GROUP BY request_id)
SELECT request_id, n_tiles, n_fetched, n_missing, n_failed, CAST(n_attempts AS BIGINT) AS n_attempts,
       CAST(n_attempts - n_tiles AS BIGINT) AS n_retries, CAST(bytes AS BIGINT) AS bytes, first_started_at, last_ended_at
FROM q JOIN b USING (request_id)"""

FETCH_HOURLY_THROUGHPUT_SQL = """WITH a AS (SELECT DISTINCT * FROM fetch_log)
SELECT date_trunc('hour', ended_at) AS hour_start, count(*) AS n_attempts,
       count(*) FILTER (WHERE status = 200) AS n_ok,
       count(*) FILTER (WHERE status = 404) AS n_not_found,
       count(*) FILTER (WHERE status IS NULL OR status NOT IN (200, 404)) AS n_error,
       CAST(coalesce(sum(n_bytes) FILTER (WHERE status = 200), 0) AS BIGINT) AS bytes,
       avg((epoch_us(ended_at) - epoch_us(started_at)) / 1000.0) AS mean_duration_ms
FROM a GROUP BY ALL"""

TILE_KEY_PARSE_SQL = r"""WITH p AS (
  SELECT origin, regexp_matches(origin, '([0-9]+)[-/]([0-9]+)[-/]([0-9]+)\.png$') AS ok,
         TRY_CAST(regexp_extract(origin, '([0-9]+)[-/]([0-9]+)[-/]([0-9]+)\.png$', 1) AS INTEGER) AS z0,
         TRY_CAST(regexp_extract(origin, '([0-9]+)[-/]([0-9]+)[-/]([0-9]+)\.png$', 2) AS INTEGER) AS x0,
         TRY_CAST(regexp_extract(origin, '([0-9]+)[-/]([0-9]+)[-/]([0-9]+)\.png$', 3) AS INTEGER) AS y0
  FROM terrain_tiles)
SELECT origin,
       CASE WHEN ok AND z0 IS NOT NULL AND x0 IS NOT NULL AND y0 IS NOT NULL THEN z0 END AS z,
       CASE WHEN ok AND z0 IS NOT NULL AND x0 IS NOT NULL AND y0 IS NOT NULL THEN x0 END AS x,
       CASE WHEN ok AND z0 IS NOT NULL AND x0 IS NOT NULL AND y0 IS NOT NULL THEN y0 END AS y
FROM p"""
