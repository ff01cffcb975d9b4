"""Jobs that estimate (sketches, approximate quantiles): their answers must lie
within the stated error of the exact answer computed by DuckDB."""

from __future__ import annotations

import math

from cellhour.plans import collisions as collision_jobs
from cellhour.plans import contingency as counts
from tests.compare import duckdb_rows

ROADS_PER_COUNTY_SQL = """
SELECT coalesce(lower(trim(county_location)), 'unknown') AS county,
       count(DISTINCT trim(regexp_replace(lower(nfc_normalize(primary_road)), '\\s+', ' ', 'g'))) AS roads
FROM collisions WHERE primary_road IS NOT NULL GROUP BY 1
"""

FIRST_REPORT_LAGS_SQL = f"""
WITH parsed AS ({collision_jobs.STRICT_PARSE_SQL}),
first AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY case_id ORDER BY reported_at) AS _n FROM parsed)
          WHERE _n = 1 AND collision_ts IS NOT NULL)
SELECT jurisdiction, (epoch_us(timezone('UTC', reported_at)) - epoch_us(collision_ts)) / 3600000000.0 AS lag
FROM first
"""


def _within(estimate: float, exact: float, relative: float) -> bool:
    return abs(estimate - exact) <= relative * exact + 1e-9


def test_approx_occupied_cell_hours(spark, small_dir):
    got = {r[0]: r[1:] for r in counts.approx_occupied_cell_hours(spark, small_dir).collect()}
    _, exact = duckdb_rows(small_dir, counts.CONTINGENCY_SQL)
    assert set(got) == {r[0] for r in exact}
    for category, weather_count, accident_count, _ in exact:
        approx_weather, approx_accidents = got[category]
        assert _within(approx_weather, weather_count, 0.05)
        assert _within(approx_accidents, accident_count, 0.05)


def test_approx_distinct_roads(spark, odd_dir):
    got = {r[0]: r[1] for r in collision_jobs.approx_distinct_roads(spark, odd_dir).collect()}
    _, exact = duckdb_rows(odd_dir, ROADS_PER_COUNTY_SQL)
    assert set(got) == {r[0] for r in exact}
    for county, roads in exact:
        assert _within(got[county], roads, 0.05)


def test_report_lag_quantiles(spark, small_dir):
    _, rows = duckdb_rows(small_dir, FIRST_REPORT_LAGS_SQL)
    lags: dict[int, list[float]] = {}
    for jurisdiction, lag in rows:
        lags.setdefault(jurisdiction, []).append(float(lag))
    result = collision_jobs.report_lag_quantiles(spark, small_dir).collect()
    assert {r["jurisdiction"] for r in result} == set(lags)
    for r in result:
        values = sorted(lags[r["jurisdiction"]])
        n = len(values)
        assert r["cases"] == n
        for q, column in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = r[column]
            lowest = sum(x < v - 1e-9 for x in values) + 1
            highest = sum(x <= v + 1e-9 for x in values)
            target = max(1, math.ceil(q * n))
            slack = 0.01 * n + 1
            assert lowest - slack <= target <= highest + slack, (column, v, target, lowest, highest)
