"""Collision jobs against DuckDB statements of what they return, on the small tables and on the
copy with odd rows (nulls, repeats, repeated keys)."""

from __future__ import annotations

import pytest

from cellhour.plans import collisions as jobs
from tests.compare import assert_same_rows

CASES = [
    (jobs.collisions_window_scan, jobs.WINDOW_SCAN_SQL),
    (jobs.parse_incident_time, jobs.PARSED_COLLISIONS_SQL),
    (jobs.drop_missing_coordinates, jobs.USABLE_COORDINATES_SQL),
    (jobs.daytime_incidents, jobs.DAYTIME_INCIDENTS_SQL),
    (jobs.grid_snap, jobs.GRID_CELLS_SQL),
    (jobs.nearest_hour, jobs.HOURLY_SLOTS_SQL),
    (jobs.prepare_incidents, jobs.PREPARED_INCIDENTS_SQL),
    (jobs.incident_cells, jobs.INCIDENT_CELLS_SQL),
    (jobs.weather_request_plan, jobs.REQUEST_PLAN_SQL),
    (jobs.incident_quarantine, jobs.QUARANTINE_SQL),
    (jobs.incident_staging, jobs.PREPARED_INCIDENTS_SQL),
    (jobs.collisions_current, jobs.CURRENT_CASES_SQL),
    (jobs.duplicate_collision_rows, jobs.DUPLICATE_ROWS_SQL),
    (jobs.collision_revision_log, jobs.REVISION_LOG_SQL),
    (jobs.county_incident_counts, jobs.COUNTY_COUNTS_SQL),
]


@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_small_tables(spark, small_dir, job, sql):
    assert assert_same_rows(job(spark, small_dir), small_dir, sql) > 0


@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), odd_dir, sql)
