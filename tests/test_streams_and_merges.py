"""Streaming and incremental jobs: their final tables against DuckDB statements."""

from __future__ import annotations

import pytest

from cellhour.plans import collisions as collision_jobs
from cellhour.plans import merge
from cellhour.plans import weather as weather_jobs
from cellhour.streaming import jobs as streams
from tests.compare import assert_same_rows

CASES = [
    (streams.streaming_occupied_cell_hours, streams.OCCUPIED_CELL_HOURS_SQL),
    (streams.streaming_report_delay_counts, streams.REPORT_DELAY_COUNTS_SQL),
    (weather_jobs.wet_weather_top_roads, weather_jobs.WET_WEATHER_TOP_ROADS_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job, sql", CASES, ids=IDS)
def test_small_tables(spark, small_dir, job, sql):
    assert_same_rows(job(spark, small_dir), small_dir, sql)


@pytest.mark.parametrize("job, sql", CASES, ids=IDS)
def test_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), odd_dir, sql)


def test_monthly_merge_ends_as_current_cases(spark, small_dir):
    assert_same_rows(merge.collisions_incremental_merge(spark, small_dir), small_dir, collision_jobs.INCREMENTAL_MERGE_SQL)
