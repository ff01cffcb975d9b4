"""Weather jobs against DuckDB statements of what they return, on the small tables and on the
copy with odd rows."""

from __future__ import annotations

import pytest

from cellhour.plans import weather as jobs
from cellhour.streaming import jobs as streams
from tests.compare import assert_same_rows

CASES = [
    (jobs.decode_weather_payloads, jobs.DECODED_OBSERVATIONS_SQL),
    (jobs.daytime_observations, jobs.DAYTIME_OBSERVATIONS_SQL),
    (jobs.taxonomy_lookup, jobs.COARSE_LOOKUP_SQL),
    (jobs.categorize_codes, jobs.CATEGORIZED_OBSERVATIONS_SQL),
    (jobs.prepare_observations, jobs.PREPARED_OBSERVATIONS_SQL),
    (jobs.unknown_weather_codes, jobs.UNKNOWN_CODES_SQL),
    (jobs.weather_fetch_failures, jobs.FETCH_FAILURES_SQL),
    (jobs.payload_coordinate_drift, jobs.COORDINATE_DRIFT_SQL),
    (jobs.weather_fetch_resume_plan, jobs.RESUME_PLAN_SQL),
    (jobs.source_row_counts, jobs.SOURCE_ROW_COUNTS_SQL),
    (jobs.union_observation_batches, jobs.UNION_BATCHES_SQL),
    (jobs.weather_observation_staging, jobs.DECODED_OBSERVATIONS_SQL),
    (jobs.weather_hourly_current, jobs.FEED_CURRENT_SQL),
    (streams.weather_hourly_stream_merge, jobs.FEED_CURRENT_SQL),
    (jobs.observation_gaps, jobs.OBSERVATION_GAPS_SQL),
    (jobs.observation_conflicts, jobs.OBSERVATION_CONFLICTS_SQL),
    (jobs.late_observations, jobs.LATE_OBSERVATIONS_SQL),
    (jobs.taxonomy_validation, jobs.TAXONOMY_VALIDATION_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job, sql", CASES, ids=IDS)
def test_small_tables(spark, small_dir, job, sql):
    assert_same_rows(job(spark, small_dir), small_dir, sql)


@pytest.mark.parametrize("job, sql", CASES, ids=IDS)
def test_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), odd_dir, sql)
