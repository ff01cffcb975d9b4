"""Shape of the physical plans: filters reach the scan, only needed columns are
read, the taxonomy is broadcast, and no row-at-a-time Python runs in the
counting jobs."""

from __future__ import annotations

from cellhour.operators import exposure as ex
from cellhour.plans.inputs import AnalysisInputs
from cellhour.plans.collisions import collisions_window_scan


def _plan(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_window_scan_pushes_the_date_range_and_prunes_columns(spark, small_dir):
    plan = _plan(collisions_window_scan(spark, small_dir))
    assert "GreaterThanOrEqual(collision_date,2010-01-01)" in plan
    assert "LessThanOrEqual(collision_date,2019-12-31)" in plan
    assert "primary_road" not in plan and "county_location" not in plan


def test_contingency_plan_broadcasts_the_lookup_and_runs_no_python(spark, small_dir):
    inputs = AnalysisInputs(spark, small_dir)
    plan = _plan(ex.contingency_table(inputs.observations, inputs.incidents))
    assert "BroadcastHashJoin" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "GreaterThanOrEqual(collision_date,2010-01-01)" in plan
