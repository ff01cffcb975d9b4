"""Small made-up inputs that earlier readings of the data got wrong."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from cellhour.operators import exposure as ex
from cellhour.operators import observations as obs
from cellhour.operators.sizing import partitions_for
from cellhour.operators.taxonomy import taxonomy_lookup
from cellhour.plans.merge import merge_monthly_batches
from cellhour.plans.staging import stage_observations, unique_observations
from cellhour.sources.fetch import is_answer
from cellhour.sources.tables import COLLISIONS_SCHEMA

RESPONSES = (
    "response_id bigint, latitude double, longitude double, start_date string, end_date string, "
    "requested_at timestamp, attempt int, http_status int, body string, error string"
)


def responses(spark, bodies):
    sent = dt.datetime(2020, 1, 1)
    rows = [(i, float(i), 0.0, "2019-01-01", "2019-12-31", sent, 1, 200, b, None) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, RESPONSES)


def body(codes, latitude=0.5):
    return json.dumps({"latitude": latitude, "longitude": 0.25, "hourly": {"time": ["2019-01-01T00:00", "2019-01-01T01:00"], "weathercode": codes}})


def test_bodies_with_unusual_spelling(spark):
    found = obs.decode_weather_payloads(responses(spark, ["\n " + body([1, 2]), body([2.0, None]), body([1, 2]) + " trailing", "<html>"]))
    rows = sorted((r["weather_latitude"], r["weather_timestamp"].hour, r["weather_code"]) for r in found.where("weather_latitude <> 1").collect())
    assert rows == [(0.0, 0, 1), (0.0, 1, 2)]
    assert [r["weather_code"] for r in found.where("weather_latitude = 1").orderBy("weather_timestamp").collect()] == [2, None]


def test_hourly_rows_stay_spread_over_tasks(spark):
    # Made-up answers for 40 cells, few bytes each: one small partition, going by size.
    found = unique_observations(responses(spark, [body([i, None]) for i in range(40)]))
    rows = found.withColumn("task", F.spark_partition_id()).collect()
    assert sorted((r["weather_latitude"], r["weather_timestamp"].hour, r["weather_code"]) for r in rows if r["weather_code"] is not None) == [(float(i), 0, i) for i in range(40)]
    assert len(rows) == 80 and len({r["task"] for r in rows}) > 4


def test_bodies_are_spread_before_a_shuffle_that_holds_them_in_memory(spark):
    # Made-up answers; parsed bodies must not all wait in the task that read them.
    found = obs.latest_usable_payloads(responses(spark, [body([i, i]) for i in range(40)]), partitions=201)
    plan = found._jdf.queryExecution().executedPlan().toString()
    by_cell, spread = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert "201" in by_cell and "response_id" in spread and "200" in spread
    assert plan.index("from_json") < plan.index(spread)
    assert found.count() == 40


def test_many_tasks_write_the_staged_observations(spark, tmp_path):
    # Made-up answers for 40 cells, all of one year.
    staged = stage_observations(spark, responses(spark, [body([i, i]) for i in range(40)]), f"file://{tmp_path}/observations")
    assert staged.count() == 80 and len(staged.inputFiles()) > 4


def test_matched_cell_hours_stay_spread_over_tasks(spark):
    # Made-up hours of one cell, few bytes each; every other hour has two collisions.
    hours = [dt.datetime(2019, 1, 1) + dt.timedelta(hours=i) for i in range(80)]
    observations = spark.createDataFrame([(-0.0, 1.0, h) for h in hours] + [(None, 1.0, hours[0])], "weather_latitude double, weather_longitude double, weather_timestamp timestamp")
    incidents = spark.createDataFrame([(0.0, 1.0, h) for h in hours[::2] * 2], "latitude_rounded double, longitude_rounded double, collision_timestamp timestamp")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = ex.mark_occupied(observations, incidents).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert len(rows) == 81 and sorted(r["weather_timestamp"] for r in rows if r["occupied"]) == hours[::2]
    assert len({r["task"] for r in rows}) > 4


def test_partitions_follow_the_number_of_rows(spark):
    assert partitions_for(spark.range(10), 100) == 8
    assert partitions_for(spark.range(1001), 100) == 11


def test_quoted_coordinates_are_text(spark):
    drift = obs.payload_coordinate_drift(responses(spark, [body([1, 2]), body([1, 2], "0.5"), body([1, 2]) + "x", "\t" + body([1, 2], 3)]))
    assert [(r["response_id"], r["body_latitude"]) for r in drift.orderBy("response_id").collect()] == [(0, 0.5), (3, 3.0)]


def test_an_ambiguous_taxonomy_fails_a_mere_count(spark):
    rows = spark.createDataFrame([("t", "a", [1, 2]), ("t", "b", [2])], "taxonomy string, category string, codes array<int>")
    with pytest.raises(Exception, match="twice"):
        taxonomy_lookup(rows, "t").count()


def test_unusable_answers_are_tried_again():
    assert is_answer(200, body([1, 2])) and is_answer(400, "no")
    assert not any(is_answer(200, b) for b in (None, "", "<html>", '{"error":true}', body([1])[:-5])) and not is_answer(503, "")


def test_monthly_merge_keeps_the_first_and_last_hours_in_any_zone(spark):
    zone = os.environ["TZ"]
    rows = spark.range(4).selectExpr(
        "id AS case_id", "element_at(array('2019-01-01 02:00:00', '2019-01-31 23:30:00', '2019-02-01 00:00:00', '2019-02-28 22:00:00'), int(id + 1)) AS at"
    )
    others = [f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in COLLISIONS_SCHEMA if f.name not in ("case_id", "reported_at")]
    collisions = rows.selectExpr("case_id", "CAST(at AS timestamp) AS reported_at", *others).select(*COLLISIONS_SCHEMA.fieldNames())
    location = tempfile.mkdtemp(prefix="cellhour-merge-") + "/current"
    try:
        os.environ["TZ"] = "America/Los_Angeles"
        time.tzset()
        assert merge_monthly_batches(spark, collisions.where("case_id < 2"), location).count() == 2
        # A second run goes on after the month already merged.
        assert merge_monthly_batches(spark, collisions, location).count() == 4
    finally:
        os.environ["TZ"] = zone
        time.tzset()


def test_bodies_with_anything_after_their_object_are_no_answers(spark):
    """Made-up bodies around one good answer."""
    good = '{"hourly":{"time":["2019-01-01T07:00"],"weathercode":[2]}}'
    bodies = {good: True, f" {good}\n": True, f"{good} junk }}": False, good + good: False, f"{good},{good}": False, f"[{good}]": False}
    rows = spark.createDataFrame([(200, body) for body in bodies], "http_status int, body string")
    assert {r["body"]: r["usable"] for r in obs.with_payload(rows).collect()} == bodies
