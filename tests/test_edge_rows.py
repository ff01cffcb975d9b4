"""Edge cases on rows built here: boundaries, ties, nulls and NaN, bad times,
repeats, unmatched incidents and empty categories."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cellhour.operators import exposure as ex
from cellhour.operators import incidents as inc
from cellhour.operators.taxonomy import taxonomy_lookup
from cellhour.sources.tables import COLLISIONS_SCHEMA, CODE_TAXONOMY_SCHEMA, OBSERVATION_SCHEMA

NaN = float("nan")
REPORTED = dt.datetime(2020, 1, 1)


def collisions(spark, rows):
    """Made-up collision reports: (case_id, date, time, latitude, longitude)."""
    full = [(c, d, t, la, lo, "pain", None, 1, "x", 1, "road", REPORTED) for c, d, t, la, lo in rows]
    return spark.createDataFrame(full, COLLISIONS_SCHEMA)


def test_parsing_is_strict(spark):
    rows = [
        (1, "2015-03-04", "07:00:00", 34.0, -118.0),
        (2, "2015-03-04", "25:00:00", 34.0, -118.0),
        (3, "2015-03-04", "0705", 34.0, -118.0),
        (4, "2015-03-04", " 07:05:00", 34.0, -118.0),
        (5, "2015-03-04", None, 34.0, -118.0),
        (6, "2015/03/04", "07:00:00", 34.0, -118.0),
        (7, "2015-02-30", "07:00:00", 34.0, -118.0),
        (8, None, "07:00:00", 34.0, -118.0),
        (9, "2015-03-04", "7:05:00", 34.0, -118.0),
        (10, "2015-03-04", "23:59:60", 34.0, -118.0),
    ]
    parsed = {r["case_id"]: r for r in inc.parse_incident_time(collisions(spark, rows)).collect()}
    assert parsed[1]["collision_ts"] == dt.datetime(2015, 3, 4, 7, 0)
    for case in range(2, 11):
        assert parsed[case]["collision_ts"] is None, case
    assert parsed[6]["collision_day"] is None and parsed[7]["collision_day"] is None
    assert parsed[5]["collision_day"] == dt.date(2015, 3, 4)


def test_daytime_bounds_and_rounding(spark):
    rows = [
        (1, "2015-03-04", "06:59:59", 34.5, -118.5),
        (2, "2015-03-04", "07:00:00", 34.5, -118.5),
        (3, "2015-03-04", "16:29:59", 34.49, -118.49),
        (4, "2015-03-04", "16:30:00", -0.4, 0.5),
        (5, "2015-03-04", "16:59:59", NaN, 1.0),
        (6, "2015-03-04", "17:00:00", 1.0, 1.0),
        (7, "2009-12-31", "12:00:00", 1.0, 1.0),
        (8, "2015-03-04", "12:00:00", 1.0, None),
    ]
    got = {r["case_id"]: r for r in inc.prepare_incidents(collisions(spark, rows)).collect()}
    assert sorted(got) == [2, 3, 4]
    assert (got[2]["latitude_rounded"], got[2]["longitude_rounded"]) == (35.0, -119.0)
    assert (got[3]["latitude_rounded"], got[3]["longitude_rounded"]) == (34.0, -118.0)
    assert got[3]["collision_timestamp"] == dt.datetime(2015, 3, 4, 16, 0)
    assert got[4]["collision_timestamp"] == dt.datetime(2015, 3, 4, 17, 0)
    assert got[4]["latitude_rounded"] == 0.0 and got[4]["longitude_rounded"] == 1.0


def test_quarantine_gives_the_first_failed_rule(spark):
    rows = [
        (1, "2015/03/04", "25:00:00", None, None),
        (2, "2009-12-31", "25:00:00", None, None),
        (3, "2015-03-04", "25:00:00", None, None),
        (4, "2015-03-04", "18:00:00", None, None),
        (5, "2015-03-04", "08:00:00", NaN, 1.0),
        (6, "2015-03-04", "08:00:00", 1.0, 1.0),
    ]
    reasons = {r["case_id"]: r["reason"] for r in inc.quarantine(collisions(spark, rows)).collect()}
    assert reasons == {
        1: "bad_date",
        2: "outside_window",
        3: "bad_time",
        4: "outside_hours",
        5: "missing_coordinates",
    }


def _observations(spark, rows):
    return spark.createDataFrame(rows, OBSERVATION_SCHEMA)


def _lookup(spark):
    taxonomy = spark.createDataFrame(
        [("t", "wet", [61, 63]), ("t", "dry", [0, 1]), ("t", "never", [99])], CODE_TAXONOMY_SCHEMA
    )
    return taxonomy_lookup(taxonomy, "t")


def test_repeated_incidents_count_once_and_unmatched_count_nowhere(spark):
    hour = dt.datetime(2015, 3, 4, 8, 0)
    observations = _observations(
        spark,
        [
            (1.0, 1.0, hour, 61),
            (1.0, 1.0, hour + dt.timedelta(hours=1), 0),
            (2.0, 2.0, hour, 63),
            (2.0, 2.0, hour + dt.timedelta(hours=1), None),
            (2.0, 2.0, hour + dt.timedelta(hours=2), 48),
        ],
    )
    from cellhour.operators.taxonomy import categorize

    categorized = categorize(observations, _lookup(spark), other=None)
    rows = [(c, "2015-03-04", "08:10:00", 1.2, 1.3) for c in (1, 1, 2, 3)] + [(4, "2015-03-04", "12:00:00", 1.0, 1.0)]
    incidents = inc.prepare_incidents(collisions(spark, rows))
    table = {r["weather_category"]: r for r in ex.contingency_table(categorized, incidents).collect()}
    assert set(table) == {"wet"}
    assert (table["wet"]["weather_count"], table["wet"]["accident_count"], table["wet"]["no_accident_count"]) == (2, 1, 1)
    doubled = inc.prepare_incidents(collisions(spark, rows + rows))
    again = {r["weather_category"]: tuple(r) for r in ex.contingency_table(categorized, doubled).collect()}
    assert again == {k: tuple(v) for k, v in table.items()}


def test_ambiguous_taxonomy_fails(spark):
    import pytest

    taxonomy = spark.createDataFrame([("t", "a", [1, 2]), ("t", "b", [2])], CODE_TAXONOMY_SCHEMA)
    with pytest.raises(Exception, match="lists weather code 2 twice"):
        taxonomy_lookup(taxonomy, "t").collect()


def test_category_persistence_matches_a_self_join(spark):
    """Repeated cell-hours, gaps, other cells and a midnight crossing, against
    an explicit pairing of rows in pandas."""
    h = dt.datetime(2015, 3, 4, 7)
    hour = dt.timedelta(hours=1)
    rows = [
        (34.0, -118.0, h, "dry"),
        (34.0, -118.0, h + hour, "dry"),
        (34.0, -118.0, h + hour, "rain"),
        (34.0, -118.0, h + hour, "rain"),
        (34.0, -118.0, h + 2 * hour, "rain"),
        (34.0, -118.0, h + 4 * hour, "fog"),
        (35.0, -118.0, h + hour, "fog"),
        (35.0, -118.0, h + 2 * hour, "fog"),
        (35.0, -118.0, dt.datetime(2015, 3, 4, 23), "snow"),
        (35.0, -118.0, dt.datetime(2015, 3, 5, 0), "dry"),
        (36.0, -118.0, h, "thunder"),
    ]
    observations = spark.createDataFrame(
        rows, "weather_latitude double, weather_longitude double, weather_timestamp timestamp, weather_category string"
    )
    got = {
        r["weather_category"]: (r["transitions"], r["persisting"])
        for r in ex.category_persistence(observations).collect()
    }

    frame = observations.toPandas()
    later = frame.assign(weather_timestamp=frame["weather_timestamp"] - hour)
    pairs = frame.merge(later, on=["weather_latitude", "weather_longitude", "weather_timestamp"])
    pairs["same"] = pairs["weather_category_x"] == pairs["weather_category_y"]
    expected = {
        category: (len(group), int(group["same"].sum()))
        for category, group in pairs.groupby("weather_category_x")
    }
    assert got == expected
    assert got["dry"] == (4, 1) and got["rain"] == (2, 2) and "thunder" not in got


def test_contingency_per_incident_group_matches_brute_force(spark):
    """A cell shared by two counties, a county over two cells, a cell-hour with
    incidents of both counties, repeated incidents and an unmatched incident."""
    h = dt.datetime(2015, 3, 4, 7)
    hour = dt.timedelta(hours=1)
    observations = spark.createDataFrame(
        [
            (34.0, -118.0, h, "dry"),
            (34.0, -118.0, h + hour, "rain"),
            (34.0, -118.0, h + 2 * hour, "rain"),
            (35.0, -118.0, h, "dry"),
            (35.0, -118.0, h + hour, "dry"),
            (36.0, -118.0, h, "fog"),
        ],
        "weather_latitude double, weather_longitude double, weather_timestamp timestamp, weather_category string",
    )
    incidents = spark.createDataFrame(
        [
            (34.0, -118.0, h, "north"),
            (34.0, -118.0, h, "north"),
            (34.0, -118.0, h, "south"),
            (34.0, -118.0, h + hour, "south"),
            (35.0, -118.0, h + hour, "north"),
            (35.0, -118.0, h + 5 * hour, "east"),
        ],
        "latitude_rounded double, longitude_rounded double, collision_timestamp timestamp, county string",
    )
    got = {
        (r["county"], r["weather_category"]): (r["weather_count"], r["accident_count"], r["no_accident_count"])
        for r in ex.contingency_per_incident_group(observations, incidents, "county").collect()
    }

    obs_rows = observations.collect()
    inc_rows = incidents.collect()
    expected = {}
    for county in {i["county"] for i in inc_rows}:
        cells = {(i["latitude_rounded"], i["longitude_rounded"]) for i in inc_rows if i["county"] == county}
        slots = {
            (i["latitude_rounded"], i["longitude_rounded"], i["collision_timestamp"])
            for i in inc_rows
            if i["county"] == county
        }
        for category in {o["weather_category"] for o in obs_rows}:
            mine = [
                o
                for o in obs_rows
                if o["weather_category"] == category and (o["weather_latitude"], o["weather_longitude"]) in cells
            ]
            hit = sum((o["weather_latitude"], o["weather_longitude"], o["weather_timestamp"]) in slots for o in mine)
            if hit:
                expected[(county, category)] = (len(mine), hit, len(mine) - hit)
    assert got == expected
    assert got[("north", "dry")] == (3, 2, 1) and ("east", "dry") not in got
