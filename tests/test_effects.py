"""Operators behind the effect and coverage jobs, on rows built here, against plain computations."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import numpy as np

from cellhour.operators.change_points import STRETCH_COST, best_division
from cellhour.operators.proximity import EARTH_RADIUS_KM, followers, usable_position
from cellhour.operators.spells import with_spells

OBSERVATIONS = "weather_latitude double, weather_longitude double, weather_timestamp timestamp, weather_category string"


def test_spells_cross_blocks_and_end_at_gaps(spark):
    """Spells of up to three thousand hours in one cell, short ones in another, with gaps."""
    rng = random.Random(4)
    start = dt.datetime(2012, 12, 1)
    rows = []
    for cell, longest in ((1.0, 3_000), (2.0, 40)):
        hour = 0
        while hour < 9_000:
            category = rng.choice("wdd")
            length = rng.randint(1, longest)
            rows += [(cell, 5.0, start + dt.timedelta(hours=h), category) for h in range(hour, min(hour + length, 9_000))]
            hour += length + rng.choice([0, 0, 0, 1, 5])
    expected, previous = {}, None
    for cell, _, time, category in sorted(rows):
        adjoins = previous is not None and previous[:2] == (cell, time - dt.timedelta(hours=1))
        if adjoins and previous[2] == category:
            begin, before = previous[3:]
        else:
            begin, before = time, previous[3] if adjoins else None
        previous = (cell, time, category, begin, before)
        expected[cell, time] = (begin, before)
    found = with_spells(spark.createDataFrame(rows, OBSERVATIONS)).collect()
    assert len(found) == len(rows)
    epoch = dt.datetime(1970, 1, 1)
    for r in found:
        begin, before = (None if h is None else epoch + dt.timedelta(hours=h) for h in (r["spell_start"], r["earlier_start"]))
        assert (begin, before) == expected[r["weather_latitude"], r["weather_timestamp"]]


def _distance(a, b) -> float:
    points = []
    for lat, lon in (a, b):
        lat, lon = math.radians(lat), math.radians(lon)
        points.append((math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)))
    return 2 * EARTH_RADIUS_KM * math.asin(min(1.0, math.dist(*points) / 2))


def test_followers_near_the_meridian_the_pole_and_in_a_crowd(spark):
    rng = random.Random(8)
    centres = [(49.5, -123.5), (10.0, 180.0), (89.999, 0.0), (-33.0, 0.0)]
    start = dt.datetime(2015, 12, 31, 20)
    cases = []
    for case_id in range(600):
        lat, lon = centres[0] if case_id % 3 else rng.choice(centres)
        lat = min(90.0, lat + rng.uniform(-0.04, 0.04))
        lon = (lon + rng.uniform(-0.04, 0.04) * (1_000 if lat > 89 else 1) + 180) % 360 - 180
        cases.append((case_id, start + dt.timedelta(minutes=rng.randint(0, 900)), lat, lon))
    expected = {}
    for case_id, time, *place in cases:
        earlier = [
            (time - t, other, _distance(place, p))
            for other, t, *p in cases
            if dt.timedelta(0) < time - t <= dt.timedelta(minutes=120) and _distance(place, p) <= 3
        ]
        if earlier:
            gap, other, distance = min(earlier)
            expected[case_id] = (other, gap.total_seconds() / 60, round(distance, 6), len(earlier))
    schema = "case_id bigint, collision_ts timestamp, latitude double, longitude double"
    found = followers(spark.createDataFrame(cases, schema)).collect()
    assert {r[0]: (r[1], r[2], round(r[3], 6), r[4]) for r in found} == expected
    assert len({expected[c][0] for c in expected}) > 50


def test_usable_positions(spark):
    nan = float("nan")
    places = [(90.0, 180.0), (0.0, 5.0), (0.0, 0.0), (90.1, 0.0), (1.0, -180.5), (None, 1.0), (1.0, nan), (nan, nan)]
    df = spark.createDataFrame(places, "latitude double, longitude double").select(usable_position().alias("u"))
    assert [r["u"] for r in df.collect()] == [True, True] + [False] * 6


def test_divisions_match_a_search_of_all(spark):
    rng = np.random.default_rng(1)
    for trial in range(60):
        n, shortest = 14, 3
        counts = rng.poisson(rng.choice([0.0, 3.0, 40.0], n) if trial % 2 else np.repeat(rng.choice([0.0, 5.0, 30.0], 2), 7)).astype(float)
        expected = np.full(n, counts.mean())
        options = []
        for k in range(n // shortest):
            for cuts in itertools.combinations(range(1, n), k):
                edges = [0, *cuts, n]
                if min(np.diff(edges)) >= shortest:
                    sums = [(counts[a:b].sum(), expected[a:b].sum()) for a, b in zip(edges, edges[1:])]
                    score = sum((2 * y * math.log(y / e) if y else 0) - STRETCH_COST for y, e in sums)
                    options.append((score, edges[:-1]))
        top = max(score for score, _ in options)
        assert best_division(counts, expected, shortest) == min((len(s), s) for score, s in options if score >= top - 1e-9)[1]
