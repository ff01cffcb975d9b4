"""Property tests: the strict timestamp parse against a plain Python version,
and invariants of the contingency counts under repeats and repartitioning."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cellhour.functions.columns import strict_timestamp
from cellhour.operators import exposure as ex
from cellhour.operators import incidents as inc
from cellhour.plans.inputs import AnalysisInputs

DIGITS = st.text(alphabet="0123456789", min_size=1, max_size=4)
DATES = st.one_of(
    st.builds(lambda y, m, d: f"{y}-{m}-{d}", DIGITS, DIGITS, DIGITS),
    st.dates(min_value=dt.date(1990, 1, 1), max_value=dt.date(2030, 12, 31)).map(lambda d: d.isoformat()),
    st.sampled_from(["", " 2015-01-01", "2015/01/01", "01/02/2015", "2015-1-1"]),
    st.none(),
)
TIMES = st.one_of(
    st.builds(lambda h, m, s: f"{h}:{m}:{s}", DIGITS, DIGITS, DIGITS),
    st.times().map(lambda t: t.strftime("%H:%M:%S")),
    st.sampled_from(["0705", "7:05", " 07:05:00", "07:05:00 ", "24:00:00", "12:60:00", ""]),
    st.none(),
)
PATTERN = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}")


def python_parse(date: str | None, time: str | None):
    if date is None or time is None:
        return None
    text = f"{date} {time}"
    if not PATTERN.fullmatch(text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(DATES, TIMES), min_size=50, max_size=200))
def test_strict_timestamp_matches_python(spark, pairs):
    df = spark.createDataFrame(pairs, "d string, t string")
    got = df.select("d", "t", strict_timestamp(F.col("d"), F.col("t")).alias("ts")).collect()
    for row in got:
        assert row["ts"] == python_parse(row["d"], row["t"]), (row["d"], row["t"])


def test_contingency_ignores_repeats_and_partitioning(spark, small_dir):
    inputs = AnalysisInputs(spark, small_dir)
    base = sorted(map(tuple, ex.contingency_table(inputs.observations, inputs.incidents).collect()))
    collisions = inputs.tables.collisions
    doubled = inc.prepare_incidents(collisions.unionByName(collisions))
    assert sorted(map(tuple, ex.contingency_table(inputs.observations, doubled).collect())) == base
    spread = inc.prepare_incidents(collisions.repartition(7))
    shuffled = inputs.observations.repartition(5)
    assert sorted(map(tuple, ex.contingency_table(shuffled, spread).collect())) == base
