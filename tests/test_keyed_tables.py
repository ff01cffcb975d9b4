"""Keyed tables: batches applied, repeated and merged, and jobs that stop and go on."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cellhour.plans import upsert
from cellhour.sources.tables import SourceTables
from cellhour.streaming import jobs

def rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_batches_replace_rows_and_repeats_change_nothing(spark, tmp_path):
    place = f"file://{tmp_path}/table"
    schema = spark.createDataFrame([], "k bigint, version int, value string, batch bigint").schema
    batches = [
        [(1, 1, "a"), (2, 5, "b"), (None, 1, "n")],
        [(1, 1, "tie"), (2, 4, "older")],
        [],
        [(3, 1, None), (1, 2, "c")],
        [(None, 1, "m")],
    ]

    def stored():
        return rows(upsert.read_latest(spark, place, schema, ["k"], ["version"]))

    assert stored() == []
    for number, batch in enumerate(batches):
        for _ in range(2):
            upsert.write_batches(spark.createDataFrame([(*row, number) for row in batch], schema), place)
        if number == 1:
            assert set(stored()) == {(1, 1, "tie"), (2, 5, "b"), (None, 1, "n")}
    assert set(stored()) == {(1, 2, "c"), (2, 5, "b"), (3, 1, None), (None, 1, "m")}


def test_a_merge_goes_on_with_new_months_and_rows_added_to_the_last(spark, tmp_path):
    place = f"file://{tmp_path}/table"
    day = lambda month, day: dt.datetime(2015, month, day)
    reports = [(1, day(1, 3), "a"), (2, day(1, 9), "b"), (1, day(2, 1), "c")]
    later = [(2, day(2, 20), "d"), (3, day(4, 1), "e")]

    def merged(given):
        df = spark.createDataFrame(given, "k int, seen timestamp, value string")
        return [(r.k, r.value) for r in upsert.merge_months(spark, df, "seen", place, ["k"], ["seen"]).orderBy("k").collect()]

    assert merged(reports) == [(1, "c"), (2, "b")]
    assert merged(reports + later) == merged(reports + later) == [(1, "c"), (2, "d"), (3, "e")]


def test_a_stream_goes_on_with_new_files(spark, small_dir, tmp_path):
    collisions = SourceTables(spark, small_dir).collisions
    source, place = f"file://{tmp_path}/collisions", f"file://{tmp_path}/occupied"
    first = F.pmod(F.xxhash64("case_id"), F.lit(2)) == 0
    collisions.where(first).write.parquet(source)
    jobs.maintain_occupied_cell_hours(spark, source, place)
    collisions.where(~first).write.mode("append").parquet(source)
    resumed = jobs.maintain_occupied_cell_hours(spark, source, place)
    whole = jobs.occupied_cell_hours_stream(spark.read.parquet(source))
    assert rows(resumed.select(whole.columns)) == rows(whole)
