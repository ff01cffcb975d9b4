"""Preparation of raw collision rows into incidents.

A prepared incident has a valid date inside the analysis window, a valid time of
day inside the daytime hours (checked on the unrounded time), and both
coordinates present.  It carries its whole-degree cell and its nearest-hour slot,
the two keys it shares with weather observations.  Every step is a narrow
projection or filter: preparation never shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellhour.functions.columns import (
    grid_snap,
    in_hours,
    in_window,
    is_number,
    nearest_hour,
    strict_date,
    strict_timestamp,
)
from cellhour.settings import DEFAULT_HOURS, DEFAULT_WINDOW, AnalysisWindow

PREPARED_COLUMNS = [
    "case_id",
    "collision_date",
    "collision_time",
    "latitude",
    "longitude",
    "latitude_rounded",
    "longitude_rounded",
    "collision_timestamp",
]


def window_scan(collisions: DataFrame, window: AnalysisWindow = DEFAULT_WINDOW) -> DataFrame:
    """Date, time and position of collisions whose date text lies in the window.

    The comparison is on the raw text, as the records office stores it, so it is
    pushed to the Parquet scan as a string range filter; nothing is parsed.
    """
    date = F.col("collision_date")
    return collisions.where((date >= F.lit(window.start)) & (date <= F.lit(window.end))).select(
        "case_id", "collision_date", "collision_time", "latitude", "longitude"
    )


def with_parsed_time(collisions: DataFrame) -> DataFrame:
    """Adds ``collision_day`` (date) and ``collision_ts`` (timestamp), null when malformed."""
    return collisions.withColumns(
        {
            "collision_day": strict_date(F.col("collision_date")),
            "collision_ts": strict_timestamp(F.col("collision_date"), F.col("collision_time")),
        }
    )


def parse_incident_time(collisions: DataFrame) -> DataFrame:
    return with_parsed_time(collisions).select(
        "case_id", "collision_date", "collision_time", "collision_day", "collision_ts"
    )


def drop_missing_coordinates(df: DataFrame, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """Rows whose latitude and longitude are both neither null nor NaN."""
    return df.where(is_number(F.col(lat)) & is_number(F.col(lon)))


def daytime_incidents(collisions: DataFrame, hours: tuple[int, int] = DEFAULT_HOURS) -> DataFrame:
    parsed = with_parsed_time(collisions)
    return parsed.where(F.col("collision_ts").isNotNull() & in_hours(F.col("collision_ts"), hours)).select(
        "case_id", "collision_ts"
    )


def grid_cells(collisions: DataFrame, digits: int = 0) -> DataFrame:
    return drop_missing_coordinates(collisions).select(
        "case_id",
        "latitude",
        "longitude",
        grid_snap(F.col("latitude"), digits).alias("latitude_rounded"),
        grid_snap(F.col("longitude"), digits).alias("longitude_rounded"),
    )


def hourly_slots(collisions: DataFrame) -> DataFrame:
    parsed = with_parsed_time(collisions).where(F.col("collision_ts").isNotNull())
    return parsed.select("case_id", "collision_ts", nearest_hour(F.col("collision_ts")).alias("slot"))


def acceptance_rules(window: AnalysisWindow, hours: tuple[int, int]) -> list[tuple[str, Column]]:
    """Preparation rules in the order they are checked, each as (reason, passes).

    Expects the columns added by :func:`with_parsed_time`.
    """
    day = F.col("collision_day")
    ts = F.col("collision_ts")
    return [
        ("bad_date", day.isNotNull()),
        ("outside_window", in_window(day, window)),
        ("bad_time", ts.isNotNull()),
        ("outside_hours", in_hours(ts, hours)),
        ("missing_coordinates", is_number(F.col("latitude")) & is_number(F.col("longitude"))),
    ]


def _window_prefilter(collisions: DataFrame, window: AnalysisWindow) -> DataFrame:
    # A valid yyyy-MM-dd date inside the window is also inside it as text, so
    # this string range (pushed to the scan) never drops a row preparation keeps.
    date = F.col("collision_date")
    return collisions.where((date >= F.lit(window.start)) & (date <= F.lit(window.end)))


def prepare_incidents(
    collisions: DataFrame,
    window: AnalysisWindow = DEFAULT_WINDOW,
    hours: tuple[int, int] = DEFAULT_HOURS,
    digits: int = 0,
    keep: list[str] | None = None,
) -> DataFrame:
    """Clean raw collisions into daytime incidents with a grid cell and an hourly slot.

    Every input row counts as it is: repeats and revisions each give one row.
    ``keep`` names extra input columns to carry along (for example severity).
    """
    parsed = with_parsed_time(_window_prefilter(collisions, window))
    # The same rows as all of acceptance_rules together, with each expensive
    # expression referenced once (Catalyst inlines the parsed columns into the
    # filter): a strictly parsed timestamp implies a valid date of the same
    # text, and a valid yyyy-MM-dd date lies in the window exactly when its
    # text does, which the pre-filter checks.
    passes = (
        in_hours(F.col("collision_ts"), hours)
        & is_number(F.col("latitude"))
        & is_number(F.col("longitude"))
    )
    extra = [c for c in (keep or []) if c not in PREPARED_COLUMNS]
    return parsed.where(passes).select(
        "case_id",
        F.col("collision_day").alias("collision_date"),
        "collision_time",
        "latitude",
        "longitude",
        grid_snap(F.col("latitude"), digits).alias("latitude_rounded"),
        grid_snap(F.col("longitude"), digits).alias("longitude_rounded"),
        nearest_hour(F.col("collision_ts")).alias("collision_timestamp"),
        *extra,
    )


def with_rejection(
    collisions: DataFrame,
    window: AnalysisWindow = DEFAULT_WINDOW,
    hours: tuple[int, int] = DEFAULT_HOURS,
) -> DataFrame:
    """Every row with its parsed time and ``reason``, the first rule it fails, or null if it is prepared."""
    reason = F.lit(None).cast("string")
    for name, rule in reversed(acceptance_rules(window, hours)):
        reason = F.when(F.coalesce(~rule, F.lit(True)), F.lit(name)).otherwise(reason)
    return with_parsed_time(collisions).withColumn("reason", reason)


def quarantine(
    collisions: DataFrame,
    window: AnalysisWindow = DEFAULT_WINDOW,
    hours: tuple[int, int] = DEFAULT_HOURS,
) -> DataFrame:
    """Every row preparation rejects, with the first rule it fails as ``reason``."""
    tagged = with_rejection(collisions, window, hours)
    return tagged.where(F.col("reason").isNotNull()).select(
        "case_id", "collision_date", "collision_time", "latitude", "longitude", "reported_at", "reason"
    )


def incident_cells(incidents: DataFrame) -> DataFrame:
    """Distinct grid cells of prepared incidents, with the number of incidents in each."""
    return incidents.groupBy("latitude_rounded", "longitude_rounded").agg(F.count(F.lit(1)).alias("incidents"))


def request_plan(incidents: DataFrame, window: AnalysisWindow = DEFAULT_WINDOW) -> DataFrame:
    """One weather request per cell with a prepared incident, over the whole window."""
    return (
        incidents.select(
            F.col("latitude_rounded").alias("latitude"), F.col("longitude_rounded").alias("longitude")
        )
        .distinct()
        .withColumns({"start_date": F.lit(window.start), "end_date": F.lit(window.end)})
    )


def yearly_request_plan(incidents: DataFrame, window: AnalysisWindow = DEFAULT_WINDOW) -> DataFrame:
    """Needed requests split into calendar years, clipped to the window."""
    cells = incidents.select(
        F.col("latitude_rounded").alias("latitude"), F.col("longitude_rounded").alias("longitude")
    ).distinct()
    year = F.explode(F.sequence(F.lit(int(window.start[:4])), F.lit(int(window.end[:4])))).alias("year")
    start = F.greatest(F.format_string("%04d-01-01", F.col("year")), F.lit(window.start))
    end = F.least(F.format_string("%04d-12-31", F.col("year")), F.lit(window.end))
    return cells.select("latitude", "longitude", year).select(
        "latitude", "longitude", start.alias("start_date"), end.alias("end_date")
    )
