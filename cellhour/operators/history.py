"""Current state and history of sources delivered as append-only logs.

Collision reports arrive as revisions and exact repeats; the hourly weather feed
delivers corrections and duplicate records.  "Current" means the latest version
per key.  Latest-per-key uses ``max_by`` in an aggregate that combines
map-side before the shuffle (sort-based, as the kept row holds strings),
instead of ranking every row in a window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellhour.functions.columns import hours_between

CELL_HOUR = ["latitude", "longitude", "weather_timestamp"]


def latest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple."""
    values = [c for c in df.columns if c not in keys]
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*values), F.struct(*order)).alias("_row"))
    return latest.select(*keys, "_row.*").select(*df.columns)


def collisions_current(collisions: DataFrame) -> DataFrame:
    """Latest report per case; rows equal in (case_id, reported_at) are copies."""
    return latest_per_key(collisions, ["case_id"], ["reported_at"])


def collision_revision_log(collisions: DataFrame) -> DataFrame:
    """Cases with two or more distinct rows, and what the last version changed.

    The input is repartitioned by case once; both the row-level distinct and the
    per-case aggregate then run on that partitioning without another shuffle.
    """
    versions = collisions.repartition("case_id").distinct()
    first = F.min_by(F.struct("collision_severity", "latitude"), "reported_at")
    last = F.max_by(F.struct("collision_severity", "latitude"), "reported_at")
    per_case = versions.groupBy("case_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("reported_at").alias("first_reported_at"),
        F.max("reported_at").alias("last_reported_at"),
        first.alias("_first"),
        last.alias("_last"),
    )
    return per_case.where(F.col("versions") >= 2).select(
        "case_id",
        "versions",
        "first_reported_at",
        "last_reported_at",
        (~F.col("_first.collision_severity").eqNullSafe(F.col("_last.collision_severity"))).alias("severity_changed"),
        (~F.col("_first.latitude").eqNullSafe(F.col("_last.latitude"))).alias("latitude_changed"),
    )


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Distinct rows occurring two or more times (null equals null, NaN equals NaN)."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def weather_hourly_current(feed: DataFrame) -> DataFrame:
    """One row per cell-hour: the record with the latest ingested_at, ties by larger obs_id."""
    latest = feed.groupBy(*CELL_HOUR).agg(
        F.max_by(F.struct("weather_code", "obs_id", "ingested_at"), F.struct("ingested_at", "obs_id")).alias("_r")
    )
    return latest.select(*CELL_HOUR, "_r.weather_code", "_r.obs_id", "_r.ingested_at")


def observation_gaps(feed: DataFrame, start: str = "2019-01-01 00:00:00", end: str = "2019-12-31 23:00:00") -> DataFrame:
    """Cell-hours from ``start`` to ``end`` with no delivered record.

    The expected hours of each cell are generated per cell on the executors
    (one array of hours per cell, exploded) and anti-joined with the delivered
    cell-hours; nothing passes through the driver.
    """
    cells = feed.select("latitude", "longitude").distinct()
    hours = F.explode(
        F.sequence(F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp"), F.expr("INTERVAL 1 HOUR"))
    ).alias("weather_timestamp")
    expected = cells.select("latitude", "longitude", hours)
    delivered = feed.select(*CELL_HOUR).distinct()
    return expected.join(delivered, CELL_HOUR, "left_anti")


def observation_conflicts(feed: DataFrame) -> DataFrame:
    """Cell-hours whose records disagree on the code (null counts as a value),
    with the code of the current record."""
    records = feed.dropDuplicates(["obs_id"])
    grouped = records.groupBy(*CELL_HOUR).agg(
        F.count(F.lit(1)).alias("records"),
        # count_distinct skips null, so a null code is counted separately.
        (F.count_distinct("weather_code") + F.max(F.col("weather_code").isNull().cast("int"))).alias("codes"),
        F.max_by("weather_code", F.struct("ingested_at", "obs_id")).alias("current_code"),
    )
    return grouped.where(F.col("codes") >= 2)


def late_observations(feed: DataFrame, max_delay_hours: float = 24.0) -> DataFrame:
    """Records that arrived more than ``max_delay_hours`` after their hour."""
    delay = hours_between(F.col("ingested_at"), F.col("weather_timestamp"))
    return (
        feed.withColumn("delay_hours", delay)
        .where(F.col("delay_hours") > F.lit(max_delay_hours))
        .dropDuplicates(["obs_id"])
        .select("obs_id", "latitude", "longitude", "weather_timestamp", "ingested_at", "delay_hours")
    )
