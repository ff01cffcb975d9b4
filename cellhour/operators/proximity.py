"""Events that follow others closely in time and space.

Positions become points on a sphere in space, so neither the 180-degree meridian nor the
poles need care.  Space and time are cut into boxes; an event lies in one box and looks
for earlier ones in every box that its reach touches.  Because time is part of a box, a
crowded place spreads over as many keys as it has hours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellhour.functions.columns import is_number

EARTH_RADIUS_KM = 6371.0
# A box is so many times as long and wide as the reach: fewer boxes to look in, more events in each.
BOX = 4


def usable_position(latitude: str = "latitude", longitude: str = "longitude") -> Column:
    """Whether a position lies on Earth and is not the 0/0 placeholder."""
    lat, lon = F.col(latitude), F.col(longitude)
    inside = is_number(lat) & is_number(lon) & lat.between(-90, 90) & lon.between(-180, 180)
    return F.coalesce(inside & ~((lat == 0) & (lon == 0)), F.lit(False))


def great_circle_km(latitude: Column, longitude: Column, other_latitude: Column, other_longitude: Column) -> Column:
    """Distance on a sphere by the haversine formula, exact also for neighbouring points."""
    half = F.pow(F.sin(F.radians(other_latitude - latitude) / 2), 2) + F.cos(F.radians(latitude)) * F.cos(
        F.radians(other_latitude)
    ) * F.pow(F.sin(F.radians(other_longitude - longitude) / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def followers(cases: DataFrame, minutes: int = 120, km: float = 3.0) -> DataFrame:
    """Cases that happened up to ``minutes`` after and ``km`` from an earlier one.

    ``cases`` has ``case_id``, ``collision_ts``, ``latitude`` and ``longitude``, all usable.
    Returns per such case the latest earlier one (ties: smaller id), how long after and how
    far away it was, and the number of earlier cases in reach.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    time = F.unix_micros("collision_ts") / 60_000_000
    axes = {
        "x": (EARTH_RADIUS_KM * F.cos(lat) * F.cos(lon), km, km),
        "y": (EARTH_RADIUS_KM * F.cos(lat) * F.sin(lon), km, km),
        "z": (EARTH_RADIUS_KM * F.sin(lat), km, km),
        "t": (time, float(minutes), 0.0),
    }
    own, touched = cases, cases
    for axis, (value, back, ahead) in axes.items():
        size = BOX * back
        own = own.withColumn(axis, F.floor(value / size))
        # A millionth more than the reach covers rounding.
        low, high = F.floor((value - back * (1 + 1e-6)) / size), F.floor((value + ahead * (1 + 1e-6)) / size)
        touched = touched.withColumn(axis, F.explode(F.sequence(low, high)))
    earlier = own.select(*axes, *[F.col(c).alias(f"earlier_{c}") for c in ("case_id", "collision_ts", "latitude", "longitude")])
    gap = F.unix_micros("collision_ts") - F.unix_micros("earlier_collision_ts")
    distance = great_circle_km(F.col("latitude"), F.col("longitude"), F.col("earlier_latitude"), F.col("earlier_longitude"))
    pairs = (
        touched.join(earlier, list(axes))
        .withColumn("gap", gap)
        .where((F.col("gap") > 0) & (F.col("gap") <= minutes * 60_000_000))
        .withColumn("distance_km", distance)
        .where(F.col("distance_km") <= km)
    )
    nearest = F.min_by(F.struct("earlier_case_id", "gap", "distance_km"), F.struct("gap", "earlier_case_id"))
    return pairs.groupBy("case_id").agg(nearest.alias("latest"), F.count("*").alias("earlier_cases")).select(
        "case_id",
        F.col("latest.earlier_case_id").alias("primary_case_id"),
        (F.col("latest.gap") / 60_000_000).alias("minutes_after"),
        F.col("latest.distance_km").alias("distance_km"),
        "earlier_cases",
    )
