"""Matching incidents to observations, and the counts built on the match.

Exposure is the number of observed daytime cell-hours; a cell-hour is occupied
when at least one prepared incident falls in it.  Every observation row carries an
``occupied`` flag that says whether such an incident exists, so exposure is
``count(*)`` and the occupied count is ``count_if(occupied)`` over the same grouping,
in one pass over the observations.  This requires one observation per cell-hour,
which decoding and staging guarantee.

The slot is part of every join key, so a cell holding a large share of incidents
still spreads over many shuffle partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellhour.operators.sizing import shuffle_partitions

CELL_SLOT = ["latitude_rounded", "longitude_rounded", "collision_timestamp"]
# Observation columns an enriched incident carries, null when nothing matched.
ENRICH_COLUMNS = ["weather_timestamp", "weather_code", "weather_latitude", "weather_longitude", "weather_category"]


def occupied_cell_hours(incidents: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Distinct (cell, slot[, extra...]) keys of prepared incidents."""
    return incidents.select(*CELL_SLOT, *(extra or [])).distinct()


def _match_condition(observations: DataFrame, keys: DataFrame) -> F.Column:
    return (
        (observations["weather_latitude"] == keys["latitude_rounded"])
        & (observations["weather_longitude"] == keys["longitude_rounded"])
        & (observations["weather_timestamp"] == keys["collision_timestamp"])
    )


def mark_occupied(observations: DataFrame, incidents: DataFrame) -> DataFrame:
    """Observations with a boolean ``occupied``: some incident shares cell and slot.

    Cells and hours compress so well that adaptive execution, which goes by bytes, would
    merge millions of them into one task.  An explicit number of partitions, as many as the
    session sets for shuffles, is kept as it is, and the other side of the join follows it.
    """
    slots = incidents.select(*CELL_SLOT).repartition(shuffle_partitions(incidents.sparkSession), "collision_timestamp")
    in_cell_hour = (
        (F.col("latitude_rounded") == F.col("weather_latitude").outer())
        & (F.col("longitude_rounded") == F.col("weather_longitude").outer())
        & (F.col("collision_timestamp") == F.col("weather_timestamp").outer())
    )
    return observations.withColumn("occupied", slots.where(in_cell_hour).exists())


def occupancy_counts(
    observations: DataFrame, incidents: DataFrame, by: list, min_occupied: int = 0, cells: DataFrame | None = None
) -> DataFrame:
    """Exposure and occupied cell-hours grouped by ``by`` (columns or expressions
    over observation columns).  Groups with fewer than ``min_occupied`` occupied
    cell-hours are dropped.

    With ``cells``, only their observations count.  They are picked from the counts
    per cell, so the observations are shuffled by cell and hour only.
    """
    marked = mark_occupied(observations, incidents)
    place = [] if cells is None else [F.col("weather_latitude").alias("_lat"), F.col("weather_longitude").alias("_lon")]
    counts = marked.groupBy(*place, *by).agg(
        F.count(F.lit(1)).alias("weather_count"),
        F.count_if(F.col("occupied")).alias("accident_count"),
    )
    if cells is not None:
        wanted = cells.select(F.col("latitude_rounded").alias("_cell_lat"), F.col("longitude_rounded").alias("_cell_lon"))
        here = (F.col("_lat") == F.col("_cell_lat")) & (F.col("_lon") == F.col("_cell_lon"))
        groups = counts.columns[2:-2]
        counts = counts.join(wanted, here, "left_semi").groupBy(*groups).agg(
            F.sum("weather_count").alias("weather_count"), F.sum("accident_count").alias("accident_count")
        )
    if min_occupied > 0:
        counts = counts.where(F.col("accident_count") >= min_occupied)
    return counts


def contingency_table(
    observations: DataFrame, incidents: DataFrame, by: list | None = None, cells: DataFrame | None = None
) -> DataFrame:
    """Per category (and ``by`` groups): weather_count, accident_count and
    no_accident_count, for categories with at least one occupied cell-hour."""
    groups = [*(by or []), "weather_category"]
    return (
        occupancy_counts(observations, incidents, groups, min_occupied=1, cells=cells)
        .withColumn("no_accident_count", F.col("weather_count") - F.col("accident_count"))
    )


def contingency_keep_empty(
    observations: DataFrame, incidents: DataFrame, categories: DataFrame, cells: DataFrame | None = None
) -> DataFrame:
    """Contingency table with a row for every category of ``categories``, zeros included."""
    counts = occupancy_counts(observations, incidents, ["weather_category"], cells=cells)
    full = categories.join(counts, "weather_category", "left").select(
        "weather_category",
        F.coalesce("weather_count", F.lit(0)).cast("bigint").alias("weather_count"),
        F.coalesce("accident_count", F.lit(0)).cast("bigint").alias("accident_count"),
    )
    return full.withColumn("no_accident_count", F.col("weather_count") - F.col("accident_count"))


def enrich_incidents(incidents: DataFrame, observations: DataFrame) -> DataFrame:
    """Each prepared incident with the observation of its cell and slot, if any.

    A left outer equi-join on (slot, longitude, latitude); no fallback to a
    neighbouring hour or cell.  Incidents keep their multiplicity.
    """
    joined = incidents.join(observations, _match_condition(observations, incidents), "left")
    return joined.select(*incidents.columns, *ENRICH_COLUMNS)


def cell_hour_counts(enriched: DataFrame) -> DataFrame:
    """Enriched incidents per (slot, cell, category); unmatched ones group under null."""
    return enriched.groupBy("collision_timestamp", "longitude_rounded", "latitude_rounded", "weather_category").agg(
        F.count(F.lit(1)).alias("incidents")
    )


def occupied_counts(cell_hours: DataFrame) -> DataFrame:
    """Occupied cell-hours per category, the unmatched ones under a null category."""
    return cell_hours.groupBy("weather_category").agg(F.count(F.lit(1)).alias("accident_count"))


def exposure_counts(observations: DataFrame) -> DataFrame:
    """Observed cell-hours per category."""
    return observations.groupBy("weather_category").agg(F.count(F.lit(1)).alias("weather_count"))


def category_persistence(observations: DataFrame) -> DataFrame:
    """Per category: the pairs (hour h, hour h + 1) of the same cell, and how
    many of them keep the category.

    A pair counts once per pair of observation rows, as an inner join of the
    observations with themselves on (cell, hour + 1) would count it.  Instead
    of that join, which would build the observations twice, one pass counts
    rows per (cell, hour, category), emits each count under its own hour and
    under the hour before, and groups on (cell, hour): a group holds at most
    two entries per category, so its size is set by the taxonomy whatever the
    data, and a busy cell spreads over its hours.
    """
    cell = ["weather_latitude", "weather_longitude"]
    counted = observations.groupBy(*cell, "weather_timestamp", "weather_category").agg(
        F.count(F.lit(1)).alias("n")
    )
    entry = F.struct(F.col("weather_category").alias("category"), F.col("n").alias("n"))
    roles = counted.select(
        *cell,
        entry.alias("entry"),
        F.explode(
            F.array(
                F.struct(F.lit(True).alias("current"), F.col("weather_timestamp").alias("hour")),
                F.struct(
                    F.lit(False).alias("current"),
                    (F.col("weather_timestamp") - F.expr("INTERVAL 1 HOUR")).alias("hour"),
                ),
            )
        ).alias("role"),
    )
    current = F.col("role.current")
    pairs = roles.groupBy(*cell, F.col("role.hour").alias("hour")).agg(
        F.collect_list(F.when(current, F.col("entry"))).alias("current"),
        F.collect_list(F.when(~current, F.col("entry"))).alias("following"),
        F.sum(F.when(~current, F.col("entry.n"))).alias("following_rows"),
    )
    per_category = pairs.where(F.col("following_rows").isNotNull()).select(
        "following", "following_rows", F.explode("current").alias("c")
    )
    same = F.aggregate(
        F.filter("following", lambda x: x["category"] == F.col("c.category")),
        F.lit(0).cast("long"),
        lambda acc, x: acc + x["n"],
    )
    counts = per_category.groupBy(F.col("c.category").alias("weather_category")).agg(
        F.sum(F.col("c.n") * F.col("following_rows")).alias("transitions"),
        F.sum(F.col("c.n") * same).alias("persisting"),
    )
    return counts.withColumn("persistence", F.col("persisting") / F.col("transitions"))


def contingency_per_incident_group(observations: DataFrame, incidents: DataFrame, group: str) -> DataFrame:
    """Contingency table per value of the incident column ``group`` (a county,
    say; values must not be null): a group's exposure is the observations of
    the cells where it has an incident, and a cell-hour is occupied for it when
    one of its incidents falls there.  Categories without an occupied cell-hour
    are left out.

    One pass over the observations: each row takes the set of groups with an
    incident in its cell-hour (at most the number of groups, from an equi-join
    on (cell, slot) that spreads a busy cell over its hours), and one count per
    (cell, category, entry) holds the exposure (the null entry) and the
    occupancy of every group.  Only that table, at most cells x categories x
    (1 + groups) rows, meets the (cell, group) pairs.
    """
    cell = ["latitude_rounded", "longitude_rounded"]
    keys = occupied_cell_hours(incidents, [group]).groupBy(*CELL_SLOT).agg(F.collect_set(group).alias("_groups"))
    marked = observations.join(keys, _match_condition(observations, keys), "left")
    group_type = incidents.schema[group].dataType
    entries = F.concat(
        F.array(F.lit(None).cast(group_type)),
        F.coalesce(F.col("_groups"), F.array().cast(T.ArrayType(group_type))),
    )
    per_cell = marked.select(
        F.col("weather_latitude").alias(cell[0]),
        F.col("weather_longitude").alias(cell[1]),
        "weather_category",
        F.explode(entries).alias("_entry"),
    ).groupBy(*cell, "weather_category", "_entry").agg(F.count(F.lit(1)).alias("_n"))
    group_cells = incidents.select(*cell, group).distinct()
    counts = (
        per_cell.join(group_cells, cell)
        .where(F.col("_entry").isNull() | (F.col("_entry") == F.col(group)))
        .groupBy(group, "weather_category")
        .agg(
            F.sum(F.when(F.col("_entry").isNull(), F.col("_n"))).alias("weather_count"),
            F.coalesce(F.sum(F.when(F.col("_entry").isNotNull(), F.col("_n"))), F.lit(0)).alias("accident_count"),
        )
    )
    return counts.where(F.col("accident_count") > 0).withColumn(
        "no_accident_count", F.col("weather_count") - F.col("accident_count")
    )
