"""Jobs that show what the analysis loses or assumes: where collision rows end up, how well
the weather sources agree, which collisions are not independent, and changes in reporting."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellhour.functions.text import road_name
from cellhour.operators import exposure as ex
from cellhour.operators import history as hist
from cellhour.operators import incidents as inc
from cellhour.operators import observations as obs
from cellhour.operators.change_points import best_division
from cellhour.operators.proximity import followers, usable_position
from cellhour.operators.taxonomy import OTHER, categorize
from cellhour.plans.collisions import LATEST_REPORTS_SQL, PREPARED_INCIDENTS_SQL, STRICT_PARSE_SQL
from cellhour.plans.inputs import AnalysisInputs
from cellhour.plans.weather import COARSE_LOOKUP_SQL, DECODED_OBSERVATIONS_SQL, FEED_CURRENT_SQL
from cellhour.settings import AnalysisWindow, use_utc
from cellhour.sources.tables import SourceTables

CELL = ["latitude_rounded", "longitude_rounded"]


def collision_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reporting agency, how many collision rows reach the contingency table, and at
    which step the others are lost.

    Rows are first counted per agency, cell-hour and failed rule; only these counts meet
    the observations, each cell-hour once.
    """
    inputs = AnalysisInputs(spark, data_dir)
    tagged = inc.with_rejection(inputs.tables.collisions, inputs.window, inputs.hours)
    prepared = F.col("reason").isNull()
    slot = {
        "weather_latitude": inc.grid_snap(F.col("latitude")),
        "weather_longitude": inc.grid_snap(F.col("longitude")),
        "weather_timestamp": inc.nearest_hour(F.col("collision_ts")),
    }
    counts = (
        tagged.select(
            "jurisdiction", "reason", "reported_at", "case_id", *[F.when(prepared, v).alias(c) for c, v in slot.items()]
        )
        .groupBy("jurisdiction", "reason", *slot)
        .agg(F.count("*").alias("n"), F.min(F.struct("reported_at", "case_id", "jurisdiction")).alias("first"))
    )
    observed = categorize(inputs.decoded, inputs.lookup).withColumn("seen", F.lit(True))
    late = F.hour("weather_timestamp") > inputs.hours[1]
    lost = (
        F.when(~prepared, F.col("reason"))
        .when(late, F.lit("after_last_slot"))
        .when(F.col("seen").isNull(), F.lit("no_observation"))
        .when(F.col("weather_category") == OTHER, F.lit("unplaced_code"))
    )
    placed = counts.join(observed, list(slot), "left").withColumn("lost", lost)
    # A cell-hour has one row per agency here; lost rows of other hours are not compared.
    cell_hour = Window.partitionBy(*slot)
    is_first = F.col("first") == F.min("first").over(cell_hour)
    found = placed.where("lost IS NULL").select("jurisdiction", "n", is_first.cast("bigint").alias("counted"))
    outcomes = F.array(
        F.struct(F.lit("counted").alias("outcome"), F.col("counted").alias("rows")),
        F.struct(F.lit("same_cell_hour").alias("outcome"), (F.col("n") - F.col("counted")).alias("rows")),
    )
    kept = found.select("jurisdiction", F.inline(outcomes)).where("rows > 0")
    return (
        placed.where("lost IS NOT NULL")
        .select("jurisdiction", F.col("lost").alias("outcome"), F.col("n").alias("rows"))
        .unionAll(kept)
        .groupBy("jurisdiction", "outcome")
        .agg(F.sum("rows").alias("collision_rows"))
    )


def weather_source_agreement(
    spark: SparkSession, data_dir: str, window: AnalysisWindow = AnalysisWindow("2019-01-01", "2019-12-31")
) -> DataFrame:
    """Cell-hours by the category each weather source gives them, also where only one has the hour.

    The feed is fresher than the archive; it can replace it if the two mostly agree.
    """
    inputs = AnalysisInputs(spark, data_dir, window=window)
    feed = hist.weather_hourly_current(inputs.tables.weather_hourly).select(
        F.col("latitude").alias("weather_latitude"), F.col("longitude").alias("weather_longitude"), "weather_timestamp", "weather_code"
    )
    sides = []
    for name, rows in (("archive", inputs.decoded), ("feed", feed)):
        in_window = rows.where(obs.in_window(F.to_date("weather_timestamp"), inputs.window))
        sides.append(in_window.select(*obs.CELL_HOUR, F.struct(F.col("weather_code").alias("code")).alias(name)))
    cell = obs.CELL_HOUR[:2]
    # Few code pairs per cell are left to be put into categories.
    pairs = sides[0].join(sides[1], obs.CELL_HOUR, "full").groupBy(*cell, "archive", "feed").agg(F.count("*").alias("hours"))
    pairs = pairs.withColumn("same", F.when(F.col("archive.code") == F.col("feed.code"), F.col("hours")).otherwise(0))
    for side in ("archive", "feed"):
        code, category = F.col(f"{side}.code"), F.col("weather_category")
        named = categorize(pairs.withColumn("_code", code), inputs.lookup, code="_code")
        kind = F.when(F.col(side).isNull(), "absent").when(F.col("_code").isNull(), "unreported").otherwise(category)
        pairs = named.withColumn(f"{side}_category", kind).drop("_code", "weather_category")
    per_cell = pairs.groupBy("archive_category", "feed_category", *cell).agg(F.sum("hours").alias("hours"), F.sum("same").alias("same"))
    return per_cell.groupBy("archive_category", "feed_category").agg(
        F.sum("hours").alias("cell_hours"), F.count("*").alias("cells"), F.sum("same").alias("same_code")
    )


def secondary_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current cases up to two hours after and three kilometres from an earlier case.

    The tests treat collisions as independent; a queue behind one that causes the next
    breaks that assumption.
    """
    use_utc(spark)
    current = hist.collisions_current(SourceTables(spark, data_dir).collisions.select(
        "case_id", "collision_date", "collision_time", "latitude", "longitude", "reported_at"
    ))
    cases = inc.with_parsed_time(current).where(F.col("collision_ts").isNotNull() & usable_position())
    return followers(cases.select("case_id", "collision_ts", "latitude", "longitude"))


def last_known_weather(spark: SparkSession, data_dir: str, max_age_hours: int = 3) -> DataFrame:
    """Each prepared incident with the latest weather of its cell, at most ``max_age_hours`` old.

    The distinct cell-hours of incidents look for each permitted age at once, so this is an
    equality join that spreads a busy cell over its hours.
    """
    inputs = AnalysisInputs(spark, data_dir)
    listed = categorize(inputs.decoded, inputs.lookup, other=None)
    age = F.explode(F.sequence(F.lit(0), F.lit(max_age_hours))).alias("age_hours")
    wanted = ex.occupied_cell_hours(inputs.incidents).select("*", age)
    time = F.timestamp_add("HOUR", -F.col("age_hours"), F.col("collision_timestamp"))
    wanted = wanted.select(
        "*", F.col(CELL[0]).alias("weather_latitude"), F.col(CELL[1]).alias("weather_longitude"), time.alias("weather_timestamp")
    )
    weather = ["weather_timestamp", "weather_code", "weather_category", "age_hours"]
    latest = (
        wanted.join(listed, obs.CELL_HOUR)
        .groupBy(*ex.CELL_SLOT)
        .agg(F.min_by(F.struct(*weather), "age_hours").alias("latest"))
        .select(*ex.CELL_SLOT, "latest.*")
    )
    return inputs.incidents.join(latest, ex.CELL_SLOT, "left").select("case_id", "collision_timestamp", *CELL, *weather)


def collision_rate_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of months in which a cell's number of cases stayed at one level.

    Counts are compared with the cell's own average for the season.  A lasting change in
    level is more often a change in reporting than in driving.
    """
    use_utc(spark)
    current = hist.collisions_current(SourceTables(spark, data_dir).collisions)
    incidents = inc.prepare_incidents(current)
    month = (F.year("collision_date") - 2010) * 12 + F.month("collision_date") - 1
    monthly = incidents.groupBy(*CELL, month.alias("month")).agg(F.count("*").alias("n"))

    def divide(months: pd.DataFrame) -> pd.DataFrame:
        counts = np.bincount(months["month"], months["n"], 120)
        expected = np.tile(counts.reshape(10, 12).mean(axis=0), 10)
        starts = best_division(counts, expected)
        ends = [*starts[1:], len(counts)]
        cases = np.add.reduceat(counts, starts)
        normal = np.add.reduceat(expected, starts)
        return pd.DataFrame(
            {
                CELL[0]: months[CELL[0]].iloc[0],
                CELL[1]: months[CELL[1]].iloc[0],
                "first": starts,
                "last": [end - 1 for end in ends],
                "cases": cases.astype(np.int64),
                "level": np.divide(cases, normal, out=np.full(len(cases), np.nan), where=normal > 0),
            }
        )

    # A cell has 120 months at most.
    found = monthly.groupBy(*CELL).applyInPandas(
        divide, "latitude_rounded double, longitude_rounded double, first int, last int, cases bigint, level double"
    )
    start = F.lit("2010-01-01").cast("date")
    return found.select(
        *CELL,
        F.add_months(start, F.col("first")).alias("first_month"),
        F.add_months(start, F.col("last")).alias("last_month"),
        "cases",
        F.nanvl("level", F.lit(None).cast("double")).alias("level"),
    )


def cell_recovery(
    spark: SparkSession, data_dir: str, least_cases: int = 5, least_share: float = 0.9
) -> DataFrame:
    """The grid cell of cases without a usable position, where their agency's located cases
    on the same road (or, with too few of those, all its located cases) lie almost all in one.

    Located cases are counted per agency, road and cell before anything is joined, so busy
    roads and agencies meet the other cases as one row each.
    """
    use_utc(spark)
    current = hist.collisions_current(SourceTables(spark, data_dir).collisions)
    located = usable_position()
    cell = F.struct(*[inc.grid_snap(F.col(c)).alias(n) for c, n in zip(("latitude", "longitude"), CELL)]).alias("cell")
    by_name = current.where(located).groupBy("jurisdiction", "primary_road", cell).agg(F.count("*").alias("n"))
    by_road = by_name.groupBy("jurisdiction", road_name(F.col("primary_road")).alias("road"), "cell").agg(F.sum("n").alias("n"))

    def evidence(counts: DataFrame, keys: list[str]) -> DataFrame:
        most = F.max(F.struct("n", "cell")).alias("most")
        return counts.groupBy(*keys).agg(F.struct(F.sum("n").alias("cases"), most).alias("_".join(["of", keys[-1]])))

    of_road = evidence(by_road.where("road IS NOT NULL"), ["jurisdiction", "road"])
    of_agency = evidence(by_road.groupBy("jurisdiction", "cell").agg(F.sum("n").alias("n")), ["jurisdiction"])
    lost = current.where(~located).select("case_id", "jurisdiction", road_name(F.col("primary_road")).alias("road"))
    known = lost.join(of_road, ["jurisdiction", "road"], "left").join(of_agency, "jurisdiction", "left")
    on_road = F.coalesce(F.col("of_road.cases") >= least_cases, F.lit(False))
    judged = known.select(
        "case_id",
        F.when(on_road, "road").otherwise("agency").alias("basis"),
        F.when(on_road, F.col("of_road")).otherwise(F.col("of_jurisdiction")).alias("found"),
    ).select(
        "case_id", "basis", F.coalesce("found.cases", F.lit(0)).alias("located_cases"),
        (F.col("found.most.n") / F.col("found.cases")).alias("share"), F.col("found.most.cell").alias("cell"),
    )
    sure = (F.col("located_cases") >= least_cases) & (F.col("share") >= least_share)
    return judged.select(
        "case_id", *[F.when(sure, F.col(f"cell.{c}")).alias(c) for c in CELL], "basis", "located_cases", "share"
    )


# DuckDB statements (tables as views under their own names) stating what the jobs above
# return; tests compare each job with its statement.

ATTRITION_SQL = f"""
WITH rows AS (
  SELECT jurisdiction, reported_at, case_id, CAST(round(latitude) AS DOUBLE) + 0.0 AS lat,
         CAST(round(longitude) AS DOUBLE) + 0.0 AS lon, date_trunc('hour', collision_ts + INTERVAL 30 MINUTE) AS ts,
         CASE WHEN collision_day IS NULL THEN 'bad_date'
              WHEN collision_day NOT BETWEEN DATE '2010-01-01' AND DATE '2019-12-31' THEN 'outside_window'
              WHEN collision_ts IS NULL THEN 'bad_time'
              WHEN hour(collision_ts) NOT BETWEEN 7 AND 16 THEN 'outside_hours'
              WHEN latitude IS NULL OR isnan(latitude) OR longitude IS NULL OR isnan(longitude)
              THEN 'missing_coordinates'
              WHEN hour(collision_ts + INTERVAL 30 MINUTE) = 17 THEN 'after_last_slot' END AS lost
  FROM ({STRICT_PARSE_SQL})),
met AS (
  SELECT r.*, CASE WHEN r.lost IS NOT NULL THEN r.lost
                   WHEN o.weather_timestamp IS NULL THEN 'no_observation'
                   WHEN l.weather_category IS NULL THEN 'unplaced_code' END AS outcome
  FROM rows r
  LEFT JOIN ({DECODED_OBSERVATIONS_SQL}) o
    ON r.lost IS NULL AND o.weather_latitude = lat AND o.weather_longitude = lon AND o.weather_timestamp = ts
  LEFT JOIN ({COARSE_LOOKUP_SQL}) l USING (weather_code)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY outcome IS NULL, lat, lon, ts ORDER BY reported_at, case_id) AS place FROM met)
SELECT jurisdiction, coalesce(outcome, CASE WHEN place = 1 THEN 'counted' ELSE 'same_cell_hour' END) AS outcome,
       count(*) AS collision_rows
FROM ranked GROUP BY ALL
"""

SOURCE_AGREEMENT_SQL = f"""
WITH a AS (SELECT weather_latitude AS lat, weather_longitude AS lon, weather_timestamp AS ts, weather_code AS a_code, 1 AS a_seen
           FROM ({DECODED_OBSERVATIONS_SQL}) WHERE year(weather_timestamp) = 2019),
f AS (SELECT latitude AS lat, longitude AS lon, weather_timestamp AS ts, weather_code AS f_code, 1 AS f_seen
      FROM ({FEED_CURRENT_SQL}) WHERE year(weather_timestamp) = 2019),
l AS ({COARSE_LOOKUP_SQL}),
named AS (
  SELECT lat, lon, a_code = f_code AS same,
         CASE WHEN a_seen IS NULL THEN 'absent' WHEN a_code IS NULL THEN 'unreported'
              ELSE coalesce(la.weather_category, 'other') END AS archive_category,
         CASE WHEN f_seen IS NULL THEN 'absent' WHEN f_code IS NULL THEN 'unreported'
              ELSE coalesce(lf.weather_category, 'other') END AS feed_category
  FROM a FULL JOIN f USING (lat, lon, ts)
  LEFT JOIN l la ON la.weather_code = a_code LEFT JOIN l lf ON lf.weather_code = f_code)
SELECT archive_category, feed_category, count(*) AS cell_hours, count(DISTINCT (lat, lon)) AS cells,
       count(*) FILTER (WHERE same) AS same_code
FROM named GROUP BY ALL
"""

SECONDARY_COLLISIONS_SQL = f"""
WITH collisions AS ({LATEST_REPORTS_SQL}),
c AS (SELECT case_id, collision_ts AS ts, latitude AS lat, longitude AS lon FROM ({STRICT_PARSE_SQL})
      WHERE collision_ts IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
        AND NOT (latitude = 0 AND longitude = 0)),
pairs AS (
  SELECT b.case_id, a.case_id AS primary_case_id, epoch_us(b.ts) - epoch_us(a.ts) AS gap,
         2 * 6371 * asin(sqrt(least(1, pow(sin(radians(b.lat - a.lat) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS distance_km
  FROM c b JOIN c a ON a.ts < b.ts AND a.ts >= b.ts - INTERVAL 120 MINUTE),
near AS (SELECT *, count(*) OVER (PARTITION BY case_id) AS earlier_cases,
                row_number() OVER (PARTITION BY case_id ORDER BY gap, primary_case_id) AS place
         FROM pairs WHERE distance_km <= 3)
SELECT case_id, primary_case_id, gap / 60000000 AS minutes_after, distance_km, earlier_cases FROM near WHERE place = 1
"""

LAST_KNOWN_WEATHER_SQL = f"""
WITH o AS (SELECT * FROM ({DECODED_OBSERVATIONS_SQL}) JOIN ({COARSE_LOOKUP_SQL}) USING (weather_code)),
k AS (SELECT DISTINCT latitude_rounded AS lat, longitude_rounded AS lon, collision_timestamp AS ts FROM ({PREPARED_INCIDENTS_SQL})),
latest AS (SELECT k.*, o.weather_timestamp, o.weather_code, o.weather_category,
                  row_number() OVER (PARTITION BY lat, lon, ts ORDER BY o.weather_timestamp DESC) AS place
           FROM k JOIN o ON o.weather_latitude = lat AND o.weather_longitude = lon
                        AND o.weather_timestamp BETWEEN ts - INTERVAL 3 HOUR AND ts)
SELECT i.case_id, i.collision_timestamp, i.latitude_rounded, i.longitude_rounded,
       weather_timestamp, weather_code, weather_category,
       CAST(date_diff('hour', weather_timestamp, i.collision_timestamp) AS INTEGER) AS age_hours
FROM ({PREPARED_INCIDENTS_SQL}) i LEFT JOIN latest l
  ON l.place = 1 AND l.lat = i.latitude_rounded AND l.lon = i.longitude_rounded AND l.ts = i.collision_timestamp
"""

CELL_RECOVERY_SQL = f"""
WITH cases AS (
  SELECT case_id, jurisdiction, trim(regexp_replace(lower(nfc_normalize(primary_road)), '\\s+', ' ', 'g')) AS road,
         CAST(round(latitude) AS DOUBLE) + 0.0 AS lat, CAST(round(longitude) AS DOUBLE) + 0.0 AS lon,
         coalesce(NOT isnan(latitude) AND NOT isnan(longitude) AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
                  AND NOT (latitude = 0 AND longitude = 0), false) AS located
  FROM ({LATEST_REPORTS_SQL})),
per_road AS (
  SELECT jurisdiction, road, sum(n) AS cases, max(n) AS most, arg_max(lat, n) AS lat, arg_max(lon, n) AS lon
  FROM (SELECT jurisdiction, road, lat, lon, count(*) AS n FROM cases WHERE located GROUP BY ALL) GROUP BY ALL),
per_agency AS (
  SELECT jurisdiction, sum(n) AS cases, max(n) AS most, arg_max(lat, n) AS lat, arg_max(lon, n) AS lon
  FROM (SELECT jurisdiction, lat, lon, count(*) AS n FROM cases WHERE located GROUP BY ALL) GROUP BY ALL),
judged AS (
  SELECT c.case_id, CASE WHEN r.cases >= 5 THEN 'road' ELSE 'agency' END AS basis,
         CASE WHEN r.cases >= 5 THEN r ELSE NULL END AS r, a
  FROM cases c LEFT JOIN per_road r ON r.jurisdiction = c.jurisdiction AND r.road = c.road
  LEFT JOIN per_agency a ON a.jurisdiction = c.jurisdiction WHERE NOT c.located),
found AS (
  SELECT case_id, basis, CAST(coalesce(r.cases, a.cases, 0) AS BIGINT) AS located_cases,
         coalesce(r.most, a.most) / coalesce(r.cases, a.cases) AS share, coalesce(r.lat, a.lat) AS lat, coalesce(r.lon, a.lon) AS lon
  FROM judged)
SELECT case_id, CASE WHEN located_cases >= 5 AND share >= 0.9 THEN lat END AS latitude_rounded,
       CASE WHEN located_cases >= 5 AND share >= 0.9 THEN lon END AS longitude_rounded, basis, located_cases, share
FROM found
"""
