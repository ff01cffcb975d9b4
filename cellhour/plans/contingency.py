"""Jobs that count exposure and occupied cell-hours, per category and per stratum.

Each job takes the session and a folder of source tables and returns a lazy
DataFrame; the whole-job variant also stages its intermediate tables and writes
the contingency table as CSV.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellhour.functions.columns import clean_label
from cellhour.operators import exposure as ex
from cellhour.operators.history import weather_hourly_current
from cellhour.operators import observations as obs
from cellhour.operators.taxonomy import taxonomy_categories
from cellhour.plans.collisions import PREPARED_INCIDENTS_SQL, PREPARED_ROWS_SQL, prepared_rows_sql
from cellhour.plans.inputs import AnalysisInputs
from cellhour.plans.staging import stage_observations, stage_fetch_failures
from cellhour.settings import AnalysisWindow, fresh_folder
from cellhour.sources.csv_table import read_csv_table, write_csv_table
from cellhour.plans.weather import (
    DECODED_OBSERVATIONS_SQL,
    FEED_CURRENT_SQL,
    PREPARED_OBSERVATIONS_SQL,
    taxonomy_lookup_sql,
)
from cellhour.sources.tables import CONTINGENCY_SCHEMA

CONTINGENCY_COLUMNS = ["weather_category", "weather_count", "accident_count", "no_accident_count"]


def contingency(inputs: AnalysisInputs) -> DataFrame:
    return ex.contingency_table(inputs.observed, inputs.incidents, cells=inputs.cells).select(*CONTINGENCY_COLUMNS)


def run_contingency_job(spark: SparkSession, data_dir: str, output: str, taxonomy: str = "coarse") -> DataFrame:
    """The whole job, from raw collisions and raw weather responses.

    1. Decode every weather response once and stage the observations as a
       table partitioned by year (one row per cell-hour).
    2. Record requests that never produced a usable response as rows.
    3. Count exposure and occupied cell-hours per category from the staged
       observations and write the table as CSV with a header, replacing any
       earlier one.

    Returns the contingency table read back from ``output``.
    """
    inputs = AnalysisInputs(spark, data_dir, taxonomy=taxonomy)
    staged = stage_observations(spark, inputs.tables.weather_responses, f"{output}/observations")
    stage_fetch_failures(inputs.tables.weather_responses, f"{output}/fetch_failures")
    table = ex.contingency_table(inputs.everywhere(staged), inputs.incidents, cells=inputs.cells).select(*CONTINGENCY_COLUMNS)
    write_csv_table(table.repartition(1), f"{output}/contingency")
    return read_csv_table(spark, f"{output}/contingency", CONTINGENCY_SCHEMA)


def incident_weather_contingency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per weather category: observed daytime cell-hours and those with a collision."""
    return run_contingency_job(spark, data_dir, fresh_folder(spark, "contingency"))


def contingency_keep_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contingency table with every taxonomy category, zero counts included."""
    inputs = AnalysisInputs(spark, data_dir)
    categories = taxonomy_categories(inputs.tables.code_taxonomy, inputs.taxonomy)
    return ex.contingency_keep_empty(inputs.observed, inputs.incidents, categories, cells=inputs.cells).select(*CONTINGENCY_COLUMNS)


def contingency_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contingency table per calendar year of the cell-hour."""
    inputs = AnalysisInputs(spark, data_dir)
    year = F.year("weather_timestamp").alias("year")
    return ex.contingency_table(inputs.observed, inputs.incidents, by=[year], cells=inputs.cells).select("year", *CONTINGENCY_COLUMNS)


def cell_contingency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contingency counts per grid cell and category, zero occupied included."""
    inputs = AnalysisInputs(spark, data_dir)
    by = [
        F.col("weather_latitude").alias("latitude_rounded"),
        F.col("weather_longitude").alias("longitude_rounded"),
        "weather_category",
    ]
    counts = ex.occupancy_counts(inputs.observed, inputs.incidents, by, cells=inputs.cells)
    return counts.withColumn("no_accident_count", F.col("weather_count") - F.col("accident_count"))


def top_cells_by_rate(spark: SparkSession, data_dir: str, min_exposure: int = 1000, k: int = 20) -> DataFrame:
    """The ``k`` cells with the highest occupied share among cells with at least
    ``min_exposure`` observed cell-hours."""
    inputs = AnalysisInputs(spark, data_dir)
    by = [F.col("weather_latitude").alias("latitude_rounded"), F.col("weather_longitude").alias("longitude_rounded")]
    per_cell = ex.occupancy_counts(inputs.observed, inputs.incidents, by, cells=inputs.cells)
    ranked = (
        per_cell.where(F.col("weather_count") >= min_exposure)
        .withColumn("accident_rate", F.col("accident_count") / F.col("weather_count"))
        .orderBy(F.desc("accident_rate"), "latitude_rounded", "longitude_rounded")
        .limit(k)
    )
    order = Window.orderBy(F.desc("accident_rate"), "latitude_rounded", "longitude_rounded")
    return ranked.select(
        F.row_number().over(order).cast("int").alias("rank"),
        "latitude_rounded",
        "longitude_rounded",
        "weather_count",
        "accident_count",
        "accident_rate",
    )


def monthly_weather_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exposure and occupied cell-hours per calendar month and category."""
    inputs = AnalysisInputs(spark, data_dir)
    month = F.trunc(F.to_date("weather_timestamp"), "month").alias("month")
    return ex.occupancy_counts(inputs.observed, inputs.incidents, [month, "weather_category"], cells=inputs.cells)


def rates_by_hour_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occupied share per hour of day and category."""
    inputs = AnalysisInputs(spark, data_dir)
    hour = F.hour("weather_timestamp").alias("hour")
    counts = ex.occupancy_counts(inputs.observed, inputs.incidents, [hour, "weather_category"], cells=inputs.cells)
    return counts.withColumn("accident_rate", F.col("accident_count") / F.col("weather_count"))


def weather_code_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exposure and occupied cell-hours per listed weather code."""
    inputs = AnalysisInputs(spark, data_dir)
    return ex.occupancy_counts(inputs.observed, inputs.incidents, ["weather_code", "weather_category"], cells=inputs.cells)


def rates_alcohol_involved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of cell-hours holding an alcohol-involved collision, per category."""
    inputs = AnalysisInputs(spark, data_dir)
    alcohol = inputs.incidents_keeping(["alcohol_involved"]).where(F.col("alcohol_involved") == 1)
    counts = ex.occupancy_counts(inputs.observed, alcohol, ["weather_category"], cells=inputs.cells)
    return counts.withColumn("accident_rate", F.col("accident_count") / F.col("weather_count"))


def _rates_by_incident_column(inputs: AnalysisInputs, source: str, key: Column) -> DataFrame:
    """Share of cell-hours holding a collision with each value of ``key`` (an
    expression over the incident column ``source``), per category.

    A cell-hour can count for several values.  Occupied keys carry the value,
    so the match is one equi-join on (cell, slot) against distinct
    (cell, slot, value) keys, grouped by (value, category); a cell-hour meets
    at most one key per distinct value, whatever the number of incidents.
    """
    incidents = inputs.incidents_keeping([source]).select(*ex.CELL_SLOT, key)
    value = incidents.columns[-1]
    keys = incidents.distinct()
    observations = inputs.observations
    occupied = (
        observations.join(
            keys,
            (observations["weather_latitude"] == keys["latitude_rounded"])
            & (observations["weather_longitude"] == keys["longitude_rounded"])
            & (observations["weather_timestamp"] == keys["collision_timestamp"]),
        )
        .groupBy(value, "weather_category")
        .agg(F.count(F.lit(1)).alias("accident_count"))
    )
    exposure = ex.exposure_counts(observations)
    return (
        occupied.join(exposure, "weather_category")
        .select(value, "weather_category", "weather_count", "accident_count")
        .withColumn("accident_rate", F.col("accident_count") / F.col("weather_count"))
    )


def rates_by_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of cell-hours holding a collision of each severity, per category;
    a missing severity counts as ``unknown``."""
    severity = F.coalesce(F.lower(F.trim("collision_severity")), F.lit("unknown")).alias("severity")
    return _rates_by_incident_column(AnalysisInputs(spark, data_dir), "collision_severity", severity)


def rates_by_party_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of cell-hours holding a collision with a given number of parties,
    per category; collisions without a party count form their own group."""
    parties = F.col("party_count").alias("party_count")
    return _rates_by_incident_column(AnalysisInputs(spark, data_dir), "party_count", parties)


def contingency_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contingency table per county of the collision: each county's incidents
    against the weather of the cells where it has incidents.  County labels are
    trimmed and lower-cased; a missing county is ``unknown``."""
    inputs = AnalysisInputs(spark, data_dir)
    incidents = inputs.incidents_keeping(["county_location"]).withColumn(
        "county", clean_label(F.col("county_location"))
    )
    return ex.contingency_per_incident_group(inputs.observations, incidents, "county")


def cell_wet_dry_ratio(
    spark: SparkSession, data_dir: str, wet: str = "precipitation", dry: str = "no precipitation"
) -> DataFrame:
    """Per cell, occupied share in precipitation hours over that in dry hours."""
    inputs = AnalysisInputs(spark, data_dir, taxonomy="binary")
    by = [F.col("weather_latitude").alias("latitude_rounded"), F.col("weather_longitude").alias("longitude_rounded")]
    marked = ex.mark_occupied(inputs.observations, inputs.incidents)

    def rate(category: str) -> F.Column:
        is_cat = F.col("weather_category") == F.lit(category)
        return F.try_divide(
            F.count_if(is_cat & F.col("occupied")).cast("double"), F.count_if(is_cat).cast("double")
        )

    per_cell = marked.groupBy(*by).agg(
        F.count_if(F.col("weather_category") == F.lit(wet)).alias("_wet_n"),
        F.count_if(F.col("weather_category") == F.lit(dry)).alias("_dry_n"),
        rate(wet).alias("wet_rate"),
        rate(dry).alias("dry_rate"),
    )
    return per_cell.where((F.col("_wet_n") > 0) & (F.col("_dry_n") > 0)).select(
        "latitude_rounded",
        "longitude_rounded",
        "wet_rate",
        "dry_rate",
        F.try_divide(F.col("wet_rate"), F.col("dry_rate")).alias("ratio"),
    )


def contingency_local_time(spark: SparkSession, data_dir: str, zone: str = "America/Los_Angeles") -> DataFrame:
    """Contingency table after shifting observation times from UTC to ``zone``."""
    inputs = AnalysisInputs(spark, data_dir)
    local = inputs.decoded.withColumn("weather_timestamp", F.from_utc_timestamp("weather_timestamp", zone))
    return ex.contingency_table(inputs.everywhere(local), inputs.incidents, cells=inputs.cells).select(*CONTINGENCY_COLUMNS)


def contingency_from_hourly_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contingency table for 2019 with the merged hourly feed as observation source."""
    inputs = AnalysisInputs(spark, data_dir, window=AnalysisWindow("2019-01-01", "2019-12-31"))
    feed = weather_hourly_current(inputs.tables.weather_hourly).select(
        F.col("latitude").alias("weather_latitude"),
        F.col("longitude").alias("weather_longitude"),
        "weather_timestamp",
        "weather_code",
    )
    return ex.contingency_table(inputs.everywhere(feed), inputs.incidents, cells=inputs.cells).select(*CONTINGENCY_COLUMNS)


def enrich_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each prepared incident with the prepared observation of its cell and slot."""
    inputs = AnalysisInputs(spark, data_dir)
    prepared = obs.prepare_observations(inputs.decoded, inputs.lookup, inputs.hours)
    return ex.enrich_incidents(inputs.incidents, prepared)


def cell_hour_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.cell_hour_counts(enrich_incidents(spark, data_dir))


def occupied_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.occupied_counts(cell_hour_counts(spark, data_dir))


def exposure_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed daytime cell-hours per category, of cells that had incidents."""
    inputs = AnalysisInputs(spark, data_dir)
    return ex.exposure_counts(inputs.observations)


def contingency_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The contingency table written as a CSV folder and read back."""
    inputs = AnalysisInputs(spark, data_dir)
    location = fresh_folder(spark, "contingency-csv")
    table = contingency(inputs)
    write_csv_table(table.repartition(1), location)
    return read_csv_table(spark, location, CONTINGENCY_SCHEMA)


def approx_occupied_cell_hours(spark: SparkSession, data_dir: str, lg_config_k: int = 14) -> DataFrame:
    """Estimated exposure and occupied cell-hours per category, for monitoring.

    Occupied cell-hours are kept as mergeable HyperLogLog sketches per category
    and year (relative standard error about 0.8% at ``lg_config_k`` = 14); a
    monitoring run over the full history unions the yearly sketches instead of
    recounting.  Exposure is a plain count of the filtered observations.
    """
    inputs = AnalysisInputs(spark, data_dir)
    observations = inputs.observations
    incidents = inputs.incidents.select(*ex.CELL_SLOT)
    matched = observations.join(
        incidents,
        (observations["weather_latitude"] == incidents["latitude_rounded"])
        & (observations["weather_longitude"] == incidents["longitude_rounded"])
        & (observations["weather_timestamp"] == incidents["collision_timestamp"]),
        "left_semi",
    )
    key = F.xxhash64("weather_latitude", "weather_longitude", "weather_timestamp")
    yearly = matched.groupBy("weather_category", F.year("weather_timestamp").alias("year")).agg(
        F.hll_sketch_agg(key, lg_config_k).alias("sketch")
    )
    occupied = yearly.groupBy("weather_category").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("approx_accident_count")
    )
    exposure = observations.groupBy("weather_category").agg(
        F.count(F.lit(1)).cast("double").alias("approx_weather_count")
    )
    return occupied.join(exposure, "weather_category").select(
        "weather_category", "approx_weather_count", "approx_accident_count"
    )


# DuckDB statements (tables as views under their own names) stating what
# the jobs above return; tests compare each job with its statement.  Counts are
# taken step by step (exposure, then occupied cell-hours, then a join), so they
# check the one-pass marking the jobs use independently.


def exposure_sql(
    decoded: str = DECODED_OBSERVATIONS_SQL,
    taxonomy: str = "coarse",
    start: str = "2010-01-01",
    end: str = "2019-12-31",
) -> str:
    """Observations that count as exposure: cell with a prepared incident, date in
    the window, hour 7 to 16, code listed by the taxonomy."""
    return f"""
SELECT d.weather_latitude, d.weather_longitude, d.weather_timestamp, d.weather_code, l.weather_category
FROM ({decoded}) d JOIN ({taxonomy_lookup_sql(taxonomy)}) l USING (weather_code)
WHERE hour(d.weather_timestamp) BETWEEN 7 AND 16
  AND CAST(d.weather_timestamp AS DATE) BETWEEN DATE '{start}' AND DATE '{end}'
  AND EXISTS (SELECT 1 FROM ({prepared_rows_sql(start, end)}) i
              WHERE i.latitude_rounded = d.weather_latitude AND i.longitude_rounded = d.weather_longitude)
"""


def occupied_sql(exposure: str, incidents: str) -> str:
    """Distinct exposure observations whose cell-hour holds an incident."""
    return f"""
SELECT DISTINCT o.* FROM ({exposure}) o JOIN ({incidents}) i
  ON i.latitude_rounded = o.weather_latitude AND i.longitude_rounded = o.weather_longitude
 AND i.collision_timestamp = o.weather_timestamp
"""


def counts_sql(groups: list[tuple[str, str]], exposure: str, occupied: str, join: str = "LEFT") -> str:
    """weather_count and accident_count per group; ``groups`` are (expression, name).
    An INNER join keeps only groups with an occupied cell-hour."""
    select = ", ".join(f"{expr} AS {name}" for expr, name in groups)
    names = ", ".join(name for _, name in groups)
    return f"""
WITH e AS (SELECT {select}, count(*) AS weather_count FROM ({exposure}) GROUP BY ALL),
     a AS (SELECT {select}, count(*) AS accident_count FROM ({occupied}) GROUP BY ALL)
SELECT {names}, weather_count, coalesce(accident_count, 0) AS accident_count
FROM e {join} JOIN a USING ({names})
"""


def contingency_sql(exposure: str, incidents: str, groups: list[tuple[str, str]] | None = None) -> str:
    groups = [*(groups or []), ("weather_category", "weather_category")]
    counts = counts_sql(groups, exposure, occupied_sql(exposure, incidents), join="INNER")
    return f"SELECT *, weather_count - accident_count AS no_accident_count FROM ({counts})"


EXPOSURE_SQL = exposure_sql()
OCCUPIED_SQL = occupied_sql(EXPOSURE_SQL, PREPARED_ROWS_SQL)
CATEGORY = [("weather_category", "weather_category")]
CELL = [("weather_latitude", "latitude_rounded"), ("weather_longitude", "longitude_rounded")]

CONTINGENCY_SQL = contingency_sql(EXPOSURE_SQL, PREPARED_ROWS_SQL)

CONTINGENCY_KEEP_EMPTY_SQL = f"""
WITH categories AS (SELECT DISTINCT category AS weather_category FROM code_taxonomy WHERE taxonomy = 'coarse'),
counts AS ({counts_sql(CATEGORY, EXPOSURE_SQL, OCCUPIED_SQL)})
SELECT weather_category, coalesce(weather_count, 0) AS weather_count, coalesce(accident_count, 0) AS accident_count,
       coalesce(weather_count, 0) - coalesce(accident_count, 0) AS no_accident_count
FROM categories LEFT JOIN counts USING (weather_category)
"""

CONTINGENCY_BY_YEAR_SQL = contingency_sql(EXPOSURE_SQL, PREPARED_ROWS_SQL, [("year(weather_timestamp)", "year")])

CELL_CONTINGENCY_SQL = f"""
SELECT *, weather_count - accident_count AS no_accident_count
FROM ({counts_sql([*CELL, *CATEGORY], EXPOSURE_SQL, OCCUPIED_SQL)})
"""

TOP_CELLS_SQL = f"""
WITH cells AS (SELECT *, accident_count / weather_count AS accident_rate
               FROM ({counts_sql(CELL, EXPOSURE_SQL, OCCUPIED_SQL)}) WHERE weather_count >= 1000)
SELECT row_number() OVER (ORDER BY accident_rate DESC, latitude_rounded, longitude_rounded) AS rank,
       latitude_rounded, longitude_rounded, weather_count, accident_count, accident_rate
FROM cells ORDER BY rank LIMIT 20
"""

MONTHLY_TREND_SQL = counts_sql(
    [("CAST(date_trunc('month', weather_timestamp) AS DATE)", "month"), *CATEGORY], EXPOSURE_SQL, OCCUPIED_SQL
)

RATES_BY_HOUR_SQL = f"""
SELECT *, accident_count / weather_count AS accident_rate
FROM ({counts_sql([("hour(weather_timestamp)", "hour"), *CATEGORY], EXPOSURE_SQL, OCCUPIED_SQL)})
"""

CODE_EXPOSURE_SQL = counts_sql([("weather_code", "weather_code"), *CATEGORY], EXPOSURE_SQL, OCCUPIED_SQL)

RATES_ALCOHOL_SQL = f"""
SELECT *, accident_count / weather_count AS accident_rate
FROM ({counts_sql(CATEGORY, EXPOSURE_SQL,
                  occupied_sql(EXPOSURE_SQL, f"SELECT * FROM ({PREPARED_ROWS_SQL}) WHERE alcohol_involved = 1"))})
"""

RATES_BY_SEVERITY_SQL = f"""
WITH exposure AS (SELECT weather_category, count(*) AS weather_count FROM ({EXPOSURE_SQL}) GROUP BY ALL),
keys AS (SELECT DISTINCT latitude_rounded, longitude_rounded, collision_timestamp,
                coalesce(lower(trim(collision_severity)), 'unknown') AS severity
         FROM ({PREPARED_ROWS_SQL})),
occupied AS (SELECT k.severity, o.weather_category, count(*) AS accident_count
             FROM ({EXPOSURE_SQL}) o JOIN keys k
               ON k.latitude_rounded = o.weather_latitude AND k.longitude_rounded = o.weather_longitude
              AND k.collision_timestamp = o.weather_timestamp
             GROUP BY ALL)
SELECT severity, weather_category, weather_count, accident_count, accident_count / weather_count AS accident_rate
FROM occupied JOIN exposure USING (weather_category)
"""

RATES_BY_PARTY_COUNT_SQL = f"""
WITH exposure AS (SELECT weather_category, count(*) AS weather_count FROM ({EXPOSURE_SQL}) GROUP BY ALL),
keys AS (SELECT DISTINCT latitude_rounded, longitude_rounded, collision_timestamp, party_count
         FROM ({PREPARED_ROWS_SQL})),
occupied AS (SELECT k.party_count, o.weather_category, count(*) AS accident_count
             FROM ({EXPOSURE_SQL}) o JOIN keys k
               ON k.latitude_rounded = o.weather_latitude AND k.longitude_rounded = o.weather_longitude
              AND k.collision_timestamp = o.weather_timestamp
             GROUP BY ALL)
SELECT party_count, weather_category, weather_count, accident_count, accident_count / weather_count AS accident_rate
FROM occupied JOIN exposure USING (weather_category)
"""

CONTINGENCY_BY_COUNTY_SQL = f"""
WITH o AS ({EXPOSURE_SQL}),
inc AS (SELECT latitude_rounded, longitude_rounded, collision_timestamp,
               coalesce(lower(trim(county_location)), 'unknown') AS county
        FROM ({PREPARED_ROWS_SQL})),
county_cells AS (SELECT DISTINCT latitude_rounded, longitude_rounded, county FROM inc),
keys AS (SELECT DISTINCT latitude_rounded, longitude_rounded, collision_timestamp, county FROM inc),
e AS (SELECT c.county, o.weather_category, count(*) AS weather_count
      FROM o JOIN county_cells c
        ON c.latitude_rounded = o.weather_latitude AND c.longitude_rounded = o.weather_longitude
      GROUP BY ALL),
a AS (SELECT k.county, o.weather_category, count(*) AS accident_count
      FROM o JOIN keys k
        ON k.latitude_rounded = o.weather_latitude AND k.longitude_rounded = o.weather_longitude
       AND k.collision_timestamp = o.weather_timestamp
      GROUP BY ALL)
SELECT county, weather_category, weather_count, accident_count, weather_count - accident_count AS no_accident_count
FROM e JOIN a USING (county, weather_category)
"""

BINARY_EXPOSURE_SQL = exposure_sql(taxonomy="binary")

WET_DRY_RATIO_SQL = f"""
WITH counts AS ({counts_sql([*CELL, *CATEGORY], BINARY_EXPOSURE_SQL, occupied_sql(BINARY_EXPOSURE_SQL, PREPARED_ROWS_SQL))}),
per_cell AS (
  SELECT latitude_rounded, longitude_rounded,
         max(CASE WHEN weather_category = 'precipitation' THEN accident_count / weather_count END) AS wet_rate,
         max(CASE WHEN weather_category = 'no precipitation' THEN accident_count / weather_count END) AS dry_rate
  FROM counts GROUP BY ALL)
SELECT latitude_rounded, longitude_rounded, wet_rate, dry_rate,
       CASE WHEN dry_rate <> 0 THEN wet_rate / dry_rate END AS ratio
FROM per_cell WHERE wet_rate IS NOT NULL AND dry_rate IS NOT NULL
"""

LOCAL_TIME_EXPOSURE_SQL = exposure_sql(
    decoded=f"""SELECT * REPLACE (timezone('America/Los_Angeles', timezone('UTC', weather_timestamp)) AS weather_timestamp)
                FROM ({DECODED_OBSERVATIONS_SQL})"""
)
CONTINGENCY_LOCAL_TIME_SQL = contingency_sql(LOCAL_TIME_EXPOSURE_SQL, PREPARED_ROWS_SQL)

FEED_EXPOSURE_SQL = exposure_sql(
    decoded=f"""SELECT latitude AS weather_latitude, longitude AS weather_longitude, weather_timestamp, weather_code
                FROM ({FEED_CURRENT_SQL})""",
    start="2019-01-01",
    end="2019-12-31",
)
CONTINGENCY_FROM_FEED_SQL = contingency_sql(FEED_EXPOSURE_SQL, prepared_rows_sql("2019-01-01", "2019-12-31"))

ENRICHED_INCIDENTS_SQL = f"""
SELECT i.*, o.weather_timestamp, o.weather_code, o.weather_latitude, o.weather_longitude, o.weather_category
FROM ({PREPARED_INCIDENTS_SQL}) i LEFT JOIN ({PREPARED_OBSERVATIONS_SQL}) o
  ON o.weather_timestamp = i.collision_timestamp AND o.weather_longitude = i.longitude_rounded
 AND o.weather_latitude = i.latitude_rounded
"""

CELL_HOUR_COUNTS_SQL = f"""
SELECT collision_timestamp, longitude_rounded, latitude_rounded, weather_category, count(*) AS incidents
FROM ({ENRICHED_INCIDENTS_SQL}) GROUP BY ALL
"""

OCCUPIED_COUNTS_SQL = f"""
SELECT weather_category, count(*) AS accident_count FROM ({CELL_HOUR_COUNTS_SQL}) GROUP BY ALL
"""

EXPOSURE_COUNTS_SQL = f"""
SELECT weather_category, count(*) AS weather_count FROM ({EXPOSURE_SQL}) GROUP BY ALL
"""
