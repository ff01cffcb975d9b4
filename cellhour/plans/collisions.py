"""Jobs over the collision reports alone: scans, preparation steps, quality
reports and per-agency or per-county summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellhour.functions.columns import clean_label, hours_between
from cellhour.functions.text import road_name
from cellhour.operators import history as hist
from cellhour.operators import incidents as inc
from cellhour.settings import DEFAULT_HOURS, DEFAULT_WINDOW, fresh_folder, use_utc
from cellhour.sources.tables import SourceTables


def _collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return SourceTables(spark, data_dir).collisions


def collisions_window_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date, time and position of collisions whose date text lies in the window."""
    return inc.window_scan(_collisions(spark, data_dir), DEFAULT_WINDOW)


def parse_incident_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return inc.parse_incident_time(_collisions(spark, data_dir))


def drop_missing_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    return inc.drop_missing_coordinates(_collisions(spark, data_dir)).select(
        "case_id", "collision_date", "collision_time", "latitude", "longitude", "reported_at"
    )


def daytime_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return inc.daytime_incidents(_collisions(spark, data_dir), DEFAULT_HOURS)


def grid_snap(spark: SparkSession, data_dir: str) -> DataFrame:
    return inc.grid_cells(_collisions(spark, data_dir))


def nearest_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return inc.hourly_slots(_collisions(spark, data_dir))


def prepare_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return inc.prepare_incidents(_collisions(spark, data_dir))


def incident_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return inc.incident_cells(inc.prepare_incidents(_collisions(spark, data_dir)))


def incident_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return inc.quarantine(_collisions(spark, data_dir))


def weather_request_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return inc.request_plan(inc.prepare_incidents(_collisions(spark, data_dir)), DEFAULT_WINDOW)


def stage_incidents(spark: SparkSession, collisions: DataFrame, location: str) -> DataFrame:
    """Validate collision rows once: prepared incidents go to a table partitioned
    by year, rejected rows with their reason to a quarantine table.

    Both outputs come from one pass: each row is tagged with its first failed
    rule (or none), the tagged rows are checkpointed to the shared folder, and
    the two tables are written from that checkpoint.
    """
    tagged = inc.with_rejection(collisions).checkpoint()
    accepted = inc.prepare_incidents(tagged.where(F.col("reason").isNull()).drop("reason", "collision_day", "collision_ts"))
    (
        accepted.withColumn("year", F.year("collision_date"))
        .sortWithinPartitions("year")
        .write.mode("overwrite")
        .partitionBy("year")
        .parquet(f"{location}/incidents")
    )
    (
        tagged.where(F.col("reason").isNotNull())
        .select("case_id", "collision_date", "collision_time", "latitude", "longitude", "reported_at", "reason")
        .write.mode("overwrite")
        .parquet(f"{location}/quarantine")
    )
    return spark.read.parquet(f"{location}/incidents").select(*inc.PREPARED_COLUMNS)


def incident_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared incidents, written once as a staged table and read back."""
    return stage_incidents(spark, _collisions(spark, data_dir), fresh_folder(spark, "incidents"))


def collisions_current(spark: SparkSession, data_dir: str) -> DataFrame:
    return hist.collisions_current(_collisions(spark, data_dir))


def collision_revision_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return hist.collision_revision_log(_collisions(spark, data_dir))


def duplicate_collision_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return hist.duplicate_rows(_collisions(spark, data_dir))


def county_incident_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases per county (current versions), and how many pass preparation."""
    current = hist.collisions_current(_collisions(spark, data_dir))
    prepared = inc.prepare_incidents(current, keep=["county_location"]).select(
        clean_label(F.col("county_location")).alias("county"), F.lit(1).alias("_prepared")
    )
    cases = current.groupBy(clean_label(F.col("county_location")).alias("county")).agg(
        F.count(F.lit(1)).alias("cases")
    )
    usable = prepared.groupBy("county").agg(F.count(F.lit(1)).alias("prepared"))
    return cases.join(usable, "county", "left").select(
        "county", "cases", F.coalesce("prepared", F.lit(0)).cast("bigint").alias("prepared")
    )


def report_lag_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 of the hours between a collision and its first
    report, per reporting agency (rank error about 1/``accuracy`` of cases)."""
    collisions = _collisions(spark, data_dir)
    first = collisions.groupBy("case_id").agg(
        F.min_by(F.struct("collision_date", "collision_time", "jurisdiction"), "reported_at").alias("_r"),
        F.min("reported_at").alias("reported_at"),
    )
    parsed = inc.with_parsed_time(first.select("case_id", "_r.*", "reported_at")).where(
        F.col("collision_ts").isNotNull()
    )
    lags = parsed.select("jurisdiction", hours_between(F.col("reported_at"), F.col("collision_ts")).alias("lag"))
    q = F.percentile_approx("lag", [0.5, 0.9, 0.99], accuracy)
    return lags.groupBy("jurisdiction").agg(F.count(F.lit(1)).alias("cases"), q.alias("_q")).select(
        "jurisdiction", "cases", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def approx_distinct_roads(spark: SparkSession, data_dir: str, relative_error: float = 0.01) -> DataFrame:
    """Estimated number of distinct roads per county.

    Rows are first reduced to distinct (county, raw road) pairs with a map-side
    combined aggregate, so the road-name normalisation runs once per spelling;
    the estimate is a HyperLogLog++ count over the normalised names.
    """
    collisions = _collisions(spark, data_dir).where(F.col("primary_road").isNotNull())
    spellings = collisions.select(clean_label(F.col("county_location")).alias("county"), "primary_road").distinct()
    normalised = spellings.select("county", road_name(F.col("primary_road")).alias("road"))
    return normalised.groupBy("county").agg(
        F.approx_count_distinct("road", relative_error).cast("double").alias("approx_roads")
    )



# DuckDB statements (tables as views under their own names) stating what
# the jobs above return; tests compare each job with its statement.  Stored
# instants are read as UTC wall-clock with timezone('UTC', ...).

# Every collisions column plus collision_day and collision_ts, strictly parsed.
STRICT_PARSE_SQL = """
SELECT *,
       CASE WHEN regexp_full_match(collision_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(collision_date, '%Y-%m-%d') AS DATE) END AS collision_day,
       CASE WHEN regexp_full_match(collision_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             AND regexp_full_match(collision_time, '[0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN try_strptime(collision_date || ' ' || collision_time, '%Y-%m-%d %H:%M:%S') END AS collision_ts
FROM collisions
"""

PARSED_COLLISIONS_SQL = f"""
SELECT case_id, collision_date, collision_time, collision_day, collision_ts FROM ({STRICT_PARSE_SQL})
"""

WINDOW_SCAN_SQL = """
SELECT case_id, collision_date, collision_time, latitude, longitude
FROM collisions
WHERE collision_date >= '2010-01-01' AND collision_date <= '2019-12-31'
"""

USABLE_COORDINATES_SQL = """
SELECT case_id, collision_date, collision_time, latitude, longitude, timezone('UTC', reported_at) AS reported_at
FROM collisions
WHERE latitude IS NOT NULL AND NOT isnan(latitude) AND longitude IS NOT NULL AND NOT isnan(longitude)
"""

DAYTIME_INCIDENTS_SQL = f"""
SELECT case_id, collision_ts FROM ({STRICT_PARSE_SQL})
WHERE collision_ts IS NOT NULL AND hour(collision_ts) BETWEEN 7 AND 16
"""

GRID_CELLS_SQL = """
SELECT case_id, latitude, longitude,
       CAST(round(latitude) AS DOUBLE) + 0.0 AS latitude_rounded,
       CAST(round(longitude) AS DOUBLE) + 0.0 AS longitude_rounded
FROM collisions
WHERE latitude IS NOT NULL AND NOT isnan(latitude) AND longitude IS NOT NULL AND NOT isnan(longitude)
"""

HOURLY_SLOTS_SQL = f"""
SELECT case_id, collision_ts, date_trunc('hour', collision_ts + INTERVAL 30 MINUTE) AS slot
FROM ({STRICT_PARSE_SQL}) WHERE collision_ts IS NOT NULL
"""



def prepared_rows_sql(start: str = "2010-01-01", end: str = "2019-12-31") -> str:
    """Prepared incidents of the window, with every collisions column kept as well."""
    return f"""
SELECT * REPLACE (collision_day AS collision_date),
       CAST(round(latitude) AS DOUBLE) + 0.0 AS latitude_rounded,
       CAST(round(longitude) AS DOUBLE) + 0.0 AS longitude_rounded,
       date_trunc('hour', collision_ts + INTERVAL 30 MINUTE) AS collision_timestamp
FROM ({STRICT_PARSE_SQL})
WHERE collision_day BETWEEN DATE '{start}' AND DATE '{end}'
  AND collision_ts IS NOT NULL AND hour(collision_ts) BETWEEN 7 AND 16
  AND latitude IS NOT NULL AND NOT isnan(latitude) AND longitude IS NOT NULL AND NOT isnan(longitude)
"""


PREPARED_ROWS_SQL = prepared_rows_sql()

PREPARED_INCIDENTS_SQL = f"""
SELECT case_id, collision_date, collision_time, latitude, longitude,
       latitude_rounded, longitude_rounded, collision_timestamp
FROM ({PREPARED_ROWS_SQL})
"""

INCIDENT_CELLS_SQL = f"""
SELECT latitude_rounded, longitude_rounded, count(*) AS incidents
FROM ({PREPARED_INCIDENTS_SQL}) GROUP BY ALL
"""

REQUEST_PLAN_SQL = f"""
SELECT DISTINCT latitude_rounded AS latitude, longitude_rounded AS longitude,
       '2010-01-01' AS start_date, '2019-12-31' AS end_date
FROM ({PREPARED_INCIDENTS_SQL})
"""

QUARANTINE_SQL = f"""
SELECT case_id, collision_date, collision_time, latitude, longitude, timezone('UTC', reported_at) AS reported_at,
       CASE WHEN collision_day IS NULL THEN 'bad_date'
            WHEN collision_day NOT BETWEEN DATE '2010-01-01' AND DATE '2019-12-31' THEN 'outside_window'
            WHEN collision_ts IS NULL THEN 'bad_time'
            WHEN hour(collision_ts) NOT BETWEEN 7 AND 16 THEN 'outside_hours'
            WHEN latitude IS NULL OR isnan(latitude) OR longitude IS NULL OR isnan(longitude)
            THEN 'missing_coordinates' END AS reason
FROM ({STRICT_PARSE_SQL})
WHERE reason IS NOT NULL
"""

# The latest report of each case, all columns as stored.
LATEST_REPORTS_SQL = """
SELECT * EXCLUDE (_n)
FROM (SELECT *, row_number() OVER (PARTITION BY case_id ORDER BY reported_at DESC) AS _n FROM collisions)
WHERE _n = 1
"""

CURRENT_CASES_SQL = f"""
SELECT * REPLACE (timezone('UTC', reported_at) AS reported_at) FROM ({LATEST_REPORTS_SQL})
"""

DUPLICATE_ROWS_SQL = """
SELECT * REPLACE (timezone('UTC', reported_at) AS reported_at), count(*) AS copies
FROM collisions GROUP BY ALL HAVING count(*) >= 2
"""

REVISION_LOG_SQL = """
WITH versions AS (SELECT DISTINCT * FROM collisions),
ends AS (
  SELECT case_id, count(*) AS versions,
         min(reported_at) AS first_at, max(reported_at) AS last_at,
         arg_min({'v': collision_severity}, reported_at).v AS first_severity,
         arg_max({'v': collision_severity}, reported_at).v AS last_severity,
         arg_min({'v': latitude}, reported_at).v AS first_latitude,
         arg_max({'v': latitude}, reported_at).v AS last_latitude
  FROM versions GROUP BY case_id HAVING count(*) >= 2)
SELECT case_id, versions, timezone('UTC', first_at) AS first_reported_at, timezone('UTC', last_at) AS last_reported_at,
       first_severity IS DISTINCT FROM last_severity AS severity_changed,
       first_latitude IS DISTINCT FROM last_latitude AS latitude_changed
FROM ends
"""

COUNTY_COUNTS_SQL = f"""
WITH collisions AS ({LATEST_REPORTS_SQL}),
prepared AS (SELECT coalesce(lower(trim(county_location)), 'unknown') AS county, count(*) AS prepared
             FROM ({PREPARED_ROWS_SQL}) GROUP BY ALL),
cases AS (SELECT coalesce(lower(trim(county_location)), 'unknown') AS county, count(*) AS cases
          FROM collisions GROUP BY ALL)
SELECT county, cases, coalesce(prepared, 0) AS prepared FROM cases LEFT JOIN prepared USING (county)
"""

# Current cases merged month by month end as the current cases.
INCREMENTAL_MERGE_SQL = CURRENT_CASES_SQL

