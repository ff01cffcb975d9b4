"""Jobs over the weather sources: decoding, categorisation, fetch bookkeeping,
the hourly feed's current state and its quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellhour.functions.text import road_name
from cellhour.operators import exposure as ex
from cellhour.operators import history as hist
from cellhour.operators import incidents as inc
from cellhour.operators import observations as obs
from cellhour.operators.taxonomy import taxonomy_lookup as build_lookup
from cellhour.operators.taxonomy import taxonomy_validation as validate
from cellhour.plans.inputs import AnalysisInputs
from cellhour.plans.staging import stage_observations
from cellhour.settings import DEFAULT_HOURS, DEFAULT_TAXONOMY, DEFAULT_WINDOW, fresh_folder, use_utc
from cellhour.sources.tables import OBSERVATION_SCHEMA, SourceTables
from cellhour.plans.collisions import (
    LATEST_REPORTS_SQL,
    PREPARED_INCIDENTS_SQL,
    PREPARED_ROWS_SQL,
    REQUEST_PLAN_SQL,
    WINDOW_SCAN_SQL,
)
from cellhour.plans.upsert import merge_months


def _tables(spark: SparkSession, data_dir: str) -> SourceTables:
    use_utc(spark)
    return SourceTables(spark, data_dir)


def decode_weather_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return obs.decode_weather_payloads(_tables(spark, data_dir).weather_responses)


def daytime_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return obs.daytime_observations(decode_weather_payloads(spark, data_dir), DEFAULT_HOURS)


def taxonomy_lookup(spark: SparkSession, data_dir: str, taxonomy: str = DEFAULT_TAXONOMY) -> DataFrame:
    return build_lookup(_tables(spark, data_dir).code_taxonomy, taxonomy)


def taxonomy_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate(_tables(spark, data_dir).code_taxonomy)


def categorize_codes(spark: SparkSession, data_dir: str, taxonomy: str = DEFAULT_TAXONOMY) -> DataFrame:
    tables = _tables(spark, data_dir)
    lookup = build_lookup(tables.code_taxonomy, taxonomy)
    return obs.categorize_codes(obs.decode_weather_payloads(tables.weather_responses), lookup)


def prepare_observations(spark: SparkSession, data_dir: str, taxonomy: str = DEFAULT_TAXONOMY) -> DataFrame:
    tables = _tables(spark, data_dir)
    lookup = build_lookup(tables.code_taxonomy, taxonomy)
    return obs.prepare_observations(obs.decode_weather_payloads(tables.weather_responses), lookup, DEFAULT_HOURS)


def unknown_weather_codes(spark: SparkSession, data_dir: str, taxonomy: str = DEFAULT_TAXONOMY) -> DataFrame:
    tables = _tables(spark, data_dir)
    lookup = build_lookup(tables.code_taxonomy, taxonomy)
    daytime = obs.daytime_observations(obs.decode_weather_payloads(tables.weather_responses), DEFAULT_HOURS)
    return obs.unknown_weather_codes(daytime, lookup)


def weather_fetch_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    return obs.fetch_failures(_tables(spark, data_dir).weather_responses)


def payload_coordinate_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return obs.payload_coordinate_drift(_tables(spark, data_dir).weather_responses)


def weather_fetch_resume_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cell-year requests the window still needs, skipping those already answered."""
    tables = _tables(spark, data_dir)
    needed = inc.yearly_request_plan(inc.prepare_incidents(tables.collisions), DEFAULT_WINDOW)
    done = obs.answered_requests(tables.weather_responses)
    return needed.join(done, obs.REQUEST_KEY, "left_anti")


def source_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of both raw sources before cleaning: collisions in the window scan,
    and decoded observations of the cells the analysis requests."""
    tables = _tables(spark, data_dir)
    scanned = inc.window_scan(tables.collisions, DEFAULT_WINDOW)
    plan = inc.request_plan(inc.prepare_incidents(tables.collisions), DEFAULT_WINDOW).select(
        F.col("latitude").alias("weather_latitude"), F.col("longitude").alias("weather_longitude")
    )
    decoded = obs.decode_weather_payloads(tables.weather_responses)
    observed = decoded.join(plan, ["weather_latitude", "weather_longitude"], "left_semi")
    collisions = scanned.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit("collisions").alias("source"), "row_count")
    observations = observed.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit("observations").alias("source"), "row_count"
    )
    return collisions.unionByName(observations)


def union_observation_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded responses and the merged hourly feed as one observation table."""
    tables = _tables(spark, data_dir)
    responses = obs.decode_weather_payloads(tables.weather_responses).withColumn("source", F.lit("responses"))
    feed = hist.weather_hourly_current(tables.weather_hourly).select(
        F.lit("feed").alias("source"),
        "weather_code",
        F.col("weather_timestamp"),
        F.col("longitude").alias("weather_longitude"),
        F.col("latitude").alias("weather_latitude"),
    )
    schema = T.StructType([*OBSERVATION_SCHEMA.fields, T.StructField("source", T.StringType())])
    return obs.union_by_name([responses, feed], schema)


def weather_observation_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every decoded observation staged once, one row per cell-hour."""
    tables = _tables(spark, data_dir)
    return stage_observations(spark, tables.weather_responses, fresh_folder(spark, "observations"))


def weather_hourly_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly feed merged into one current record per cell-hour, in a table stored
    by month of arrival."""
    feed = _tables(spark, data_dir).weather_hourly
    location = fresh_folder(spark, "weather-hourly-current")
    current = merge_months(spark, feed, "ingested_at", location, hist.CELL_HOUR, ["ingested_at", "obs_id"])
    return current.select(*hist.CELL_HOUR, "weather_code", "obs_id", "ingested_at")


def observation_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return hist.observation_gaps(_tables(spark, data_dir).weather_hourly)


def observation_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return hist.observation_conflicts(_tables(spark, data_dir).weather_hourly)


def late_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return hist.late_observations(_tables(spark, data_dir).weather_hourly)


def wet_weather_top_roads(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` roads with the most daytime collisions in precipitation hours,
    counting each case once in its current version."""
    inputs = AnalysisInputs(spark, data_dir, taxonomy="binary")
    current = hist.collisions_current(inputs.tables.collisions)
    incidents = inc.prepare_incidents(current, keep=["primary_road"]).where(F.col("primary_road").isNotNull())
    prepared = obs.prepare_observations(inputs.decoded, inputs.lookup, inputs.hours).where(
        F.col("weather_category") == F.lit("precipitation")
    )
    wet = ex.enrich_incidents(incidents, prepared).where(F.col("weather_category").isNotNull())
    per_spelling = wet.groupBy("primary_road").agg(F.count(F.lit(1)).alias("n"))
    per_road = per_spelling.groupBy(road_name(F.col("primary_road")).alias("road")).agg(
        F.sum("n").alias("incidents")
    )
    top = per_road.orderBy(F.desc("incidents"), "road").limit(k)
    order = Window.orderBy(F.desc("incidents"), "road")
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "road", "incidents")


# DuckDB statements (tables as views under their own names) stating what
# the jobs above return; tests compare each job with its statement.

# Every attempt with ``usable``: status 200 and a JSON object body whose
# hourly.time and hourly.weathercode are arrays.
MARKED_ATTEMPTS_SQL = """
SELECT *,
       coalesce(CASE WHEN http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
                     THEN json_type(body, '$.hourly.time') = 'ARRAY'
                          AND json_type(body, '$.hourly.weathercode') = 'ARRAY' END, false) AS usable
FROM weather_responses
"""

DECODED_OBSERVATIONS_SQL = f"""
WITH chosen AS (
  SELECT latitude, longitude,
         json_extract_string(body, '$.hourly.time[*]') AS times,
         CAST(json_extract(body, '$.hourly.weathercode[*]') AS INTEGER[]) AS codes
  FROM (SELECT *, row_number() OVER (PARTITION BY latitude, longitude, start_date, end_date
                                     ORDER BY requested_at DESC, response_id DESC) AS _n
        FROM ({MARKED_ATTEMPTS_SQL}) WHERE usable)
  WHERE _n = 1),
pairs AS (
  SELECT latitude, longitude, times, codes,
         unnest(range(1, least(len(times), len(codes)) + 1)) AS i
  FROM chosen)
SELECT latitude AS weather_latitude, longitude AS weather_longitude,
       try_strptime(times[i], '%Y-%m-%dT%H:%M') AS weather_timestamp, codes[i] AS weather_code
FROM pairs
WHERE try_strptime(times[i], '%Y-%m-%dT%H:%M') IS NOT NULL
"""

DAYTIME_OBSERVATIONS_SQL = f"""
SELECT * FROM ({DECODED_OBSERVATIONS_SQL}) WHERE hour(weather_timestamp) BETWEEN 7 AND 16
"""


def taxonomy_lookup_sql(taxonomy: str = "coarse") -> str:
    """Code -> category of one taxonomy."""
    return f"""
SELECT DISTINCT CAST(code AS INTEGER) AS weather_code, category AS weather_category
FROM (SELECT category, unnest(codes) AS code FROM code_taxonomy WHERE taxonomy = '{taxonomy}')
WHERE code IS NOT NULL
"""


COARSE_LOOKUP_SQL = taxonomy_lookup_sql("coarse")

CATEGORIZED_OBSERVATIONS_SQL = f"""
SELECT o.weather_latitude, o.weather_longitude, o.weather_timestamp, o.weather_code,
       coalesce(l.weather_category, 'other') AS weather_category
FROM ({DECODED_OBSERVATIONS_SQL}) o LEFT JOIN ({COARSE_LOOKUP_SQL}) l USING (weather_code)
"""

PREPARED_OBSERVATIONS_SQL = f"""
SELECT * FROM ({CATEGORIZED_OBSERVATIONS_SQL})
WHERE hour(weather_timestamp) BETWEEN 7 AND 16 AND weather_category <> 'other'
"""

UNKNOWN_CODES_SQL = f"""
SELECT weather_code, count(*) AS observations,
       count(DISTINCT (weather_latitude, weather_longitude)) AS cells
FROM ({DAYTIME_OBSERVATIONS_SQL})
WHERE weather_code IS NULL OR weather_code NOT IN (SELECT weather_code FROM ({COARSE_LOOKUP_SQL}))
GROUP BY weather_code
"""

FETCH_FAILURES_SQL = f"""
SELECT latitude, longitude, start_date, end_date, count(*) AS attempts,
       arg_max({{'s': http_status}}, (requested_at, response_id)).s AS last_status,
       arg_max({{'e': error}}, (requested_at, response_id)).e AS last_error
FROM ({MARKED_ATTEMPTS_SQL})
GROUP BY latitude, longitude, start_date, end_date
HAVING NOT bool_or(usable)
"""

COORDINATE_DRIFT_SQL = """
SELECT response_id, latitude, longitude, body_latitude, body_longitude,
       greatest(abs(body_latitude - latitude), abs(body_longitude - longitude)) AS drift
FROM (SELECT response_id, latitude, longitude,
             CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
                       AND json_type(body, '$.latitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                  THEN CAST(json_extract(body, '$.latitude') AS DOUBLE) END AS body_latitude,
             CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
                       AND json_type(body, '$.longitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                  THEN CAST(json_extract(body, '$.longitude') AS DOUBLE) END AS body_longitude
      FROM weather_responses)
WHERE body_latitude IS NOT NULL AND body_longitude IS NOT NULL
"""

FEED_CURRENT_SQL = """
SELECT latitude, longitude, timezone('UTC', weather_timestamp) AS weather_timestamp,
       weather_code, obs_id, timezone('UTC', ingested_at) AS ingested_at
FROM (SELECT *, row_number() OVER (PARTITION BY latitude, longitude, weather_timestamp
                                   ORDER BY ingested_at DESC, obs_id DESC) AS _n
      FROM weather_hourly)
WHERE _n = 1
"""

OBSERVATION_GAPS_SQL = """
WITH cells AS (SELECT DISTINCT latitude, longitude FROM weather_hourly),
hours AS (SELECT unnest(range(TIMESTAMP '2019-01-01 00:00:00', TIMESTAMP '2020-01-01 00:00:00',
                              INTERVAL 1 HOUR)) AS weather_timestamp),
delivered AS (SELECT DISTINCT latitude, longitude, timezone('UTC', weather_timestamp) AS weather_timestamp
              FROM weather_hourly)
SELECT c.latitude, c.longitude, h.weather_timestamp
FROM cells c CROSS JOIN hours h
WHERE NOT EXISTS (SELECT 1 FROM delivered d WHERE d.latitude = c.latitude AND d.longitude = c.longitude
                  AND d.weather_timestamp = h.weather_timestamp)
"""

OBSERVATION_CONFLICTS_SQL = f"""
WITH records AS (SELECT DISTINCT * FROM weather_hourly),
grouped AS (
  SELECT latitude, longitude, timezone('UTC', weather_timestamp) AS weather_timestamp,
         count(DISTINCT obs_id) AS records,
         count(DISTINCT weather_code) + max(CASE WHEN weather_code IS NULL THEN 1 ELSE 0 END) AS codes
  FROM records GROUP BY ALL)
SELECT g.latitude, g.longitude, g.weather_timestamp, g.records, g.codes, c.weather_code AS current_code
FROM grouped g JOIN ({FEED_CURRENT_SQL}) c USING (latitude, longitude, weather_timestamp)
WHERE g.codes >= 2
"""

LATE_OBSERVATIONS_SQL = """
SELECT DISTINCT obs_id, latitude, longitude, timezone('UTC', weather_timestamp) AS weather_timestamp,
       timezone('UTC', ingested_at) AS ingested_at,
       (epoch_us(ingested_at) - epoch_us(weather_timestamp)) / 3600000000.0 AS delay_hours
FROM weather_hourly
WHERE (epoch_us(ingested_at) - epoch_us(weather_timestamp)) / 3600000000.0 > 24
"""

UNION_BATCHES_SQL = f"""
SELECT weather_latitude, weather_longitude, weather_timestamp, weather_code, 'responses' AS source
FROM ({DECODED_OBSERVATIONS_SQL})
UNION ALL
SELECT latitude, longitude, weather_timestamp, weather_code, 'feed' FROM ({FEED_CURRENT_SQL})
"""

TAXONOMY_VALIDATION_SQL = """
WITH rows AS (SELECT DISTINCT taxonomy, category, codes FROM code_taxonomy),
elements AS (SELECT taxonomy, category, unnest(codes) AS code FROM rows)
SELECT taxonomy, 'code_in_two_categories' AS issue, CAST(code AS VARCHAR) AS detail
FROM elements WHERE code IS NOT NULL GROUP BY taxonomy, code HAVING count(DISTINCT category) > 1
UNION
SELECT taxonomy, 'null_code', category FROM rows WHERE len(list_filter(codes, lambda c: c IS NULL)) > 0
UNION
SELECT taxonomy, 'empty_category', category FROM rows WHERE len(codes) = 0
UNION
SELECT taxonomy, 'untrimmed_name', category FROM rows WHERE regexp_matches(category, '^\\s|\\s$')
UNION
SELECT taxonomy, 'case_clash', lower(regexp_replace(category, '^\\s+|\\s+$', '', 'g'))
FROM rows GROUP BY taxonomy, lower(regexp_replace(category, '^\\s+|\\s+$', '', 'g'))
HAVING count(DISTINCT category) > 1
"""

RESUME_PLAN_SQL = f"""
WITH cells AS (SELECT DISTINCT latitude_rounded AS latitude, longitude_rounded AS longitude
               FROM ({PREPARED_INCIDENTS_SQL})),
years AS (SELECT unnest(range(2010, 2020)) AS y),
needed AS (SELECT latitude, longitude,
                  greatest(printf('%04d-01-01', y), '2010-01-01') AS start_date,
                  least(printf('%04d-12-31', y), '2019-12-31') AS end_date
           FROM cells CROSS JOIN years),
done AS (SELECT DISTINCT latitude, longitude, start_date, end_date FROM ({MARKED_ATTEMPTS_SQL}) WHERE usable)
SELECT * FROM needed n
WHERE NOT EXISTS (SELECT 1 FROM done d WHERE d.latitude = n.latitude AND d.longitude = n.longitude
                  AND d.start_date = n.start_date AND d.end_date = n.end_date)
"""

SOURCE_ROW_COUNTS_SQL = f"""
SELECT 'collisions' AS source, count(*) AS row_count FROM ({WINDOW_SCAN_SQL})
UNION ALL
SELECT 'observations', count(*) FROM ({DECODED_OBSERVATIONS_SQL}) o
WHERE EXISTS (SELECT 1 FROM ({REQUEST_PLAN_SQL}) p
              WHERE p.latitude = o.weather_latitude AND p.longitude = o.weather_longitude)
"""


def wet_weather_top_roads_sql(lookup: str, decoded: str) -> str:
    """Top ten normalised roads by daytime collisions of current cases in
    'precipitation' hours."""
    return f"""
WITH collisions AS ({LATEST_REPORTS_SQL}),
incidents AS (SELECT * FROM ({PREPARED_ROWS_SQL}) WHERE primary_road IS NOT NULL),
wet AS (SELECT d.* FROM ({decoded}) d JOIN ({lookup}) l USING (weather_code)
        WHERE l.weather_category = 'precipitation' AND hour(d.weather_timestamp) BETWEEN 7 AND 16),
roads AS (SELECT trim(regexp_replace(lower(nfc_normalize(i.primary_road)), '\\s+', ' ', 'g')) AS road
          FROM incidents i JOIN wet o
            ON o.weather_timestamp = i.collision_timestamp AND o.weather_longitude = i.longitude_rounded
           AND o.weather_latitude = i.latitude_rounded),
counted AS (SELECT road, count(*) AS incidents FROM roads GROUP BY road)
SELECT row_number() OVER (ORDER BY incidents DESC, road) AS rank, road, incidents
FROM counted ORDER BY rank LIMIT 10
"""


WET_WEATHER_TOP_ROADS_SQL = wet_weather_top_roads_sql(taxonomy_lookup_sql("binary"), DECODED_OBSERVATIONS_SQL)
