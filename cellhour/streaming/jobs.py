"""Streaming jobs: sources read as streams in arrival order, kept continuously
merged into stored tables.

No row is ever dropped as late: the aggregations keep their state without a
watermark.  Their state is one row per output key (an occupied cell-hour, a
reporting agency), which is exactly the size of the table they maintain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellhour.functions.columns import hours_between
from cellhour.operators import incidents as inc
from cellhour.operators.history import CELL_HOUR, latest_per_key
from cellhour.plans.collisions import PREPARED_ROWS_SQL, STRICT_PARSE_SQL
from cellhour.settings import fresh_folder, table_path, use_utc
from cellhour.sources.tables import COLLISIONS_SCHEMA, WEATHER_HOURLY_SCHEMA
from cellhour.streaming.sinks import run_into_table

# Files that one micro-batch takes at most.
FILES_PER_BATCH = 1_000


def read_stream(spark: SparkSession, path: str, schema, files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """A Parquet table read as a stream, its files in arrival order.

    ``path`` may be a folder of files or a single file; a file stream source
    watches folders, so a single file is read as its folder filtered to that
    file's name.
    """
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
    files = spark.read.schema(schema).parquet(path).inputFiles()
    name = path.rstrip("/").rsplit("/", 1)[-1]
    if len(files) == 1 and files[0].rstrip("/").endswith("/" + name):
        folder = path.rstrip("/").rsplit("/", 1)[0] or "/"
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def occupied_cell_hours_stream(collisions: DataFrame) -> DataFrame:
    """Prepared incidents per occupied cell-hour, with their earliest report."""
    prepared = inc.prepare_incidents(collisions, keep=["reported_at"])
    return prepared.groupBy("latitude_rounded", "longitude_rounded", "collision_timestamp").agg(
        F.count(F.lit(1)).alias("incidents"), F.min("reported_at").alias("first_reported_at")
    )


def report_delay_stream(collisions: DataFrame, late_hours: float = 720.0) -> DataFrame:
    """Per reporting agency: reports, reports filed more than ``late_hours`` after
    the collision, and reports whose collision time does not parse."""
    parsed = inc.with_parsed_time(collisions)
    lag = hours_between(F.col("reported_at"), F.col("collision_ts"))
    return parsed.groupBy("jurisdiction").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_if(F.col("collision_ts").isNotNull() & (lag > F.lit(late_hours))).alias("late_reports"),
        F.count_if(F.col("collision_ts").isNull()).alias("unparsed"),
    )


def latest_feed_records(batch: DataFrame) -> DataFrame:
    """A micro-batch of feed records reduced to its latest record per cell-hour."""
    return latest_per_key(batch.dropDuplicates(["obs_id"]), CELL_HOUR, ["ingested_at", "obs_id"])


def maintain_occupied_cell_hours(spark: SparkSession, source: str, location: str) -> DataFrame:
    stream = occupied_cell_hours_stream(read_stream(spark, source, COLLISIONS_SCHEMA))
    return run_into_table(spark, stream, location, ["latitude_rounded", "longitude_rounded", "collision_timestamp"])


def maintain_report_delay_counts(spark: SparkSession, source: str, location: str) -> DataFrame:
    stream = report_delay_stream(read_stream(spark, source, COLLISIONS_SCHEMA))
    return run_into_table(spark, stream, location, ["jurisdiction"])


def maintain_weather_hourly_current(spark: SparkSession, source: str, location: str) -> DataFrame:
    current = run_into_table(
        spark,
        read_stream(spark, source, WEATHER_HOURLY_SCHEMA),
        location,
        CELL_HOUR,
        order=["ingested_at", "obs_id"],
        output_mode="append",
        prepare_batch=latest_feed_records,
    )
    return current.select(*CELL_HOUR, "weather_code", "obs_id", "ingested_at")


def streaming_occupied_cell_hours(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Prepared incidents per occupied cell-hour; a given ``location`` resumes with the files that are new."""
    use_utc(spark)
    source = table_path(data_dir, "collisions")
    return maintain_occupied_cell_hours(spark, source, location or fresh_folder(spark, "occupied-stream"))


def streaming_report_delay_counts(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Late and unreadable reports per agency; a given ``location`` resumes with the files that are new."""
    use_utc(spark)
    source = table_path(data_dir, "collisions")
    return maintain_report_delay_counts(spark, source, location or fresh_folder(spark, "delay-stream"))


def weather_hourly_stream_merge(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """The latest feed record per cell-hour; a given ``location`` resumes with the files that are new."""
    use_utc(spark)
    source = table_path(data_dir, "weather_hourly")
    return maintain_weather_hourly_current(spark, source, location or fresh_folder(spark, "feed-stream"))


# DuckDB statements (tables as views under their own names) stating the
# final tables of the streams above; tests compare each job with its statement.

OCCUPIED_CELL_HOURS_SQL = f"""
SELECT latitude_rounded, longitude_rounded, collision_timestamp, count(*) AS incidents,
       timezone('UTC', min(reported_at)) AS first_reported_at
FROM ({PREPARED_ROWS_SQL}) GROUP BY ALL
"""

REPORT_DELAY_COUNTS_SQL = f"""
SELECT jurisdiction, count(*) AS reports,
       count(*) FILTER (WHERE collision_ts IS NOT NULL
                        AND epoch_us(timezone('UTC', reported_at)) - epoch_us(collision_ts) > 720 * 3600000000) AS late_reports,
       count(*) FILTER (WHERE collision_ts IS NULL) AS unparsed
FROM ({STRICT_PARSE_SQL}) GROUP BY jurisdiction
"""
