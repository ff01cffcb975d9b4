"""Staging: each source is decoded or validated once and written as a table.

Staged tables cut the lineage of the expensive steps (JSON decoding, row
validation), so later jobs, retries and repeated actions read them instead of
recomputing; a lost executor only recomputes from the staged files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellhour.operators import observations as obs
from cellhour.operators.sizing import partitions_for
from cellhour.sources.tables import OBSERVATION_SCHEMA

CELL_HOUR = ["weather_latitude", "weather_longitude", "weather_timestamp"]
STAGED_OBSERVATION_SCHEMA = T.StructType([*OBSERVATION_SCHEMA.fields, T.StructField("year", T.IntegerType())])
# A year of hourly weather takes about four MB of a task's memory while it is decoded and sorted.
ANSWERS_PER_TASK = 64


def unique_observations(responses: DataFrame) -> DataFrame:
    """Decoded observations and their ``year``, with one row per cell-hour; where two
    responses cover the same cell-hour, the later response's code holds.

    Responses are shuffled by cell before they become hourly rows, and the rows stay where
    they are.  Shuffled themselves, they compress so well that adaptive execution, which goes
    by bytes, would merge tens of millions of them into one task.
    """
    partitions = partitions_for(responses.where(F.col("http_status") == 200), ANSWERS_PER_TASK)
    payloads = obs.latest_usable_payloads(responses, ["latitude", "longitude"], partitions)
    rows = obs.explode_hourly(payloads, keep_order=True)
    # The aggregate leaves its rows sorted by its keys, so a write by year sorts them no more.
    by_year = rows.groupBy(F.year("weather_timestamp").alias("year"), *CELL_HOUR)
    return by_year.agg(F.max_by("weather_code", "answered").alias("weather_code"))


def stage_observations(spark: SparkSession, responses: DataFrame, location: str) -> DataFrame:
    """Write every decoded observation once, partitioned by year, and read it back.

    The output keeps its declared schema even when nothing decodes.
    """
    (
        unique_observations(responses)
        .sortWithinPartitions("year")
        .write.mode("overwrite")
        .partitionBy("year")
        .parquet(location)
    )
    return read_staged_observations(spark, location)


def read_staged_observations(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.schema(STAGED_OBSERVATION_SCHEMA).parquet(location).select(*OBSERVATION_SCHEMA.fieldNames())


def stage_fetch_failures(responses: DataFrame, location: str) -> None:
    """Write the requests that never produced a usable response."""
    obs.fetch_failures(responses).write.mode("overwrite").parquet(location)
