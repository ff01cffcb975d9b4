"""Declared schemas and readers for the four source tables.

Every source is read with a declared schema, never an inferred one, so that a
missing or retyped column fails at the scan instead of deep inside a job, and so
that the Parquet reader can prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellhour.settings import table_path

COLLISIONS_SCHEMA = T.StructType(
    [
        T.StructField("case_id", T.LongType()),
        T.StructField("collision_date", T.StringType()),
        T.StructField("collision_time", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("collision_severity", T.StringType()),
        T.StructField("alcohol_involved", T.IntegerType()),
        T.StructField("party_count", T.IntegerType()),
        T.StructField("county_location", T.StringType()),
        T.StructField("jurisdiction", T.IntegerType()),
        T.StructField("primary_road", T.StringType()),
        T.StructField("reported_at", T.TimestampType()),
    ]
)

WEATHER_RESPONSES_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("start_date", T.StringType()),
        T.StructField("end_date", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)

WEATHER_HOURLY_SCHEMA = T.StructType(
    [
        T.StructField("obs_id", T.LongType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("weather_timestamp", T.TimestampType()),
        T.StructField("weather_code", T.IntegerType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

CODE_TAXONOMY_SCHEMA = T.StructType(
    [
        T.StructField("taxonomy", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("codes", T.ArrayType(T.IntegerType())),
    ]
)

# Decoded hourly observations of one cell.
OBSERVATION_SCHEMA = T.StructType(
    [
        T.StructField("weather_latitude", T.DoubleType()),
        T.StructField("weather_longitude", T.DoubleType()),
        T.StructField("weather_timestamp", T.TimestampType()),
        T.StructField("weather_code", T.IntegerType()),
    ]
)

CONTINGENCY_SCHEMA = T.StructType(
    [
        T.StructField("weather_category", T.StringType()),
        T.StructField("weather_count", T.LongType()),
        T.StructField("accident_count", T.LongType()),
        T.StructField("no_accident_count", T.LongType()),
    ]
)

SCHEMAS = {
    "collisions": COLLISIONS_SCHEMA,
    "weather_responses": WEATHER_RESPONSES_SCHEMA,
    "weather_hourly": WEATHER_HOURLY_SCHEMA,
    "code_taxonomy": CODE_TAXONOMY_SCHEMA,
}


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Parquet table at ``path`` with the declared ``schema``."""
    return spark.read.schema(schema).parquet(path)


def read_collisions(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, COLLISIONS_SCHEMA)


def read_weather_responses(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, WEATHER_RESPONSES_SCHEMA)


def read_weather_hourly(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, WEATHER_HOURLY_SCHEMA)


def read_code_taxonomy(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, CODE_TAXONOMY_SCHEMA)


class SourceTables:
    """The source tables of one data folder, each read once with its schema."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def path(self, name: str) -> str:
        return table_path(self.base, name)

    @property
    def collisions(self) -> DataFrame:
        return read_collisions(self.spark, self.path("collisions"))

    @property
    def weather_responses(self) -> DataFrame:
        return read_weather_responses(self.spark, self.path("weather_responses"))

    @property
    def weather_hourly(self) -> DataFrame:
        return read_weather_hourly(self.spark, self.path("weather_hourly"))

    @property
    def code_taxonomy(self) -> DataFrame:
        return read_code_taxonomy(self.spark, self.path("code_taxonomy"))


def read_collisions_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str,
    lower_bound: int,
    upper_bound: int,
    num_partitions: int,
    properties: dict | None = None,
) -> DataFrame:
    """Collisions from a database table, read in ``num_partitions`` parallel
    range queries over ``partition_column`` (for example the case number).

    The declared column types are imposed with ``customSchema``, and later
    ``where`` clauses on plain columns (such as the date window) are pushed into
    each range query by the JDBC source.
    """
    types = ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in COLLISIONS_SCHEMA.fields)
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("partitionColumn", partition_column)
        .option("lowerBound", lower_bound)
        .option("upperBound", upper_bound)
        .option("numPartitions", num_partitions)
        .option("customSchema", types)
    )
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load().select(*COLLISIONS_SCHEMA.fieldNames())


def read_taxonomy_json(spark: SparkSession, path: str, taxonomy: str) -> DataFrame:
    """A taxonomy stored as one JSON object ``{category: [code, ...]}`` per file,
    as rows (taxonomy, category, codes) of the code_taxonomy table."""
    text = spark.read.text(path, wholetext=True)
    mapping = F.from_json(F.col("value"), T.MapType(T.StringType(), T.ArrayType(T.IntegerType())))
    return text.select(F.explode(mapping).alias("category", "codes")).select(
        F.lit(taxonomy).alias("taxonomy"), "category", "codes"
    )
