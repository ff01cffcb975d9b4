"""Keyed tables kept up to date in batches.

Every batch is one partition of a Parquet table, and reading takes the latest row per
key over all batches.  Writing a batch again replaces its partition, so a restarted job
may repeat its last batch without changing the result.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellhour.operators.history import latest_per_key

BATCH = "batch"


def write_batches(rows: DataFrame, location: str) -> None:
    """Store rows under the value of their column ``batch``; stored batches among them are replaced."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(BATCH).parquet(location)


def read_batches(spark: SparkSession, location: str, schema: T.StructType) -> DataFrame:
    """All stored rows; ``schema`` includes the column ``batch``.  A table not yet written is empty."""
    try:
        return spark.read.schema(schema).parquet(location).select(*schema.fieldNames())
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_latest(
    spark: SparkSession, location: str, schema: T.StructType, keys: list[str], order: list[str] | None = None
) -> DataFrame:
    """Per key the stored row with the greatest ``order``; on equal ``order`` that of the later batch."""
    return latest_per_key(read_batches(spark, location, schema), keys, [*(order or []), BATCH]).drop(BATCH)


def merge_months(
    spark: SparkSession, rows: DataFrame, arrival: str, location: str, keys: list[str], order: list[str]
) -> DataFrame:
    """Store ``rows`` by calendar month of their timestamp ``arrival`` (never null) and return the latest per key.

    Months that the table at ``location`` lacks are written in one job.  The newest stored
    month is written again, since rows may have come in after it was stored.  ``rows`` are
    in order of arrival, so each task holds few months and nothing is shuffled.
    """
    schema = T.StructType([*rows.schema.fields, T.StructField(BATCH, T.StringType())])
    # One value per calendar month: a few hundred at most.
    stored = sorted(row[0] for row in read_batches(spark, location, schema).select(BATCH).distinct().collect())
    batches = rows.withColumn(BATCH, F.date_format(arrival, "yyyy-MM"))
    write_batches(batches.where(~F.col(BATCH).isin(stored[:-1])) if stored[:-1] else batches, location)
    return read_latest(spark, location, schema, keys, order)
