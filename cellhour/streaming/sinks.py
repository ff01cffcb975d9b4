"""Running a stream into a stored, keyed table.

Each micro-batch is stored under its number (see :mod:`cellhour.plans.upsert`).  The
stream's checkpoint records the source offsets and aggregation state, and a micro-batch
replayed after a failure replaces what it wrote before, so a restarted query neither
loses nor double counts rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellhour.plans.upsert import BATCH, read_latest, write_batches


def run_into_table(
    spark: SparkSession,
    stream: DataFrame,
    location: str,
    keys: list[str],
    order: list[str] | None = None,
    output_mode: str = "update",
    prepare_batch=None,
) -> DataFrame:
    """Process everything the source holds now (``availableNow``), then stop and
    return the table.

    ``location`` holds the table and the stream's state together.  Run again with
    the same ``location``, the stream goes on with the files that have come since.
    """
    table = f"{location}/table"

    def store(batch: DataFrame, batch_id: int) -> None:
        rows = prepare_batch(batch) if prepare_batch is not None else batch
        write_batches(rows.withColumn(BATCH, F.lit(batch_id).cast("bigint")), table)

    query = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{location}/state")
        .foreachBatch(store)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    schema = T.StructType([*stream.schema.fields, T.StructField(BATCH, T.LongType())])
    return read_latest(spark, table, schema, keys, order)
