"""Spells: unbroken series of hours of one category in a cell.

A cell's history is cut into blocks of thirty days, so that no task needs a whole
history.  Spells are first found inside each block; a summary of every block is then
passed from block to block to tell where spells that cross into it began.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CELL = ["weather_latitude", "weather_longitude"]
BLOCK_HOURS = 720


def _earlier_blocks(state: Column, block: Column) -> Column:
    """The state after a block, from the state before it.

    A state is the last observation seen, the start of its spell and of the spell that
    ends where that one starts, and what each block so far needed to know.
    """
    first, last = block["first"], block["last"]
    adjoins = F.coalesce(state["hour"] == first["hour"] - 1, F.lit(False))
    continues = adjoins & (state["category"] == first["category"])
    start = F.when(continues, state["start"]).otherwise(first["hour"])
    before = F.when(continues, state["before"]).when(adjoins, state["start"])
    one_spell = last["start"] == first["hour"]
    return F.struct(
        last["hour"].alias("hour"),
        last["category"].alias("category"),
        F.when(one_spell, start).otherwise(last["start"]).alias("start"),
        F.when(one_spell, before).when(last["before"] == first["hour"], start).otherwise(last["before"]).alias("before"),
        F.concat(
            state["entries"],
            F.array(
                F.struct(
                    block["block"].alias("block"), first["hour"].alias("first"), start.alias("start"), before.alias("before")
                )
            ),
        ).alias("entries"),
    )


def with_spells(observations: DataFrame) -> DataFrame:
    """Adds the hour at which each observation's spell began and the spell before it.

    ``observations`` has one row per cell and hour with a ``weather_category``; an hour
    without a row ends a spell.  Adds ``hour`` (hours since 1970), ``spell_start``, and
    ``earlier_start``: the start of the spell that ended one hour before ``spell_start``,
    null if the hour before has no observation.
    """
    hour = F.floor(F.unix_seconds("weather_timestamp") / 3600)
    hourly = observations.withColumn("hour", hour).withColumn("_block", F.floor(F.col("hour") / BLOCK_HOURS))
    in_block = Window.partitionBy(*CELL, "_block").orderBy("hour")
    so_far = in_block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    adjoins = F.coalesce(F.lag("hour").over(in_block) == F.col("hour") - 1, F.lit(False))
    continues = adjoins & (F.lag("weather_category").over(in_block) == F.col("weather_category"))
    local = (
        hourly.withColumns({"_adjoins": adjoins, "_begins": ~continues})
        .withColumn("_start", F.max(F.when(F.col("_begins"), F.col("hour"))).over(so_far))
        .withColumn("_ended", F.when(F.col("_adjoins"), F.lag("_start").over(in_block)))
        .withColumn("_before", F.max(F.when(F.col("_begins"), F.struct("hour", "_ended"))).over(so_far)["_ended"])
    )
    blocks = local.groupBy(*CELL, "_block").agg(
        F.min(F.struct("hour", F.col("weather_category").alias("category"))).alias("first"),
        F.max(
            F.struct(
                "hour",
                F.col("weather_category").alias("category"),
                F.col("_start").alias("start"),
                F.col("_before").alias("before"),
            )
        ).alias("last"),
    )
    # One row per cell and thirty days of the window.
    histories = blocks.groupBy(*CELL).agg(
        F.array_sort(F.collect_list(F.struct(F.col("_block").alias("block"), "first", "last"))).alias("blocks")
    )
    nothing = F.expr(
        "named_struct('hour', CAST(NULL AS BIGINT), 'category', CAST(NULL AS STRING), 'start', CAST(NULL AS BIGINT), "
        "'before', CAST(NULL AS BIGINT), 'entries', CAST(ARRAY() AS "
        "ARRAY<STRUCT<block: BIGINT, first: BIGINT, start: BIGINT, before: BIGINT>>))"
    )
    entries = histories.select(*CELL, F.explode(F.aggregate("blocks", nothing, _earlier_blocks)["entries"]).alias("entry"))
    entries = entries.select(*CELL, F.col("entry.block").alias("_block"), "entry")
    first, entry = F.col("entry.first"), F.col("entry.start")
    in_first = F.col("_start") == first
    joined = local.join(entries, [*CELL, "_block"]).withColumns(
        {
            "spell_start": F.when(in_first, entry).otherwise(F.col("_start")),
            "earlier_start": F.when(in_first, F.col("entry.before"))
            .when(F.col("_before") == first, entry)
            .otherwise(F.col("_before")),
        }
    )
    return joined.select(*observations.columns, "hour", "spell_start", "earlier_start")
