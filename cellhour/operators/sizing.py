"""Size checks that guard broadcast joins and the memory of tasks.

A side is only broadcast once its row count is known to be below a bound; past
the bound the join is left to the shuffle strategies and adaptive execution.
Rows that grow large after a shuffle get a partition count that follows their number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` with a broadcast hint when it has at most ``max_rows`` rows.

    Counting runs one small job over ``df``; use it only for dimension tables
    whose scan is cheap, such as a taxonomy.
    """
    rows = df.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df


def shuffle_partitions(spark: SparkSession) -> int:
    """The number of partitions the session sets for shuffles."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def unsorted_partitions(spark: SparkSession) -> int:
    """The most partitions that Spark shuffles rows into without holding them in memory.

    With more, a task keeps what it has read until its memory is full.
    """
    return int(spark.sparkContext.getConf().get("spark.shuffle.sort.bypassMergeThreshold", "200"))


def partitions_for(df: DataFrame, rows_each: int) -> int:
    """Partitions that hold about ``rows_each`` rows of ``df`` or fewer, and at least as
    many as the session sets for shuffles.

    Counting runs one small job over ``df``; use it only where the scan is cheap.
    """
    return max(shuffle_partitions(df.sparkSession), -(-df.count() // rows_each))
