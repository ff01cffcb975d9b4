"""Cluster bootstrap of occupied shares, clustering cell-hours by grid cell.

Cell-hours of one cell are not independent (a busy road stays busy), so the
normal interval of a rate may be too narrow.  The bootstrap resamples whole
cells.  It is the Poisson bootstrap: in replicate ``b`` every cell carries a
weight drawn from Poisson(1), which needs no count of cells and no collection
of any group.  Weights come from a hash of (cell, replicate, seed), so they are
the same in every category of a replicate and on every re-run or task retry.

Counts are first reduced to one row per (cell, category); the replicates are
generated from those rows (cells x categories x replicates rows) and summed per
(replicate, category) with a map-side combined aggregate.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CELL = ["latitude_rounded", "longitude_rounded"]
# 53 random bits of a 64-bit hash, as a uniform number in [0, 1).
_UNIT = float(2**53)


def poisson_one_thresholds(terms: int = 16) -> list[float]:
    """Cumulative probabilities P(X <= k) of Poisson(1), k = 0 .. terms - 1."""
    total, out = 0.0, []
    for k in range(terms):
        total += math.exp(-1.0) / math.factorial(k)
        out.append(total)
    return out


def poisson_weight(cell: list[str], replicate: Column, seed: int) -> Column:
    """A Poisson(1) weight per (cell, replicate), by inverting the CDF at a
    hash-derived uniform number."""
    bits = F.xxhash64(*[F.col(c) for c in cell], replicate, F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1))
    u = bits.cast("double") / F.lit(_UNIT)
    weight = F.lit(len(poisson_one_thresholds()))
    for k, threshold in reversed(list(enumerate(poisson_one_thresholds()))):
        weight = F.when(u < F.lit(threshold), F.lit(k)).otherwise(weight)
    return weight


def replicate_counts(per_cell: DataFrame, replicates: int, seed: int) -> DataFrame:
    """Weighted counts per (replicate, category).

    ``per_cell`` holds one row per (cell, weather_category) with
    ``weather_count`` and ``accident_count``.
    """
    b = F.col("replicate")
    expanded = per_cell.select(
        *CELL, "weather_category", "weather_count", "accident_count",
        F.explode(F.sequence(F.lit(1), F.lit(replicates))).alias("replicate"),
    ).withColumn("weight", poisson_weight(CELL, b, seed))
    return expanded.groupBy("replicate", "weather_category").agg(
        F.sum(F.col("weight") * F.col("weather_count")).alias("weighted_count"),
        F.sum(F.col("weight") * F.col("accident_count")).alias("weighted_accidents"),
    )


def bootstrap_intervals(per_cell: DataFrame, replicates: int = 200, level: float = 0.95, seed: int = 17) -> DataFrame:
    """Per category: the rate, the bootstrap standard error and the percentile
    interval of the replicate rates at ``level``.

    A replicate in which the category gets no weighted exposure gives no rate
    and is left out; ``replicates`` reports how many rates each category has.
    """
    totals = per_cell.groupBy("weather_category").agg(
        F.sum("weather_count").alias("weather_count"), F.sum("accident_count").alias("accident_count")
    )
    rates = replicate_counts(per_cell, replicates, seed).select(
        "weather_category",
        F.try_divide(F.col("weighted_accidents").cast("double"), F.col("weighted_count").cast("double")).alias("rate"),
    ).where(F.col("rate").isNotNull())
    tail = (1.0 - level) / 2.0
    spread = rates.groupBy("weather_category").agg(
        F.count(F.lit(1)).alias("replicates"),
        F.stddev_samp("rate").alias("boot_standard_error"),
        F.percentile("rate", F.lit(tail)).alias("boot_ci_low"),
        F.percentile("rate", F.lit(1.0 - tail)).alias("boot_ci_high"),
    )
    return totals.join(spread, "weather_category", "left").select(
        "weather_category",
        "weather_count",
        "accident_count",
        F.try_divide(F.col("accident_count").cast("double"), F.col("weather_count").cast("double")).alias("accident_rate"),
        "boot_standard_error",
        "boot_ci_low",
        "boot_ci_high",
        F.coalesce("replicates", F.lit(0)).cast("bigint").alias("replicates"),
    )
