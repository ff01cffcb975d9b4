"""Incremental maintenance of the current collision cases.

Reports are stored in batches of one calendar month of ``reported_at``; per case the
latest report holds.  A restarted run goes on with the months that are not stored yet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellhour.plans.upsert import merge_months
from cellhour.settings import fresh_folder, use_utc
from cellhour.sources.tables import SourceTables


def merge_monthly_batches(spark: SparkSession, collisions: DataFrame, location: str) -> DataFrame:
    """Add the months of ``collisions`` that the table at ``location`` lacks; return the current cases."""
    return merge_months(spark, collisions, "reported_at", location, ["case_id"], ["reported_at"])


def collisions_incremental_merge(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Current cases, merged month by month; a given ``location`` resumes after its last batch."""
    use_utc(spark)
    collisions = SourceTables(spark, data_dir).collisions
    return merge_monthly_batches(spark, collisions, location or fresh_folder(spark, "collisions-current"))
