"""Defaults shared by every job, and session helpers.

The defaults reproduce the original analysis: collisions from 2010-01-01 to
2019-12-31, daytime hours 07:00-16:59 and the 'coarse' weather taxonomy.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class AnalysisWindow:
    """Inclusive date window, given as ``yyyy-MM-dd`` strings."""

    start: str = "2010-01-01"
    end: str = "2019-12-31"

    def __post_init__(self) -> None:
        start = dt.date.fromisoformat(self.start)
        end = dt.date.fromisoformat(self.end)
        if end < start:
            raise ValueError(f"window ends before it starts: {self.start} .. {self.end}")

    @property
    def years(self) -> list[int]:
        return list(range(int(self.start[:4]), int(self.end[:4]) + 1))


DEFAULT_WINDOW = AnalysisWindow()
# Daytime hours of day, both inclusive: 07:00:00 up to 16:59:59.
DEFAULT_HOURS = (7, 16)
DEFAULT_TAXONOMY = "coarse"
# Shuffle partitions are sized by adaptive execution; this is only the upper bound
# it coalesces from when a job does not set its own.
UTC = "UTC"


def use_utc(spark: SparkSession) -> None:
    """Make the session read timestamps as UTC wall-clock.

    The tables store timestamps as UTC instants that mean wall-clock time, and
    collision strings are wall-clock, so hour-of-day, date and slot arithmetic
    are only right in a UTC session.
    """
    spark.conf.set("spark.sql.session.timeZone", UTC)


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` in a folder holding one ``<name>.parquet`` per table."""
    return f"{base.rstrip('/')}/{name}.parquet"


def work_location(spark: SparkSession) -> str:
    """Shared folder for staged tables, checkpoints and stream state.

    It is the session's checkpoint folder (``spark.checkpoint.dir``).  Only when
    that is unset and Spark runs in local mode is a fresh local folder created
    and set, so that single-machine runs and tests work; a cluster must name a
    folder every executor can reach.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        configured = tempfile.mkdtemp(prefix="cellhour-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused sub-folder of the work location for one run of one job."""
    base = work_location(spark)
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{base}/{name}-{stamp}-{os.getpid()}"
