"""Comparison of a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb
from pyspark.sql import DataFrame


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` with every ``<name>.parquet`` of ``data_dir`` as view ``name``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(value, digits: int):
    if isinstance(value, decimal.Decimal):
        value = float(value)
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, digits) + 0.0
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    return value


def _key(row: tuple):
    return tuple((v is None, str(type(v)), str(v)) for v in row)


def normalised(rows, digits: int = 6) -> list[tuple]:
    return sorted((tuple(_norm(v, digits) for v in row) for row in rows), key=_key)


def spark_rows(df: DataFrame) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_same_rows(df: DataFrame, data_dir: str, sql: str, digits: int = 6) -> int:
    """Assert ``df`` and ``sql`` give the same columns and the same multiset of rows.

    Floating values are compared after rounding to ``digits`` decimals.
    Returns the number of rows.
    """
    columns, expected = duckdb_rows(data_dir, sql)
    assert df.columns == columns, f"columns {df.columns} != {columns}"
    got = normalised(spark_rows(df), digits)
    want = normalised(expected, digits)
    assert len(got) == len(want), f"{len(got)} rows != {len(want)} expected"
    for a, b in zip(got, want):
        assert a == b, f"first differing row: {a} != {b}"
    return len(got)
