"""Column expressions for parsing, snapping and bucketing.

All of them are built-in Spark expressions, so they stay inside whole-stage code
generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact textual forms accepted for collision dates and times.  The pattern check
# rejects padding, 'HHmm', 'H:mm' and alternative date layouts; the parse after it
# rejects impossible values such as month 13 or hour 25.
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
TIME_TEXT = r"^[0-9]{2}:[0-9]{2}:[0-9]{2}$"
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
DATE_FORMAT = "yyyy-MM-dd"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
# Hourly times in weather payloads, for example 2019-01-01T07:00.
PAYLOAD_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm"


def strict_date(text: Column) -> Column:
    """``text`` read strictly as ``yyyy-MM-dd``, else null; never raises."""
    return F.when(text.rlike(DATE_TEXT), F.try_to_date(text, DATE_FORMAT))


def strict_timestamp(date_text: Column, time_text: Column) -> Column:
    """Date and time strings joined by one space, read strictly as
    ``yyyy-MM-dd HH:mm:ss``; null when either part is null or malformed.

    ``concat`` (not ``concat_ws``) keeps a null time from turning into midnight.
    """
    joined = F.concat(date_text, F.lit(" "), time_text)
    return F.when(joined.rlike(TIMESTAMP_TEXT), F.try_to_timestamp(joined, F.lit(TIMESTAMP_FORMAT)))


def payload_timestamp(text: Column) -> Column:
    """An hourly payload time such as ``2019-01-01T07:00``; null when unreadable."""
    return F.try_to_timestamp(text, F.lit(PAYLOAD_TIME_FORMAT))


def is_number(value: Column) -> Column:
    """True when a floating value is neither null nor NaN."""
    return value.isNotNull() & ~F.isnan(value)


def grid_snap(coordinate: Column, digits: int = 0) -> Column:
    """Round a coordinate to the grid, halves away from zero (34.5 -> 35, -118.5 -> -119).

    ``round`` is HALF_UP on the decimal value; ``bround`` or ``floor`` would move
    cells on the half-degree lines.
    """
    return F.round(coordinate, digits)


def nearest_hour(ts: Column) -> Column:
    """Timestamp rounded to the nearest whole hour; exactly half past goes up."""
    return F.date_trunc("hour", ts + F.expr("INTERVAL 30 MINUTES"))


def in_hours(ts: Column, hours: tuple[int, int]) -> Column:
    """Hour of day of ``ts`` within ``hours``, both ends inclusive.

    Written as one set membership so that ``ts`` is evaluated once; null is
    never in the set.
    """
    first, last = hours
    return F.hour(ts).isin(list(range(first, last + 1)))


def in_window(day: Column, window) -> Column:
    """A date within the inclusive analysis window."""
    return day.between(F.lit(window.start).cast("date"), F.lit(window.end).cast("date"))


def clean_label(text: Column, missing: str = "unknown") -> Column:
    """Label trimmed of spaces and lower-cased; null becomes ``missing``."""
    return F.coalesce(F.lower(F.trim(text)), F.lit(missing))


def hours_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in hours, as a double (microsecond precision)."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(3_600_000_000.0)
