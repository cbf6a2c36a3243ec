"""Time-zone independent time arithmetic on TIMESTAMP columns.

All bucketing is done on epoch microseconds so results do not depend on
the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = 1_000_000
DAY_US = 86_400 * MICROS


def micros(ts: Column) -> Column:
    """Epoch microseconds of a TIMESTAMP."""
    return F.unix_micros(ts)


def floor_to(ts: Column, seconds: int) -> Column:
    """Start of the UTC bucket of ``seconds`` that holds ``ts``."""
    width = seconds * MICROS
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(width)) * F.lit(width))


def utc_hour(ts: Column) -> Column:
    return floor_to(ts, 3600)


def utc_minute(ts: Column) -> Column:
    return floor_to(ts, 60)


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a TIMESTAMP."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(DAY_US)).cast("int"))


def epoch_millis(ts: Column) -> Column:
    """Epoch milliseconds, truncated toward negative infinity."""
    return F.floor(F.unix_micros(ts) / F.lit(1000)).cast("long")
