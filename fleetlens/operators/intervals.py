"""Helpers for half-open time intervals [start, end).

Interval joins are turned into equi-joins on (key, time bucket): an
interval is copied to every bucket it overlaps, and a point only looks at
its own bucket, so no key ever pairs all of its rows with each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.timeutil import DAY_US, MICROS


def bucket_of(ts: Column, bucket_s: int) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(bucket_s * MICROS))


def interval_buckets(start: Column, end: Column, bucket_s: int) -> Column:
    """Array of bucket numbers that [start, end) overlaps (end > start)."""
    width = F.lit(bucket_s * MICROS)
    first = F.floor(F.unix_micros(start) / width)
    last = F.floor((F.unix_micros(end) - F.lit(1)) / width)
    return F.sequence(first, F.greatest(first, last))


def split_by_day(df: DataFrame, start: str, end: str) -> DataFrame:
    """One row per UTC day an interval overlaps, with the overlap.

    Adds ``day`` (DATE) and ``overlap_us`` (microseconds of the interval
    inside that day).
    """
    s = F.unix_micros(F.col(start))
    e = F.unix_micros(F.col(end))
    first = F.floor(s / F.lit(DAY_US))
    last = F.floor((e - F.lit(1)) / F.lit(DAY_US))
    days = df.withColumn("_day", F.explode(F.sequence(first, F.greatest(first, last))))
    day_start = F.col("_day") * F.lit(DAY_US)
    overlap = F.least(e, day_start + F.lit(DAY_US)) - F.greatest(s, day_start)
    return days.select(
        "*",
        F.date_from_unix_date(F.col("_day").cast("int")).alias("day"),
        overlap.alias("overlap_us"),
    ).drop("_day")
