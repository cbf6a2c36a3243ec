"""Presence tables derived from the report-line stream.

Decoded reports are taken per terminal by (arrival_ts, seq), with threshold
2 and a 60 s timeout; every deadline is taken to fire at the end of input.
Online periods come from runs of reports
(:mod:`fleetlens.operators.presence_runs`); the counter of every single
report, and other thresholds, from a scan of all reports
(:func:`fleetlens.operators.presence.annotate_presence`).
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.timeutil import MICROS, utc_date
from fleetlens.operators.intervals import bucket_of, interval_buckets, split_by_day
from fleetlens.operators.presence import (
    annotate_presence,
    presence_sessions as pair_sessions,
    sessions_to_events,
)
from fleetlens.operators.presence_runs import pending_after_runs, presence_runs, sessions_of_runs
from fleetlens.plans.reports import read_reports
from fleetlens.sources.tables import read_table

THRESHOLD = 2
TIMEOUT_S = 60
LOOKUP_BUCKET_S = 3600


def annotated_reports(spark: SparkSession, data_dir: str, threshold: int = THRESHOLD,
                      timeout_s: float = TIMEOUT_S) -> DataFrame:
    return annotate_presence(read_reports(spark, data_dir), threshold=threshold,
                             timeout_s=timeout_s)


def report_sessions(spark: SparkSession, data_dir: str, threshold: int = THRESHOLD,
                    timeout_s: float = TIMEOUT_S) -> DataFrame:
    if threshold == THRESHOLD:
        return sessions_of_runs(presence_runs(read_reports(spark, data_dir), timeout_s=timeout_s), timeout_s=timeout_s)
    return pair_sessions(annotated_reports(spark, data_dir, threshold, timeout_s),
                         timeout_s=timeout_s)


def presence_events(spark: SparkSession, data_dir: str, threshold: int = THRESHOLD,
                    timeout_s: float = TIMEOUT_S) -> DataFrame:
    """ONLINE and OFFLINE events with the stored report and notice text."""
    return sessions_to_events(report_sessions(spark, data_dir, threshold, timeout_s))


def presence_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The notice lines the presence job prints, one per event."""
    return presence_events(spark, data_dir).select("terminal_id", "event_ts", "message")


def terminal_upload_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per decoded report: upload count since the last OFFLINE, and online flag."""
    return annotated_reports(spark, data_dir).select(
        "seq", "terminal_id", "arrival_ts", "upload_count", "online")


def presence_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per online period, ONLINE paired with its OFFLINE."""
    return report_sessions(spark, data_dir).select(
        "terminal_id", "online_ts", "offline_ts", "last_report_ts", "reports",
        "gps_time", "lat", "lon")


def pending_terminals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terminals left offline with a count that never expires."""
    return pending_after_runs(presence_runs(read_reports(spark, data_dir), timeout_s=TIMEOUT_S))


def terminal_daily_online_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Online seconds per terminal and UTC day, sessions split at midnight."""
    days = split_by_day(report_sessions(spark, data_dir), "online_ts", "offline_ts")
    return (days.where(F.col("overlap_us") > 0)
            .groupBy("terminal_id", "day")
            .agg((F.sum("overlap_us") / F.lit(float(MICROS))).alias("online_seconds"),
                 F.count(F.lit(1)).alias("sessions")))


def online_terminal_count_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of online terminals at the start of each UTC minute.

    A terminal counts at minute start m when online_ts <= m < offline_ts.
    Each session adds +1 at its first minute start and -1 after its last;
    the changes are summed per minute (a table no longer than the minutes
    of the data's time span, whatever the number of sessions), a running
    sum over it gives the count between consecutive change minutes, and
    only those intervals with terminals online are expanded to minutes.
    A terminal's sessions are disjoint, so the count is of distinct
    terminals.
    """
    sessions = report_sessions(spark, data_dir)
    minute = F.lit(60 * MICROS)
    first = F.ceil(F.unix_micros("online_ts") / minute)
    last = F.floor((F.unix_micros("offline_ts") - F.lit(1)) / minute)
    spans = sessions.select(first.alias("a"), last.alias("b")).where(F.col("b") >= F.col("a"))
    changes = (spans.select(F.col("a").alias("m"), F.lit(1).alias("d"))
               .unionByName(spans.select((F.col("b") + 1).alias("m"), F.lit(-1).alias("d")))
               .groupBy("m").agg(F.sum("d").alias("d")))
    axis = Window.orderBy("m")
    levels = changes.select(
        "m", F.sum("d").over(axis.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("online"),
        F.lead("m").over(axis).alias("next_m"))
    minutes = levels.where(F.col("online") > 0).select(
        F.explode(F.sequence(F.col("m"), F.col("next_m") - 1)).alias("m"), "online")
    return minutes.select(F.timestamp_micros(F.col("m") * minute).alias("minute_start"),
                          F.col("online").cast("long").alias("online"))


def online_at(sessions: DataFrame, as_of) -> DataFrame:
    """Sessions open at ``as_of`` (online_ts <= as_of < offline_ts)."""
    return sessions.where((F.col("online_ts") <= as_of) & (F.col("offline_ts") > as_of))


def online_terminals(spark: SparkSession, data_dir: str, as_of: datetime | None = None) -> DataFrame:
    """Terminals online at ``as_of`` (default: the last arrival) with their stored report."""
    if as_of is None:
        as_of_us = read_table(spark, data_dir, "report_lines").agg(
            F.max(F.unix_micros("arrival_ts"))).first()[0]
    else:
        moment = as_of if as_of.tzinfo else as_of.replace(tzinfo=timezone.utc)
        as_of_us = int(moment.timestamp() * 1_000_000)
    open_now = online_at(report_sessions(spark, data_dir), F.timestamp_micros(F.lit(as_of_us)))
    return open_now.select("terminal_id", F.col("online_ts").alias("online_since"), "online_seq",
                           "gps_time", "lat", "lon")


def lookup_online(sessions: DataFrame, lookups: DataFrame, bucket_s: int = LOOKUP_BUCKET_S) -> DataFrame:
    """Answer (lookup_id, terminal_id, asked_at) requests from a session table.

    A range join on asked_at turned into an equi-join on (terminal, hour
    bucket): each session is copied to the buckets it overlaps, each
    lookup probes one bucket.  A lookup matches at most one session.
    """
    spans = sessions.select(
        "*", F.explode(interval_buckets(F.col("online_ts"), F.col("offline_ts"), bucket_s)).alias("_bk"))
    asks = lookups.where(F.col("terminal_id").isNotNull()).withColumn(
        "_bk", bucket_of(F.col("asked_at"), bucket_s))
    hit = asks.alias("q").join(
        spans.alias("s"),
        (F.col("q.terminal_id") == F.col("s.terminal_id")) & (F.col("q._bk") == F.col("s._bk"))
        & (F.col("s.online_ts") <= F.col("q.asked_at")) & (F.col("s.offline_ts") > F.col("q.asked_at")))
    return hit.select(
        F.col("q.lookup_id").alias("lookup_id"), F.col("q.terminal_id").alias("terminal_id"),
        F.col("q.asked_at").alias("asked_at"), F.col("s.online_ts").alias("online_since"),
        F.col("s.online_seq").alias("online_seq"), F.col("s.gps_time").alias("gps_time"),
        F.col("s.lat").alias("lat"), F.col("s.lon").alias("lon"))


def online_state_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored online record of each looked-up terminal at the asked time."""
    return lookup_online(report_sessions(spark, data_dir),
                         read_table(spark, data_dir, "state_lookups"))


def terminal_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per terminal: reports, active UTC days, sessions, online seconds, first/last arrival.

    Reports are first counted per terminal and day, then the days per terminal.
    """
    totals = (read_reports(spark, data_dir).groupBy("terminal_id", utc_date(F.col("arrival_ts")).alias("day"))
              .agg(F.count("*").alias("reports"), F.min("arrival_ts").alias("first"), F.max("arrival_ts").alias("last"))
              .groupBy("terminal_id")
              .agg(F.sum("reports").alias("reports"), F.count("*").alias("days"),
                   F.min("first").alias("first_arrival_ts"), F.max("last").alias("last_arrival_ts")))
    online = (report_sessions(spark, data_dir).groupBy("terminal_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        (F.sum(F.unix_micros("offline_ts") - F.unix_micros("online_ts"))
         / F.lit(float(MICROS))).alias("online_seconds")))
    joined = totals.join(online, "terminal_id", "left")
    return joined.select(
        "terminal_id", "reports", "days",
        F.coalesce(F.col("sessions"), F.lit(0)).cast("long").alias("sessions"),
        F.coalesce(F.col("online_seconds"), F.lit(0.0)).alias("online_seconds"),
        "first_arrival_ts", "last_arrival_ts")
