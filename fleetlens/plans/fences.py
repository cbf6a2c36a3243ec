"""Geofence catalogue: active fences, geometry, history and whitelists.

A fence is *active* when ``del_flag = 0`` (NULL and other flags are
not) and the row is valid: area_type, last_update_time and area_prop are
set and the geometry text decodes (see
:mod:`fleetlens.functions.geometry`).  The catalogue does not grow with
the report volume, but every join against it still checks its size
before broadcasting it.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.geometry import OK, classify_fences
from fleetlens.operators.fence_history import (
    DUMP_TS,
    POLL_S,
    active_runs,
    poll_index_ceil,
    poll_ts,
    state_as_of,
)
from fleetlens.operators.prefix import running_sum
from fleetlens.sources.tables import read_table
from fleetlens.functions.timeutil import MICROS

DEFAULT_AS_OF = DUMP_TS + timedelta(hours=36)


def active_fence_rows(fences: DataFrame) -> DataFrame:
    """Active, valid fences with decoded point lists; ``type`` is always 0."""
    checked = classify_fences(fences.where(F.col("del_flag") == 0))
    return checked.where(F.col("status") == F.lit(OK)).select(
        "area_id", "area_type", "last_update_time", "area_prop",
        F.lit(0).alias("type"), F.col("points").alias("area_data"))


def read_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "area_fence")


def active_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active geofences with their decoded point lists."""
    return active_fence_rows(read_fences(spark, data_dir))


def fence_geometry_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active-flagged fence rows that cannot be loaded, with the reason."""
    checked = classify_fences(read_fences(spark, data_dir).where(F.col("del_flag") == 0))
    return checked.where(F.col("status") != F.lit(OK)).select(
        "area_id", F.col("status").alias("reason"), "area_data")


def duplicate_active_ids(active: DataFrame) -> DataFrame:
    """Active area_ids that occur more than once (must be empty)."""
    return active.groupBy("area_id").count().where(F.col("count") > 1)


def fence_point_rows(active: DataFrame) -> DataFrame:
    return active.select("area_id", F.posexplode("area_data").alias("pos", "_p")).select(
        "area_id", F.col("pos").cast("int").alias("pos"), "_p.*")


def fence_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per point of each active fence, with its array position."""
    return fence_point_rows(active_fences(spark, data_dir))


def fence_bounding_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point count and latitude/longitude extent of each active fence."""
    points = fence_points(spark, data_dir)
    return points.groupBy("area_id").agg(
        F.count(F.lit(1)).alias("points"),
        F.min("latitude").alias("min_lat"), F.max("latitude").alias("max_lat"),
        F.min("longitude").alias("min_lon"), F.max("longitude").alias("max_lon"),
        F.max("radius_length").alias("max_radius"))


# ---- change log -------------------------------------------------------------

def read_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "area_fence_changes")


def apply_fence_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fence table after every change of the log (upserts and deletes)."""
    return state_as_of(read_fences(spark, data_dir), read_changes(spark, data_dir))


def fence_table_as_of(spark: SparkSession, data_dir: str,
                      as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The fence table as it stood at ``as_of`` (the dump before its time)."""
    fences = read_fences(spark, data_dir)
    as_of_us = _epoch_us(as_of)
    if as_of_us < _epoch_us(DUMP_TS):
        return fences.select("area_id", "area_type", "last_update_time", "del_flag",
                             "area_prop", "area_data")
    return state_as_of(fences, read_changes(spark, data_dir), F.timestamp_micros(F.lit(as_of_us)))


def fence_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fence: number of distinct changes, first/last change time, last op."""
    changes = read_changes(spark, data_dir).dropDuplicates(["change_id"])
    return changes.groupBy("area_id").agg(
        F.count(F.lit(1)).alias("changes"),
        F.min("changed_at").alias("first_changed_at"),
        F.max("changed_at").alias("last_changed_at"),
        F.max_by(F.col("op"), F.struct("changed_at", "change_id")).alias("last_op"))


def _epoch_us(moment: datetime) -> int:
    """Epoch microseconds of a datetime; a naive one is taken as UTC."""
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=timezone.utc)
    return int(moment.timestamp() * 1_000_000)


def last_poll_index(changes: DataFrame, until: datetime | None) -> int:
    """Index of the last poll at or before ``until`` (default: the last change)."""
    if until is None:
        until_us = changes.agg(F.max(F.unix_micros("changed_at"))).first()[0]
        if until_us is None:  # without changes, the poll of the dump is the last
            return 0
    else:
        until_us = _epoch_us(until)
    return (until_us - _epoch_us(DUMP_TS)) // (POLL_S * 1_000_000)


def fence_active_intervals(spark: SparkSession, data_dir: str,
                           until: datetime | None = None) -> DataFrame:
    """Per fence, the runs of 60 s polls that saw it active (until ``until``).

    ``until`` defaults to the largest changed_at of the log.
    """
    changes = read_changes(spark, data_dir)
    last = last_poll_index(changes, until)
    runs = active_runs(read_fences(spark, data_dir), changes).where(F.col("k_from") <= last)
    valid_to = F.when(F.col("k_to").isNull() | (F.col("k_to") > last),
                      F.lit(None).cast("timestamp")).otherwise(poll_ts(F.col("k_to")))
    return runs.select("area_id", poll_ts(F.col("k_from")).alias("valid_from"),
                       valid_to.alias("valid_to"))


def fence_snapshot_sizes(spark: SparkSession, data_dir: str,
                         until: datetime | None = None) -> DataFrame:
    """Per 60 s poll: fences in the snapshot and changes applied since the last poll."""
    fences = read_fences(spark, data_dir)
    changes = read_changes(spark, data_dir)
    last = last_poll_index(changes, until)
    polls = spark.range(0, last + 1).select(F.col("id").alias("k"))
    runs = active_runs(fences, changes)
    deltas = (runs.select(F.col("k_from").alias("k"), F.lit(1).alias("d"))
              .unionByName(runs.where(F.col("k_to").isNotNull())
                           .select(F.col("k_to").alias("k"), F.lit(-1).alias("d")))
              .groupBy("k").agg(F.sum("d").alias("d")))
    dump_us = int(DUMP_TS.timestamp() * MICROS)
    applied = (changes.dropDuplicates(["change_id"])
               .select(poll_index_ceil(F.col("changed_at"), dump_us).alias("k"))
               .groupBy("k").agg(F.count(F.lit(1)).alias("changes_applied")))
    series = (polls.join(deltas, "k", "left").join(applied, "k", "left")
              .select("k", F.coalesce("d", F.lit(0)).alias("d"),
                      F.coalesce("changes_applied", F.lit(0)).cast("long").alias("changes_applied")))
    series = running_sum(series, "k", "d", "fences")
    return series.select(poll_ts(F.col("k")).alias("poll_ts"),
                         F.col("fences").cast("long").alias("fences"), "changes_applied")


# ---- whitelist --------------------------------------------------------------

def active_whitelist_rows(whitelist: DataFrame) -> DataFrame:
    return whitelist.where(F.col("del_flg") == 0).select("area_id", "terminal_id")


def active_whitelist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active whitelist entries (del_flg = 0), copies kept."""
    return active_whitelist_rows(read_table(spark, data_dir, "area_fence_whitelist"))


def _active_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return active_fences(spark, data_dir).select("area_id")


def fence_whitelist_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active whitelist entries whose fence is active."""
    return active_whitelist(spark, data_dir).join(_active_ids(spark, data_dir), "area_id", "left_semi")


def whitelist_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active whitelist entries naming no active fence, with the reason."""
    entries = active_whitelist(spark, data_dir)
    orphans = entries.join(_active_ids(spark, data_dir), "area_id", "left_anti")
    known = read_fences(spark, data_dir).select("area_id").distinct().withColumn("_known", F.lit(True))
    tagged = orphans.join(known, "area_id", "left")
    reason = F.when(F.col("_known"), F.lit("not_active")).otherwise(F.lit("no_fence"))
    return tagged.select("area_id", "terminal_id", reason.alias("reason"))


def fence_whitelist_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct whitelisted terminals and entries per active fence (0 if none)."""
    pairs = fence_whitelist_pairs(spark, data_dir)
    counts = pairs.groupBy("area_id").agg(
        F.countDistinct("terminal_id").alias("terminals"), F.count(F.lit(1)).alias("entries"))
    fences = active_fences(spark, data_dir).select("area_id")
    joined = fences.join(counts, "area_id", "left")
    return joined.select("area_id", F.coalesce("terminals", F.lit(0)).cast("long").alias("terminals"),
                         F.coalesce("entries", F.lit(0)).cast("long").alias("entries"))


def terminal_whitelist_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per terminal, the sorted active fences it is whitelisted for."""
    pairs = fence_whitelist_pairs(spark, data_dir).where(F.col("terminal_id").isNotNull())
    distinct = pairs.distinct()
    grouped = distinct.groupBy("terminal_id").agg(F.array_sort(F.collect_list("area_id")).alias("area_ids"))
    return grouped.select("terminal_id", F.size("area_ids").cast("int").alias("fences"), "area_ids")
