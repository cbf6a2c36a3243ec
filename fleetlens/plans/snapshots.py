"""What a poller of the fence table sees: its changes from poll to poll, and its wrong answers in between."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.geometry import OK, classify_fences
from fleetlens.functions.timeutil import MICROS
from fleetlens.operators.fence_history import DUMP_TS, fence_versions, poll_ts, polled_versions
from fleetlens.plans.fences import last_poll_index, read_changes, read_fences
from fleetlens.plans.probes import parse_probe_lines, read_probes

INTERVALS_S = (10, 60, 600, 3600)


def snapshot_changes(versions: DataFrame, last_poll: int) -> DataFrame:
    """Per poll and fence, how the snapshot differs from the one before.

    ``versions`` are those of ``polled_versions``.  Applying all rows up to a
    poll, in order, gives that poll's snapshot.
    """
    values = F.struct("area_type", "last_update_time", "area_prop", F.col("points").alias("area_data"))
    seen = versions.select("area_id", "k_from", F.when(F.col("_active"), values).alias("now"))
    seen = seen.withColumn("before", F.lag("now").over(Window.partitionBy("area_id").orderBy("k_from")))
    change = F.when(F.col("before").isNull(), "added").when(F.col("now").isNull(), "removed").otherwise("updated")
    return seen.where((F.col("k_from") <= last_poll) & ~F.col("now").eqNullSafe(F.col("before"))).select(
        poll_ts(F.col("k_from")).alias("snapshot_ts"), "area_id", change.alias("change"), "now.*")


def fence_snapshot_feed(spark: SparkSession, data_dir: str, until: datetime | None = None) -> DataFrame:
    """What each 60 s poll up to ``until`` (default: the last change) added, updated or removed."""
    changes = read_changes(spark, data_dir)
    return snapshot_changes(polled_versions(read_fences(spark, data_dir), changes), last_poll_index(changes, until))


def active_spans(fences: DataFrame, changes: DataFrame) -> DataFrame:
    """When each fence was active and valid: microseconds ``since`` (inclusive) and ``until`` (exclusive, NULL if open)."""
    by_change = Window.partitionBy("area_id").orderBy("_ord")
    start = F.coalesce(F.unix_micros("changed_at"), F.lit(int(DUMP_TS.timestamp() * MICROS)))
    versions = fence_versions(fences, changes).withColumn("since", start).withColumn("until", F.lead("since").over(by_change))
    # Of several changes at one moment only the last one counts.
    lasting = classify_fences(versions.where("until is null or until > since"))
    return lasting.where((F.col("op") != "delete") & (F.col("del_flag") == 0) & (F.col("status") == OK)).select("area_id", "since", "until")


def stale_answers(probes: DataFrame, spans: DataFrame, intervals_s: Sequence[int] = INTERVALS_S) -> DataFrame:
    """Per polling interval, the probes whose answer by the latest poll is not the true one.

    A probe meets only the few spans of its fence that were active between its
    earliest poll and its arrival, and is counted by the flags they set.
    """
    first = int(DUMP_TS.timestamp() * MICROS)
    at = F.unix_micros("arrival_ts")
    asked = parse_probe_lines(probes).where("valid").select("seq", "area_id", at.alias("at")).where(F.col("at") >= first)
    polls = [F.col("at") - (F.col("at") - first) % (interval * MICROS) for interval in intervals_s]
    asked = asked.withColumn("polls", F.array(*polls))
    spans = spans.withColumnRenamed("area_id", "fence")
    open_end = F.coalesce("until", F.lit((1 << 63) - 1))

    def inside(moment):
        return (F.col("since") <= moment) & (moment < open_end)

    met = asked.join(spans, (F.col("area_id") == F.col("fence")) & (F.col("since") <= F.col("at")) & (F.array_min("polls") < open_end))
    flags = met.groupBy("seq").agg(F.max(inside(F.col("at"))).alias("true"),
                                   *(F.max(inside(F.col("polls")[i])).alias(f"given_{i}") for i in range(len(intervals_s))))
    wrong = flags.agg(*(F.count_if(condition).alias(f"{name}_{i}") for i in range(len(intervals_s)) for name, condition in (
        ("false", F.col(f"given_{i}") & ~F.col("true")), ("missed", ~F.col(f"given_{i}") & F.col("true")))))
    rows = F.array(*(F.struct(F.lit(interval).alias("interval_s"), F.col("probes"), F.col(f"false_{i}").alias("false_matches"),
                              F.col(f"missed_{i}").alias("missed_matches")) for i, interval in enumerate(intervals_s)))
    # Both sides are single rows of totals.
    one = F.lit(1).alias("one")
    return asked.agg(F.count("*").alias("probes")).select("*", one).join(wrong.select("*", one), "one").select(F.inline(rows))


def stale_lookup_answers(spark: SparkSession, data_dir: str, intervals_s: Sequence[int] = INTERVALS_S) -> DataFrame:
    """Wrong answers of the fence lookup for several reload intervals."""
    return stale_answers(read_probes(spark, data_dir), active_spans(read_fences(spark, data_dir), read_changes(spark, data_dir)), intervals_s)
