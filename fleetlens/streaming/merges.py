"""Incremental merge jobs over report and fence-change streams.

* latest position per terminal (greatest GPS time wins, late reports never
  replace it),
* deduplicated reports (one row per distinct position, first arrival kept),
* the fence table with the change log merged in (upserts and deletes,
  redelivered changes applied once).

Each micro-batch merges into a :class:`VersionedTable`; see there for why
a replayed batch is applied once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlens.operators.fence_history import FENCE_COLUMNS
from fleetlens.plans.reports import decode_lines
from fleetlens.schemas import AREA_FENCE_CHANGES
from fleetlens.sources.streams import line_stream
from fleetlens.streaming.common import Trigger, run
from fleetlens.streaming.versioned import VersionedTable


def merge_latest_positions(previous: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Combine stored latest positions with a batch of reports."""
    fresh = batch.where(F.col("gps_time") > 0).select(
        "terminal_id", "gps_time", "lat", "lon", "seq", "arrival_ts", F.lit(1).cast("long").alias("updates"))
    rows = fresh if previous is None else previous.unionByName(fresh)
    best = F.max_by(F.struct("gps_time", "lat", "lon", "seq", "arrival_ts"),
                    F.struct("gps_time", "arrival_ts", "seq"))
    return rows.groupBy("terminal_id").agg(best.alias("_b"), F.sum("updates").alias("updates")).select(
        "terminal_id", "_b.gps_time", "_b.lat", "_b.lon", "_b.seq", "_b.arrival_ts", "updates")


def merge_dedup(previous: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Combine stored distinct positions with a batch of reports."""
    fresh = batch.select("terminal_id", "gps_time", "lat", "lon", "seq", "arrival_ts",
                         F.lit(1).cast("long").alias("copies"))
    rows = fresh if previous is None else previous.unionByName(fresh)
    return (rows.groupBy("terminal_id", "gps_time", "lat", "lon")
            .agg(F.min(F.struct("arrival_ts", "seq")).alias("_f"), F.sum("copies").alias("copies"))
            .select("terminal_id", "gps_time", "lat", "lon", "_f.seq", "_f.arrival_ts", "copies"))


def merge_fence_changes(previous: DataFrame, batch: DataFrame) -> DataFrame:
    """Apply a batch of changes to the stored fence table.

    The stored table keeps, per area_id, the latest version and its order
    key (a delete stays as a tombstone), so a redelivered or older change
    can never override a newer one.
    """
    changes = batch.dropDuplicates(["change_id"]).select(
        *FENCE_COLUMNS, "op",
        F.struct(F.lit(True).alias("is_change"), F.unix_micros("changed_at").alias("at"),
                 F.col("change_id").alias("id")).alias("_ord"))
    rows = previous.unionByName(changes)
    last = rows.groupBy("area_id").agg(
        F.max_by(F.struct(*FENCE_COLUMNS[1:], "op", "_ord"), F.col("_ord")).alias("_v"))
    return last.select("area_id", *[F.col(f"_v.{c}").alias(c) for c in FENCE_COLUMNS[1:]],
                       F.col("_v.op").alias("op"), F.col("_v._ord").alias("_ord"))


def seed_fence_table(fences: DataFrame) -> DataFrame:
    """The stored form of a fence dump (order key before every change)."""
    return fences.select(*FENCE_COLUMNS, F.lit("dump").alias("op"),
                         F.struct(F.lit(False).alias("is_change"), F.lit(0).cast("long").alias("at"),
                                  F.lit(0).cast("long").alias("id")).alias("_ord"))


def read_fence_table(table: VersionedTable) -> DataFrame | None:
    """Current fences of a merged table (tombstones removed)."""
    stored = table.read()
    if stored is None:
        return None
    return stored.where(F.col("op") != F.lit("delete")).select(*FENCE_COLUMNS)


def _start_merge(stream: DataFrame, table: VersionedTable, checkpoint: str,
                 merge: Callable[[DataFrame | None, DataFrame], DataFrame],
                 trigger: Trigger, wait: bool) -> StreamingQuery:
    def apply(batch: DataFrame, batch_id: int) -> None:
        table.write(merge(table.read(before=batch_id), batch), batch_id)

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    return run(trigger.apply(writer).start(), wait)


def start_latest_position_merge(spark: SparkSession, source: str, table_root: str, checkpoint: str,
                                trigger: Trigger = Trigger(), wait: bool = True,
                                max_files_per_trigger: int | None = None) -> StreamingQuery:
    reports = decode_lines(line_stream(spark, source, max_files_per_trigger))
    return _start_merge(reports, VersionedTable(spark, table_root), checkpoint,
                        merge_latest_positions, trigger, wait)


def start_dedup_merge(spark: SparkSession, source: str, table_root: str, checkpoint: str,
                      trigger: Trigger = Trigger(), wait: bool = True,
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    reports = decode_lines(line_stream(spark, source, max_files_per_trigger))
    return _start_merge(reports, VersionedTable(spark, table_root), checkpoint, merge_dedup,
                        trigger, wait)


def start_fence_change_merge(spark: SparkSession, fences: DataFrame, changes_source: str,
                             table_root: str, checkpoint: str, trigger: Trigger = Trigger(),
                             wait: bool = True, max_files_per_trigger: int | None = None
                             ) -> StreamingQuery:
    """Merge a stream of change-log files into a stored fence table seeded from ``fences``."""
    table = VersionedTable(spark, table_root)
    seed = seed_fence_table(fences)
    reader = spark.readStream.schema(AREA_FENCE_CHANGES).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    changes = reader.load(changes_source)

    def merge(previous: DataFrame | None, batch: DataFrame) -> DataFrame:
        return merge_fence_changes(seed if previous is None else previous, batch)

    return _start_merge(changes, table, checkpoint, merge, trigger, wait)
