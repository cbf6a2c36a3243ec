"""Fence alarm job: alarms from a stream of report lines, while the fence table changes.

An entry needs the terminal's report before, so Spark keeps each terminal's last
report as state and puts it in front of the terminal's next ones.  Where the
reports lie is then worked out for a whole micro-batch by the rules of
:mod:`fleetlens.plans.alarms`, with fences that are reloaded on a timer.

Each report is judged by the fences of its own poll, not by those of the moment
when it is processed.  A batch that is replayed after a stop therefore gives
the same alarms, and they replace those of its earlier attempt.

Lines land in order of arrival.  A report that comes after a later one of its
terminal, or again, raises no alarm and goes to a table of late reports.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from fleetlens.functions.json_reports import malformed_reports
from fleetlens.functions.shipping import ship_by_value
from fleetlens.plans.alarms import JUDGED_COLUMNS, alarms_of, index_versions, judged_reports
from fleetlens.plans.geofencing import FenceIndex
from fleetlens.plans.reports import decode_lines
from fleetlens.session import drop_tables, materialize, tables_made
from fleetlens.sources.streams import line_stream
from fleetlens.streaming.common import ROCKSDB_PROVIDER, Reloaded, Trigger, run, write_batch

ship_by_value(__name__)

NEW, BEFORE, LATE = "new", "before", "late"
PLACE_SCHEMA = "at_us long, seq long, lat int, lon int"


class LastReport(StatefulProcessor):
    """Passes a terminal's reports on, after the last one of earlier batches."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.last = handle.getValueState("last", PLACE_SCHEMA)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        columns = ["at_us", "seq", "lat", "lon"]
        before = tuple(map(int, self.last.get())) if self.last.exists() else None
        if before:
            yield pd.DataFrame([(key[0], *before, BEFORE)], columns=["terminal_id", *columns, "kind"])
        newest = before
        for frame in rows:
            late = np.zeros(len(frame), bool)
            if before:
                late = (frame["at_us"] < before[0]) | ((frame["at_us"] == before[0]) & (frame["seq"] <= before[1]))
            last = tuple(map(int, frame.sort_values(["at_us", "seq"])[columns].iloc[-1]))
            newest = last if newest is None else max(newest, last)
            yield frame[["terminal_id", *columns]].assign(kind=np.where(late, LATE, NEW))
        self.last.update(newest)

    def close(self) -> None:
        pass


@dataclass(frozen=True)
class FenceAlarmJob:
    """Locations of one alarm deployment."""

    source: str
    alarms_table: str
    late_table: str
    quarantine_table: str
    checkpoint_root: str


def start_fence_alarms(spark: SparkSession, job: FenceAlarmJob, versions: Callable[[], DataFrame], whitelist: Callable[[], DataFrame], *,
                       refresh_s: float = 60, trigger: Trigger = Trigger(), wait: bool = True,
                       max_files_per_trigger: int | None = None) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the alarm query and its quarantine query; returns both.

    ``versions`` reads the fence table's history up to now, as ``polled_versions``
    gives it, and ``whitelist`` the pairs of area_id and terminal_id.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)

    def load() -> tuple[FenceIndex, DataFrame]:
        return index_versions(versions()), materialize(whitelist(), "whitelist")

    fences = Reloaded(spark, load, refresh_s)
    lines = line_stream(spark, job.source, max_files_per_trigger)
    reports = judged_reports(decode_lines(lines)).withColumn("at_us", F.unix_micros("arrival_ts")).drop("arrival_ts")
    in_turn = reports.groupBy("terminal_id").transformWithStateInPandas(
        statefulProcessor=LastReport(), outputStructType=f"terminal_id long, {PLACE_SCHEMA}, kind string",
        outputMode="Append", timeMode="None")

    def deliver(batch: DataFrame, batch_id: int) -> None:
        index, allowed = fences.current()
        with tables_made() as made:
            rows = materialize(batch.withColumn("arrival_ts", F.timestamp_micros("at_us")), "reports-in-turn")
            found = alarms_of(rows.where(F.col("kind") != LATE), index, allowed)
            # The report before had its alarms in its own batch.
            write_batch(found.join(rows.where(F.col("kind") == BEFORE), "seq", "left_anti"), job.alarms_table, batch_id)
            write_batch(rows.where(F.col("kind") == LATE).select(*JUDGED_COLUMNS), job.late_table, batch_id)
        drop_tables(spark, made)

    writer = in_turn.writeStream.foreachBatch(deliver).option("checkpointLocation", os.path.join(job.checkpoint_root, "alarms"))
    alarms = trigger.apply(writer).start()
    malformed = malformed_reports(lines)
    quarantine = trigger.apply(malformed.writeStream.format("parquet").option(
        "checkpointLocation", os.path.join(job.checkpoint_root, "quarantine"))).start(job.quarantine_table)
    return run(alarms, wait), run(quarantine, wait)


def read_alarms(spark: SparkSession, job: FenceAlarmJob) -> DataFrame:
    """Alarms raised so far."""
    return spark.read.parquet(job.alarms_table).select("seq", "area_id", "terminal_id", "arrival_ts", "snapshot_ts")
