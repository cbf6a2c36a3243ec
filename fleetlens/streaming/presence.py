"""Streaming presence job: ONLINE/OFFLINE events from a report-line stream.

A ``transformWithStateInPandas`` processor keeps one state struct for each
terminal (count, online flag, stored report, deadline) in the RocksDB state
store.  A call of the processor costs far more than a report, so terminals are
dealt into groups that share their calls and a timer at the next deadline.  Its
rows also pass through Python one by one, so each brings many reports at once.
The rules are those of :mod:`fleetlens.operators.presence`:

* ``EventTime`` mode (default) runs deadlines on arrival time.  Reports are
  held in state until the watermark passes them and then taken in
  (arrival_ts, seq) order, so files may hold them in any order; a gap of at
  least the timeout, or the watermark past the deadline, emits the OFFLINE.
  Results equal the batch query's for all that the watermark has passed.
  Reports that come behind the watermark go to a table of late reports, so
  every report is either in the events' state or there.
* ``ProcessingTime`` mode runs deadlines on the processing clock, the way
  a live deployment behaves; events then carry processing times.

The job has one entry point with source, sink and checkpoint locations:
events are appended to a table and the notice lines to a text sink (both
written per micro-batch, so a replayed batch replaces its earlier
attempt), undecodable lines go to a quarantine table through a second
checkpointed query, and the current online state can be read from the
checkpoint with :func:`read_online_state`.

A blank line is no report, but its arrival time moves the watermark on, so a
source that has gone quiet can still let deadlines pass.

A job with a fresh checkpoint can go on from stored history:
``initial_state`` takes the terminals' states of
:func:`fleetlens.operators.presence_runs.state_after_runs`.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery
from pyspark.sql.streaming.stateful_processor import TimerValues

from fleetlens.functions.json_reports import DECODED, classify_reports, malformed_reports
from fleetlens.functions.shipping import ship_by_value
from fleetlens.operators.presence import NOTICE_PREFIX, OFFLINE, OFFLINE_TEXT, ONLINE, ONLINE_TEXT
from fleetlens.schemas import PRESENCE_EVENT
from fleetlens.session import new_run_dir
from fleetlens.sources.streams import line_stream
from fleetlens.sources.tables import table_glob
from fleetlens.streaming.common import ROCKSDB_PROVIDER, Trigger, run, write_batch

ship_by_value(__name__)

STATE_NAME = "presence"
STATE_SCHEMA = ("terminal_id long, upload_count long, online boolean, online_us long, gps_time long, lat int, "
                "lon int, online_seq long, deadline_us long")
STATE_COLUMNS = tuple(field.split()[0] for field in STATE_SCHEMA.split(", "))
LATE = "LATE"  # stands for a report behind the watermark among the processor's rows
REPORT_COLUMNS = ("terminal_id", "arrival_us", "seq", "gps_time", "lat", "lon")
# Terminals are dealt into so many groups; a checkpoint holds its terminals by group, so the number is fixed.
GROUPS = 1024
BATCHES = 16  # Arrow batches whose reports are packed together
EVENT_COLUMNS = PRESENCE_EVENT.fieldNames()


def _message(terminal_id: int, status: str) -> str:
    return "" if status == LATE else f"{NOTICE_PREFIX}{terminal_id}{ONLINE_TEXT if status == ONLINE else OFFLINE_TEXT}"


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The reports of each group in a few batches as one array of 64-bit REPORT_COLUMNS."""
    for some in batched(batches, BATCHES):
        for batch in pa.Table.from_batches(some).combine_chunks().to_batches():
            groups, *columns = (column.to_numpy() for column in batch.columns)
            order = np.argsort(groups, kind="stable")
            found, starts = np.unique(groups[order], return_index=True)
            parts = np.split(np.column_stack(columns)[order], starts[1:])
            yield pa.RecordBatch.from_pydict({"terminal_group": found, "reports": [part.tobytes() for part in parts]})


def _unpacked(reports: Iterable[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(reports), np.int64).reshape(-1, len(REPORT_COLUMNS))


def _in_order(reports: np.ndarray) -> np.ndarray:
    """Reports, one in each line of REPORT_COLUMNS, by terminal, arrival and seq."""
    return reports[np.lexsort(reports.T[::-1])]


def _frame(events: list[tuple]) -> pd.DataFrame:
    """Output rows from (terminal_id, status, time in microseconds, gps_time, lat, lon, online_seq)."""
    frame = pd.DataFrame(events, columns=EVENT_COLUMNS[:-1]).astype(
        {"terminal_id": "int64", "gps_time": "Int64", "lat": "Int32", "lon": "Int32", "online_seq": "Int64"})
    frame["event_ts"] = pd.to_datetime(frame["event_ts"], unit="us")
    frame["message"] = [_message(event[0], event[1]) for event in events]
    return frame


class PresenceProcessor(StatefulProcessor):
    """Presence state machines of a group of terminals, with a timer at what is due next."""

    def __init__(self, threshold: int = 2, timeout_s: float = 60, event_time: bool = True):
        self.threshold = threshold
        self.timeout_us = int(round(timeout_s * 1_000_000))
        self.event_time = event_time

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        # A pending count never expires, so every terminal seen once keeps a state row.
        self.states = handle.getListState(STATE_NAME, STATE_SCHEMA)
        self.held = handle.getListState("held", "reports binary")  # each an array of 64-bit REPORT_COLUMNS

    def _now_ms(self, timer_values: TimerValues) -> int:
        return timer_values.getCurrentWatermarkInMs() if self.event_time else timer_values.getCurrentProcessingTimeInMs()

    def _wake(self, at_us: int, now_ms: int) -> None:
        """See that a timer fires at ``at_us`` or before; those up to now fire in this batch."""
        at_ms = math.ceil(at_us / 1000)
        timers = [timer for timer in self.handle.listTimers() if timer > now_ms]
        if not any(timer <= at_ms for timer in timers):
            for timer in timers:
                self.handle.deleteTimer(timer)
            self.handle.registerTimer(at_ms)

    def _expire(self, st: dict, now_us: int) -> list[tuple]:
        """The OFFLINE event if the deadline has come."""
        if not st["online"] or now_us < st["deadline_us"]:
            return []
        event = (st["terminal_id"], OFFLINE, st["deadline_us"], st["gps_time"], st["lat"], st["lon"], st["online_seq"])
        st.update(upload_count=0, online=False, deadline_us=None)
        return [event]

    def _take(self, reports: np.ndarray, states: dict[int, dict]) -> list[tuple]:
        """Apply reports that are in order; returns the events.

        They are taken in runs whose gaps are shorter than the timeout: no deadline passes inside one.
        """
        events = []
        terminals, times = reports[:, 0], reports[:, 1]
        begins = np.ones(len(reports), bool)
        begins[1:] = (np.diff(terminals) != 0) | (np.diff(times) >= self.timeout_us)
        first = np.flatnonzero(begins)
        last = np.flatnonzero(np.append(begins, True))[1:] - 1
        for start, end, tid, from_us, last_us in zip(*(column.tolist() for column in (
                first, last, terminals[first], times[first], times[last]))):
            st = states.setdefault(tid, {**dict.fromkeys(STATE_COLUMNS), "terminal_id": tid, "upload_count": 0, "online": False})
            events += self._expire(st, from_us)
            missing = self.threshold - st["upload_count"]
            st["upload_count"] += end - start + 1
            if not st["online"] and 0 < missing <= end - start + 1:
                _, at_us, seq, gps_time, lat, lon = reports[start + missing - 1].tolist()
                st.update(online=True, online_us=at_us, gps_time=gps_time, lat=lat, lon=lon, online_seq=seq)
                events.append((tid, ONLINE, at_us, gps_time, lat, lon, seq))
            if st["online"]:
                st["deadline_us"] = last_us + self.timeout_us
        return events

    def _advance(self, reports: np.ndarray, now_ms: int) -> Iterator[pd.DataFrame]:
        """Take reports and then all deadlines up to now."""
        states = {row[0]: dict(zip(STATE_COLUMNS, row)) for row in self.states.get()} if self.states.exists() else {}
        events = self._take(reports, states)
        for st in states.values():
            events += self._expire(st, now_ms * 1000)
        kept = [tuple(st.values()) for st in states.values() if st["upload_count"]]
        if kept:
            self.states.put(kept)
        else:
            self.states.clear()
        deadlines = [st["deadline_us"] for st in states.values() if st["online"]]
        if deadlines:
            self._wake(min(deadlines), now_ms)
        if events:
            yield _frame(events)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        now_ms = self._now_ms(timerValues)
        parts = [_unpacked(frame["reports"]) for frame in rows]
        if not self.event_time:
            reports = _in_order(np.concatenate(parts))
            reports[:, 1] = now_ms * 1000
            yield from self._advance(reports, now_ms)
            return
        for part in parts:
            is_late = part[:, 1] <= now_ms * 1000
            if is_late.any():
                yield _frame([(tid, LATE, at_us, gps_time, lat, lon, seq)
                              for tid, at_us, seq, gps_time, lat, lon in part[is_late].tolist()])
            part = part[~is_late]
            if len(part):
                self.held.appendValue((part.tobytes(),))
                self._wake(int(part[:, 1].min()), now_ms)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        now_ms = self._now_ms(timerValues)
        reports = _unpacked(bytes(held) for held, in self.held.get()) if self.held.exists() else _unpacked([])
        due = reports[:, 1] <= now_ms * 1000
        if due.any():
            rest = reports[~due]
            if len(rest):
                self.held.put([(rest.tobytes(),)])
            else:
                self.held.clear()
        if not due.all():
            self._wake(int(reports[~due, 1].min()), now_ms)
        yield from self._advance(_in_order(reports[due]), now_ms)

    def handleInitialState(self, key, initialState: pd.DataFrame, timerValues) -> None:
        self.states.appendList(list(initialState[list(STATE_COLUMNS)].itertuples(index=False, name=None)))
        deadlines = initialState.loc[initialState["online"], "deadline_us"]
        if len(deadlines):
            self._wake(int(deadlines.min()), self._now_ms(timerValues))

    def close(self) -> None:
        pass


@dataclass(frozen=True)
class PresenceJob:
    """Locations of one presence deployment."""

    source: str
    events_table: str
    notices_path: str
    quarantine_table: str
    checkpoint_root: str

    @property
    def late_table(self) -> str:
        """Reports that came behind the watermark."""
        return self.events_table.rstrip("/") + "-late"

    @property
    def events_checkpoint(self) -> str:
        return os.path.join(self.checkpoint_root, "events")

    @property
    def quarantine_checkpoint(self) -> str:
        return os.path.join(self.checkpoint_root, "quarantine")


def presence_stream(reports: DataFrame, *, threshold: int = 2, timeout_s: float = 60,
                    time_mode: str = "EventTime", initial_state: DataFrame | None = None) -> DataFrame:
    """Streaming events, and late reports with status LATE, from a streaming report DataFrame.

    In event time, the reports come from a stream with a watermark on another
    column than ``arrival_ts``, since Spark drops late rows by the watermark's own.
    """
    processor = PresenceProcessor(threshold, timeout_s, time_mode == "EventTime")
    group = F.pmod(F.xxhash64("terminal_id"), F.lit(GROUPS)).alias("terminal_group")
    if initial_state is not None:
        # With nulls, Pandas would hold the numbers as floats and round large ones.
        initial_state = initial_state.select(group, *STATE_COLUMNS).na.fill(0).groupBy("terminal_group")
    reports = reports.withColumn("arrival_us", F.unix_micros("arrival_ts")).select(group, *REPORT_COLUMNS)
    return reports.mapInArrow(_packed, "terminal_group long, reports binary").groupBy("terminal_group").transformWithStateInPandas(
        statefulProcessor=processor, outputStructType=PRESENCE_EVENT, outputMode="Append",
        timeMode=time_mode, initialState=initial_state)


def start_presence_job(spark: SparkSession, job: PresenceJob, *, threshold: int = 2,
                       timeout_s: float = 60, time_mode: str = "EventTime",
                       watermark: str = "10 seconds", trigger: Trigger = Trigger(),
                       wait: bool = True,
                       max_files_per_trigger: int | None = None,
                       initial_state: DataFrame | None = None
                       ) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the presence query and its quarantine query; returns both.

    ``initial_state`` counts only for a job whose checkpoint is new.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    lines = line_stream(spark, job.source, max_files_per_trigger)
    timed = lines
    if time_mode == "EventTime":
        # The watermark stands before the filter on reports, so every line moves it on.
        timed = (lines.withColumn("clock", F.col("arrival_ts")).withWatermark("clock", watermark)
                 .withColumn("arrival_ts", F.timestamp_micros(F.unix_micros("clock"))).drop("clock"))
    reports = classify_reports(timed).where(F.col("outcome") == DECODED).select(
        "seq", "arrival_ts", "terminal_id", "gps_time", "lat", "lon")
    events = presence_stream(reports, threshold=threshold, timeout_s=timeout_s,
                             time_mode=time_mode, initial_state=initial_state)

    def deliver(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        events = batch.where(F.col("status") != LATE)
        write_batch(events, job.events_table, batch_id)
        write_batch(events.select("message"), job.notices_path, batch_id, fmt="text")
        write_batch(batch.where(F.col("status") == LATE).select(
            F.col("online_seq").alias("seq"), F.col("event_ts").alias("arrival_ts"), "terminal_id", "gps_time", "lat", "lon"),
            job.late_table, batch_id)
        batch.unpersist()

    writer = (events.writeStream.foreachBatch(deliver)
              .option("checkpointLocation", job.events_checkpoint))
    events_query = trigger.apply(writer).start()
    qwriter = (malformed_reports(lines).writeStream.format("parquet").outputMode("append")
               .option("checkpointLocation", job.quarantine_checkpoint))
    quarantine_query = trigger.apply(qwriter).start(job.quarantine_table)
    run(events_query, wait)
    run(quarantine_query, wait)
    return events_query, quarantine_query


def read_events(spark: SparkSession, events_table: str) -> DataFrame:
    """Events appended by the job so far."""
    return spark.read.schema(PRESENCE_EVENT).parquet(events_table).select(*EVENT_COLUMNS)


def read_online_state(spark: SparkSession, job: PresenceJob) -> DataFrame:
    """Terminals online as of the last committed batch, with the stored report."""
    state = (spark.read.format("statestore").option("path", job.events_checkpoint)
             .option("stateVarName", STATE_NAME).load())
    return state.select("list_element.*").where("online").select(
        "terminal_id", F.timestamp_micros("online_us").alias("online_since"), "online_seq", "gps_time", "lat", "lon")


def presence_processing_time(spark: SparkSession, data_dir: str, timeout_s: float = 5) -> DataFrame:
    """Presence on the processing clock, replaying ``report_lines`` as a live stream.

    Deadlines follow the wall clock of the processing, as a live deployment
    runs them, so the events depend on when the job runs.  The stored lines
    come at once; the job runs on until every terminal's timer has fired.
    """
    work = new_run_dir(spark, "presence-processing-time")
    job = PresenceJob(table_glob(data_dir, "report_lines"), f"{work}/events", f"{work}/notices",
                      f"{work}/quarantine", f"{work}/checkpoint")
    queries = start_presence_job(spark, job, timeout_s=timeout_s, time_mode="ProcessingTime",
                                 trigger=Trigger(available_now=False, interval="1 second"), wait=False)
    try:
        online = None
        while online != 0 and all(query.isActive for query in queries):
            queries[0].awaitTermination(1)
            if queries[0].lastProgress is not None and not queries[0].status["isDataAvailable"]:
                change = F.when(F.col("status") == ONLINE, 1).otherwise(-1)
                online = read_events(spark, job.events_table).agg(F.sum(change)).first()[0]
                online = 0 if online is None else online
    finally:
        for query in queries:
            query.stop()
    for query in queries:
        if query.exception() is not None:
            raise query.exception()
    return read_events(spark, job.events_table)
