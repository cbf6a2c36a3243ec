"""Corrections of published presence events after reports that came late.

The live job (:mod:`fleetlens.streaming.presence`) keeps reports that come
behind its watermark in a table and goes on without them.  The job here works
out the true events of every terminal that has such reports and appends what
readers must withdraw from the published events and add to them.

Each run compares the truth with the published events and all corrections
before.  So it needs no checkpoint: a run after a crash adds only what is
missing, and one without new late reports adds nothing.
"""

from __future__ import annotations

from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from fleetlens.operators.presence import sessions_to_events
from fleetlens.operators.presence_runs import presence_runs, sessions_of_runs
from fleetlens.plans.reports import decode_lines
from fleetlens.schemas import LINES, PRESENCE_EVENT
from fleetlens.streaming.presence import EVENT_COLUMNS, PresenceJob, read_events

ADDED, WITHDRAWN = "added", "withdrawn"
CORRECTION = StructType([*PRESENCE_EVENT.fields, StructField("change", StringType())])


def published_until(events_query: StreamingQuery) -> datetime | None:
    """The watermark of a presence query's last batch: all events up to it are published.

    None if the query hasn't run a batch.
    """
    progress = events_query.lastProgress
    if progress is None:
        return None
    return datetime.fromisoformat(progress["eventTime"]["watermark"].replace("Z", "+00:00"))


def net_changes(events: DataFrame) -> DataFrame:
    """Sum ``weight`` (1 or -1) of equal events; what is left over is added or withdrawn."""
    left = events.groupBy(*EVENT_COLUMNS).agg(F.sum("weight").alias("weight")).where("weight != 0")
    return left.select(*EVENT_COLUMNS, F.when(F.col("weight") > 0, ADDED).otherwise(WITHDRAWN).alias("change"))


def _weight(change: Column) -> Column:
    return F.when(change == ADDED, 1).otherwise(-1)


def _appended(spark: SparkSession, table: str) -> DataFrame:
    # A table that doesn't exist yet is begun with no rows.
    spark.createDataFrame([], CORRECTION).write.mode("ignore").parquet(table)
    return spark.read.schema(CORRECTION).parquet(table)


def publish_corrections(spark: SparkSession, job: PresenceJob, table: str, until: datetime, timeout_s: float = 60) -> None:
    """Append to ``table`` the corrections that are due by the reports landed so far.

    ``until`` is the time up to which the live job has published its events
    (:func:`published_until`); later ones are left to it.  Terminals with late
    reports are looked at in every run, since a late report can also change
    events that the live job publishes afterwards.
    """
    late = spark.read.parquet(job.late_table).select("terminal_id").distinct()
    # The runs read their reports twice; these are kept on disk meanwhile, so that no line is decoded again.
    reports = decode_lines(spark.read.schema(LINES).parquet(job.source)).join(late, "terminal_id", "left_semi").persist(StorageLevel.DISK_ONLY)
    truth = sessions_to_events(sessions_of_runs(presence_runs(reports, timeout_s=timeout_s), timeout_s=timeout_s))
    published = read_events(spark, job.events_table).join(late, "terminal_id", "left_semi")
    before = _appended(spark, table)
    weighted = (truth.select(*EVENT_COLUMNS, F.lit(1).alias("weight"))
                .unionByName(published.select(*EVENT_COLUMNS, F.lit(-1).alias("weight")))
                .unionByName(before.select(*EVENT_COLUMNS, (-_weight(F.col("change"))).alias("weight"))))
    try:
        net_changes(weighted.where(F.col("event_ts") <= F.lit(until))).write.mode("append").parquet(table)
    finally:
        reports.unpersist()


def read_corrections(spark: SparkSession, table: str) -> DataFrame:
    """What to withdraw from the published events and to add to them, over all runs."""
    return net_changes(_appended(spark, table).select(*EVENT_COLUMNS, _weight(F.col("change")).alias("weight")))
