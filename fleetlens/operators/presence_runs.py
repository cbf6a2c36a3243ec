"""Online periods from runs of reports, for a threshold of two reports.

A run is a maximal sequence of a terminal's reports whose gaps are shorter
than the timeout.  Two reports in one stretch of time as long as the timeout
are always in the same run, so each stretch is reduced to its number of
reports, its first two and its last time.  All further steps read these few
rows: their number follows the time a terminal was active and not how much
it sent, so a terminal that floods the job weighs no more than others.

A run of two reports or more brings the terminal online; a lone report does
so only when another lone report is pending.  So what a run finds pending is
the parity of the lone reports right before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.timeutil import MICROS


def presence_runs(reports: DataFrame, *, key: str = "terminal_id", ts: str = "arrival_ts",
                  order: Sequence[str] = ("seq",), timeout_s: float = 60) -> DataFrame:
    """One row per run: key, run (from 1), reports, pending, first, second and last_us.

    ``pending`` is 1 when a lone report before the run still counts;
    ``first`` and ``second`` are the run's first two reports.
    """
    timeout = F.lit(int(round(timeout_s * MICROS)))
    rows = reports.select(key, F.unix_micros(ts).alias("t"), F.struct(*reports.columns).alias("report"),
                          *(F.col(name).alias(f"order_{i}") for i, name in enumerate(order)))
    rows = rows.withColumn("stretch", F.floor(F.col("t") / timeout))
    stretch = [key, "stretch"]
    nth = F.row_number().over(Window.partitionBy(*stretch).orderBy("t", *(f"order_{i}" for i in range(len(order)))))
    firsts = (rows.withColumn("nth", nth).where("nth <= 2").groupBy(*stretch)
              .agg(F.any_value(F.when(F.col("nth") == 1, F.col("report")), True).alias("first"),
                   F.any_value(F.when(F.col("nth") == 2, F.col("report")), True).alias("second")))
    stretches = rows.groupBy(*stretch).agg(F.count("*").alias("reports"), F.min("t").alias("from_us"),
                                           F.max("t").alias("last_us")).join(firsts, stretch)

    in_time = Window.partitionBy(key).orderBy("stretch")
    begins = F.coalesce(F.col("from_us") - F.lag("last_us").over(in_time) >= timeout, F.lit(True))
    stretches = stretches.withColumn("begins", begins)
    stretches = stretches.select(
        key, "reports", "last_us", "begins", "first",
        F.sum(F.col("begins").cast("int")).over(in_time).alias("run"),
        F.coalesce("second", F.when(~F.lead("begins").over(in_time), F.lead("first").over(in_time))).alias("second"))
    runs = stretches.groupBy(key, "run").agg(
        F.sum("reports").alias("reports"), F.max("last_us").alias("last_us"),
        F.any_value(F.when(F.col("begins"), F.struct("first", "second")), True).alias("start"))
    earlier = Window.partitionBy(key).orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    last_long = F.coalesce(F.max(F.when(F.col("reports") > 1, F.col("run"))).over(earlier), F.lit(0))
    return runs.select(key, "run", "reports", "last_us", "start.first", "start.second",
                       ((F.col("run") - 1 - last_long) % 2).alias("pending"))


def sessions_of_runs(runs: DataFrame, *, key: str = "terminal_id", ts: str = "arrival_ts",
                     stored: Sequence[tuple[str, str]] = (("gps_time", "gps_time"), ("lat", "lat"),
                                                          ("lon", "lon"), ("online_seq", "seq")),
                     timeout_s: float = 60) -> DataFrame:
    """One row per online period, with (output, input) columns of the report that began it."""
    timeout_us = int(round(timeout_s * MICROS))
    online = runs.where(F.col("reports") + F.col("pending") > 1).withColumn(
        "online", F.when(F.col("pending") == 1, F.col("first")).otherwise(F.col("second")))
    return online.select(
        key, F.col("online")[ts].alias("online_ts"), F.timestamp_micros(F.col("last_us") + timeout_us).alias("offline_ts"),
        F.timestamp_micros("last_us").alias("last_report_ts"), (F.col("reports") + F.col("pending") - 1).alias("reports"),
        *(F.col("online")[source].alias(name) for name, source in stored))


def pending_after_runs(runs: DataFrame, *, key: str = "terminal_id", ts: str = "arrival_ts",
                       seq: str = "seq") -> DataFrame:
    """Terminals whose last report is a lone one that still counts."""
    last = runs.groupBy(key).agg(F.max_by(F.struct("reports", "pending", "first"), "run").alias("last"))
    return last.where("last.reports + last.pending = 1").select(
        key, F.lit(1).cast("long").alias("pending_count"), F.col("last.first")[ts].alias("last_arrival_ts"),
        F.col("last.first")[seq].alias("last_seq"))


def state_after_runs(runs: DataFrame, until: Column, *, key: str = "terminal_id", ts: str = "arrival_ts",
                     timeout_s: float = 60) -> DataFrame:
    """What a live job must know of each terminal to go on at ``until``, in the columns of its state.

    ``runs`` come from the reports before ``until``.  A terminal is still online
    if its deadline isn't before ``until``, or has a lone report that counts on;
    all others have no state.
    """
    timeout_us = int(round(timeout_s * MICROS))
    last = runs.groupBy(key).agg(F.max_by(F.struct("reports", "pending", "first", "second", "last_us"), "run").alias("last"))
    last = last.select(key, "last.*").withColumn("upload_count", F.col("reports") + F.col("pending")).withColumn(
        "online", F.col("upload_count") > 1).withColumn("deadline", F.col("last_us") + timeout_us)
    stored = F.when(F.col("online"), F.when(F.col("pending") == 1, F.col("first")).otherwise(F.col("second")))
    return (last.where(~F.col("online") | (F.col("deadline") >= F.unix_micros(until))).withColumn("stored", stored)
            .select(key, "upload_count", "online", F.unix_micros(F.col("stored")[ts]).alias("online_us"),
                    "stored.gps_time", "stored.lat", "stored.lon", F.col("stored.seq").alias("online_seq"),
                    F.when(F.col("online"), F.col("deadline")).alias("deadline_us")))
