"""Trips: when and where each terminal's drives began and ended, and how far they went.

A leg joins a terminal's report to its next one by the terminal's own clock.
It is driven if it is short in time and faster than a walk; driven legs with
only short stops between them make up a trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.geometry import haversine_m
from fleetlens.operators.prefix import last_value
from fleetlens.plans.geofencing import has_position
from fleetlens.plans.positions import LAST_GPS_TIME
from fleetlens.plans.reports import decode_lines, dedup_report_rows
from fleetlens.session import materialize
from fleetlens.sources.tables import read_table

LONGEST_PAUSE_S = 300
LEAST_SPEED = 1.0  # metres a second
BLOCK_MS = 3_600_000  # of one terminal's reports that a task sorts at once


def trips_of(reports: DataFrame, pause_s: float = LONGEST_PAUSE_S, speed: float = LEAST_SPEED, block_ms: int = BLOCK_MS) -> DataFrame:
    """One row per trip from reports without copies: seq, terminal_id, gps_time, arrival_ts, lat and lon.

    ``distance_m`` is the length of the driven legs alone.
    """
    key, order = ["terminal_id"], ["gps_time", "arrival_ts", "seq"]
    rows = materialize(reports.select(*key, *order, "lat", "lon", F.floor(F.col("gps_time") / block_ms).alias("block")), "trip-reports")
    legs = last_value(rows, key, "block", order, F.struct("seq", "gps_time", "lat", "lon"), "start")
    legs = legs.withColumn("metres", haversine_m(*(F.col(name) / 1e6 for name in ("start.lat", "start.lon", "lat", "lon"))))
    lasts_ms = F.col("gps_time") - F.col("start.gps_time")
    driven = materialize(legs.where((lasts_ms < pause_s * 1000) & (F.col("metres") > 0)
                                    & (F.col("metres") * 1000 >= lasts_ms * speed)), "driven-legs")
    driven = last_value(driven, key, "block", order, F.col("gps_time"), "stopped_at")
    begins = F.col("stopped_at").isNull() | (F.col("start.gps_time") - F.col("stopped_at") >= pause_s * 1000)
    driven = materialize(driven.withColumn("begins", begins), "trip-begins")
    driven = last_value(driven, key, "block", order, F.when(F.col("begins"), F.col("start")), "trip", this_row=True)
    trips = driven.groupBy("terminal_id", "trip").agg(
        F.max_by(F.struct("seq", "gps_time", "lat", "lon"), F.struct(*order)).alias("end"), F.sum("metres").alias("distance_m"))
    return trips.select(
        F.col("trip.seq").alias("start_seq"), F.col("end.seq").alias("end_seq"), "terminal_id",
        F.col("trip.gps_time").alias("start_time"), F.col("end.gps_time").alias("end_time"),
        F.col("trip.lat").alias("start_lat"), F.col("trip.lon").alias("start_lon"),
        F.col("end.lat").alias("end_lat"), F.col("end.lon").alias("end_lon"), "distance_m")


def terminal_trips(spark: SparkSession, data_dir: str, block_ms: int = BLOCK_MS) -> DataFrame:
    """Trips of all terminals in the drives of a data folder; repeated reports count once."""
    reports = dedup_report_rows(decode_lines(read_table(spark, data_dir, "track_lines")))
    return trips_of(reports.where(has_position(F.col("lat"), F.col("lon")) & F.col("gps_time").between(1, LAST_GPS_TIME)), block_ms=block_ms)
