"""Where terminals were: report density per map cell, and distance travelled per day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.geometry import haversine_m
from fleetlens.functions.timeutil import utc_hour
from fleetlens.plans.geofencing import has_position
from fleetlens.plans.reports import dedup_report_rows, read_reports
from fleetlens.session import materialize

CELL = 10_000  # 0.01 degrees
DAY_MS = 86_400_000
LAST_GPS_TIME = 253_402_300_799_999  # end of the year 9999


def position_heatmap(spark: SparkSession, data_dir: str, cell: int = CELL) -> DataFrame:
    """Reports and distinct terminals per map cell and UTC hour.

    Reports are first counted per terminal, so a terminal that sends a large
    share of them is reduced before the shuffle.
    """
    reports = read_reports(spark, data_dir).where(has_position(F.col("lat"), F.col("lon")))
    keys = ["hour_start", "cell_lat", "cell_lon"]
    corner = ((F.floor(F.col(name) / cell) * cell).cast("int").alias(f"cell_{name}") for name in ("lat", "lon"))
    return (reports.select(utc_hour(F.col("arrival_ts")).alias("hour_start"), *corner, "terminal_id")
            .groupBy(*keys, "terminal_id").agg(F.count("*").alias("reports"))
            .groupBy(*keys).agg(F.sum("reports").alias("reports"), F.count("*").alias("terminals")))


def daily_mileage(reports: DataFrame) -> DataFrame:
    """Metres between consecutive reports of each terminal, by the UTC day of the later one.

    ``reports`` has terminal_id, gps_time (epoch milliseconds), arrival_ts,
    seq, lat and lon.  Each day of a terminal is a group of its own; only its
    last position is handed to the terminal's next day.
    """
    order = ["gps_time", "arrival_ts", "seq"]
    rows = reports.withColumn("day", F.floor(F.col("gps_time") / DAY_MS).cast("int"))
    days = rows.groupBy("terminal_id", "day").agg(F.max_by(F.struct("lat", "lon"), F.struct(*order)).alias("last"))
    by_day = Window.partitionBy("terminal_id").orderBy("day")
    days = days.select("terminal_id", "day", F.lag("last").over(by_day).alias("evening"))
    before = F.lag(F.struct("lat", "lon")).over(Window.partitionBy("terminal_id", "day").orderBy(*order))
    legs = rows.withColumn("before", before).join(days, ["terminal_id", "day"]).withColumn(
        "start", F.coalesce("before", "evening"))
    metres = haversine_m(*(F.col(name) / 1e6 for name in ("start.lat", "start.lon", "lat", "lon")))
    return legs.groupBy("terminal_id", "day").agg(
        F.count("*").alias("reports"), F.coalesce(F.sum(metres), F.lit(0.0)).alias("distance_m"),
    ).withColumn("day", F.date_add(F.lit("1970-01-01").cast("date"), F.col("day")))


def terminal_daily_mileage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance of each terminal per UTC day of its own clock; repeated reports count once."""
    reports = dedup_report_rows(read_reports(spark, data_dir)).drop("copies")
    # Written, since the mileage reads them twice and decoding is most of the work.
    return daily_mileage(materialize(reports.where(has_position(F.col("lat"), F.col("lon"))
                                                   & F.col("gps_time").between(1, LAST_GPS_TIME)), "distinct-reports"))
