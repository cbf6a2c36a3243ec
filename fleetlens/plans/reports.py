"""Report-line tables: decoding, quarantine and per-terminal activity.

Every query here starts from ``report_lines`` (seq, arrival_ts, line) and
the lenient JSON decoder in :mod:`fleetlens.functions.json_reports`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.json_reports import DECODED, MALFORMED, classify_reports, malformed_reports
from fleetlens.functions.timeutil import epoch_millis, utc_date, utc_hour
from fleetlens.operators.topk import top_k
from fleetlens.sources.tables import read_table

REPORT_COLUMNS = ("seq", "arrival_ts", "terminal_id", "gps_time", "lat", "lon")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Attach the decode outcome and report fields to each line."""
    return classify_reports(lines)


def decode_lines(lines: DataFrame) -> DataFrame:
    """Decoded reports of a line table (batch or stream)."""
    return (classify_lines(lines).where(F.col("outcome") == DECODED)
            .select(*REPORT_COLUMNS))


def quarantine_lines(lines: DataFrame) -> DataFrame:
    """Lines that cannot be decoded, with their original text."""
    return malformed_reports(lines.select("seq", "arrival_ts", "line"))


def read_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded reports of ``report_lines``, retransmissions included."""
    return decode_lines(read_table(spark, data_dir, "report_lines"))


def decode_json_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed reports from JSON lines; blank and null lines are dropped."""
    return read_reports(spark, data_dir)


def report_decode_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed report lines kept aside with their text."""
    return quarantine_lines(read_table(spark, data_dir, "report_lines"))


def report_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly counts of decoded, dropped and malformed report lines."""
    lines = classify_lines(read_table(spark, data_dir, "report_lines"))
    return (lines.groupBy(utc_hour(F.col("arrival_ts")).alias("hour_start"), "outcome")
            .agg(F.count(F.lit(1)).alias("lines")))


def reports_per_terminal_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report count and first/last arrival per terminal and UTC hour."""
    reports = read_reports(spark, data_dir)
    return (reports.groupBy("terminal_id", utc_hour(F.col("arrival_ts")).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("reports"),
                 F.min("arrival_ts").alias("first_arrival_ts"),
                 F.max("arrival_ts").alias("last_arrival_ts")))


def distinct_terminals_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct terminals per UTC hour.

    Expressed as two aggregations (hour, terminal) then hour, so a hot
    terminal is combined map-side and never counted in one task.
    """
    reports = read_reports(spark, data_dir)
    pairs = reports.select(utc_hour(F.col("arrival_ts")).alias("hour_start"), "terminal_id").distinct()
    return pairs.groupBy("hour_start").agg(F.count(F.lit(1)).alias("terminals"))


def approx_distinct_terminals_per_hour(spark: SparkSession, data_dir: str,
                                       rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct terminals per UTC hour.

    ``rsd`` 0.01 keeps the estimate well inside a 5% error band; the sketch
    is merged map-side so its cost does not depend on the fleet size.
    """
    reports = read_reports(spark, data_dir)
    return (reports.groupBy(utc_hour(F.col("arrival_ts")).alias("hour_start"))
            .agg(F.approx_count_distinct("terminal_id", rsd).cast("double")
                 .alias("terminals_estimate")))


def upload_delay(reports: DataFrame) -> DataFrame:
    """Reports with a GPS fix and their upload delay in milliseconds."""
    return reports.where(F.col("gps_time") > 0).withColumn(
        "delay_ms", epoch_millis(F.col("arrival_ts")) - F.col("gps_time"))


def late_reports(spark: SparkSession, data_dir: str, threshold_ms: int = 120_000) -> DataFrame:
    """Reports whose GPS time lags arrival by more than ``threshold_ms``."""
    delayed = upload_delay(read_reports(spark, data_dir))
    return delayed.where(F.col("delay_ms") > threshold_ms).select(
        "seq", "terminal_id", "arrival_ts", "gps_time", "delay_ms")


def approx_upload_delay_quantiles(spark: SparkSession, data_dir: str,
                                  accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of upload delay per UTC hour.

    ``percentile_approx`` keeps a mergeable quantile summary per hour with
    rank error at most n / ``accuracy``.
    """
    delayed = upload_delay(read_reports(spark, data_dir))
    q = F.percentile_approx("delay_ms", [0.5, 0.9, 0.99], accuracy)
    return (delayed.groupBy(utc_hour(F.col("arrival_ts")).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("reports"), q.alias("_q"))
            .select("hour_start", "reports",
                    F.col("_q")[0].cast("long").alias("p50_ms"),
                    F.col("_q")[1].cast("long").alias("p90_ms"),
                    F.col("_q")[2].cast("long").alias("p99_ms")))


def top_reporting_terminals(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` terminals with most decoded reports per UTC day."""
    reports = read_reports(spark, data_dir)
    counts = (reports.groupBy(utc_date(F.col("arrival_ts")).alias("day"), "terminal_id")
              .agg(F.count(F.lit(1)).alias("reports")))
    ranked = top_k(counts, ["day"], [F.col("reports").desc(), F.col("terminal_id").asc()],
                   k, shard_by=["terminal_id"])
    return ranked.select("day", F.col("rank").cast("int").alias("rank"), "terminal_id", "reports")


def report_retransmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line texts received more than once, with first and last copy.

    Counting by the full text would shuffle every line.  Lines are first
    counted by a fingerprint of their text (two hashes of 96 bits together,
    and the length), which shuffles a few bytes per line; only lines whose
    fingerprint occurs at least twice are then grouped by their exact text,
    so a fingerprint collision can never merge different texts.
    """
    lines = read_table(spark, data_dir, "report_lines")
    fingerprint = [F.xxhash64("line").alias("_h1"), F.hash("line").alias("_h2"),
                   F.length("line").alias("_len")]
    keys = ["_h1", "_h2", "_len"]
    repeated = (lines.select(*fingerprint).groupBy(*keys).count()
                .where(F.col("count") >= 2).drop("count"))
    candidates = lines.select("*", *fingerprint).join(repeated, keys, "left_semi")
    order = F.struct("arrival_ts", "seq")
    grouped = candidates.groupBy("line").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(order).alias("_first"),
        F.max(order).alias("_last"))
    return grouped.where(F.col("copies") >= 2).select(
        "line", "copies",
        F.col("_first.seq").alias("first_seq"), F.col("_first.arrival_ts").alias("first_arrival_ts"),
        F.col("_last.seq").alias("last_seq"), F.col("_last.arrival_ts").alias("last_arrival_ts"))


def dedup_report_rows(reports: DataFrame) -> DataFrame:
    """One row per distinct position report, the first arrival kept."""
    first = F.min(F.struct("arrival_ts", "seq"))
    return (reports.groupBy("terminal_id", "gps_time", "lat", "lon")
            .agg(first.alias("_first"), F.count(F.lit(1)).alias("copies"))
            .select("terminal_id", "gps_time", "lat", "lon",
                    F.col("_first.seq").alias("seq"), F.col("_first.arrival_ts").alias("arrival_ts"),
                    "copies"))


def dedup_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded reports without repeated positions."""
    return dedup_report_rows(read_reports(spark, data_dir))


def latest_positions(reports: DataFrame) -> DataFrame:
    """Latest known position per terminal, by GPS time then arrival order.

    A single partial aggregation: late reports with a smaller GPS time
    never win, and a hot terminal is reduced map-side.
    """
    best = F.max_by(F.struct("gps_time", "lat", "lon", "seq", "arrival_ts"),
                    F.struct("gps_time", "arrival_ts", "seq"))
    return (reports.where(F.col("gps_time") > 0).groupBy("terminal_id")
            .agg(best.alias("_b"), F.count(F.lit(1)).alias("updates"))
            .select("terminal_id", "_b.gps_time", "_b.lat", "_b.lon", "_b.seq", "_b.arrival_ts",
                    "updates"))


def latest_terminal_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each terminal's latest position (greatest GPS time)."""
    return latest_positions(read_reports(spark, data_dir))


def write_report_tables(spark: SparkSession, source_dir: str, decoded_table: str,
                        quarantine_table: str) -> tuple[int, int]:
    """Decode ``report_lines`` once and write decoded reports and quarantined lines.

    The classified lines are persisted for the two writes, so the text is
    parsed once; a lost cached block is recomputed from the source.
    Returns the (decoded, quarantined) row counts written.
    """
    classified = classify_lines(read_table(spark, source_dir, "report_lines")).persist()
    try:
        decoded = classified.where(F.col("outcome") == DECODED).select(*REPORT_COLUMNS)
        quarantined = classified.where(F.col("outcome") == MALFORMED).select("seq", "arrival_ts", "line")
        decoded.write.mode("overwrite").parquet(decoded_table)
        quarantined.write.mode("overwrite").parquet(quarantine_table)
        return (spark.read.parquet(decoded_table).count(), spark.read.parquet(quarantine_table).count())
    finally:
        classified.unpersist()
