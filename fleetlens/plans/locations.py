"""Binary location log: decoding, quarantine, relay and presence.

The log has Kafka's columns (topic, partition, offset, timestamp, key,
value).  Values are protobuf location messages (see
:mod:`fleetlens.functions.varint_messages`); keys are ignored.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.timeutil import utc_hour
from fleetlens.functions.varint_messages import LOCATION_LAYOUT, decode_value
from fleetlens.operators.presence import sessions_to_events
from fleetlens.operators.presence_runs import presence_runs, sessions_of_runs
from fleetlens.plans.reports import read_reports
from fleetlens.sources.tables import read_table

EXCLUDED_TERMINAL = 1


def classify_records(records: DataFrame,
                     layout: Mapping[int, tuple[str, str]] = LOCATION_LAYOUT) -> DataFrame:
    """Log records with ``decoded`` (bool) and the message fields."""
    names = [name for name, _ in layout.values()]
    staged = records.select(
        "*", F.inline(F.array(decode_value(F.col("value"), layout))))
    return staged.withColumnRenamed("ok", "decoded").select(
        *records.columns, "decoded", *names)


def decode_records(records: DataFrame) -> DataFrame:
    """Decoded location messages with their source position."""
    return classify_records(records).where("decoded").select(
        F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"),
        "timestamp", "terminal_id", "gps_date", "latitude", "longitude")


def quarantine_records(records: DataFrame) -> DataFrame:
    """Records whose value cannot be decoded, with the raw value."""
    return classify_records(records).where(~F.col("decoded")).select(
        F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"),
        "timestamp", "value")


def to_reports(decoded: DataFrame) -> DataFrame:
    """Location messages in the report shape used by presence."""
    return decoded.select(
        "source_partition", "source_offset", F.col("timestamp").alias("arrival_ts"),
        "terminal_id", F.col("gps_date").alias("gps_time"),
        F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))


def relay_records(decoded: DataFrame, excluded: int = EXCLUDED_TERMINAL) -> DataFrame:
    """Relay output: key '<terminal_id>', value '<terminal_id>,<gps_date>' as UTF-8."""
    tid = F.col("terminal_id").cast("string")
    return decoded.where(F.col("terminal_id") != F.lit(excluded)).select(
        "source_partition", "source_offset",
        F.encode(tid, "UTF-8").alias("key"),
        F.encode(F.concat_ws(",", tid, F.col("gps_date").cast("string")), "UTF-8").alias("value"))


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "location_records")


def decode_location_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded binary location messages, retries included."""
    return decode_records(read_records(spark, data_dir))


def location_decode_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location records that cannot be decoded (NULL value for tombstones)."""
    return quarantine_records(read_records(spark, data_dir))


def locations_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded messages projected into the report shape, terminal 1 included."""
    return to_reports(decode_records(read_records(spark, data_dir)))


def location_relay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relay records of all terminals but terminal 1, one per source record."""
    return relay_records(decode_records(read_records(spark, data_dir)))


def location_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly counts of relayed, excluded and malformed location records."""
    records = classify_records(read_records(spark, data_dir))
    outcome = (F.when(~F.col("decoded"), F.lit("malformed"))
               .when(F.col("terminal_id") == F.lit(EXCLUDED_TERMINAL), F.lit("excluded"))
               .otherwise(F.lit("relayed")))
    return (records.groupBy(utc_hour(F.col("timestamp")).alias("hour_start"), outcome.alias("outcome"))
            .agg(F.count(F.lit(1)).alias("records")))


def unified_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports of the JSON line source and the binary log in one table."""
    json_rows = read_reports(spark, data_dir).select(
        F.lit("json").alias("source"), F.lit(None).cast("int").alias("partition"),
        F.col("seq").alias("source_id"), "arrival_ts", "terminal_id", "gps_time", "lat", "lon")
    log_rows = locations_to_reports(spark, data_dir).select(
        F.lit("log").alias("source"), F.col("source_partition").alias("partition"),
        F.col("source_offset").alias("source_id"), "arrival_ts", "terminal_id", "gps_time",
        "lat", "lon")
    return json_rows.unionByName(log_rows)


def presence_from_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Presence events computed from the binary location log.

    Reports are ordered per terminal by (arrival_ts, source_partition,
    source_offset); the stored report is identified by its partition and
    offset.
    """
    reports = locations_to_reports(spark, data_dir)
    runs = presence_runs(reports, order=("source_partition", "source_offset"))
    stored = (("gps_time", "gps_time"), ("lat", "lat"), ("lon", "lon"),
              ("online_partition", "source_partition"), ("online_offset", "source_offset"))
    sessions = sessions_of_runs(runs, stored=stored)
    return sessions_to_events(
        sessions, stored=("gps_time", "lat", "lon", "online_partition", "online_offset"))


def location_retransmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location records sent more than once with identical key and value bytes.

    Producer retries put the same record at a new offset; this table shows
    how often that happens and where the first and last copies landed,
    which is what a downstream deduplication has to absorb.  Records are
    first counted by a fingerprint of (key, value), a few bytes per
    record in the shuffle, and only fingerprints seen twice are grouped by
    their exact bytes.  Tombstones (NULL value) are left out.
    """
    records = read_records(spark, data_dir).where(F.col("value").isNotNull())
    fingerprint = [F.xxhash64("key", "value").alias("_h1"), F.hash("key", "value").alias("_h2"),
                   F.length("value").alias("_len")]
    keys = ["_h1", "_h2", "_len"]
    repeated = (records.select(*fingerprint).groupBy(*keys).count()
                .where(F.col("count") >= 2).drop("count"))
    candidates = records.select("*", *fingerprint).join(repeated, keys, "left_semi")
    order = F.struct("timestamp", "partition", "offset")
    grouped = candidates.groupBy("key", "value").agg(
        F.count(F.lit(1)).alias("copies"), F.min(order).alias("_first"), F.max(order).alias("_last"))
    return grouped.where(F.col("copies") >= 2).select(
        "key", "value", "copies",
        F.col("_first.partition").alias("first_partition"), F.col("_first.offset").alias("first_offset"),
        F.col("_first.timestamp").alias("first_timestamp"),
        F.col("_last.partition").alias("last_partition"), F.col("_last.offset").alias("last_offset"),
        F.col("_last.timestamp").alias("last_timestamp"))
