"""Explicit schemas of the input tables and of the decoded records.

Readers never infer schemas: every table is read with the types below so
that a malformed file fails loudly instead of changing a column type.
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Raw text lines (report lines, probe lines, text lines share this shape).
LINES = _struct(("seq", LongType()), ("arrival_ts", TimestampType()), ("line", StringType()))

# Records of a message log, with the columns a Kafka source produces.
LOG_RECORDS = _struct(
    ("topic", StringType()),
    ("partition", IntegerType()),
    ("offset", LongType()),
    ("timestamp", TimestampType()),
    ("key", BinaryType()),
    ("value", BinaryType()),
)

# Geofence catalogue rows as stored.
AREA_FENCE = _struct(
    ("area_id", LongType()),
    ("area_type", IntegerType()),
    ("last_update_time", LongType()),
    ("del_flag", IntegerType()),
    ("area_prop", IntegerType()),
    ("area_data", StringType()),
)

# Change log of the catalogue: the row image after each change.
AREA_FENCE_CHANGES = _struct(
    ("change_id", LongType()),
    ("changed_at", TimestampType()),
    ("op", StringType()),
    ("area_id", LongType()),
    ("area_type", IntegerType()),
    ("last_update_time", LongType()),
    ("del_flag", IntegerType()),
    ("area_prop", IntegerType()),
    ("area_data", StringType()),
)

AREA_FENCE_WHITELIST = _struct(
    ("area_id", LongType()), ("terminal_id", LongType()), ("del_flg", IntegerType()))

STATE_LOOKUPS = _struct(
    ("lookup_id", LongType()), ("asked_at", TimestampType()), ("terminal_id", LongType()))

# One decoded fence point; missing JSON fields become 0.
FENCE_POINT = _struct(
    ("data_sn", IntegerType()),
    ("longitude", IntegerType()),
    ("latitude", IntegerType()),
    ("radius_length", IntegerType()),
    ("data_status", LongType()),
)

FENCE_POINTS = ArrayType(FENCE_POINT)

# A decoded position report.
REPORT = _struct(
    ("terminal_id", LongType()),
    ("gps_time", LongType()),
    ("lat", IntegerType()),
    ("lon", IntegerType()),
)

PRESENCE_EVENT = _struct(
    ("terminal_id", LongType()),
    ("status", StringType()),
    ("event_ts", TimestampType()),
    ("gps_time", LongType()),
    ("lat", IntegerType()),
    ("lon", IntegerType()),
    ("online_seq", LongType()),
    ("message", StringType()),
)

TABLE_SCHEMAS = {
    "report_lines": LINES,
    "probe_lines": LINES,
    "text_lines": LINES,
    "location_records": LOG_RECORDS,
    "area_fence": AREA_FENCE,
    "area_fence_changes": AREA_FENCE_CHANGES,
    "area_fence_whitelist": AREA_FENCE_WHITELIST,
    "state_lookups": STATE_LOOKUPS,
}

__all__ = [
    "AREA_FENCE",
    "AREA_FENCE_CHANGES",
    "AREA_FENCE_WHITELIST",
    "BooleanType",
    "FENCE_POINT",
    "FENCE_POINTS",
    "LINES",
    "LOG_RECORDS",
    "PRESENCE_EVENT",
    "REPORT",
    "STATE_LOOKUPS",
    "TABLE_SCHEMAS",
]
