"""Batch uploads: messages in which a terminal sends many positions at once."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.nested_messages import Field, decode_message

POSITION_LAYOUT = {1: Field("seq", "int64"), 2: Field("gps_time", "int64"), 3: Field("latitude", "double"),
                   4: Field("longitude", "double"), 5: Field("line", "string")}
UPLOAD_LAYOUT = {1: Field("terminal_id", "int64"), 2: Field("positions", POSITION_LAYOUT, repeated=True)}


def decode_uploads(messages: DataFrame, layout: Mapping[int, Field] = UPLOAD_LAYOUT) -> DataFrame:
    """Add ``ok`` and the decoded ``message`` to messages with a binary ``value``."""
    return messages.select("*", F.inline(F.array(decode_message(F.col("value"), layout))))


def unpack_uploads(messages: DataFrame, layout: Mapping[int, Field] = UPLOAD_LAYOUT, nested: str = "positions") -> DataFrame:
    """One row per nested message: the upload's other fields, ``pos`` (from 0) and the nested fields."""
    others = [F.col(f"message.{field.name}") for field in layout.values() if field.name != nested]
    rows = decode_uploads(messages, layout).where("ok").select(*others, F.posexplode(f"message.{nested}").alias("pos", "part"))
    return rows.select("*", "part.*").drop("part")


def quarantine_uploads(messages: DataFrame, layout: Mapping[int, Field] = UPLOAD_LAYOUT) -> DataFrame:
    """Messages that cannot be decoded, unchanged."""
    return decode_uploads(messages, layout).where("not ok").select(*messages.columns)
