"""Decoding of flat protobuf messages whose fields are varints.

A location message has field 1 terminal_id int64, 2 gps_date int64,
3 latitude int32 and 4 longitude int32.  The layout is a parameter: a
mapping from field number to (column name, "int64" | "int32" | "uint64").

Rules: missing fields are 0 (an empty value is all zeros); unknown
fields of any valid wire type, groups included, are skipped; field order
does not matter and a repeated field keeps its last value; int32 takes the
low 32 bits of the varint as a signed value.  A NULL value, a truncated or
over-long varint, a field number of 0 or above 2^29 - 1, an unmatched group,
or a layout field sent with a non-varint wire type makes the record
malformed, and so does a uint64 that a signed column can't hold.

A whole Arrow batch is decoded at once: every step reads the next field of
all records that have one, so the number of steps follows the fields of the
longest message and not the number of records.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from fleetlens.functions.shipping import ship_by_value

ship_by_value(__name__)

# Field number -> (column, type) of the location message.
LOCATION_LAYOUT: dict[int, tuple[str, str]] = {
    1: ("terminal_id", "int64"),
    2: ("gps_date", "int64"),
    3: ("latitude", "int32"),
    4: ("longitude", "int32"),
}

_SPARK_TYPES = {"int64": "bigint", "uint64": "bigint", "int32": "int"}
_MAX_GROUPS = 100  # groups within groups
VARINT, FIXED64, BYTES, GROUP_START, GROUP_END, FIXED32 = range(6)


class Cursors:
    """A read position in each message of a batch; a bad read marks the message."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, ok: np.ndarray):
        self.data, self.at, self.ends, self.ok = data, starts.copy(), ends, ok.copy()

    @classmethod
    def of(cls, values: pa.BinaryArray) -> Cursors:
        _, bounds, data = values.buffers()
        bounds = np.frombuffer(bounds, np.int32)[values.offset:values.offset + len(values) + 1].astype(np.int64)
        data = np.append(np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8), np.uint8(0))
        return cls(data, bounds[:-1], bounds[1:], values.is_valid().to_numpy(zero_copy_only=False))

    def varint(self, rows: np.ndarray, longest: int = 10) -> np.ndarray:
        """Read a varint of each row; rows that turn out bad get 0."""
        value = np.zeros(len(rows), np.uint64)
        open_ = np.arange(len(rows))
        for shift in range(0, 7 * longest, 7):
            own = rows[open_]
            inside = self.at[own] < self.ends[own]
            self.ok[own[~inside]] = False
            open_, own = open_[inside], own[inside]
            byte = self.data[self.at[own]]
            value[open_] |= (byte & 127).astype(np.uint64) << np.uint64(shift)
            self.at[own] += 1
            open_ = open_[byte >= 128]
            if not len(open_):
                break
        self.ok[rows[open_]] = False
        return value

    def skip(self, rows: np.ndarray, sizes: np.ndarray | int) -> None:
        room = (self.ends[rows] - self.at[rows]).astype(np.uint64)
        self.ok[rows[np.asarray(sizes, np.uint64) > room]] = False
        self.at[rows] += np.minimum(np.asarray(sizes, np.uint64), room).astype(np.int64)


def decode_messages(values: pa.BinaryArray, layout: Mapping[int, tuple[str, str]]) -> pa.StructArray:
    """Decode all messages: ``ok`` and the layout's fields, null where not ok."""
    cursors = Cursors.of(values)
    fields = {number: np.zeros(len(values), np.uint64) for number in layout}
    depth = np.zeros(len(values), np.int64)
    groups = np.zeros((len(values), 1), np.uint64)  # numbers of the groups that are open
    while len(rows := np.flatnonzero(cursors.ok & (cursors.at < cursors.ends))):
        tags = cursors.varint(rows, longest=5)
        numbers, wires = tags >> np.uint64(3), tags & np.uint64(7)
        known = np.isin(numbers, np.array(list(layout), np.uint64)) & (depth[rows] == 0)
        cursors.ok[rows[(numbers == 0) | (numbers >= 1 << 29) | (wires > FIXED32) | known & (wires != VARINT)]] = False
        going = cursors.ok[rows]
        rows, numbers, wires, known = rows[going], numbers[going], wires[going], known[going]
        whole = cursors.varint(rows[wires == VARINT])
        for number in layout:
            here = (numbers == number) & known
            fields[number][rows[here]] = whole[here[wires == VARINT]]
        cursors.skip(rows[wires == FIXED64], 8)
        cursors.skip(rows[wires == FIXED32], 4)
        long = rows[wires == BYTES]
        cursors.skip(long, cursors.varint(long))
        starts, ends = wires == GROUP_START, wires == GROUP_END
        if starts.any():
            opened = rows[starts]
            if depth[opened].max() + 1 >= groups.shape[1]:
                groups = np.pad(groups, ((0, 0), (0, groups.shape[1])))
            groups[opened, depth[opened]] = numbers[starts]
            depth[opened] += 1
            cursors.ok[opened[depth[opened] > _MAX_GROUPS]] = False
        if ends.any():
            closed = rows[ends]
            matched = (depth[closed] > 0) & (groups[closed, depth[closed] - 1] == numbers[ends])
            cursors.ok[closed[~matched]] = False
            depth[closed[matched]] -= 1
    ok = cursors.ok & (depth == 0)
    for number, (_, kind) in layout.items():
        if kind == "uint64":
            ok &= fields[number] < 1 << 63
    columns = [pa.array(ok)]
    for number, (_, kind) in layout.items():
        signed = fields[number].astype(np.uint32).view(np.int32) if kind == "int32" else fields[number].view(np.int64)
        columns.append(pa.array(signed, mask=~ok))
    return pa.StructArray.from_arrays(columns, names=["ok", *(name for name, _ in layout.values())])


def decode_value(value: Column, layout: Mapping[int, tuple[str, str]] = LOCATION_LAYOUT) -> Column:
    """Struct column with ``ok`` and the decoded fields of a BINARY column."""
    layout = dict(layout)
    schema = "ok boolean, " + ", ".join(f"{name} {_SPARK_TYPES[kind]}" for name, kind in layout.values())

    @arrow_udf(schema)
    def decode(values: pa.Array) -> pa.Array:
        return decode_messages(values, layout)

    return decode(value)
