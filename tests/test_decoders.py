import random
from datetime import datetime

import pyarrow as pa
import pytest
from google.protobuf import descriptor_pb2, descriptor_pool, message_factory
from google.protobuf.message import DecodeError
from pyspark.sql import functions as F

from fleetlens.functions.json_reports import classify_reports, malformed_reports
from fleetlens.functions.varint_messages import LOCATION_LAYOUT, decode_messages
from fleetlens.plans import locations, reports
from fleetlens.sources.tables import read_table

TS = datetime(2026, 3, 2, 1, 0, 0)

# Made-up report lines for the test, some deliberately broken, with the
# expected outcome and (terminal_id, gps_time, lat, lon).
JSON_CASES = [
    ('{"tId":7,"gpsTime":100,"lat":1,"lon":2}', "decoded", (7, 100, 1, 2)),
    ('{"tId":7,"extra":true}', "decoded", (7, 0, 0, 0)),
    ('{"tid":7}', "decoded", (7, 0, 0, 0)),
    ('{"tId":"7"}', "decoded", (7, 0, 0, 0)),
    ('{}', "decoded", (0, 0, 0, 0)),
    ('{"tId":null,"gpsTime":5}', "decoded", (0, 5, 0, 0)),
    (' { "lon": 3, "LAT": -4, "TID": 9, "GPSTIME": 8 }\r', "decoded", (9, 8, -4, 3)),
    ('{"tId":1,"tId":2}', "decoded", (2, 0, 0, 0)),
    ('{"tId":7,"plate":"测A·LFQJ4","can":"00ff"}', "decoded", (7, 0, 0, 0)),
    ('', "dropped", None),
    ('   \t', "dropped", None),
    ('null', "dropped", None),
    (' null\r', "dropped", None),
    ('{bad', "malformed", None),
    ('{"tId"', "malformed", None),
    ('{tId:7}', "malformed", None),
    ('[1,2]', "malformed", None),
    ('123', "malformed", None),
    ('{"tId":1.5}', "malformed", None),
    ('{"tId":"7x"}', "malformed", None),
    ('{"tId":" 7"}', "malformed", None),
    ('{"tId":true}', "malformed", None),
    ('{"tId":{"a":1}}', "malformed", None),
    ('{"lat":4294967296}', "malformed", None),
    ('{"tId":99999999999999999999}', "malformed", None),
    ('{"tId":7} trailing', "malformed", None),
    ('{"tId":007}', "malformed", None),
    ('{"tId":NULL}', "malformed", None),
    ('{"tId":7,"on":True}', "malformed", None),
    ('{"tId":7,"p":"C:\\Temp"}', "malformed", None),
    ('{"tId":7}{"tId":8}', "malformed", None),
    ('{"tId":7},{"tId":8}', "malformed", None),
    ('{"tId":7} x}', "malformed", None),
    ("{'tId':7}", "malformed", None),
    ('{"tId":7,"deep":{"tId":9,"list":[1,{"a":null}]},"Tid":8}', "decoded", (8, 0, 0, 0)),
]


def test_json_report_cases(spark):
    lines = spark.createDataFrame([(i, TS, line) for i, (line, _, _) in enumerate(JSON_CASES)],
                                  "seq long, arrival_ts timestamp, line string")
    got = {r.seq: r for r in classify_reports(lines).collect()}
    for i, (line, outcome, fields) in enumerate(JSON_CASES):
        row = got[i]
        assert row.outcome == outcome, line
        if fields is not None:
            assert (row.terminal_id, row.gps_time, row.lat, row.lon) == fields, line
        else:
            assert row.terminal_id is None


def test_plain_reports_decode_as_parsed_ones(spark):
    """Made-up numbers at the limits; a blank before the object makes its line one that is parsed."""
    numbers = ["0", "-0", "-5", "007", "1.0", "+1", "", "99999999", "999999999", "2147483648", "-2147483648",
               "123456789012345678", "9223372036854775807", "9223372036854775808"]
    lines = [f'{{"tId":{a},"gpsTime":{b},"lat":{c}, "lon": {a}}}' for a in numbers for b in ("3", a) for c in ("4", a)]
    lines += ["{}", "{", '{"tId":1', '{"tId":1}}', '{"tId":1,"gpsTime":2,"lat":3,"lon":4}\n', '{"tId":1,"gpsTime":2,"lat":3,"lon":4}x']
    table = spark.createDataFrame([(i, blank + line) for i, line in enumerate(lines) for blank in ("", " ")], "seq long, line string")
    plain, parsed = (classify_reports(table.where(F.col("line").startswith(" ") == blank)).drop("line").orderBy("seq").collect()
                     for blank in (False, True))
    assert plain == parsed and {row.outcome for row in plain} == {"decoded", "malformed"}
    assert sorted(row.seq for row in malformed_reports(table).collect()) == sorted(
        2 * [row.seq for row in parsed if row.outcome == "malformed"])


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_every_line_has_one_outcome(spark, data_root, table):
    data_dir = str(data_root / table)
    lines = read_table(spark, data_dir, "report_lines")
    total = lines.count()
    decoded = reports.decode_json_reports(spark, data_dir).count()
    quarantined = reports.report_decode_quarantine(spark, data_dir).count()
    dropped = lines.where(F.regexp_replace("line", "^[ \\t\\r\\n]+|[ \\t\\r\\n]+$", "").isin("", "null")).count()
    assert decoded + quarantined + dropped == total
    summary = reports.report_quality_summary(spark, data_dir).agg(F.sum("lines")).first()[0]
    assert summary == total


def _varint(value):
    value &= (1 << 64) - 1
    out = bytearray()
    while True:
        byte = value & 0x7F
        value >>= 7
        if value:
            out.append(byte | 0x80)
        else:
            out.append(byte)
            return bytes(out)


def encode(fields):
    """Encode (field, wire, payload) triples; made up for the test."""
    out = bytearray()
    for number, wire, payload in fields:
        out += _varint(number << 3 | wire)
        if wire == 0:
            out += _varint(payload)
        elif wire == 2:
            out += _varint(len(payload)) + payload
        else:
            out += payload
    return bytes(out)


VARINT_CASES = [
    (bytes.fromhex("0807106418012002"), (7, 100, 1, 2)),
    (bytes.fromhex("08011064"), (1, 100, 0, 0)),
    (bytes.fromhex("1064"), (0, 100, 0, 0)),
    (b"", (0, 0, 0, 0)),
    (encode([(4, 0, 5), (3, 0, -7), (2, 0, 9), (1, 0, 3), (1, 0, 4)]), (4, 9, -7, 5)),
    (encode([(1, 0, 1), (5, 2, "plate".encode()), (6, 0, 99), (2, 0, 2)]), (1, 2, 0, 0)),
    (encode([(3, 0, (1 << 32) + 5)]), (0, 0, 5, 0)),
    (encode([(1, 0, -1)]), (-1, 0, 0, 0)),
    (bytes.fromhex("2b2c"), (0, 0, 0, 0)),
    (bytes.fromhex("2b08053308013408092c0807"), (7, 0, 0, 0)),
]

# Made-up, deliberately corrupted message values.
VARINT_BAD = [
    None,
    bytes.fromhex("08"),
    bytes.fromhex("0880"),
    bytes.fromhex("00"),
    encode([(1, 2, b"7")]),
    encode([(3, 5, b"\x00\x00\x00\x00")]),
    bytes.fromhex("0f01"),
    bytes.fromhex("2a05aa"),
    bytes.fromhex("08ffffffffffffffffffff01"),
    bytes.fromhex("80808080800100"),
    bytes.fromhex("2b34"),
    bytes.fromhex("2b"),
]


@pytest.fixture(scope="module")
def message_type():
    """The location message as the protobuf runtime knows it."""
    file = descriptor_pb2.FileDescriptorProto(name="location.proto", package="test", syntax="proto3")
    message = file.message_type.add(name="Location")
    field = descriptor_pb2.FieldDescriptorProto
    types = {"int64": field.TYPE_INT64, "int32": field.TYPE_INT32}
    for number, (name, kind) in LOCATION_LAYOUT.items():
        message.field.add(name=name, number=number, type=types[kind], label=1)
    pool = descriptor_pool.DescriptorPool()
    pool.Add(file)
    return message_factory.GetMessageClass(pool.FindMessageTypeByName("test.Location"))


def decoded_by_runtime(message_type, value):
    """Fields by the protobuf runtime, which takes a field of another wire type for an unknown one."""
    try:
        message = message_type.FromString(value)
    except (DecodeError, TypeError):
        return None
    return tuple(getattr(message, name) for name, _ in LOCATION_LAYOUT.values())


def decode_all(values):
    rows = decode_messages(pa.array([b"skipped", *values], pa.binary()).slice(1), LOCATION_LAYOUT).to_pylist()
    return [tuple(row.values())[1:] if row["ok"] else None for row in rows]


def test_varint_cases():
    assert decode_all([value for value, _ in VARINT_CASES]) == [expected for _, expected in VARINT_CASES]
    assert decode_all(VARINT_BAD) == [None] * len(VARINT_BAD)


def test_random_bytes_decode_as_in_the_protobuf_runtime(message_type):
    rng = random.Random(6)
    # The runtime lets field number 0 pass inside groups, so small bytes and groups don't mix here.
    fields, small, groups = [0x08, 0x10, 0x18, 0x20, 0x2A, 0x3D, 0x39, 0x80, 0xFF], [0, 1, 2], [0x2B, 0x2C, 0x33, 0x34]
    values = [bytes(rng.choices(fields + more, k=rng.randint(0, 14))) for more in (small, groups) for _ in range(10_000)]
    found = decode_all(values)
    assert found == [decoded_by_runtime(message_type, value) for value in values]
    assert sum(row is not None for row in found) > 1000


def test_location_decode_in_spark(spark):
    values = [v for v, _ in VARINT_CASES] + VARINT_BAD
    rows = [("loc", 0, i, TS, None, v) for i, v in enumerate(values)]
    records = spark.createDataFrame(
        rows, "topic string, partition int, offset long, timestamp timestamp, key binary, value binary")
    decoded = {r.source_offset: (r.terminal_id, r.gps_date, r.latitude, r.longitude)
               for r in locations.decode_records(records).collect()}
    assert decoded == {i: expected for i, (_, expected) in enumerate(VARINT_CASES)}
    bad = {r.source_offset for r in locations.quarantine_records(records).collect()}
    assert bad == set(range(len(VARINT_CASES), len(values)))
    relay = {r.source_offset: (bytes(r.key).decode(), bytes(r.value).decode())
             for r in locations.relay_records(locations.decode_records(records)).collect()}
    assert relay[0] == ("7", "7,100")
    assert relay[2] == ("0", "0,100")
    assert relay[7] == ("-1", "-1,0")
    assert 1 not in relay


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_every_record_decoded_or_quarantined(spark, data_root, table, message_type):
    data_dir = str(data_root / table)
    records = read_table(spark, data_dir, "location_records")
    raw = {(r.partition, r.offset): (None if r.value is None else bytes(r.value)) for r in
           records.select("partition", "offset", "value").collect()}
    expected = {}
    for key, value in raw.items():
        fields = decoded_by_runtime(message_type, value)
        if fields is not None:
            expected[key] = fields
    decoded = {(r.source_partition, r.source_offset): (r.terminal_id, r.gps_date, r.latitude, r.longitude)
               for r in locations.decode_location_messages(spark, data_dir).collect()}
    assert decoded == expected
    quarantined = locations.location_decode_quarantine(spark, data_dir).count()
    assert quarantined + len(decoded) == records.count()


def test_location_retransmissions_match_python(spark, sf001):
    records = read_table(spark, sf001, "location_records").collect()
    groups = {}
    for r in records:
        if r.value is None:
            continue
        key = (None if r.key is None else bytes(r.key), bytes(r.value))
        groups.setdefault(key, []).append((r.timestamp, r.partition, r.offset))
    expected = {k: (len(v), min(v)[1:], max(v)[1:]) for k, v in groups.items() if len(v) >= 2}
    got = {(None if r.key is None else bytes(r.key), bytes(r.value)):
           (r.copies, (r.first_partition, r.first_offset), (r.last_partition, r.last_offset))
           for r in locations.location_retransmissions(spark, sf001).collect()}
    assert got == expected and len(got) > 0


def test_report_tables_job_writes_both_outputs(spark, sf001, tmp_path):
    decoded, quarantined = reports.write_report_tables(
        spark, sf001, str(tmp_path / "reports"), str(tmp_path / "quarantine"))
    assert decoded == reports.decode_json_reports(spark, sf001).count()
    assert quarantined == reports.report_decode_quarantine(spark, sf001).count()
