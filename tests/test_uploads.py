"""Batch uploads to one row per position."""

from fleetlens.plans.uploads import quarantine_uploads, unpack_uploads


def test_positions_of_uploads(spark):
    """Made-up messages: two positions, one without any field set; an upload without positions; a broken one."""
    two = b"\x08\x07" + b"\x12\x0a\x08\x05\x10\x06\x2a\x04 a\r " + b"\x12\x00"
    rows = spark.createDataFrame([(1, two), (2, b"\x08\x09"), (3, b"\x12\x05\x08"), (4, None)], "id int, value binary")
    found = unpack_uploads(rows).orderBy("pos").collect()
    assert [tuple(r) for r in found] == [(7, 0, 5, 6, 0.0, 0.0, " a\r "), (7, 1, 0, 0, 0.0, 0.0, "")]
    assert {r.id for r in quarantine_uploads(rows).collect()} == {3, 4}
