import re
from datetime import datetime

import pytest
from fleetlens.plans import fences
from fleetlens.sources.tables import read_table
from tests.models import fence_row_valid

TS = datetime(2026, 3, 2, 1, 0, 0)


def fence_frame(spark, rows):
    return spark.createDataFrame(rows, "area_id long, area_type int, last_update_time long, del_flag int, "
                                       "area_prop int, area_data string")


def test_active_fence_cases(spark):
    # Made-up fence rows, including broken geometry text.
    table = fence_frame(spark, [
        (7, 1, 5, 0, 1, '[{"dataSn":2},{"dataSn":1}]'),
        (8, 1, 5, 1, 1, "[]"),
        (9, 1, 5, None, 1, "[]"),
        (10, 1, 5, 0, 1, None),
        (11, 1, 5, 0, 1, " \n [] \n"),
        (12, None, 5, 0, 1, "[]"),
        (13, 1, 5, 0, 1, '[{"dataSn":1'),
        (14, 1, 5, 0, 1, '{"dataSn":1}'),
        (15, 1, 5, 0, 1, "   "),
        (16, 1, 5, 0, 1, "[{'dataSn':1}]"),
        (17, 1, 5, 0, 1, '[{"dataSn":1}] x]'),
        (18, 1, 5, 0, 1, '[{"dataSn":1}][]'),
        (19, 1, 5, 0, 1, '[{"dataSn":1}],[]'),
        (20, 1, 5, 0, 1, "[[]]"),
    ])
    active = {r.area_id: r.area_data for r in fences.active_fence_rows(table).collect()}
    assert set(active) == {7, 10, 11, 15}
    assert [p.data_sn for p in active[7]] == [2, 1]
    assert active[7][0].asDict() == {"data_sn": 2, "longitude": 0, "latitude": 0, "radius_length": 0,
                                     "data_status": 0}
    assert active[10] is None and active[15] is None and active[11] == []


def test_active_fences_match_python(spark, sf001, odd):
    for data_dir in (sf001, odd):
        rows = read_table(spark, data_dir, "area_fence").collect()
        expected = {r.area_id for r in rows if r.del_flag == 0 and fence_row_valid(
            r.area_type, r.last_update_time, r.area_prop, r.area_data)}
        got = [r.area_id for r in fences.active_fences(spark, data_dir).collect()]
        assert sorted(got) == sorted(expected)
        bad = {r.area_id for r in rows if r.del_flag == 0} - expected
        assert {r.area_id for r in fences.fence_geometry_quarantine(spark, data_dir).collect()} == bad


PROBE_ID = re.compile(r"[+-]?[0-9]+")


def parse(line):
    if PROBE_ID.fullmatch(line):
        value = int(line)
        if -(1 << 63) <= value < (1 << 63):
            return value
    return None


def test_apply_changes_matches_replay(spark, sf001):
    dump = [r.asDict() for r in read_table(spark, sf001, "area_fence").collect()]
    table = {r["area_id"]: r for r in dump}
    seen, changes = set(), []
    for r in read_table(spark, sf001, "area_fence_changes").collect():
        if r.change_id not in seen:
            seen.add(r.change_id)
            changes.append(r.asDict())
    for c in sorted(changes, key=lambda c: (c["changed_at"], c["change_id"])):
        if c["op"] == "delete":
            table.pop(c["area_id"], None)
        else:
            table[c["area_id"]] = {k: c[k] for k in dump[0]}
    got = {r.area_id: r.asDict() for r in fences.apply_fence_changes(spark, sf001).collect()}
    assert got == table


def test_whitelist_queries(spark, sf001):
    entries = fences.active_whitelist(spark, sf001).collect()
    active = {r.area_id for r in fences.active_fences(spark, sf001).collect()}
    known = {r.area_id for r in read_table(spark, sf001, "area_fence").collect()}
    pairs = sorted((r.area_id, r.terminal_id or -1) for r in entries if r.area_id in active)
    got = sorted((r.area_id, r.terminal_id or -1) for r in fences.fence_whitelist_pairs(spark, sf001).collect())
    assert got == pairs
    orphans = sorted((r.area_id or -1, r.terminal_id or -1, "not_active" if r.area_id in known else "no_fence")
                     for r in entries if r.area_id not in active)
    got = sorted((r.area_id or -1, r.terminal_id or -1, r.reason)
                 for r in fences.whitelist_orphans(spark, sf001).collect())
    assert got == orphans
    counts = {r.area_id: (r.terminals, r.entries) for r in fences.fence_whitelist_counts(spark, sf001).collect()}
    assert set(counts) == active
    for aid in active:
        mine = [t for a, t in pairs if a == aid]
        assert counts[aid] == (len({t for t in mine if t != -1}), len(mine))


def test_no_changes_leave_the_dump_as_the_only_snapshot(spark, sf001):
    changes = read_table(spark, sf001, "area_fence_changes").limit(0)
    assert fences.last_poll_index(changes, None) == 0
