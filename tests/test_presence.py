from datetime import datetime, timedelta, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from fleetlens.operators.presence_runs import pending_after_runs, presence_runs, sessions_of_runs
from fleetlens.plans import presence as plans
from fleetlens.plans.reports import read_reports
from tests.models import presence_model

T0 = datetime(2026, 3, 2, tzinfo=timezone.utc)


def make_reports(spark, arrivals, terminal=7):
    """Made-up reports of one terminal at the given arrival offsets (seconds)."""
    rows = [(i + 1, T0 + timedelta(seconds=s), terminal, 100 + i, i, -i)
            for i, s in enumerate(arrivals)]
    return spark.createDataFrame(
        rows, "seq long, arrival_ts timestamp, terminal_id long, gps_time long, lat int, lon int")


# Hand-derived cases: arrivals (s), upload counts, (online, offline) times.
CASES = [
    ("lone report", [0], [1], []),
    ("basic", [0, 10], [1, 2], [(10, 70)]),
    ("timer restarts", [0, 10, 50, 100], [1, 2, 3, 4], [(10, 160)]),
    ("pending never expires", [0, 1000], [1, 2], [(1000, 1060)]),
    ("offline resets the count", [0, 10, 200], [1, 2, 1], [(10, 70)]),
    ("carry into a burst", [0, 500, 510], [1, 2, 3], [(500, 570)]),
    ("sparse reports pair up", [0, 100, 200, 300], [1, 2, 1, 2], [(100, 160), (300, 360)]),
    ("duplicates count", [5, 5], [1, 2], [(5, 65)]),
    ("exactly at the deadline", [0, 10, 70], [1, 2, 1], [(10, 70)]),
]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 600)), min_size=1, max_size=40), st.sampled_from([60, 7]))
def test_runs_of_random_sequences_match_model(spark, reports, timeout_s):
    rows = [(i + 1, T0 + timedelta(seconds=s), tid, 0, 0, 0) for i, (tid, s) in enumerate(reports)]
    df = spark.createDataFrame(
        rows, "seq long, arrival_ts timestamp, terminal_id long, gps_time long, lat int, lon int")
    base = int(T0.timestamp() * 1e6)
    _, sessions, pending = presence_model(
        [(tid, base + s * 1_000_000, i + 1) for i, (tid, s) in enumerate(reports)], timeout_us=timeout_s * 1_000_000)
    runs = presence_runs(df, timeout_s=timeout_s)
    found = sessions_of_runs(runs, timeout_s=timeout_s).select(
        "terminal_id", F.unix_micros("online_ts"), "online_seq", F.unix_micros("offline_ts"))
    assert sorted(map(tuple, found.collect())) == sorted(sessions)
    left = pending_after_runs(runs).select("terminal_id", "pending_count", F.unix_micros("last_arrival_ts"), "last_seq")
    assert {r[0]: tuple(r)[1:] for r in left.collect()} == pending


def test_online_count_per_minute_matches_sessions(spark, sf001):
    spans = plans.report_sessions(spark, sf001).select(
        F.unix_micros("online_ts").alias("a"), F.unix_micros("offline_ts").alias("b")).collect()
    expected = {}
    for r in spans:
        m = -(-r.a // 60_000_000)
        while m * 60_000_000 < r.b:
            expected[m] = expected.get(m, 0) + 1
            m += 1
    got = {r.m: r.online for r in plans.online_terminal_count_per_minute(spark, sf001).select(
        (F.unix_micros("minute_start") / 60_000_000).cast("long").alias("m"), "online").collect()}
    assert got == expected


def test_daily_online_seconds_match_sessions(spark, sf001):
    spans = plans.report_sessions(spark, sf001).select(
        "terminal_id", F.unix_micros("online_ts").alias("a"), F.unix_micros("offline_ts").alias("b")).collect()
    day = 86_400_000_000
    expected = {}
    for r in spans:
        d = r.a // day
        while d * day < r.b:
            overlap = min(r.b, (d + 1) * day) - max(r.a, d * day)
            if overlap > 0:
                seconds, sessions = expected.get((r.terminal_id, d), (0, 0))
                expected[(r.terminal_id, d)] = (seconds + overlap, sessions + 1)
            d += 1
    got = {(r.terminal_id, r.d): (round(r.online_seconds * 1e6), r.sessions) for r in
           plans.terminal_daily_online_seconds(spark, sf001).select(
               "terminal_id", F.unix_date("day").alias("d"), "online_seconds", "sessions").collect()}
    assert got == expected
