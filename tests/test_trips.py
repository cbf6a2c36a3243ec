"""Trips and fence occupancy against plain Python over each terminal's reports."""

import math
from collections import defaultdict
from datetime import datetime

import pytest

from fleetlens.plans import occupancy, trips
from fleetlens.plans.positions import LAST_GPS_TIME
from fleetlens.plans.reports import decode_lines
from fleetlens.sources.tables import read_table


def metres(a, b):
    lat1, lon1, lat2, lon2 = (math.radians(v / 1e6) for v in (a.lat, a.lon, b.lat, b.lon))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6_371_000 * math.asin(min(1, math.sqrt(h)))


@pytest.mark.parametrize("block_ms", [trips.BLOCK_MS, 60_000])
def test_trips(spark, sf001, block_ms):
    first = {}
    for r in sorted(decode_lines(read_table(spark, sf001, "track_lines")).collect(), key=lambda r: (r.arrival_ts, r.seq)):
        if abs(r.lat) <= 90_000_000 and abs(r.lon) <= 180_000_000 and (r.lat or r.lon) and 1 <= r.gps_time <= LAST_GPS_TIME:
            first.setdefault((r.terminal_id, r.gps_time, r.lat, r.lon), r)
    terminals = defaultdict(list)
    for r in sorted(first.values(), key=lambda r: (r.gps_time, r.arrival_ts, r.seq)):
        terminals[r.terminal_id].append(r)
    expected = {}
    for reports in terminals.values():
        trip = None
        for a, b in zip(reports, reports[1:]):
            length, ms = metres(a, b), b.gps_time - a.gps_time
            if ms < 300_000 and length > 0 and length * 1000 >= ms:
                if trip is None or a.gps_time - trip[1].gps_time >= 300_000:
                    trip = expected[a.seq] = [a, b, 0.0]
                trip[1], trip[2] = b, trip[2] + length
    found = trips.terminal_trips(spark, sf001, block_ms).collect()
    assert {r.start_seq: (r.end_seq, r.terminal_id, r.start_time, r.end_time, r.start_lat, r.start_lon, r.end_lat, r.end_lon) for r in found} == {
        seq: (b.seq, a.terminal_id, a.gps_time, b.gps_time, a.lat, a.lon, b.lat, b.lon) for seq, (a, b, _) in expected.items()}
    assert len(found) == len(expected) > 50
    assert all(r.distance_m == pytest.approx(expected[r.start_seq][2], rel=1e-6) for r in found)


def test_occupancy_counts_terminals_at_one_instant(spark):
    """Made-up stays; terminal 1 leaves fence 5 and is back at the same instant, terminal 3 comes as 2 leaves."""
    second = 1_000_000
    stays = [(5, 1, 10, 20), (5, 1, 20, 30), (5, 2, 15, 40), (5, 3, 40, 40), (5, 1, 100_000, 200_000), (5, 4, 150_000, 300_000),
             (5, 6, 200_000, 200_001), (9, 1, 7, 7)]
    rows = spark.createDataFrame([(fence, terminal, a * second, b * second) for fence, terminal, a, b in stays],
                                 "area_id long, terminal_id long, since long, until long")
    found = {r.area_id: (r.visits, r.terminals, r.dwell_seconds, r.peak_terminals, r.peak_ts) for r in occupancy.occupancy_of(rows).collect()}
    assert found == {5: (7, 5, 20 + 25 + 100_000 + 150_000 + 1.0, 3, datetime.fromtimestamp(200_000)),
                     9: (1, 1, 0.0, 1, datetime.fromtimestamp(7))}
