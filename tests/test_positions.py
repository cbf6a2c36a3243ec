import math
from collections import defaultdict
from datetime import date, timedelta

import pytest

from fleetlens.plans import positions
from fleetlens.plans.reports import read_reports


def located(spark, data_dir):
    return [r for r in read_reports(spark, data_dir).collect()
            if abs(r.lat) <= 90_000_000 and abs(r.lon) <= 180_000_000 and (r.lat or r.lon)]


def metres(a, b):
    lat1, lon1, lat2, lon2 = (math.radians(v / 1e6) for v in (a.lat, a.lon, b.lat, b.lon))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6_371_000 * math.asin(min(1, math.sqrt(h)))


def test_heatmap(spark, odd):
    cells = defaultdict(list)
    for r in located(spark, odd):
        cells[r.arrival_ts.replace(minute=0, second=0, microsecond=0), r.lat // 10_000 * 10_000,
              r.lon // 10_000 * 10_000].append(r.terminal_id)
    expected = {(*cell, len(found), len(set(found))) for cell, found in cells.items()}
    assert {tuple(r) for r in positions.position_heatmap(spark, odd).collect()} == expected


def test_daily_mileage(spark, odd):
    first = {}
    for r in located(spark, odd):
        key = r.terminal_id, r.gps_time, r.lat, r.lon
        if 1 <= r.gps_time <= 253_402_300_799_999 and (key not in first or (r.arrival_ts, r.seq) < first[key][:2]):
            first[key] = r.arrival_ts, r.seq, r
    paths = defaultdict(list)
    for arrival, seq, r in first.values():
        paths[r.terminal_id].append((r.gps_time, arrival, seq, r))
    expected = defaultdict(lambda: [0, 0.0])
    for terminal_id, path in paths.items():
        path.sort(key=lambda row: row[:3])
        for i, row in enumerate(path):
            own = expected[terminal_id, date(1970, 1, 1) + timedelta(days=row[0] // 86_400_000)]
            own[0] += 1
            own[1] += metres(path[i - 1][3], row[3]) if i else 0
    found = {(r.terminal_id, r.day): (r.reports, r.distance_m) for r in
             positions.terminal_daily_mileage(spark, odd).collect()}
    assert found.keys() == expected.keys()
    for key, (count, distance) in found.items():
        assert count == expected[key][0] and distance == pytest.approx(expected[key][1], rel=1e-9, abs=1e-3)


def test_mileage_decodes_lines_once(spark, tmp_path):
    lines = [(i, f'{{"tId":5,"gpsTime":{1_772_409_600_000 + i},"lat":{1_000_000 * i},"lon":7}}') for i in (1, 2)]
    spark.createDataFrame(lines, "seq long, line string").selectExpr(
        "seq", "timestamp_seconds(1772409600 + seq) arrival_ts", "line").write.parquet(str(tmp_path / "report_lines.parquet"))
    mileage = positions.terminal_daily_mileage(spark, str(tmp_path))
    assert not any("report_lines" in file for file in mileage.inputFiles())
    assert [(row.reports, round(row.distance_m)) for row in mileage.collect()] == [(2, 111195)]
