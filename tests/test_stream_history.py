"""Streams that start from stored history, correct what they published, and read redelivered logs."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from fleetlens.operators.presence_runs import presence_runs, state_after_runs
from fleetlens.plans.reports import decode_lines
from fleetlens.streaming import corrections, relay_reader
from fleetlens.streaming import presence as presence_stream

START = datetime(2026, 3, 2)


def lines(spark, reports):
    """Made-up report lines of (seq, second, terminal); without a terminal the line is blank."""
    rows = [(seq, START + timedelta(seconds=at), "" if terminal is None else f'{{"tId":{terminal},"lat":{seq}}}')
            for seq, at, terminal in reports]
    return spark.createDataFrame(rows, "seq long, arrival_ts timestamp, line string").coalesce(1)


def new_job(tmp_path):
    return presence_stream.PresenceJob(*(str(tmp_path / name) for name in ("in", "events", "notices", "bad", "cp")))


def test_a_new_stream_goes_on_from_stored_history(spark, tmp_path):
    history = [(1, 0, 1),  # pending
               (2, 900, 2), (3, 941, 2),  # online, deadline just after the cutover
               (4, 900, 3), (5, 940, 3),  # online, deadline at the cutover
               (6, 900, 4), (7, 939, 4),  # its deadline has passed
               (8, 900, 5), (9, 990, 5)]  # two lone reports: the second brought it online
    cutover = START + timedelta(seconds=1000)
    state = state_after_runs(presence_runs(decode_lines(lines(spark, history))), F.lit(cutover))
    assert {r.terminal_id: r.upload_count for r in state.collect()} == {1: 1, 2: 2, 3: 2, 5: 2}
    job = new_job(tmp_path)
    for live in ([(10, 1005, 1), (11, 1006, 4), (12, 1020, 5)], [(13, 1500, None)]):
        lines(spark, live).write.mode("append").parquet(job.source)
        presence_stream.start_presence_job(spark, job, initial_state=state)
    events = presence_stream.read_events(spark, job.events_table).collect()
    assert {(e.terminal_id, e.status, (e.event_ts - START).seconds, e.online_seq) for e in events} == {
        (1, "ONLINE", 1005, 10), (1, "OFFLINE", 1065, 10), (2, "OFFLINE", 1001, 3), (3, "OFFLINE", 1000, 5),
        (5, "OFFLINE", 1080, 9)}
    assert len(events) == 5


def test_late_reports_correct_published_events(spark, tmp_path):
    job, table = new_job(tmp_path), str(tmp_path / "corrections")
    found = []
    for landed in ([(1, 10, 7), (2, 30, 7), (3, 10, 8)], [(4, 5000, None)],
                   [(5, 20, 7)],  # the stored report becomes another one
                   [(6, 15, 7), (7, 70, 7), (8, 12, 9)]):  # changes it again and moves the OFFLINE
        lines(spark, landed).write.mode("append").parquet(job.source)
        events_query, _ = presence_stream.start_presence_job(spark, job)
        for _ in range(2):  # a second run finds nothing to add
            corrections.publish_corrections(spark, job, table, corrections.published_until(events_query))
        found.append({(c.change, c.status, (c.event_ts - START).seconds, c.online_seq)
                      for c in corrections.read_corrections(spark, table).collect()})
    old = {("withdrawn", "ONLINE", 30, 2), ("withdrawn", "OFFLINE", 90, 2)}
    assert found == [set(), set(), old | {("added", "ONLINE", 20, 5), ("added", "OFFLINE", 90, 5)},
                     old | {("added", "ONLINE", 15, 6), ("added", "OFFLINE", 130, 6)}]
    assert spark.read.parquet(table).count() == 4 + 4
    assert {r.seq for r in spark.read.parquet(job.late_table).collect()} == {5, 6, 7, 8}


def test_corrections_decode_the_landed_lines_once(spark, tmp_path, monkeypatch):
    job, read = new_job(tmp_path), []
    for landed in ([(1, 10, 7), (2, 30, 7)], [(3, 5000, None)], [(4, 20, 7)]):
        lines(spark, landed).write.mode("append").parquet(job.source)
        events_query, _ = presence_stream.start_presence_job(spark, job)
    net_changes = corrections.net_changes

    def seen(events):
        leaves = events._jdf.queryExecution().withCachedData().collectLeaves()
        read.extend(leaves.apply(i).output().mkString(",") for i in range(leaves.size()))
        return net_changes(events)

    monkeypatch.setattr(corrections, "net_changes", seen)
    kept = spark.sparkContext._jsc.getPersistentRDDs().size()
    corrections.publish_corrections(spark, job, str(tmp_path / "corrections"), corrections.published_until(events_query))
    assert len(read) >= 4 and not any("line#" in columns for columns in read)
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == kept
    assert spark.read.parquet(str(tmp_path / "corrections")).count() == 4


def test_redelivered_records_are_taken_once(spark, tmp_path):
    """Made-up relay rows; copies lie in the same file, in a later one and after a restart."""
    source, table, checkpoint = (str(tmp_path / name) for name in ("log", "taken", "cp"))
    far = relay_reader.BLOCK * 3
    for rows in ([(0, 5), (0, 5), (0, 7), (1, 5)], [(0, 7), (0, far), (0, 6)], [(0, 5), (0, far), (1, far + 1), (0, 0)]):
        values = [(partition, offset, b"3", f"3,{offset % 2}".encode()) for partition, offset in rows]
        spark.createDataFrame(values, relay_reader.RELAYED).coalesce(1).write.mode("append").parquet(source)
        relay_reader.start_relay_reader(spark, source, table, checkpoint)
    taken = relay_reader.read_taken(spark, table).collect()
    assert sorted((r.source_partition, r.source_offset) for r in taken) == [(0, 0), (0, 5), (0, 6), (0, 7), (0, far), (1, 5), (1, far + 1)]
    assert all((r.terminal_id, r.gps_date) == (3, r.source_offset % 2) for r in taken)
