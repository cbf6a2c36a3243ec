"""Streaming jobs: restart from checkpoints, and stream results equal batch results."""

from datetime import datetime, timedelta

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from fleetlens.plans import fences, presence, reports, words
from fleetlens.sources.tables import read_table
from fleetlens.streaming import ingest, merges
from fleetlens.streaming import presence as presence_stream
from fleetlens.streaming import words as word_stream
from fleetlens.streaming.versioned import VersionedTable
from tests.models import presence_model

EVENT_COLS = ["terminal_id", "status", "event_ts", "gps_time", "lat", "lon", "online_seq", "message"]


def split_table(spark, data_dir, name, order_col, target):
    """Write a table as two files (first and second half by ``order_col``)."""
    df = read_table(spark, data_dir, name)
    middle = df.approxQuantile(order_col, [0.5], 0.0)[0]
    first = f"{target}/part1"
    second = f"{target}/part2"
    df.where(F.col(order_col) <= middle).coalesce(1).write.parquet(first)
    df.where(F.col(order_col) > middle).coalesce(1).write.parquet(second)
    return first, second


def stage(spark, src, dest):
    """Copy one staged file into the folder a stream reads."""
    spark.read.parquet(src).coalesce(1).write.mode("append").parquet(dest)


def test_ingest_resumes_without_loss_or_repeats(spark, sf001, tmp_path):
    a, b = split_table(spark, sf001, "report_lines", "seq", tmp_path / "staged")
    source, table, cp = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "cp")
    stage(spark, a, source)
    ingest.start_line_ingest(spark, source, table, cp)
    first = spark.read.parquet(table).count()
    stage(spark, b, source)
    ingest.start_line_ingest(spark, source, table, cp)
    landed = spark.read.parquet(table)
    original = read_table(spark, sf001, "report_lines")
    assert 0 < first < landed.count() == original.count()
    assert landed.exceptAll(original).count() == 0 and original.exceptAll(landed).count() == 0


def test_plain_text_lands_byte_for_byte_once(spark, tmp_path):
    """Made-up text files, one in several blocks; another comes after a restart."""
    source, table, cp = tmp_path / "in", str(tmp_path / "out"), str(tmp_path / "cp")
    source.mkdir()
    files = {"a.txt": ["x\r", "", " y ", "ä\u2028b", "x\r"], "b.txt": [f"line {i} " + "z" * (i % 90) for i in range(9000)],
             "c.txt": ["", "last"]}
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")
    try:
        for names in (("a.txt", "b.txt"), ("c.txt",)):
            for name in names:
                (source / name).write_bytes(("\n".join(files[name]) + "\n").encode())
            ingest.start_text_ingest(spark, str(source), table, cp)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    rows = spark.read.parquet(table).orderBy("seq").collect()
    assert len({r.seq for r in rows}) == len(rows) and all(r.arrival_ts for r in rows)
    assert [r.line for r in rows] == files["a.txt"] + files["b.txt"] + files["c.txt"]


def test_text_lines_are_numbered_without_moving_them(spark, tmp_path):
    """Made-up text files, one of them empty; numbers follow files, their blocks and their lines."""
    texts = {"a.txt": ["same", "", "same"], "b.txt": [], "c.txt": [f"line {i}" for i in range(5000)]}
    for name, values in texts.items():
        (tmp_path / name).write_text("".join(f"{value}\n" for value in values))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        batch = spark.read.option("lineSep", "\n").text(str(tmp_path)).select(
            F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.col("value").alias("line"))
        numbered = ingest.numbered_lines(batch, 3)
        rows = numbered.orderBy("seq").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    values = [value for name in sorted(texts) for value in texts[name]]
    assert [(r.seq, r.line) for r in rows] == [(3 * ingest.LINES_PER_BATCH + i, value) for i, value in enumerate(values)]
    plan = numbered._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan text") == 2 and "SortMergeJoin" not in plan


def test_presence_stream_equals_batch_across_restart(spark, sf001, tmp_path):
    a, b = split_table(spark, sf001, "report_lines", "seq", tmp_path / "staged")
    source = str(tmp_path / "in")
    job = presence_stream.PresenceJob(source, str(tmp_path / "events"), str(tmp_path / "notices"),
                                      str(tmp_path / "quarantine"), str(tmp_path / "cp"))
    stage(spark, a, source)
    presence_stream.start_presence_job(spark, job)
    stage(spark, b, source)
    presence_stream.start_presence_job(spark, job)
    streamed = presence_stream.read_events(spark, job.events_table).select(EVENT_COLS)
    batch = presence.presence_events(spark, sf001).select(EVENT_COLS)
    # The stream has come as far as the watermark, 10 s before the last report.
    last = reports.read_reports(spark, sf001).agg(F.max("arrival_ts")).first()[0]
    batch = batch.where(F.col("event_ts") <= F.lit(last - timedelta(seconds=10)))
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
    online_now = {r.terminal_id for r in presence_stream.read_online_state(spark, job).collect()}
    open_ = batch.groupBy("terminal_id").agg(F.max_by("status", F.struct("event_ts", "status")).alias("status"))
    assert online_now == {r.terminal_id for r in open_.where("status = 'ONLINE'").collect()}
    assert spark.read.parquet(job.quarantine_table).count() == \
        reports.report_decode_quarantine(spark, sf001).count()
    assert spark.read.text(job.notices_path).count() == streamed.count()


def test_presence_stream_takes_reports_in_order_of_arrival(spark, tmp_path):
    """Made-up reports spread over three files that are read one after the other."""
    job = presence_stream.PresenceJob(*(str(tmp_path / name) for name in ("in", "events", "notices", "bad", "cp")))
    start = datetime(2026, 3, 2)
    for seqs in ({1: 10, 2: 18, 3: 0}, {4: 15, 5: 79}, {6: 500}):
        rows = [(seq, start + timedelta(seconds=at), f'{{"tId":7,"lat":{seq}}}') for seq, at in seqs.items()]
        spark.createDataFrame(rows, "seq long, arrival_ts timestamp, line string").coalesce(1).write.mode(
            "append").parquet(job.source)
        presence_stream.start_presence_job(spark, job, watermark="60 seconds")
    events = presence_stream.read_events(spark, job.events_table).orderBy("event_ts").collect()
    assert [(e.status, (e.event_ts - start).seconds, e.online_seq) for e in events] == [("ONLINE", 10, 1), ("OFFLINE", 78, 1)]


def test_every_report_is_taken_or_late(spark, tmp_path):
    """Made-up reports; the second one of terminal 7 comes in a later file, long after its time."""
    job = presence_stream.PresenceJob(*(str(tmp_path / name) for name in ("in", "events", "notices", "bad", "cp")))
    start = datetime(2026, 3, 2)
    for rows in ([(1, 1000, 7), (2, 5000, 8)], [(3, 1010, 7), (4, 5001, 8)], [(5, 1020, 7), (6, 9000, 8)]):
        rows = [(seq, start + timedelta(seconds=at), f'{{"tId":{terminal},"lat":5}}') for seq, at, terminal in rows]
        spark.createDataFrame(rows, "seq long, arrival_ts timestamp, line string").coalesce(1).write.mode(
            "append").parquet(job.source)
        presence_stream.start_presence_job(spark, job)
    late = spark.read.parquet(job.late_table)
    assert {(r.seq, r.terminal_id, (r.arrival_ts - start).seconds, r.lat) for r in late.collect()} == {(3, 7, 1010, 5), (5, 7, 1020, 5)}
    events = presence_stream.read_events(spark, job.events_table).orderBy("event_ts").collect()
    assert [(e.terminal_id, e.status, (e.event_ts - start).seconds) for e in events] == [(8, "ONLINE", 5001), (8, "OFFLINE", 5061)]


def test_terminals_share_the_calls_of_the_processor(spark, tmp_path):
    """Made-up reports, two of each of 3,000 terminals; all are online, in far fewer groups."""
    job = presence_stream.PresenceJob(*(str(tmp_path / name) for name in ("in", "events", "notices", "bad", "cp")))
    spark.range(6000).selectExpr("id as seq", "timestamp'2026-03-02' + make_interval(0, 0, 0, 0, 0, 0, id div 3000) as arrival_ts",
                                 """'{"tId":' || id % 3000 || '}' as line""").coalesce(1).write.parquet(job.source)
    presence_stream.start_presence_job(spark, job, watermark="0 seconds")
    assert presence_stream.read_events(spark, job.events_table).where("status = 'ONLINE'").count() == 3000
    assert presence_stream.read_online_state(spark, job).count() == 3000
    state = spark.read.format("statestore").option("path", job.events_checkpoint).option(
        "stateVarName", presence_stream.STATE_NAME).load()
    assert 0 < state.select("key").distinct().count() <= presence_stream.GROUPS


def test_reports_reach_the_processor_many_to_a_row():
    """Made-up reports in two Arrow batches, with numbers that a double can't hold."""
    reports = np.arange(6 * 1000).reshape(-1, 6) + 2**60
    groups = np.arange(1000) % 7
    names = ["terminal_group", *presence_stream.REPORT_COLUMNS]
    batches = [pa.RecordBatch.from_arrays([pa.array(column) for column in (groups[part], *reports[part].T)], names)
               for part in (slice(0, 300), slice(300, 1000))]
    rows = [row for batch in presence_stream._packed(iter(batches)) for row in batch.to_pylist()]
    assert [row["terminal_group"] for row in rows] == list(range(7))
    for row in rows:
        assert (presence_stream._unpacked([row["reports"]]) == reports[groups == row["terminal_group"]]).all()


@pytest.mark.parametrize("threshold", [1, 2, 5])
def test_runs_of_reports_give_the_events_of_single_ones(threshold):
    """Made-up reports, taken in two parts with the state kept between them."""
    random = np.random.default_rng(threshold)
    times = np.sort(random.integers(0, 20_000, 900)) * 1_000_000
    reports = np.column_stack([random.integers(0, 4, 900), times, np.arange(900), *np.zeros((3, 900), int)])
    processor, states = presence_stream.PresenceProcessor(threshold), {}
    events = [event for part in (reports[:400], reports[400:])
              for event in processor._take(presence_stream._in_order(part), states)]
    events += [event for state in states.values() for event in processor._expire(state, 10**12)]
    _, sessions, _ = presence_model([tuple(row) for row in reports[:, :3].tolist()], threshold)
    assert sorted((tid, status, at, seq) for tid, status, at, *_, seq in events) == sorted(
        event for tid, online, seq, offline in sessions for event in ((tid, "ONLINE", online, seq), (tid, "OFFLINE", offline, seq)))
    assert sessions


def test_a_new_checkpoint_keeps_earlier_output(spark, tmp_path):
    """Made-up lines; a second job with its own checkpoint appends to the same table."""
    table = str(tmp_path / "out")
    for name in ("a", "b"):
        source = tmp_path / name
        source.mkdir()
        (source / "lines.txt").write_text(f"first {name}\nsecond {name}\n")
        ingest.start_text_ingest(spark, str(source), table, str(tmp_path / f"cp-{name}"))
    assert {r.line for r in spark.read.parquet(table).collect()} == {"first a", "second a", "first b", "second b"}


def test_word_count_stream_emits_closed_windows_once(spark, sf001, tmp_path):
    a, b = split_table(spark, sf001, "text_lines", "seq", tmp_path / "staged")
    for per_word, batch_fn in ((False, words.window_token_total), (True, words.window_word_count)):
        root = tmp_path / f"job{per_word}"
        job = word_stream.WordCountJob(*(str(root / name) for name in ("in", "counts", "late", "open", "cp")))
        for part in (a, b):
            stage(spark, part, job.source)
            word_stream.start_word_count(spark, job, per_word=per_word)
        streamed = word_stream.read_counts(spark, job)
        closed = streamed.agg(F.max("window_end")).first()[0]
        batch = batch_fn(spark, sf001).where(F.col("window_end") <= closed)
        assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_late_lines_are_kept_and_open_windows_wait_for_them(spark, tmp_path):
    """Made-up lines: one comes for an open window, another after its window closed."""
    job = word_stream.WordCountJob(*(str(tmp_path / name) for name in ("in", "counts", "late", "open", "cp")))
    start = datetime(2026, 3, 2)
    for lines in ([(1, 1, "a b"), (2, 12, "c")], [(3, 11, "d e"), (4, 3, "late"), (5, 30, "f")]):
        rows = [(seq, start + timedelta(seconds=at), line) for seq, at, line in lines]
        spark.createDataFrame(rows, "seq long, arrival_ts timestamp, line string").coalesce(1).write.mode(
            "append").parquet(job.source)
        word_stream.start_word_count(spark, job)
    found = {((r.window_start - start).seconds, r.word, r.n) for r in word_stream.read_counts(spark, job).collect()}
    assert found == {(0, "a", 2), (10, "d", 3)}
    assert [r.line for r in spark.read.parquet(job.late_table).collect()] == ["late"]


def test_merges_equal_batch_tables(spark, sf001, tmp_path):
    a, b = split_table(spark, sf001, "report_lines", "seq", tmp_path / "staged")
    source = str(tmp_path / "in")
    stage(spark, a, source)
    merges.start_latest_position_merge(spark, source, str(tmp_path / "pos"), str(tmp_path / "cp_pos"))
    merges.start_dedup_merge(spark, source, str(tmp_path / "dedup"), str(tmp_path / "cp_dedup"))
    stage(spark, b, source)
    merges.start_latest_position_merge(spark, source, str(tmp_path / "pos"), str(tmp_path / "cp_pos"))
    merges.start_dedup_merge(spark, source, str(tmp_path / "dedup"), str(tmp_path / "cp_dedup"))
    for root, batch in ((tmp_path / "pos", reports.latest_terminal_position(spark, sf001)),
                        (tmp_path / "dedup", reports.dedup_reports(spark, sf001))):
        table = VersionedTable(spark, str(root))
        assert len(table.versions()) == 2
        merged = table.read().select(batch.columns)
        assert merged.exceptAll(batch).count() == 0 and batch.exceptAll(merged).count() == 0


def test_fence_change_merge_equals_batch(spark, sf001, tmp_path):
    a, b = split_table(spark, sf001, "area_fence_changes", "change_id", tmp_path / "staged")
    source = str(tmp_path / "in")
    dump = read_table(spark, sf001, "area_fence")
    stage(spark, b, source)
    merges.start_fence_change_merge(spark, dump, source, str(tmp_path / "t"), str(tmp_path / "cp"))
    stage(spark, a, source)
    merges.start_fence_change_merge(spark, dump, source, str(tmp_path / "t"), str(tmp_path / "cp"))
    merged = merges.read_fence_table(VersionedTable(spark, str(tmp_path / "t")))
    batch = fences.apply_fence_changes(spark, sf001)
    assert merged.exceptAll(batch).count() == 0 and batch.exceptAll(merged).count() == 0
