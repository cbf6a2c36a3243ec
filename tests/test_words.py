from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from fleetlens.plans import words
from fleetlens.sources.tables import read_table

T0 = datetime(2026, 3, 2, 0, 0, 0)

TOKEN_CASES = [
    ("a b", ["a", "b"]),
    (" a", ["", "a"]),
    ("a  b", ["a", "", "b"]),
    ("a b  ", ["a", "b"]),
    ("", [""]),
    ("  ", []),
    ("a\tb", ["a\tb"]),
    ("a b c　d", ["a b", "c　d"]),
    ("a \n", ["a", "\n"]),
]


def java_split(line):
    """Java's String.split(" "): trailing empty tokens dropped, "" -> [""]."""
    if line == "":
        return [""]
    parts = line.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def lines_frame(spark, rows):
    return spark.createDataFrame(rows, "seq long, arrival_ts timestamp, line string")


def test_token_cases(spark):
    df = lines_frame(spark, [(i, T0, line) for i, (line, _) in enumerate(TOKEN_CASES)])
    got = {}
    for r in words.token_rows(df).orderBy("seq", "pos").collect():
        got.setdefault(r.seq, []).append(r.word)
    for i, (line, tokens) in enumerate(TOKEN_CASES):
        assert got.get(i, []) == tokens == java_split(line), repr(line)


def test_windows(spark):
    df = lines_frame(spark, [(1, T0, "b a"), (2, T0 + timedelta(seconds=4.999), "a"),
                             (3, T0 + timedelta(seconds=5), "c")])
    tokens = words.token_rows(df)
    totals = [(r.window_start, r.word, r.n) for r in words.token_totals(tokens).orderBy("window_start").collect()]
    assert totals == [(T0, "b", 3), (T0 + timedelta(seconds=5), "c", 1)]
    counts = sorted((r.window_start, r.word, r.n) for r in words.word_counts(tokens).collect())
    assert counts == [(T0, "a", 2), (T0, "b", 1), (T0 + timedelta(seconds=5), "c", 1)]


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_tokens_match_java_split(spark, data_root, table):
    data_dir = str(data_root / table)
    rows = read_table(spark, data_dir, "text_lines").collect()
    expected = sum(len(java_split(r.line)) for r in rows)
    assert words.tokenize_lines(spark, data_dir).count() == expected
    total = words.window_token_total(spark, data_dir).agg(F.sum("n")).first()[0]
    assert total == expected
    assert words.window_word_count(spark, data_dir).agg(F.sum("n")).first()[0] == expected


def test_top_words_are_exact_top_k(spark, sf001):
    counts = (words.token_rows(read_table(spark, sf001, "text_lines"))
              .groupBy(F.date_trunc("hour", "arrival_ts").alias("h"), "word").count().collect())
    by_hour = {}
    for r in counts:
        by_hour.setdefault(r.h, []).append((-r["count"], r.word))
    expected = {(h, w, -c) for h, items in by_hour.items() for c, w in sorted(items)[:20]}
    got = {(r.hour_start, r.word, r.count_estimate) for r in words.approx_top_words(spark, sf001).collect()}
    assert got == expected
