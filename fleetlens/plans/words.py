"""Word counting over text lines in 5-second tumbling windows.

Windows are aligned to the epoch and half-open, [start, start + 5 s), by
arrival time; a window without tokens emits nothing.  Two flavours exist:
``window_token_total`` reproduces the job as it is coded (one row per
window with its first token and the number of all tokens), and
``window_word_count`` counts each distinct token per window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.text import split_tokens
from fleetlens.functions.timeutil import utc_hour
from fleetlens.operators.topk import top_k
from fleetlens.sources.tables import read_table

WINDOW = "5 seconds"


def token_rows(lines: DataFrame) -> DataFrame:
    """One row per token with its 0-based position in the line."""
    return lines.select("seq", "arrival_ts", F.posexplode(split_tokens(F.col("line"))).alias("pos", "word"))


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines")


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every text line, split on single spaces."""
    return token_rows(read_lines(spark, data_dir)).select(
        "seq", "arrival_ts", F.col("pos").cast("int").alias("pos"), "word")


def token_totals(tokens: DataFrame, window: str = WINDOW) -> DataFrame:
    """Per window: first token by (arrival_ts, seq, pos) and the token count."""
    first = F.min_by(F.col("word"), F.struct("arrival_ts", "seq", "pos"))
    return (tokens.groupBy(F.window("arrival_ts", window).alias("w"))
            .agg(first.alias("word"), F.count(F.lit(1)).alias("n"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "word", "n"))


def word_counts(tokens: DataFrame, window: str = WINDOW) -> DataFrame:
    """Per window and distinct token: its number of occurrences."""
    return (tokens.groupBy(F.window("arrival_ts", window).alias("w"), "word")
            .agg(F.count(F.lit(1)).alias("n"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "word", "n"))


def window_token_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """The word-count job as coded: first token and token total per window."""
    return token_totals(token_rows(read_lines(spark, data_dir)))


def window_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count of each distinct token per 5 s window."""
    return word_counts(token_rows(read_lines(spark, data_dir)))


def approx_top_words(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent tokens per UTC hour with their counts.

    Counts come from a map-side combined aggregation on (hour, token), so
    they are exact (an exact count satisfies any error bound); every token
    above 1/(k+1) of the hour's tokens is among the top ``k``.  The ranking
    is sharded so a busy hour never ranks all its tokens in one task.
    """
    tokens = token_rows(read_lines(spark, data_dir))
    counts = (tokens.groupBy(utc_hour(F.col("arrival_ts")).alias("hour_start"), "word")
              .agg(F.count(F.lit(1)).alias("count_estimate")))
    ranked = top_k(counts, ["hour_start"], [F.col("count_estimate").desc(), F.col("word").asc()],
                   k, shard_by=["word"])
    return ranked.select("hour_start", "word", "count_estimate")
