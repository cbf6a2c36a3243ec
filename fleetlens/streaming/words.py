"""Streaming word count in 5-second tumbling windows.

A window closes once a line has arrived that is ``delay_s`` past its end, and
is emitted once.  Lines that arrive for a closed window are kept in a table
of their own with their text, so nothing is dropped unseen.

Every micro-batch writes its counts of open windows to its own folder; a
window's count is the sum over the batches up to the one that closes it.  A
batch replayed after a failure replaces its folders and so counts once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlens.plans.words import WINDOW, token_rows
from fleetlens.sources.streams import line_stream
from fleetlens.streaming.common import Trigger, query_folder, run, write_batch


@dataclass(frozen=True)
class WordCountJob:
    """Locations of one word-count deployment."""

    source: str
    counts_table: str
    late_table: str
    open_table: str  # counts of each batch, until their window closes
    checkpoint: str


def start_word_count(spark: SparkSession, job: WordCountJob, *, per_word: bool = False, delay_s: float = 0,
                     window: str = WINDOW, trigger: Trigger = Trigger(), wait: bool = True,
                     max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Count tokens per window, each distinct one with ``per_word``, else all with the first."""
    keys = ["window_start", "window_end", *(["word"] if per_word else [])]

    def closed_by(batches: str) -> object:
        """The time up to which windows were closed after some batches; None before the first."""
        seen = spark.read.schema("arrived timestamp, batch_id long").parquet(query_folder(spark, f"{job.open_table}/arrivals"))
        return seen.where(batches).agg(F.max("arrived")).first()[0]

    def deliver(batch: DataFrame, batch_id: int) -> None:
        newest = F.max("arrival_ts") - F.make_dt_interval(secs=F.lit(delay_s))
        write_batch(batch.agg(newest.alias("arrived")), f"{job.open_table}/arrivals", batch_id)
        before, now = closed_by(f"batch_id < {batch_id}"), closed_by(f"batch_id <= {batch_id}")
        late = F.lit(False) if before is None else F.window("arrival_ts", window)["end"] <= F.lit(before)
        write_batch(batch.where(late), job.late_table, batch_id)
        tokens = token_rows(batch.where(~late)).withColumn("w", F.window("arrival_ts", window)).select(
            F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "arrival_ts", "seq", "pos", "word")
        place = F.struct("arrival_ts", "seq", "pos")
        counts = tokens.groupBy(*keys).agg(F.count("*").alias("n"), F.min(F.struct(place.alias("place"), "word")).alias("first"))
        write_batch(counts, f"{job.open_table}/counts", batch_id)
        if now is None:
            return
        closing = (spark.read.schema(counts.schema.add("batch_id", "long")).parquet(query_folder(spark, f"{job.open_table}/counts"))
                   .where((F.col("batch_id") <= batch_id) & (F.col("window_end") <= F.lit(now))))
        if before is not None:
            closing = closing.where(F.col("window_end") > F.lit(before))
        whole = closing.groupBy(*keys).agg(F.sum("n").alias("n"), F.min("first")["word"].alias("first_word"))
        word = "word" if per_word else F.col("first_word").alias("word")
        write_batch(whole.select("window_start", "window_end", word, "n"), job.counts_table, batch_id)

    writer = (line_stream(spark, job.source, max_files_per_trigger).writeStream.foreachBatch(deliver)
              .option("checkpointLocation", job.checkpoint))
    return run(trigger.apply(writer).start(), wait)


def read_counts(spark: SparkSession, job: WordCountJob) -> DataFrame:
    """Counts of all windows closed so far."""
    return spark.read.parquet(job.counts_table).select("window_start", "window_end", "word", "n")
