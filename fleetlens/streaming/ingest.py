"""Landing raw line files and message-log records into raw tables.

The jobs are stateless: the file (or Kafka) source plus a checkpointed
parquet table give exactly-once delivery, and a restart resumes from the
offsets saved in the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlens.session import new_run_dir
from fleetlens.sources.streams import line_stream, log_stream, text_stream
from fleetlens.sources.tables import table_glob
from fleetlens.streaming.common import Trigger, run, write_batch

LINES_PER_BATCH = 1 << 32  # which leaves room for two billion batches


def start_line_ingest(spark: SparkSession, source: str, table: str, checkpoint: str,
                      trigger: Trigger = Trigger(), wait: bool = True,
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append every line of the files under ``source`` to ``table`` unchanged."""
    lines = line_stream(spark, source, max_files_per_trigger)
    writer = (lines.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    return run(trigger.apply(writer).start(table), wait)


def numbered_lines(batch: DataFrame, batch_id: int) -> DataFrame:
    """Lines of a batch of :func:`text_stream` as (seq, arrival_ts, line), numbered by file, block and place."""
    # A task reads the blocks of files one after the other, each from its first line on.
    rows = batch.withColumn("place", F.monotonically_increasing_id()).withColumn("arrival_ts", F.current_timestamp())
    blocks = rows.groupBy("file", "block").agg(F.min("place").alias("start"), F.count("*").alias("lines"))
    earlier = Window.orderBy("file", "block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("file", "block", "start", F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("lines_before"))
    seq = F.lit(batch_id * LINES_PER_BATCH) + F.col("lines_before") + F.col("place") - F.col("start")
    # One row for each block of a file, however many lines it has, so the lines needn't be moved.
    return rows.join(F.broadcast(blocks), ["file", "block"]).select(seq.alias("seq"), "arrival_ts", "line")


def start_text_ingest(spark: SparkSession, source: str, table: str, checkpoint: str,
                      trigger: Trigger = Trigger(), wait: bool = True,
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append every line of plain text files to ``table``, with a sequence and the time it was read.

    ``seq`` has the batch in its upper bits and the line's place in the batch
    below; within a file it rises with the lines.  A replayed batch replaces
    its folder, so no line is lost or repeated.
    """
    def deliver(batch: DataFrame, batch_id: int) -> None:
        write_batch(numbered_lines(batch, batch_id), table, batch_id)

    writer = (text_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(deliver)
              .option("checkpointLocation", checkpoint))
    return run(trigger.apply(writer).start(), wait)


def start_log_ingest(spark: SparkSession, table: str, checkpoint: str, *, source: str | None = None,
                     bootstrap_servers: str | None = None, topic: str | None = None,
                     trigger: Trigger = Trigger(), wait: bool = True,
                     max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append every message-log record, with all six log columns, to ``table``."""
    records = log_stream(spark, source, bootstrap_servers=bootstrap_servers, topic=topic,
                         max_files_per_trigger=max_files_per_trigger)
    writer = (records.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    return run(trigger.apply(writer).start(table), wait)


def ingest_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land ``report_lines`` through the streaming ingest and read the raw table back."""
    work = new_run_dir(spark, "ingest-report-lines")
    table = f"{work}/table"
    start_line_ingest(spark, table_glob(data_dir, "report_lines"), table, f"{work}/checkpoint")
    return spark.read.schema(line_stream(spark, table).schema).parquet(table)


def ingest_location_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land ``location_records`` through the streaming ingest and read the raw table back."""
    work = new_run_dir(spark, "ingest-location-records")
    table = f"{work}/table"
    start_log_ingest(spark, table, f"{work}/checkpoint",
                     source=table_glob(data_dir, "location_records"))
    return spark.read.schema(log_stream(spark, table).schema).parquet(table)
