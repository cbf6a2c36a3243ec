"""Relay job: binary location log in, text log out, one delivery per record.

Each record's value is decoded (undecodable records go to a quarantine
table), terminal 1 is removed, and the rest is written keyed by terminal
id with value '<terminal_id>,<gps_date>'.  Every output row carries its
source (partition, offset), so any reader can drop redeliveries.

Delivery: the default sink is a checkpointed table written per
micro-batch (a replayed batch overwrites its own folder), which is exactly
once.  With ``kafka_servers`` the output goes to a Kafka topic, which Spark
delivers at least once; the source position travels in the record headers
for downstream deduplication.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlens.plans.locations import classify_records, relay_records
from fleetlens.session import new_run_dir
from fleetlens.sources.streams import log_stream
from fleetlens.sources.tables import table_glob
from fleetlens.streaming.common import Trigger, run, write_batch

CHECKPOINT_INTERVAL = "5 seconds"


@dataclass(frozen=True)
class RelayJob:
    """Locations of one relay deployment."""

    output_table: str
    quarantine_table: str
    checkpoint: str
    source: str | None = None
    source_servers: str | None = None
    source_topic: str | None = None
    kafka_servers: str | None = None
    kafka_topic: str | None = None


def _decoded(classified: DataFrame) -> DataFrame:
    return classified.where("decoded").select(
        F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"),
        "timestamp", "terminal_id", "gps_date", "latitude", "longitude")


def start_relay(spark: SparkSession, job: RelayJob, trigger: Trigger = Trigger(available_now=False, interval=CHECKPOINT_INTERVAL),
                wait: bool | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the relay; the checkpoint records source offsets every trigger, by default every 5 s.

    ``wait`` blocks until the query ends; by default only where the trigger ends it.
    """
    records = log_stream(spark, job.source, bootstrap_servers=job.source_servers,
                         topic=job.source_topic, max_files_per_trigger=max_files_per_trigger)
    classified = classify_records(records)

    def deliver(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        relayed = relay_records(_decoded(batch))
        quarantined = batch.where(~F.col("decoded")).select(
            F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"),
            "timestamp", "value")
        write_batch(quarantined, job.quarantine_table, batch_id)
        if job.kafka_servers:
            headers = F.array(
                F.struct(F.lit("source_partition").alias("key"),
                         F.col("source_partition").cast("string").cast("binary").alias("value")),
                F.struct(F.lit("source_offset").alias("key"),
                         F.col("source_offset").cast("string").cast("binary").alias("value")))
            (relayed.select("key", "value", headers.alias("headers")).write.format("kafka")
             .option("kafka.bootstrap.servers", job.kafka_servers)
             .option("topic", job.kafka_topic).option("includeHeaders", "true").save())
        else:
            write_batch(relayed, job.output_table, batch_id)
        batch.unpersist()

    writer = classified.writeStream.foreachBatch(deliver).option("checkpointLocation", job.checkpoint)
    return run(trigger.apply(writer).start(), trigger.available_now if wait is None else wait)


def read_relayed(spark: SparkSession, output_table: str) -> DataFrame:
    return spark.read.parquet(output_table).select("source_partition", "source_offset", "key", "value")


def location_relay_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the relay over ``location_records`` as a stream and read its output back."""
    work = new_run_dir(spark, "location-relay")
    job = RelayJob(f"{work}/out", f"{work}/quarantine", f"{work}/checkpoint",
                   source=table_glob(data_dir, "location_records"))
    start_relay(spark, job, trigger=Trigger())
    return read_relayed(spark, job.output_table)

