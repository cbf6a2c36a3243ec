"""Reader of the relay's text log that takes each source record once.

The relay can deliver a record again, at any later time.  Every row names its
source partition and offset, so the reader remembers the offsets it has taken:
one bit for each, in blocks of consecutive offsets.  That is little enough to
keep for good, so no row is ever too late to be recognised or to be taken.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from fleetlens.functions.shipping import ship_by_value
from fleetlens.streaming.common import ROCKSDB_PROVIDER, Trigger, run

ship_by_value(__name__)

BLOCK = 1 << 15  # offsets whose bits are kept together, 4 KB
RELAYED = "source_partition int, source_offset long, key binary, value binary"
TAKEN = "source_partition int, source_offset long, terminal_id long, gps_date long"


class FirstDeliveries(StatefulProcessor):
    """Passes on the rows of a block whose offset has not been seen before."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.seen = handle.getValueState("seen", "bits binary")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        bits = np.unpackbits(np.frombuffer(self.seen.get()[0], np.uint8)) if self.seen.exists() else np.zeros(BLOCK, np.uint8)
        for frame in rows:
            places = frame["source_offset"] % BLOCK
            new = (bits[places] == 0) & ~places.duplicated().to_numpy()
            bits[places] = 1
            yield frame.loc[new, ["source_partition", "source_offset", "terminal_id", "gps_date"]]
        self.seen.update((np.packbits(bits).tobytes(),))

    def close(self) -> None:
        pass


def first_deliveries(relayed: DataFrame) -> DataFrame:
    """One row for each source record of a stream of relayed rows."""
    numbers = F.split(F.decode("value", "UTF-8"), ",")
    rows = relayed.select("source_partition", "source_offset", numbers[0].cast("long").alias("terminal_id"),
                          numbers[1].cast("long").alias("gps_date"), F.floor(F.col("source_offset") / BLOCK).alias("block"))
    return rows.groupBy("source_partition", "block").transformWithStateInPandas(
        statefulProcessor=FirstDeliveries(), outputStructType=TAKEN, outputMode="Append", timeMode="None")


def start_relay_reader(spark: SparkSession, source: str, table: str, checkpoint: str, trigger: Trigger = Trigger(),
                       wait: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append each source record of the relay's output under ``source`` to ``table`` once."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    reader = spark.readStream.schema(RELAYED).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (first_deliveries(reader.load(source)).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    return run(trigger.apply(writer).start(table), wait)


def read_taken(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(TAKEN).parquet(table)
