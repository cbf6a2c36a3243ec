"""Shards of near-equal size that keep equal texts together.

Longest processing time first: the largest item goes to the least loaded
shard, taken from a heap.  An item is a group of equal texts, when that
group is large, or else one of a fixed number of bins of small groups.  So
the heap sees a bounded number of items, however many documents there are.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleetlens.session import shared_dir
from fleetlens.sources.tables import read_table

# Small groups share this many bins; a group is large from 1/1024 of a shard.
GROUP_BINS = 4096
LARGE_GROUPS_PER_SHARD = 1024
# Rows of a shard are numbered in this many independent pieces.
SLOT_PIECES = 1024


def longest_first(items: list[tuple[int, int]], shards: int) -> list[int]:
    """Shard of each (size, key) item, largest first to the least loaded shard."""
    loads = [(0, shard) for shard in range(shards)]
    shard_of = [0] * len(items)
    for i in sorted(range(len(items)), key=lambda i: (-items[i][0], items[i][1])):
        load, shard = heapq.heappop(loads)
        shard_of[i] = shard
        heapq.heappush(loads, (load + items[i][0], shard))
    return shard_of


def text_size(text: Column) -> Column:
    """UTF-8 bytes of a text plus one for its terminator; a null text has none."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def pack_into_shards(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Place every document in one of ``shards`` shards of near-equal bytes.

    Reads ``doc_id`` and ``text``; other columns are ignored.  Returns
    doc_id, size, text_crc32, shard and slot, the row's place in its shard,
    without gaps from 0.  Equal texts share a shard, and a null text counts
    as an empty one.  A group of copies larger than a shard's share fills
    its shard alone.  Repeated rows each keep their own slot; an empty table
    gives an empty result.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    text = F.coalesce("text", F.lit(""))
    # A few numbers for each document: all later steps read these, not the texts.
    rows = docs.select("doc_id", text_size(F.col("text")).alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"),
                       F.xxhash64(text).alias("copies")).checkpoint()
    total = rows.agg(F.sum("size")).first()[0] or 0
    large = F.col("bytes") * (shards * LARGE_GROUPS_PER_SHARD) >= total
    bin_of = F.pmod("copies", F.lit(GROUP_BINS))
    items = (rows.groupBy("copies").agg(F.sum("size").alias("bytes"))
             .select(large.alias("is_large"), F.when(large, F.col("copies")).otherwise(bin_of).alias("item"), "bytes")
             .groupBy("is_large", "item").agg(F.sum("bytes").alias("bytes")).collect())
    shard_of = longest_first([(r["bytes"], r["item"]) for r in items], shards)
    placed = [(r["is_large"], r["item"], shard) for r, shard in zip(items, shard_of)]

    def places(is_large: bool, key: str, shard: str) -> DataFrame:
        chosen = [(item, number) for flag, item, number in placed if flag == is_large]
        return F.broadcast(spark.createDataFrame(chosen, f"{key} long, {shard} int"))

    sharded = (rows.withColumn("bin", bin_of)
               .join(places(True, "copies", "own_shard"), "copies", "left")
               .join(places(False, "bin", "bin_shard"), "bin", "left")
               .select("doc_id", "size", "text_crc32", F.coalesce("own_shard", "bin_shard").alias("shard"),
                       F.pmod(F.xxhash64("doc_id"), F.lit(SLOT_PIECES)).alias("piece")))
    before = Window.partitionBy("shard").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    first_slots = (sharded.groupBy("shard", "piece").count()
                   .select("shard", "piece", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first_slot")))
    within = Window.partitionBy("shard", "piece").orderBy("doc_id", "text_crc32", "size")
    return (sharded.withColumn("nth", F.row_number().over(within))
            .join(F.broadcast(first_slots), ["shard", "piece"])
            .select("doc_id", "size", "text_crc32", "shard",
                    (F.col("first_slot") + F.col("nth") - 1).cast("long").alias("slot")))


def documents_in_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in eight shards of near-equal bytes."""
    return pack_into_shards(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
