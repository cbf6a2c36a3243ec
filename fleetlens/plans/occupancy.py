"""How much each fence is used: visits, terminals, time inside and the most terminals at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.timeutil import MICROS
from fleetlens.operators.presence import annotate_presence
from fleetlens.plans.fences import active_fences
from fleetlens.plans.geofencing import fence_hits_of, fence_parts, visit_spans
from fleetlens.plans.reports import decode_lines
from fleetlens.session import materialize
from fleetlens.sources.tables import read_table

BLOCK_US = 86_400 * MICROS  # of one fence's comings and goings that a task sorts at once


def most_at_once(stays: DataFrame, block_us: int = BLOCK_US) -> DataFrame:
    """Per fence, the greatest number of terminals inside at one instant and the first such instant.

    ``stays`` has area_id, terminal_id and the microseconds ``since`` and ``until``,
    both inside.  A terminal whose next stay begins as the last one ends stays one terminal.
    """
    own = Window.partitionBy("area_id", "terminal_id").orderBy("since", "until")
    stays = stays.withColumn("goes_on", F.coalesce(F.lead("since").over(own) == F.col("until"), F.lit(False)))
    stays = stays.withColumn("went_on", F.coalesce(F.lag("goes_on").over(own), F.lit(False)))
    changes = stays.select("area_id", F.explode(F.array(
        F.struct(F.col("since").alias("at"), F.when(F.col("went_on"), 0).otherwise(1).alias("change")),
        F.struct((F.col("until") + 1).alias("at"), F.when(F.col("goes_on"), 0).otherwise(-1).alias("change")))).alias("c")).select("area_id", "c.*")
    changes = changes.groupBy("area_id", "at").agg(F.sum("change").alias("change")).withColumn("block", F.floor(F.col("at") / block_us))
    blocks = changes.groupBy("area_id", "block").agg(F.sum("change").alias("total"))
    before = Window.partitionBy("area_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("area_id", "block", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("carried"))
    within = Window.partitionBy("area_id", "block").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    levels = changes.withColumn("inside", F.sum("change").over(within)).join(blocks, ["area_id", "block"])
    peak = F.max(F.struct((F.col("inside") + F.col("carried")).alias("terminals"), (-F.col("at")).alias("earliest")))
    return levels.groupBy("area_id").agg(peak.alias("peak")).select(
        "area_id", F.col("peak.terminals").alias("peak_terminals"), F.timestamp_micros(-F.col("peak.earliest")).alias("peak_ts"))


def occupancy_of(stays: DataFrame) -> DataFrame:
    """One row per fence from its ``stays`` (see :func:`most_at_once`)."""
    per_terminal = stays.groupBy("area_id", "terminal_id").agg(F.count("*").alias("visits"), F.sum(F.col("until") - F.col("since")).alias("us"))
    totals = per_terminal.groupBy("area_id").agg(F.sum("visits").alias("visits"), F.count("*").alias("terminals"),
                                                 (F.sum("us") / float(MICROS)).alias("dwell_seconds"))
    return totals.join(most_at_once(stays), "area_id")


def fence_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use of each active fence by the drives of a data folder.

    A visit lasts from its first report inside to its last one, so silence afterwards doesn't count.
    """
    indexed = materialize(annotate_presence(decode_lines(read_table(spark, data_dir, "track_lines"))).select(
        "terminal_id", "report_index", "arrival_ts", "lat", "lon"), "indexed-reports")
    places = indexed.select("terminal_id", "report_index", "lat", "lon")
    spans = visit_spans(fence_hits_of(places, fence_parts(active_fences(spark, data_dir))))
    times = indexed.select("terminal_id", "report_index", F.unix_micros("arrival_ts").alias("us"))
    for index, name in (("entry_index", "since"), ("last_index", "until")):
        spans = spans.join(times.withColumnRenamed("report_index", index).withColumnRenamed("us", name), ["terminal_id", index])
    return occupancy_of(materialize(spans.select("area_id", "terminal_id", "since", "until"), "fence-stays"))
