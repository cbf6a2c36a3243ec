"""Running sums and last values over an ordered axis without a window over all of it.

The axis is cut into blocks; each block computes its local result in
parallel, and the (few) results of whole blocks are carried on separately.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_sum(df: DataFrame, order_col: str, value_col: str, out_col: str,
                block: int = 1440) -> DataFrame:
    """Add ``out_col`` = sum of ``value_col`` over rows with order <= this row.

    ``order_col`` must be an integer axis with distinct values per row.
    """
    blocked = df.withColumn("_blk", F.floor(F.col(order_col) / F.lit(block)))
    local = Window.partitionBy("_blk").orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    blocked = blocked.withColumn("_local", F.sum(value_col).over(local))
    totals = blocked.groupBy("_blk").agg(F.sum(value_col).alias("_tot"))
    before = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_blk", F.coalesce(F.sum("_tot").over(before), F.lit(0)).alias("_off"))
    return (blocked.join(offsets, "_blk")
            .withColumn(out_col, F.col("_local") + F.col("_off"))
            .drop("_blk", "_local", "_off"))


def last_value(df: DataFrame, keys: list[str], block: str, order: list[str], value: Column, out_col: str,
               this_row: bool = False) -> DataFrame:
    """Add ``out_col``: ``value`` of the nearest row before (or of this row) that has one, within ``keys``.

    ``block`` is a column that rises with ``order``; a task sorts one block of a key at most.
    """
    df = df.withColumn("_value", value)
    local = Window.partitionBy(*keys, block).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0 if this_row else -1)
    ends = df.groupBy(*keys, block).agg(F.max_by("_value", F.when(F.col("_value").isNotNull(), F.struct(*order))).alias("_end"))
    before = Window.partitionBy(*keys).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.select(*keys, block, F.last("_end", ignorenulls=True).over(before).alias("_carried"))
    return (df.withColumn("_near", F.last("_value", ignorenulls=True).over(local)).join(ends, [*keys, block])
            .withColumn(out_col, F.coalesce("_near", "_carried")).drop("_value", "_near", "_carried"))
