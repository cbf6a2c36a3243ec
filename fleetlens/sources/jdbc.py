"""JDBC readers of the fence catalogue tables.

The predicates are plain column filters, so Spark pushes them into the
database query (``PushedFilters`` in the plan) and only the selected
columns are read.  ``partition_column`` spreads a large table over
parallel range queries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FENCE_COLUMNS = ("area_id", "area_type", "last_update_time", "del_flag", "area_prop", "area_data")


def _reader(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None,
            partition_column: str | None, lower: int | None, upper: int | None,
            partitions: int | None):
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower).option("upperBound", upper)
                  .option("numPartitions", partitions))
    return reader


def read_fence_table(spark: SparkSession, url: str, table: str,
                     properties: dict[str, str] | None = None, partition_column: str | None = None,
                     lower: int | None = None, upper: int | None = None,
                     partitions: int | None = None) -> DataFrame:
    """All rows of the stored fence table (six columns)."""
    reader = _reader(spark, url, table, properties, partition_column, lower, upper, partitions)
    return reader.load().select(*[F.col(c).alias(c.lower()) for c in FENCE_COLUMNS])


def read_active_fence_rows(spark: SparkSession, url: str, table: str,
                           properties: dict[str, str] | None = None, **partitioning) -> DataFrame:
    """Fence rows with ``del_flag = 0`` (NULL excluded), filter pushed to the database."""
    return read_fence_table(spark, url, table, properties, **partitioning).where(F.col("del_flag") == 0)


def read_active_whitelist(spark: SparkSession, url: str, table: str,
                          properties: dict[str, str] | None = None, **partitioning) -> DataFrame:
    """(area_id, terminal_id) pairs with ``del_flg = 0``; duplicates kept."""
    reader = _reader(spark, url, table, properties, partitioning.get("partition_column"),
                     partitioning.get("lower"), partitioning.get("upper"), partitioning.get("partitions"))
    rows = reader.load().select(*[F.col(c).alias(c.lower()) for c in ("area_id", "terminal_id", "del_flg")])
    return rows.where(F.col("del_flg") == 0).select("area_id", "terminal_id")
