"""Batch readers of the telemetry tables with explicit schemas.

Tables are parquet files named ``<table>.parquet`` under a data folder.
Reading with the declared schema keeps column pruning and filter pushdown
intact: Catalyst sees plain column references and pushes them to the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from fleetlens.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table; known tables get their declared schema."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def table_glob(data_dir: str, name: str) -> str:
    """A glob that matches exactly the table's file.

    File streams list folders or glob patterns, not single files; this lets
    a stream replay a table stored as one file.
    """
    return os.path.join(data_dir, f"{name}.parque[t]")
