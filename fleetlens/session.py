"""Session helpers: a configured SparkSession and shared work folders."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

_made: ContextVar[list[str] | None] = ContextVar("_made", default=None)


def build_session(
    master: str | None = None,
    app_name: str = "fleetlens",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on.

    UTC session time, AQE with skew-join splitting, and no web UI.
    ``master`` and ``shuffle_partitions`` are left to the cluster manager
    when not given.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Remove checkpoint files once their DataFrames are garbage collected.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir).
    Only a local-mode session without that setting gets a fresh folder of
    its own, as tests do; a cluster session without it is an error, since
    a machine-local folder is not visible to other executors.
    """
    context = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if base:
        if not context.getCheckpointDir():
            context.setCheckpointDir(base)
        return base.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        base = tempfile.mkdtemp(prefix="fleetlens-")
        spark.conf.set("spark.checkpoint.dir", base)
        spark.sparkContext.setCheckpointDir(base)
        return base
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder shared by all executors")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared folder."""
    path = os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def materialize(df, name: str):
    """Write ``df`` as a parquet table in the shared folder and read it back.

    Cuts the lineage in one job: later plans read the compact written rows
    instead of recomputing ``df``, and a lost executor only costs a re-read.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    made = _made.get()
    if made is not None:
        made.append(path)
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def tables_made() -> Iterator[list[str]]:
    """Lists the folders that ``materialize`` writes inside the block, for ``drop_tables``.

    A job that runs for months would otherwise leave some behind in every batch.
    """
    token = _made.set([])
    try:
        yield _made.get()
    finally:
        _made.reset(token)


def drop_tables(spark: SparkSession, made: Iterable[str]) -> None:
    """Delete tables listed by ``tables_made`` that nothing reads any more."""
    context = spark.sparkContext
    for folder in made:
        path = context._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
