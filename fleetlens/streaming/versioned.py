"""A table rewritten once per micro-batch, for merges without a table format.

Version ``n`` lives in ``<root>/version=<n>`` and is built only from the
newest version below ``n`` plus batch ``n``.  A batch that is replayed
after a failure therefore rebuilds exactly the same version and overwrites
it, so a merge is applied once and a stopped job resumes where its
checkpoint says.  Readers take the newest complete version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path, jvm

    def versions(self) -> list[int]:
        """Complete versions (those with a success marker), ascending."""
        fs, path, jvm = self._fs()
        if not fs.exists(path):
            return []
        found = []
        for status in fs.listStatus(path):
            name = status.getPath().getName()
            if name.startswith("version=") and fs.exists(
                    jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                found.append(int(name.split("=", 1)[1]))
        return sorted(found)

    def path(self, version: int) -> str:
        return f"{self.root}/version={version}"

    def read(self, before: int | None = None) -> DataFrame | None:
        """The newest version (below ``before`` when given), or None."""
        candidates = [v for v in self.versions() if before is None or v < before]
        if not candidates:
            return None
        return self.spark.read.parquet(self.path(candidates[-1]))

    def write(self, df: DataFrame, version: int) -> None:
        df.write.mode("overwrite").parquet(self.path(version))
