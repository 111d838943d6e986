"""Tables that are replaced as a whole: each version in its own folder, the latest finished one counts.

A job that stops while it writes leaves an unfinished version, which readers
pass over; so there is always one whole table to read. Old versions stay
until they are cleared by whoever keeps the folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from visitlens.sources.paths import path_exists


class VersionedTable:
    """The versions of one table under ``root``. Only one job at a time may write to it."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _numbers(self) -> list[int]:
        """Numbers of the versions begun, finished or not."""
        if not path_exists(self.spark, self.root):
            return []
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.root)
        files = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
        names = [status.getPath().getName() for status in files]
        return sorted(int(name.removeprefix("version=")) for name in names if name.startswith("version="))

    def latest(self) -> str | None:
        """Folder of the latest finished version."""
        paths = [f"{self.root}/version={n}" for n in reversed(self._numbers())]
        return next((path for path in paths if path_exists(self.spark, f"{path}/_SUCCESS")), None)

    def read(self, schema: str | None = None) -> DataFrame | None:
        """The latest finished version, or None before the first one."""
        path = self.latest()
        if path is None:
            return None
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(path)

    def next_path(self) -> str:
        """Folder for the next version: write it there with Spark, and it counts once it is finished."""
        return f"{self.root}/version={max(self._numbers(), default=0) + 1}"
