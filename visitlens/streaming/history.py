"""Rows kept from every batch of a stream, readable without listing one folder for each batch."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.sources.paths import path_exists

# So many folders are merged into one.
MERGED = 16


@dataclass
class BatchHistory:
    """What each batch of a stream wrote, merged as batches go by.

    A batch writes a folder of its own. After every 16 batches their folders
    are merged into one, after every 256 the merged ones, and so on. Which
    folders hold all batches before a given one follows from its id alone: at
    most 15 for each power of 16. A batch that runs again after a failure
    writes the same folders again. Folders that were merged stay on disk but
    are never listed or read again by a batch.
    """

    path: str
    schema: str

    def _folder(self, span: int, first: int) -> str:
        return f"{self.path}/{span}_batches/from_{first}"

    def folders_before(self, batch_id: int) -> list[str]:
        """The folders that together hold the batches below ``batch_id``."""
        span = 1
        while span * MERGED <= batch_id:
            span *= MERGED
        folders, first = [], 0
        while first < batch_id:
            if first + span <= batch_id:
                folders.append(self._folder(span, first))
                first += span
            else:
                span //= MERGED
        return folders

    def _read(self, spark: SparkSession, folders: list[str]) -> DataFrame:
        # A stream may begin with batches that have nothing to write.
        written = [f for f in folders if path_exists(spark, f)]
        if not written:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(*written)

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Rows of all batches below ``batch_id``."""
        return self._read(spark, self.folders_before(batch_id))

    def of(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Rows of one batch."""
        return self._read(spark, [self._folder(1, batch_id)])

    def write(self, rows: DataFrame, batch_id: int, needed: Column | None = None) -> None:
        """Write a batch, then merge where it completes a span; merging drops rows that are no longer ``needed``."""
        rows.write.mode("overwrite").parquet(self._folder(1, batch_id))
        span = MERGED
        while (batch_id + 1) % span == 0:
            first, step = batch_id + 1 - span, span // MERGED
            parts = [self._folder(step, start) for start in range(first, first + span, step)]
            merged = self._read(rows.sparkSession, parts).where(F.lit(True) if needed is None else needed)
            merged.write.mode("overwrite").parquet(self._folder(span, first))
            span *= MERGED
