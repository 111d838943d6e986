"""Streaming inputs: delivered log files picked up as they land.

Deliveries land in a folder as Parquet files of ``(file_name, byte_offset,
file_time, line)`` rows, one file per delivered log file. Spark's file
source takes new files in order of modification time, which is the delivery
time, and records what it has taken in the query's checkpoint, so a
restarted query neither skips nor repeats a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LANDED_SCHEMA = "file_name string, byte_offset bigint, file_time timestamp, line string"


def landed_click_files(spark: SparkSession, landing: str, files_per_batch: int = 16) -> DataFrame:
    """A stream of click rows from Parquet files landing under ``landing`` (any depth)."""
    if files_per_batch < 1:
        raise ValueError("files_per_batch must be at least 1")
    return (
        spark.readStream.schema(LANDED_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .parquet(landing)
    )


def landed_log_lines(spark: SparkSession, landing: str, files_per_batch: int = 16) -> DataFrame:
    """A stream of raw text log lines as ``(file_name, line)`` from files landing under ``landing``."""
    lines = (
        spark.readStream.format("text")
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .load(landing)
    )
    return lines.select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line"))
