"""Tab-separated text outputs in the ``key<TAB>value`` form downstream jobs read.

The text writer is used rather than CSV, which would quote a value holding a
quote character; keys are written verbatim.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_tsv(df: DataFrame, path: str, key: str, partitions: int, value: str | None = None) -> None:
    """Write ``key<TAB>value`` lines, hash-partitioned by key into at most ``partitions`` files.

    Every key lands in exactly one file and lines are sorted by key (binary
    order) inside each file. The write fails if ``path`` already exists.
    """
    if partitions < 1:
        raise ValueError("partitions must be at least 1")
    cols = [c for c in df.columns if c != key]
    value_col = value or (cols[0] if len(cols) == 1 else None)
    if value_col is None:
        raise ValueError("name the value column when the table has more than two columns")
    lines = (
        df.select(F.col(key).alias("_key"), F.col(value_col).cast("string").alias("_value"))
        .repartition(partitions, "_key")
        .sortWithinPartitions("_key")
        .select(F.concat_ws("\t", "_key", "_value").alias("value"))
    )
    lines.write.mode("errorifexists").text(path)


def write_lines(df: DataFrame, path: str, column: str = "line") -> None:
    """Write one text line per row; fails if ``path`` already exists."""
    df.select(F.col(column).alias("value")).write.mode("errorifexists").text(path)


def read_tsv(spark: SparkSession, path: str, key: str = "category", value: str = "users") -> DataFrame:
    """Read ``key<TAB>count`` lines back, splitting at the first tab."""
    raw = spark.read.text(path, lineSep="\n")
    return raw.select(
        F.substring_index("value", "\t", 1).alias(key),
        F.substring(F.col("value"), F.instr("value", "\t") + 1, 1 << 30).cast("bigint").alias(value),
    )


def read_pairs(spark: SparkSession, path: str, first: str = "category", second: str = "uid") -> DataFrame:
    """Read ``a<TAB>b`` lines back as two string columns, split at the first tab."""
    raw = spark.read.text(path, lineSep="\n")
    return raw.select(
        F.substring_index("value", "\t", 1).alias(first),
        F.substring(F.col("value"), F.instr("value", "\t") + 1, 1 << 30).alias(second),
    )
