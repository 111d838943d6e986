"""Readers for the three raw inputs when they are kept as Parquet tables.

``click_lines(file_name, byte_offset, file_time, line)`` holds one row per
physical log line, ``host_rules(line_no, line)`` one row per rule-file line
and ``merge_lines(file_name, line)`` one row per count-merge input line.
Each reader selects only the columns asked for, so the Parquet scan prunes
the rest (the ``line`` text is by far the widest column).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CLICK_LINES = "click_lines"
HOST_RULES = "host_rules"
MERGE_LINES = "merge_lines"
PROPOSED_RULES = "proposed_rules"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


# Declared column types of the three inputs. Reading with a declared schema
# skips the footer-sampling job Spark would otherwise run to infer it.
SCHEMAS = {
    CLICK_LINES: "file_name string, byte_offset bigint, file_time timestamp, line string",
    HOST_RULES: "line_no bigint, line string",
    PROPOSED_RULES: "line_no bigint, line string",
    MERGE_LINES: "file_name string, line string",
}


def read_table(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    df = reader.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df


def click_lines(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """The click log; defaults to the columns every log query needs."""
    cols = columns or ("file_name", "byte_offset", "line")
    return read_table(spark, tables_dir, CLICK_LINES, *cols)


def host_rule_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rule file as ``(line_no, line)`` rows."""
    return read_table(spark, tables_dir, HOST_RULES, "line_no", "line")


def merge_lines(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    cols = columns or ("file_name", "line")
    return read_table(spark, tables_dir, MERGE_LINES, *cols)
