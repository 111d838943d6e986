"""Delivery and data-quality reports over the raw log lines.

These answer "what did we receive and what did we lose": outcomes per line
and per file, file inventories, URL schemes, duplicated lines, and the input
restricted to files carrying the collector's name token.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.functions.text import last_path_component
from visitlens.functions.urls import url_scheme
from visitlens.operators.parse import parse_clicks, with_host
from visitlens.operators.rules import RuleSet
from visitlens.operators.visits import line_outcomes
from visitlens.plans.inputs import open_tables
from visitlens.plans.reports import category_audience

NAME_TOKEN = "urldatav2"
DUPLICATE_SALTS = 64


def named_file_rows(click_lines: DataFrame, token: str = NAME_TOKEN) -> DataFrame:
    """Rows of files whose last path component contains ``token`` (case-sensitive)."""
    return click_lines.where(last_path_component(F.col("file_name")).contains(token))


def rejection_summary(click_lines: DataFrame, rule_set: RuleSet, tz: str = "UTC") -> DataFrame:
    """``(outcome, lines)``: every line counted once under its outcome."""
    outcomes = line_outcomes(click_lines, rule_set, tz, keep=())
    return outcomes.groupBy("outcome").agg(F.count(F.lit(1)).alias("lines"))


def rejections_by_file(click_lines: DataFrame, rule_set: RuleSet, tz: str = "UTC") -> DataFrame:
    """``(file_name, outcome, lines)`` to find damaged deliveries."""
    outcomes = line_outcomes(click_lines, rule_set, tz, keep=("file_name",))
    return outcomes.groupBy("file_name", "outcome").agg(F.count(F.lit(1)).alias("lines"))


def file_line_counts(click_lines: DataFrame, token: str = NAME_TOKEN) -> DataFrame:
    """``(file_name, file_time, lines, bytes, named)``: one row per delivered file.

    ``bytes`` counts each line's UTF-8 bytes plus its line feed.
    """
    per_file = click_lines.groupBy("file_name").agg(
        F.min("file_time").alias("file_time"),
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.octet_length("line") + 1).cast("bigint").alias("bytes"),
    )
    return per_file.withColumn("named", last_path_component(F.col("file_name")).contains(token))


def url_scheme_counts(parsed: DataFrame) -> DataFrame:
    """``(scheme, lines, with_host)``: parsed lines per URL scheme, and how many have a host."""
    hosted = with_host(parsed.select("url"))
    return hosted.groupBy(url_scheme(F.col("url")).alias("scheme")).agg(
        F.count(F.lit(1)).alias("lines"), F.count("host").alias("with_host")
    )


def duplicate_click_lines(click_lines: DataFrame, salts: int = DUPLICATE_SALTS) -> DataFrame:
    """``(line, copies, files, same_offset)`` for line texts held by two or more rows.

    First, 64-bit hashes of the texts are counted (eight bytes per row cross
    the shuffle, pre-aggregated per task) and only rows whose hash occurs at
    least twice go on; a collision can only let a unique text through, never
    drop a repeated one, and the exact grouping below removes it again.

    The remaining rows are clustered once by ``(line, file_name, salt)``,
    where the salt is a hash of the byte offset: all copies of one position
    meet in one task, and a very common text in one file (the empty line, an
    error page) is spread over ``salts`` tasks instead of one. Counting per
    position and per (text, file, salt) needs no further shuffle; only those
    small partial rows move again, per (text, file) and then per text.
    """
    text_hash = F.xxhash64("line")
    repeated = (
        click_lines.groupBy(text_hash.alias("_h"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") >= 2)
        .select("_h")
    )
    candidates = click_lines.withColumn("_h", text_hash).join(repeated, "_h", "left_semi")
    salt = F.pmod(F.xxhash64("byte_offset"), F.lit(salts))
    clustered = candidates.select("line", "file_name", "byte_offset", salt.alias("_salt")).repartition(
        "line", "file_name", "_salt"
    )
    positions = clustered.groupBy("line", "file_name", "_salt", "byte_offset").agg(F.count(F.lit(1)).alias("_n"))
    per_slice = positions.groupBy("line", "file_name", "_salt").agg(
        F.sum("_n").alias("_rows"), F.max("_n").alias("_most")
    )
    per_file = per_slice.groupBy("line", "file_name").agg(F.sum("_rows").alias("_rows"), F.max("_most").alias("_most"))
    per_line = per_file.groupBy("line").agg(
        F.sum("_rows").cast("bigint").alias("copies"),
        F.count(F.lit(1)).alias("files"),
        (F.max("_most") > 1).alias("same_offset"),
    )
    return per_line.where(F.col("copies") >= 2)


# ---- runs over a folder of tables ---------------------------------------------------------


def run_rejection_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return rejection_summary(t.clicks("line"), t.rules())


def run_rejections_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return rejections_by_file(t.clicks("file_name", "line"), t.rules())


def run_file_line_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return file_line_counts(t.clicks("file_name", "file_time", "line"))


def run_url_scheme_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return url_scheme_counts(parse_clicks(open_tables(spark, tables_dir).clicks("line"), keep=()))


def run_duplicate_click_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_click_lines(open_tables(spark, tables_dir).clicks())


def run_scan_named_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return named_file_rows(open_tables(spark, tables_dir).clicks())


def run_category_audience_named_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return category_audience(named_file_rows(t.clicks()), t.rules())
