"""End-to-end batch jobs over delivered files: read text, compute, write text.

These are the production entry points: each reads log files (or merge
input files) as lines, computes in one Spark plan, writes plain
``key<TAB>value`` text that downstream jobs read, and returns the written
result read back. A job refuses to overwrite: if an output path exists, it
fails before computing anything. No temporary output is written.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from visitlens.functions.text import java_trim, tab_fields, to_long_strict
from visitlens.operators.audience import count_users, habitual_users, merge_counts
from visitlens.operators.parse import parse_clicks
from visitlens.operators.rules import RuleSet
from visitlens.operators.visits import annotated_lines, category_visits
from visitlens.plans.inputs import open_tables
from visitlens.plans.reports import DEFAULT_MIN_DAYS, audience_with_total_of_marks, category_audience, user_marks
from visitlens.session import checkpoint_root, fresh_work_path
from visitlens.sources.paths import path_exists
from visitlens.sources.text_files import read_rule_file, scan_lines
from visitlens.sources.tsv import read_pairs, read_tsv, write_lines, write_tsv

log = logging.getLogger(__name__)


def _check_outputs_free(spark: SparkSession, *paths: str) -> None:
    for path in paths:
        if path_exists(spark, path):
            raise FileExistsError(f"output path already exists: {path}")


def _check_inputs(inputs: str | Sequence[str]) -> list[str]:
    items = [inputs] if isinstance(inputs, str) else list(inputs)
    if not items or any(not p for p in items):
        raise ValueError("at least one non-empty input path is required")
    return items


def _check_partitions(partitions: int) -> None:
    if not isinstance(partitions, int) or partitions < 1:
        raise ValueError("partitions must be an integer of at least 1")


def load_rule_file(spark: SparkSession, rules_path: str) -> RuleSet:
    """Rules from a rule file; a missing or unreadable file raises."""
    return RuleSet.from_lines(read_rule_file(spark, rules_path))


def category_audience_job(
    spark: SparkSession,
    inputs: str | Sequence[str],
    rules_path: str,
    output: str,
    partitions: int,
    min_days: int = DEFAULT_MIN_DAYS,
    tz: str = "UTC",
) -> DataFrame:
    """Habitual users per category from log files; writes ``category<TAB>users`` text."""
    paths = _check_inputs(inputs)
    if not output:
        raise ValueError("an output path is required")
    _check_partitions(partitions)
    _check_outputs_free(spark, output)
    rules = load_rule_file(spark, rules_path)
    audience = category_audience(scan_lines(spark, paths), rules, min_days, tz)
    write_tsv(audience, output, "category", partitions, "users")
    return read_tsv(spark, output, "category", "users")


def user_count_job(spark: SparkSession, inputs: str | Sequence[str], output: str) -> DataFrame:
    """Exact distinct users of the log files; writes the total as one text line."""
    paths = _check_inputs(inputs)
    _check_outputs_free(spark, output)
    total = count_users(parse_clicks(scan_lines(spark, paths), keep=()))
    write_lines(total.select(F.col("users").cast("string").alias("line")).coalesce(1), output)
    return spark.read.text(output).select(F.col("value").cast("bigint").alias("users"))


def count_merge_job(spark: SparkSession, inputs: str | Sequence[str], output: str, partitions: int) -> DataFrame:
    """Sum pair lines and bare totals per key; writes ``key<TAB>count`` text.

    Unusable lines are dropped and their number is logged. It is counted by an
    observation on the same pass that writes, so the input is read once.
    """
    paths = _check_inputs(inputs)
    _check_partitions(partitions)
    _check_outputs_free(spark, output)
    lines = scan_lines(spark, paths)
    fields = tab_fields(java_trim(F.col("line")))
    usable = (F.size(fields) == 2) | ((F.size(fields) == 1) & to_long_strict(F.get(fields, 0)).isNotNull())
    seen = Observation("merge_input")
    observed = lines.observe(
        seen, F.count(F.lit(1)).alias("lines"), F.count_if(~usable).alias("unusable")
    )
    write_tsv(merge_counts(observed), output, "category", partitions, "users")
    metrics = seen.get
    log.warning("count merge read %s lines and dropped %s unusable ones", metrics["lines"], metrics["unusable"])
    return read_tsv(spark, output, "category", "users")


def export_habitual_users(visits: DataFrame, output: str, min_days: int = DEFAULT_MIN_DAYS) -> None:
    """Write the habitual ``category<TAB>uid`` pairs, one line per pair; fails if ``output`` exists."""
    pairs = habitual_users(visits, min_days)
    write_lines(pairs.select(F.concat_ws("\t", "category", "uid").alias("line")), output)


def audience_with_total_job(
    spark: SparkSession,
    inputs: str | Sequence[str],
    rules_path: str,
    output: str,
    partitions: int,
    min_days: int = DEFAULT_MIN_DAYS,
    tz: str = "UTC",
) -> DataFrame:
    """Audience, user count and count merge on one log, in three published outputs under ``output``.

    ``output/habitual_pairs`` holds ``category<TAB>uid`` lines, ``output/user_total``
    the distinct-user total as a bare integer line, and ``output/merged_counts``
    category audiences plus the ``AllUIDCount`` total. The log is read once.
    """
    paths = _check_inputs(inputs)
    _check_partitions(partitions)
    _check_outputs_free(spark, output)
    pairs_path, total_path, merged_path = (f"{output}/{n}" for n in ("habitual_pairs", "user_total", "merged_counts"))
    rules = load_rule_file(spark, rules_path)
    checkpoint_root(spark)
    marks = user_marks(scan_lines(spark, paths), rules, tz).checkpoint(eager=True)
    export_habitual_users(marks.where("is_visit"), pairs_path, min_days)
    total = marks.agg(F.count_distinct("uid").cast("string").alias("line"))
    write_lines(total, total_path)
    write_tsv(audience_with_total_of_marks(marks, min_days), merged_path, "category", partitions, "users")
    return read_tsv(spark, merged_path, "category", "users")


def ingest_click_lines(click_lines: DataFrame, rule_set: RuleSet, output: str, tz: str = "UTC") -> None:
    """Write the typed, classified click table and the quarantine of short lines in one pass.

    The table at ``output`` is partitioned by ``status``: ``status=parsed`` holds
    the typed clicks, ``status=quarantined`` the lines with fewer than four
    fields as ``file_name, byte_offset, line, reason``. Readers prune to the
    partition they need; the input is read once.
    """
    annotated = annotated_lines(click_lines, rule_set, tz)
    parsed = F.col("n_fields") >= 4
    typed = annotated.select(
        "file_name",
        "byte_offset",
        *[F.when(parsed, F.col(c)).alias(c) for c in ("uid", "url", "referrer", "ts_raw", "title", "host", "ts_seconds", "day", "category", "match_kind")],
        F.when(~parsed, F.col("line")).alias("line"),
        F.when(~parsed, F.lit("short_line")).alias("reason"),
        F.when(parsed, F.lit("parsed")).otherwise(F.lit("quarantined")).alias("status"),
    )
    typed.write.mode("errorifexists").partitionBy("status").parquet(output)


TYPED_COLUMNS = (
    "file_name", "byte_offset", "uid", "url", "referrer", "ts_raw", "title",
    "host", "ts_seconds", "day", "category", "match_kind",
)


def read_ingested(spark: SparkSession, output: str) -> tuple[DataFrame, DataFrame]:
    """The typed clicks and the quarantine written by ``ingest_click_lines``."""
    table = spark.read.parquet(output)
    clicks = table.where(F.col("status") == "parsed").select(*TYPED_COLUMNS)
    quarantine = table.where(F.col("status") == "quarantined").select("file_name", "byte_offset", "line", "reason")
    return clicks, quarantine


# ---- runs over a folder of tables ---------------------------------------------------------


def run_write_tsv(spark: SparkSession, tables_dir: str, partitions: int = 4) -> DataFrame:
    """Category audience written as text under the shared work folder, returned as the lines read back."""
    t = open_tables(spark, tables_dir)
    output = fresh_work_path(spark, "audience-tsv")
    write_tsv(category_audience(t.clicks(), t.rules()), output, "category", partitions, "users")
    return spark.read.text(output, lineSep="\n").select(F.col("value").alias("line"))


def run_habitual_users_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    output = fresh_work_path(spark, "habitual-pairs")
    export_habitual_users(category_visits(t.clicks(), t.rules()), output)
    return read_pairs(spark, output, "category", "uid")


def run_ingest_click_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    output = fresh_work_path(spark, "ingested-clicks")
    ingest_click_lines(t.clicks(), t.rules(), output)
    clicks, _ = read_ingested(spark, output)
    return clicks

