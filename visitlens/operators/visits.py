"""From raw log lines to classified, dated visits, and the outcome of every line.

Each line gets exactly one outcome. The checks run in this order and the first
failure names it:

1. ``short_line``: fewer than four fields after trimming;
2. ``bad_url``: the URL has no usable host;
3. ``unclassified``: no rule matches the host;
4. ``empty_timestamp``: the timestamp field is empty;
5. ``bad_timestamp``: the timestamp is not a valid epoch-seconds integer.

Lines that pass all five are ``visit`` rows. Referrer and title play no part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.operators.classify import attach_categories
from visitlens.operators.parse import MIN_FIELDS, all_lines_parsed, parse_clicks, with_day, with_host_and_day
from visitlens.operators.rules import RuleSet

OUTCOMES = ("visit", "short_line", "bad_url", "unclassified", "empty_timestamp", "bad_timestamp")

VISIT_COLUMNS = ("file_name", "byte_offset", "uid", "host", "category", "match_kind", "day")


def category_visits(click_lines: DataFrame, rule_set: RuleSet, tz: str = "UTC", extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per line with a host, a category and a valid day; repeats kept.

    ``extra`` keeps further columns (for example ``ts_seconds`` or ``file_time``).
    """
    wanted = ("file_name", "byte_offset", *extra)
    keep = tuple(dict.fromkeys(c for c in wanted if c in click_lines.columns))
    parsed = parse_clicks(click_lines, keep=keep)
    dated = with_host_and_day(parsed, tz=tz).where(F.col("host").isNotNull() & F.col("day").isNotNull())
    classified = attach_categories(dated, rule_set).where(F.col("category").isNotNull())
    columns = [c for c in VISIT_COLUMNS if c in classified.columns]
    return classified.select(*columns, *[c for c in extra if c not in VISIT_COLUMNS])


def annotated_lines(click_lines: DataFrame, rule_set: RuleSet, tz: str = "UTC", keep: tuple[str, ...] = ("file_name", "byte_offset", "line")) -> DataFrame:
    """Every input row with its parsed fields, host, ts_seconds, day, category, match_kind and outcome."""
    parsed = all_lines_parsed(click_lines, keep)
    hosted = with_host_and_day(parsed, tz=tz)
    classified = attach_categories(hosted, rule_set)
    outcome = (
        F.when(F.col("n_fields") < MIN_FIELDS, F.lit("short_line"))
        .when(F.col("host").isNull(), F.lit("bad_url"))
        .when(F.col("category").isNull(), F.lit("unclassified"))
        .when(F.col("ts_raw") == "", F.lit("empty_timestamp"))
        .when(F.col("day").isNull(), F.lit("bad_timestamp"))
        .otherwise(F.lit("visit"))
    )
    return classified.withColumn("outcome", outcome)


def line_outcomes(click_lines: DataFrame, rule_set: RuleSet, tz: str = "UTC", keep: tuple[str, ...] = ("file_name", "byte_offset", "line")) -> DataFrame:
    """``keep`` columns plus ``outcome`` for every input row."""
    return annotated_lines(click_lines, rule_set, tz, keep).select(*keep, "outcome")


def audit_clicks(click_lines: DataFrame, rule_set: RuleSet, tz: str = "UTC") -> DataFrame:
    """Every line that yields no visit, with the raw line and the first check it fails."""
    outcomes = line_outcomes(click_lines, rule_set, tz)
    return outcomes.where(F.col("outcome") != "visit").select(
        "file_name", "byte_offset", "line", F.col("outcome").alias("reason")
    )


def dated_clicks(click_lines: DataFrame, tz: str = "UTC", keep: tuple[str, ...] = ("file_name", "byte_offset")) -> DataFrame:
    """Parsed rows with a valid day, classified or not (no rules needed)."""
    return with_day(parse_clicks(click_lines, keep=keep), "ts_raw", tz).where(F.col("day").isNotNull())
