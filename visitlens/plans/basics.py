"""Single operators run over the raw tables: parsing, classification and counting.

Each ``run_*`` function takes a session and a folder of tables and returns
the operator's result over the whole input, so every building block of the
reports can be inspected and checked on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.operators.audience import (
    active_days,
    count_pair_lines,
    count_users,
    distinct_users,
    habitual_users,
    merge_counts,
)
from visitlens.operators.classify import classify_hosts, distinct_hosts, match_exact, match_wildcard
from visitlens.operators.parse import parse_clicks, with_day, with_host
from visitlens.operators.rules import audit_rules, load_rules, resolve_rules
from visitlens.operators.visits import audit_clicks, category_visits
from visitlens.plans.inputs import open_tables


def run_parse_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_clicks(open_tables(spark, tables_dir).clicks())


def run_with_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = parse_clicks(open_tables(spark, tables_dir).clicks())
    return with_host(parsed).select("file_name", "byte_offset", "url", "host")


def run_with_day(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    parsed = parse_clicks(open_tables(spark, tables_dir).clicks())
    return with_day(parsed, "ts_raw", tz).select("file_name", "byte_offset", "ts_raw", "ts_seconds", "day")


def run_load_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_rules(open_tables(spark, tables_dir).rule_lines())


def run_resolve_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return resolve_rules(load_rules(open_tables(spark, tables_dir).rule_lines()))


def run_audit_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit_rules(open_tables(spark, tables_dir).rule_lines())


def _log_hosts(t) -> DataFrame:
    return distinct_hosts(with_host(parse_clicks(t.clicks("line"), keep=())))


def run_match_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return match_exact(_log_hosts(t), t.rules())


def run_match_wildcard(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return match_wildcard(_log_hosts(t), t.rules())


def run_classify_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return classify_hosts(_log_hosts(t), t.rules())


def run_category_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return category_visits(t.clicks(), t.rules())


def run_audit_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return audit_clicks(t.clicks(), t.rules())


def run_active_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return active_days(category_visits(t.clicks(), t.rules()))


def run_habitual_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return habitual_users(category_visits(t.clicks(), t.rules()))


def run_count_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return count_pair_lines(open_tables(spark, tables_dir).merge_lines("line"))


def run_distinct_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_users(parse_clicks(open_tables(spark, tables_dir).clicks("line"), keep=()))


def run_count_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return count_users(parse_clicks(open_tables(spark, tables_dir).clicks("line"), keep=()))


def run_merge_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merge_counts(open_tables(spark, tables_dir).merge_lines("line"))


def run_approx_count_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog++ distinct count (relative standard deviation 1%), fixed memory per task."""
    parsed = parse_clicks(open_tables(spark, tables_dir).clicks("line"), keep=())
    return parsed.agg(F.approx_count_distinct("uid", rsd=0.01).cast("double").alias("users_estimate"))
