"""Rule-maintenance reports: which rules work, which collide, and which hosts need one.

The rule file is edited by hand. These reports show each effective rule's
traffic, hosts where several wildcard stems compete, exact rules that hide a
wildcard of another category, and the busiest hosts no rule classifies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.operators.classify import attach_categories, attach_exact, attach_wildcard, wildcard_candidates
from visitlens.operators.parse import parse_clicks, with_day, with_host
from visitlens.operators.rules import RuleSet
from visitlens.plans.inputs import open_tables
from visitlens.plans.insights import _ranked

TOP_HOSTS = 100


def _hosted(click_lines: DataFrame) -> DataFrame:
    return with_host(parse_clicks(click_lines, keep=())).where(F.col("host").isNotNull())


def host_lines(click_lines: DataFrame) -> DataFrame:
    """``(host, lines)``: parsed rows per distinct non-null host."""
    return _hosted(click_lines).groupBy("host").agg(F.count(F.lit(1)).alias("lines"))


def rule_usage(click_lines: DataFrame, rule_set: RuleSet, tz: str = "UTC") -> DataFrame:
    """``(is_wildcard, match_key, category, visits, users)`` for every effective rule, unused ones at 0."""
    dated = with_day(_hosted(click_lines), "ts_raw", tz).where(F.col("day").isNotNull())
    visits = attach_categories(dated, rule_set, keep_rule=True).where(F.col("category").isNotNull())
    is_wildcard = F.col("match_kind") == "wildcard"
    key = F.when(is_wildcard, F.col("stem")).otherwise(F.col("host"))
    used = visits.groupBy(is_wildcard.alias("is_wildcard"), key.alias("match_key")).agg(
        F.count(F.lit(1)).alias("visits"), F.count_distinct("uid").cast("bigint").alias("users")
    )
    rules = rule_set.resolved.select("is_wildcard", "match_key", "category")
    return rules.join(used, ["is_wildcard", "match_key"], "left").select(
        "is_wildcard",
        "match_key",
        "category",
        F.coalesce("visits", F.lit(0)).cast("bigint").alias("visits"),
        F.coalesce("users", F.lit(0)).cast("bigint").alias("users"),
    )


def wildcard_ambiguity(click_lines: DataFrame, rule_set: RuleSet) -> DataFrame:
    """``(host, stems, category, lines)``: hosts without an exact rule holding two or more stems."""
    hosts = attach_exact(host_lines(click_lines), rule_set).where(F.col("exact_category").isNull())
    candidates = wildcard_candidates(hosts.select("host", "lines"), rule_set).where(F.size("stems") >= 2)
    return candidates.select("host", "stems", F.get("categories", 0).alias("category"), "lines")


def exact_wildcard_overlap(click_lines: DataFrame, rule_set: RuleSet) -> DataFrame:
    """``(host, exact_category, wildcard_category, lines)``: exact rules overriding another category's stem."""
    hosts = attach_exact(host_lines(click_lines), rule_set).where(F.col("exact_category").isNotNull())
    both = attach_wildcard(hosts, rule_set)
    return both.where(
        F.col("wildcard_category").isNotNull() & (F.col("wildcard_category") != F.col("exact_category"))
    ).select("host", "exact_category", "wildcard_category", "lines")


def unclassified_host_ranking(click_lines: DataFrame, rule_set: RuleSet, n: int = TOP_HOSTS) -> DataFrame:
    """``(rank, host, users, lines)``: the ``n`` unclassified hosts with the most distinct users."""
    unmatched = attach_categories(_hosted(click_lines), rule_set).where(F.col("category").isNull())
    per_host = unmatched.groupBy("host").agg(
        F.count_distinct("uid").cast("bigint").alias("users"), F.count(F.lit(1)).alias("lines")
    )
    order = [F.col("users").desc(), F.col("lines").desc(), F.col("host").asc()]
    return _ranked(per_host, order, n).select("rank", "host", "users", "lines")


# ---- runs over a folder of tables ---------------------------------------------------------


def run_rule_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return rule_usage(t.clicks("line"), t.rules())


def run_wildcard_ambiguity(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return wildcard_ambiguity(t.clicks("line"), t.rules())


def run_exact_wildcard_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return exact_wildcard_overlap(t.clicks("line"), t.rules())


def run_unclassified_host_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return unclassified_host_ranking(t.clicks("line"), t.rules())
