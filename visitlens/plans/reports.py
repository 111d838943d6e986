"""Category audience reports: the habitual audience and the shares built on it.

The flagship question is "how many users visited each category on at least
three distinct days?". Its plan is one scan of the log, map-side parsing and
classification against broadcast rules, then three small shuffles: distinct
(uid, category, day), per (uid, category), and per category.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from visitlens.functions.text import evaluate_once
from visitlens.operators.audience import TOTAL_KEY, count_by_key, habitual_users
from visitlens.operators.classify import attach_categories
from visitlens.operators.parse import parse_clicks, with_host_and_day
from visitlens.operators.rules import RuleSet
from visitlens.operators.visits import category_visits
from visitlens.plans.inputs import open_tables

DEFAULT_MIN_DAYS = 3


def category_audience_of_visits(visits: DataFrame, min_days: int = DEFAULT_MIN_DAYS) -> DataFrame:
    """``(category, users)``: habitual users per category; categories without any have no row."""
    return count_by_key(habitual_users(visits, min_days), "category", "users")


def category_audience(click_lines: DataFrame, rule_set: RuleSet, min_days: int = DEFAULT_MIN_DAYS, tz: str = "UTC") -> DataFrame:
    return category_audience_of_visits(category_visits(click_lines, rule_set, tz), min_days)


def user_marks(click_lines: DataFrame, rule_set: RuleSet, tz: str) -> DataFrame:
    """Distinct ``(uid, category, day)`` over all parsed lines; category and day are null off visits.

    Both the habitual audience (rows with a category) and the distinct-user
    total (all rows) come from this one set, so the log is scanned and parsed
    once and the single shuffle that builds it is reused by both branches.
    """
    parsed = with_host_and_day(parse_clicks(click_lines, keep=()), tz=tz)
    classified = attach_categories(parsed, rule_set)
    visit = F.col("host").isNotNull() & F.col("category").isNotNull() & F.col("day").isNotNull()
    marks = classified.select(
        "uid", F.when(visit, F.col("category")).alias("category"), F.when(visit, F.col("day")).alias("day")
    ).distinct()
    # A filter on a grouping key would be pushed below the distinct and make the
    # two branches differ; testing a generated flag keeps the subtree shared.
    return evaluate_once(marks, is_visit=F.col("category").isNotNull())


def _audience_and_total(marks: DataFrame, min_days: int):
    audience = category_audience_of_visits(marks.where("is_visit"), min_days)
    total = marks.agg(F.count_distinct("uid").cast("bigint").alias("users"))
    return audience, total


def audience_with_total_of_marks(marks: DataFrame, min_days: int = DEFAULT_MIN_DAYS) -> DataFrame:
    """``audience_with_total`` from the set that ``user_marks`` builds."""
    audience, total = _audience_and_total(marks, min_days)
    rows = audience.unionByName(total.select(F.lit(TOTAL_KEY).alias("category"), "users"))
    return rows.groupBy("category").agg(F.sum("users").cast("bigint").alias("users"))


def audience_with_total(click_lines: DataFrame, rule_set: RuleSet, min_days: int = DEFAULT_MIN_DAYS, tz: str = "UTC") -> DataFrame:
    """Category audience plus an ``AllUIDCount`` row holding the distinct-user total.

    A category literally named ``AllUIDCount`` is added into that row, as the
    count merge would do.
    """
    return audience_with_total_of_marks(user_marks(click_lines, rule_set, tz), min_days)


def classified_user_total(visits: DataFrame) -> DataFrame:
    """One ``ALL`` row: distinct users with any classified, dated visit."""
    return visits.agg(F.count_distinct("uid").cast("bigint").alias("users")).select(
        F.lit("ALL").alias("category"), "users"
    )


def category_share(click_lines: DataFrame, rule_set: RuleSet, min_days: int = DEFAULT_MIN_DAYS, tz: str = "UTC") -> DataFrame:
    """Each category's habitual audience over all distinct users of the log.

    The audience rows and the one-row total come from one shared shuffle and
    are unioned; the total is then spread over the few category rows with an
    unpartitioned window (one row per category plus one).
    """
    audience, total = _audience_and_total(user_marks(click_lines, rule_set, tz), min_days)
    rows = (
        audience.withColumn("_total", F.lit(False))
        .unionByName(total.select(F.lit(None).cast("string").alias("category"), "users", F.lit(True).alias("_total")))
        .groupBy("category", "_total")
        .agg(F.sum("users").cast("bigint").alias("users"))
    )
    total_users = F.max(F.when(F.col("_total"), F.col("users"))).over(Window.partitionBy())
    return (
        rows.withColumn("total_users", total_users)
        .where(~F.col("_total"))
        .select("category", "users", "total_users", F.try_divide(F.col("users").cast("double"), F.col("total_users")).alias("share"))
    )


def click_share(visits: DataFrame) -> DataFrame:
    """Each category's share of all visit rows.

    The total is summed over the per-category rows (one per category) with an
    unpartitioned window, so the log is scanned once.
    """
    clicks = visits.groupBy("category").agg(F.count(F.lit(1)).alias("clicks"))
    total = F.sum("clicks").over(Window.partitionBy())
    return clicks.withColumn("share", F.try_divide(F.col("clicks").cast("double"), total))


def category_reach(visits: DataFrame) -> DataFrame:
    """Per category: distinct users, visit rows and distinct days, with no threshold."""
    return visits.groupBy("category").agg(
        F.count_distinct("uid").cast("bigint").alias("users"),
        F.count(F.lit(1)).alias("visits"),
        F.count_distinct("day").cast("bigint").alias("active_days"),
    )


# ---- runs over a folder of tables ---------------------------------------------------------


def run_category_audience(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return category_audience(t.clicks(), t.rules())


def run_category_audience_shanghai(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return category_audience(t.clicks(), t.rules(), tz="Asia/Shanghai")


def run_audience_with_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return audience_with_total(t.clicks(), t.rules())


def run_classified_user_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return classified_user_total(category_visits(t.clicks(), t.rules()))


def run_category_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return category_share(t.clicks(), t.rules())


def run_click_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return click_share(category_visits(t.clicks(), t.rules()))


def run_category_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return category_reach(category_visits(t.clicks(), t.rules()))
