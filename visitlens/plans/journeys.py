"""Reports on how users move between sites, and on changes: of the rule file, and over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from visitlens.functions.urls import http_host
from visitlens.operators.classify import attach_categories
from visitlens.operators.parse import parse_clicks, with_host_and_day
from visitlens.operators.rules import RuleSet
from visitlens.operators.visits import category_visits
from visitlens.plans.inputs import open_tables
from visitlens.plans.reports import DEFAULT_MIN_DAYS

SESSION_PAUSE_SECONDS = 1800
_SECONDS_PER_SLICE = 3600


def rule_change_impact(
    click_lines: DataFrame, current: RuleSet, proposed: RuleSet, min_days: int = DEFAULT_MIN_DAYS, tz: str = "UTC"
) -> DataFrame:
    """``(category, users_before, users_after, gained, lost)``: habitual users under two rule files.

    Each click is classified by both files where it is read, so the log is
    read once.
    """
    dated = with_host_and_day(parse_clicks(click_lines, keep=()), tz=tz).where("host is not null and day is not null")
    before = attach_categories(dated.select("uid", "host", "day"), current).withColumnRenamed("category", "_before")
    both = attach_categories(before, proposed)
    sides = F.array(
        F.struct(F.col("_before").alias("category"), F.lit(False).alias("after")),
        F.struct(F.col("category"), F.lit(True).alias("after")),
    )
    marks = both.select("uid", "day", F.inline(sides)).where(F.col("category").isNotNull())
    days = marks.groupBy("uid", "category", "after").agg(F.count_distinct("day").alias("days"))
    users = (
        days.where(F.col("days") >= min_days)
        .groupBy("uid", "category")
        .agg(F.bool_or(~F.col("after")).alias("had"), F.bool_or("after").alias("has"))
    )
    return users.groupBy("category").agg(
        F.count_if("had").alias("users_before"),
        F.count_if("has").alias("users_after"),
        F.count_if(F.col("has") & ~F.col("had")).alias("gained"),
        F.count_if(F.col("had") & ~F.col("has")).alias("lost"),
    )


def habitual_users_by_file_date(
    click_lines: DataFrame, rule_set: RuleSet, min_days: int = DEFAULT_MIN_DAYS, window_days: int = 7, tz: str = "UTC"
) -> DataFrame:
    """``(file_date, category, users)``: habitual users over the files of the days up to each delivery date.

    Clicks are reduced to distinct days of each user and delivery date before
    they are counted toward the windows they belong to.
    """
    dates = click_lines.select(F.to_date("file_time").alias("file_date")).distinct()
    visits = category_visits(click_lines, rule_set, tz, extra=("file_time",))
    days = visits.select("uid", "category", "day", F.to_date("file_time").alias("_date")).distinct()
    window = F.explode(F.sequence(F.col("_date"), F.date_add("_date", window_days - 1))).alias("file_date")
    counted = days.select("uid", "category", "day", window).join(dates, "file_date")
    users = counted.groupBy("file_date", "category", "uid").agg(F.count_distinct("day").alias("days"))
    return users.where(F.col("days") >= min_days).groupBy("file_date", "category").agg(F.count(F.lit(1)).alias("users"))


def browsing_sessions(click_lines: DataFrame, rule_set: RuleSet, pause: int = SESSION_PAUSE_SECONDS) -> DataFrame:
    """``(uid, session_start, session_end, clicks, categories)``, split where a user pauses for longer than ``pause`` seconds.

    Clicks are first joined to pieces inside each hour, then the few pieces of
    a user to sessions: a user id shared by very many people fills many tasks
    instead of one.
    """
    clicks = with_host_and_day(parse_clicks(click_lines, keep=())).where(F.col("ts_seconds").isNotNull())
    clicks = attach_categories(clicks.select("uid", "host", "ts_seconds"), rule_set)
    moments = clicks.groupBy("uid", F.col("ts_seconds").alias("first")).agg(
        F.count(F.lit(1)).alias("clicks"), F.collect_set("category").alias("categories")
    )
    moments = moments.select("*", F.col("first").alias("last"), F.floor(F.col("first") / _SECONDS_PER_SLICE).alias("_slice"))
    pieces = _joined_up(moments, ["uid", "_slice"], pause)
    return _joined_up(pieces, ["uid"], pause).select(
        "uid",
        F.timestamp_seconds("first").alias("session_start"),
        F.timestamp_seconds("last").alias("session_end"),
        "clicks",
        F.sort_array("categories").alias("categories"),
    )


def _joined_up(pieces: DataFrame, keys: list[str], pause: int) -> DataFrame:
    """Pieces of the same keys put together unless more than ``pause`` seconds lie between them."""
    order = Window.partitionBy(*keys).orderBy("first")
    starts = F.coalesce(F.col("first") - F.lag("last").over(order) > pause, F.lit(True))
    numbered = pieces.withColumn("_starts", starts.cast("int")).withColumn("_number", F.sum("_starts").over(order))
    return numbered.groupBy(*keys, "_number").agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.sum("clicks").cast("bigint").alias("clicks"),
        F.array_distinct(F.flatten(F.collect_set("categories"))).alias("categories"),
    )


def category_referrals(click_lines: DataFrame, rule_set: RuleSet, tz: str = "UTC") -> DataFrame:
    """``(from_category, to_category, visits, users)`` by the category of the page each visit came from."""
    visits = category_visits(click_lines, rule_set, tz, extra=("referrer",))
    moves = visits.select("uid", F.col("category").alias("to_category"), http_host(F.col("referrer")).alias("host"))
    known = attach_categories(moves.where(F.col("host").isNotNull()), rule_set).where(F.col("category").isNotNull())
    return known.groupBy(F.col("category").alias("from_category"), "to_category").agg(
        F.count(F.lit(1)).alias("visits"), F.count_distinct("uid").alias("users")
    )


def search_term(referrer: Column) -> Column:
    """The value of the parameter ``q`` of a search page's URL, decoded; null if there is none or it is damaged."""
    query = F.regexp_extract(referrer, r"^https?://[^?]*\?([^#]*)", 1)
    value = F.substring(F.get(F.filter(F.split(query, "&"), lambda part: part.startswith("q=")), 0), 3, 1 << 30)
    # Bytes that are no UTF-8 decode to U+FFFD; where the term itself holds that character, a letter takes its place.
    replaced = F.try_url_decode(F.regexp_replace(value, "(?i)%EF%BF%BD|\\x{FFFD}", "x")).contains("�")
    usable = ~value.rlike("%(?![0-9A-Fa-f]{2})") & ~replaced & (value != "")
    return F.when(usable, F.try_url_decode(value))


def search_term_categories(click_lines: DataFrame, rule_set: RuleSet, tz: str = "UTC") -> DataFrame:
    """``(term, category, visits, users, share)``: what people click after searching for a term."""
    visits = category_visits(click_lines, rule_set, tz, extra=("referrer",))
    found = visits.select("uid", "category", search_term(F.col("referrer")).alias("term")).where(F.col("term").isNotNull())
    counts = found.groupBy("term", "category").agg(
        F.count(F.lit(1)).alias("visits"), F.count_distinct("uid").alias("users")
    )
    return counts.withColumn("share", F.col("visits") / F.sum("visits").over(Window.partitionBy("term")))


# ---- runs over a folder of tables ---------------------------------------------------------


def run_rule_change_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return rule_change_impact(t.clicks("line"), t.rules(), t.proposed_rules())


def run_habitual_users_by_file_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return habitual_users_by_file_date(t.clicks("file_time", "line"), t.rules())


def run_browsing_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return browsing_sessions(t.clicks("line"), t.rules())


def run_category_referrals(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return category_referrals(t.clicks("line"), t.rules())


def run_search_term_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return search_term_categories(t.clicks("line"), t.rules())
