"""Audience insights derived from classified visits: daily, weekly and per-user views.

Every report starts from ``category_visits`` (or the parsed, dated lines) and
aggregates with partial aggregation before each shuffle. Per-user groupings
are bounded by the number of categories or days a user has, never by the
size of the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from visitlens.functions.text import evaluate_once
from visitlens.operators.audience import active_days, habitual_users
from visitlens.operators.parse import parse_clicks, with_day
from visitlens.operators.visits import category_visits, dated_clicks
from visitlens.plans.inputs import open_tables
from visitlens.plans.reports import DEFAULT_MIN_DAYS

TOP_USERS = 20
MAX_THRESHOLD = 10


def _shared_triples(visits: DataFrame) -> DataFrame:
    """Distinct ``(uid, category, day)`` for reports that read it in two branches.

    The optimizer would otherwise fold a branch's own distinct step into this
    one (or push a join's inferred filter into one branch only), and the two
    branches would each scan and shuffle the log. A generated column keeps
    the distinct step intact, so its shuffle is computed once and reused. A
    parsed uid is never null, so the explicit filter changes no result.
    """
    triples = visits.where(F.col("uid").isNotNull()).select("uid", "category", "day").distinct()
    return evaluate_once(triples, _shared=F.lit(True)).drop("_shared")


def daily_category_users(visits: DataFrame) -> DataFrame:
    """``(category, day, users, visits)`` per category and day with a visit."""
    return visits.groupBy("category", "day").agg(
        F.count_distinct("uid").cast("bigint").alias("users"), F.count(F.lit(1)).alias("visits")
    )


def daily_active_users(dated: DataFrame) -> DataFrame:
    """``(day, users, lines)`` over parsed, validly dated lines, classified or not."""
    return dated.groupBy("day").agg(
        F.count_distinct("uid").cast("bigint").alias("users"), F.count(F.lit(1)).alias("lines")
    )


def audience_growth_by_day(visits: DataFrame, min_days: int = DEFAULT_MIN_DAYS) -> DataFrame:
    """``(category, day, users)``: users who reached the ``min_days`` habit on or before ``day``.

    A user qualifies on their ``min_days``-th distinct active day in the
    category. Rows exist for every day the category has a visit.
    """
    user_days = _shared_triples(visits)
    nth_day = F.row_number().over(Window.partitionBy("uid", "category").orderBy("day"))
    qualified = (
        user_days.withColumn("_n", nth_day)
        .where(F.col("_n") == min_days)
        .groupBy("category", "day")
        .agg(F.count(F.lit(1)).alias("_new"))
    )
    category_days = user_days.select("category", "day").distinct()
    running = Window.partitionBy("category").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        category_days.join(qualified, ["category", "day"], "left")
        .withColumn("users", F.sum(F.coalesce("_new", F.lit(0))).over(running).cast("bigint"))
        .select("category", "day", "users")
    )


def _category_sets(habitual: DataFrame) -> DataFrame:
    """``(cats, holders)``: each distinct sorted set of habitual categories and how many users hold it.

    Users are reduced to their category set first, so pairs are expanded per
    distinct set rather than per user.
    """
    per_user = habitual.groupBy("uid").agg(F.sort_array(F.collect_list("category")).alias("cats"))
    return per_user.groupBy("cats").agg(F.count(F.lit(1)).alias("holders"))


def category_overlap(habitual: DataFrame) -> DataFrame:
    """``(category_a, category_b, users)``: users habitual in both, ``category_a < category_b``."""
    sets = _category_sets(habitual).where(F.size("cats") >= 2)
    cats = F.col("cats")

    def pairs_from(i):
        rest = F.slice(cats, i + 2, F.size(cats) - i - 1)
        return F.transform(rest, lambda b: F.struct(F.get(cats, i).alias("a"), b.alias("b")))

    pairs = sets.select(
        F.explode(F.flatten(F.transform(F.sequence(F.lit(0), F.size(cats) - 2), pairs_from))).alias("p"), "holders"
    )
    return pairs.groupBy(F.col("p.a").alias("category_a"), F.col("p.b").alias("category_b")).agg(
        F.sum("holders").cast("bigint").alias("users")
    )


def habitual_breadth_histogram(habitual: DataFrame) -> DataFrame:
    """``(categories, users)``: how many users are habitual in exactly n categories."""
    per_user = habitual.groupBy("uid").agg(F.count(F.lit(1)).alias("categories"))
    return per_user.groupBy("categories").agg(F.count(F.lit(1)).alias("users"))


def _ranked(df: DataFrame, order: list, limit: int) -> DataFrame:
    """The first ``limit`` rows in ``order`` with a 1-based ``rank``.

    ``limit`` after ``orderBy`` plans as a per-partition top-k with one small
    merge, so only ``limit`` rows per task ever move; the window that numbers
    them sees those few rows only.
    """
    top = df.orderBy(*order).limit(limit)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def top_users_by_clicks(parsed_dated: DataFrame, n: int = TOP_USERS) -> DataFrame:
    """``(rank, uid, lines, days)``: the ``n`` uids with the most parsed lines."""
    per_user = parsed_dated.groupBy("uid").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("day").cast("bigint").alias("days")
    )
    ranked = _ranked(per_user, [F.col("lines").desc(), F.col("uid").asc()], n)
    return ranked.select("rank", "uid", "lines", "days")


def weekly_category_audience(visits: DataFrame, min_days: int = DEFAULT_MIN_DAYS) -> DataFrame:
    """``(category, week_start, users)``: users with ``min_days`` distinct days inside one ISO week."""
    weekly = visits.withColumn("week_start", F.trunc("day", "week"))
    per_user = weekly.groupBy("category", "week_start", "uid").agg(F.count_distinct("day").alias("_days"))
    return (
        per_user.where(F.col("_days") >= min_days)
        .groupBy("category", "week_start")
        .agg(F.count(F.lit(1)).alias("users"))
    )


def visits_by_match_kind(visits: DataFrame) -> DataFrame:
    """``(category, match_kind, visits, users)``."""
    return visits.groupBy("category", "match_kind").agg(
        F.count(F.lit(1)).alias("visits"), F.count_distinct("uid").cast("bigint").alias("users")
    )


def user_habit_profile(visits: DataFrame, min_days: int = DEFAULT_MIN_DAYS) -> DataFrame:
    """``(uid, categories, days, total_days)`` per habitual user; lists in category order.

    Both sides come from one distinct (uid, category, day) shuffle and are
    aggregated by uid, so the log is scanned once.
    """
    triples = _shared_triples(visits)
    habits = (
        triples.groupBy("uid", "category")
        .agg(F.count(F.lit(1)).alias("active_days"))
        .where(F.col("active_days") >= min_days)
        .groupBy("uid")
        .agg(F.sort_array(F.collect_list(F.struct("category", "active_days"))).alias("_p"))
    )
    totals = triples.groupBy("uid").agg(F.count_distinct("day").cast("bigint").alias("total_days"))
    return habits.join(totals, "uid").select(
        "uid",
        F.transform("_p", lambda x: x["category"]).alias("categories"),
        F.transform("_p", lambda x: x["active_days"]).alias("days"),
        "total_days",
    )


def active_days_histogram(visits: DataFrame) -> DataFrame:
    """``(category, active_days, users)``: users with exactly n distinct days in the category."""
    return active_days(visits).groupBy("category", "active_days").agg(F.count(F.lit(1)).alias("users"))


def audience_by_min_days(visits: DataFrame, max_threshold: int = MAX_THRESHOLD) -> DataFrame:
    """``(min_days, category, users)`` for every threshold 1..``max_threshold``.

    Built from the per-category histogram, so each threshold costs a few rows,
    not another pass over the visits.
    """
    hist = active_days_histogram(visits)
    thresholds = F.sequence(F.lit(1), F.least(F.col("active_days").cast("int"), F.lit(max_threshold)))
    return (
        hist.select(F.explode(thresholds).alias("min_days"), "category", "users")
        .groupBy("min_days", "category")
        .agg(F.sum("users").cast("bigint").alias("users"))
    )


def approx_category_reach(visits: DataFrame) -> DataFrame:
    """``(category, users_estimate)`` by HyperLogLog++ (1% relative standard deviation)."""
    return visits.groupBy("category").agg(
        F.approx_count_distinct("uid", rsd=0.01).cast("double").alias("users_estimate")
    )


def approx_active_days_quantiles(visits: DataFrame, accuracy: int = 10000) -> DataFrame:
    """``(category, pairs, p50, p90)`` of active days per user, by mergeable quantile sketches."""
    ad = active_days(visits)
    q = F.percentile_approx("active_days", [0.5, 0.9], accuracy)
    return ad.groupBy("category").agg(F.count(F.lit(1)).alias("pairs"), q.alias("_q")).select(
        "category", "pairs", F.get("_q", 0).cast("bigint").alias("p50"), F.get("_q", 1).cast("bigint").alias("p90")
    )


def _utc_date(ts) -> F.Column:
    seconds = F.unix_seconds(ts)
    return F.date_from_unix_date(((seconds - F.pmod(seconds, F.lit(86400))) / F.lit(86400)).cast("int"))


def late_click_lines(dated_with_file_time: DataFrame) -> DataFrame:
    """``(lateness_days, lines, users)``: days between the click's UTC day and its file's UTC date."""
    lateness = F.datediff(_utc_date(F.col("file_time")), F.col("day"))
    return (
        dated_with_file_time.withColumn("lateness_days", lateness.cast("int"))
        .groupBy("lateness_days")
        .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("uid").cast("bigint").alias("users"))
    )


# ---- runs over a folder of tables ---------------------------------------------------------


def _visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return category_visits(t.clicks(), t.rules())


def run_daily_category_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_category_users(_visits(spark, tables_dir))


def run_daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_active_users(dated_clicks(open_tables(spark, tables_dir).clicks("line"), keep=()))


def run_audience_growth_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audience_growth_by_day(_visits(spark, tables_dir))


def run_category_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return category_overlap(habitual_users(_visits(spark, tables_dir)))


def run_habitual_breadth_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return habitual_breadth_histogram(habitual_users(_visits(spark, tables_dir)))


def run_top_users_by_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = with_day(parse_clicks(open_tables(spark, tables_dir).clicks("line"), keep=()))
    return top_users_by_clicks(parsed)


def run_weekly_category_audience(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weekly_category_audience(_visits(spark, tables_dir))


def run_visits_by_match_kind(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visits_by_match_kind(_visits(spark, tables_dir))


def run_user_habit_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_habit_profile(_visits(spark, tables_dir))


def run_active_days_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return active_days_histogram(_visits(spark, tables_dir))


def run_audience_by_min_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audience_by_min_days(_visits(spark, tables_dir))


def run_approx_category_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_category_reach(_visits(spark, tables_dir))


def run_approx_active_days_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_active_days_quantiles(_visits(spark, tables_dir))


def run_late_click_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    clicks = open_tables(spark, tables_dir).clicks("line", "file_time")
    return late_click_lines(dated_clicks(clicks, keep=("file_time",)))


def weekly_category_retention(visits: DataFrame) -> DataFrame:
    """``(category, week_start, users, returning)``: users active in the category that ISO week,
    and how many of them are active in it again the following week.

    One row per user, category and week is left before the user's next week is
    looked up, so the log is read once and no user's rows grow beyond the
    number of weeks.
    """
    weeks = visits.select("uid", "category", F.trunc("day", "week").alias("week_start")).distinct()
    following = F.lead("week_start").over(Window.partitionBy("uid", "category").orderBy("week_start"))
    back = weeks.withColumn("_back", following == F.date_add("week_start", 7))
    return back.groupBy("category", "week_start").agg(
        F.count(F.lit(1)).alias("users"), F.count_if("_back").alias("returning")
    )


def run_weekly_category_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weekly_category_retention(_visits(spark, tables_dir))
