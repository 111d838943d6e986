"""Users who browse like a category's habitual audience without being part of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.operators.audience import habitual_users
from visitlens.operators.parse import parse_clicks, with_host
from visitlens.operators.rules import RuleSet
from visitlens.operators.visits import category_visits
from visitlens.plans.inputs import open_tables
from visitlens.plans.reports import DEFAULT_MIN_DAYS
from visitlens.session import materialized

# A user outside the audience resembles it if they score higher than this share of its own members.
PASSED_MEMBERS = 0.5


def audience_scores(pairs: DataFrame, audience: DataFrame) -> DataFrame:
    """``(category, uid, member, score)`` from distinct ``(uid, host)`` and ``(category, uid)``.

    A host speaks for a category if the category's audience visits it more
    than others do. A score adds the logarithms of these ratios over a user's
    hosts, over the root of their number, so that mere activity does not
    count. Users' own visits are left out of the ratios they are scored by.
    """
    hosts = pairs.groupBy("host").agg(F.count(F.lit(1)).alias("visitors"))
    members = audience.select("uid", "category", F.lit(1).alias("member"))
    shared = pairs.join(members, "uid").groupBy("host", "category").agg(F.count(F.lit(1)).alias("fans"))
    sizes = audience.groupBy("category").agg(F.count(F.lit(1)).alias("_size"))
    users = pairs.select("uid").distinct().count()
    # One row for each category; a host has at most one row for each of them.
    told = shared.join(hosts, "host").join(F.broadcast(sizes), "category")
    expected = F.col("visitors") * F.col("_size") / F.lit(max(users, 1))
    # Hosts that an audience visits no more than everyone else are left out before the join with all their visitors.
    told = told.where((F.col("fans") > expected) & (F.col("visitors") > 1))
    activity = pairs.groupBy("uid").agg(F.count(F.lit(1)).alias("_hosts"))
    seen = pairs.join(told, "host").join(members, ["uid", "category"], "left").withColumn("member", F.coalesce("member", F.lit(0)))
    others = (F.col("visitors") - 1) * F.col("_size") / F.lit(max(users, 1))
    ratio = F.log((F.col("fans") - F.col("member") + 1) / (others + 1))
    scores = seen.groupBy("category", "uid").agg(F.max("member").alias("member"), F.sum(ratio).alias("_sum"))
    return scores.join(activity, "uid").select("category", "uid", (F.col("member") == 1).alias("member"), (F.col("_sum") / F.sqrt("_hosts")).alias("score"))


def lookalike_audiences(
    click_lines: DataFrame, rule_set: RuleSet, min_days: int = DEFAULT_MIN_DAYS, passed_members: float = PASSED_MEMBERS
) -> DataFrame:
    """``(category, uid, score)``: users outside each habitual audience who score higher than many of its members."""
    pairs = materialized(with_host(parse_clicks(click_lines, keep=())).where("host is not null").select("uid", "host").distinct())
    audience = materialized(habitual_users(category_visits(click_lines, rule_set), min_days))
    scores = materialized(audience_scores(pairs, audience))
    limits = scores.where("member").groupBy("category").agg(F.percentile_approx("score", passed_members).alias("_limit"))
    close = scores.where(~F.col("member")).join(F.broadcast(limits), "category").where(F.col("score") > F.col("_limit"))
    return close.select("category", "uid", "score")


def run_lookalike_audiences(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return lookalike_audiences(t.clicks("line"), t.rules())
