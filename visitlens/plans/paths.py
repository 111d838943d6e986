"""The order in which users visit categories: frequent paths within sessions, and what leads to a target.

A user id may be shared by very many people, so nothing here gathers all
clicks of a user. They are cut into hours first; an hour holds no more than
one entry for each second and category.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from visitlens.operators.classify import attach_categories
from visitlens.operators.parse import parse_clicks, with_host_and_day
from visitlens.operators.rules import RuleSet
from visitlens.operators.visits import category_visits
from visitlens.plans.inputs import open_tables
from visitlens.plans.journeys import SESSION_PAUSE_SECONDS
from visitlens.session import materialized

# A path is frequent if at least one in so many sessions follows it.
SESSIONS_PER_PATH = 500
TARGET = "购物"
_SLICE_SECONDS = 3600
_SESSION = ["uid", "session"]


def session_moments(click_lines: DataFrame, rule_set: RuleSet, pause: int = SESSION_PAUSE_SECONDS) -> DataFrame:
    """``(uid, session, slice, ts_seconds, categories)``: what a user clicked in each second, with the session's start.

    A session ends where no click follows for ``pause`` seconds, classified or
    not. Seconds without a classified click are left out.
    """
    clicks = with_host_and_day(parse_clicks(click_lines, keep=())).where(F.col("ts_seconds").isNotNull())
    clicks = attach_categories(clicks.select("uid", "host", "ts_seconds"), rule_set)
    hour = F.floor(F.col("ts_seconds") / _SLICE_SECONDS).alias("slice")
    seconds = clicks.groupBy("uid", hour, "ts_seconds").agg(F.collect_set("category").alias("categories"))

    def group_starts(first: str, last: str, window):
        apart = F.coalesce(F.col(first) - F.lag(last).over(window) > pause, F.lit(True))
        return apart, F.max(F.when(F.col("_apart"), F.col(first))).over(window)

    in_hour, in_log = Window.partitionBy("uid", "slice").orderBy("ts_seconds"), Window.partitionBy("uid").orderBy("piece")
    apart, start = group_starts("ts_seconds", "ts_seconds", in_hour)
    seconds = materialized(seconds.withColumn("_apart", apart).withColumn("piece", start).drop("_apart"))
    # A few pieces an hour, put together to sessions.
    pieces = seconds.groupBy("uid", "slice", "piece").agg(F.max("ts_seconds").alias("_last"))
    apart, start = group_starts("piece", "_last", in_log)
    pieces = pieces.withColumn("_apart", apart).withColumn("session", start)
    placed = seconds.where(F.size("categories") > 0).join(pieces.select("uid", "slice", "piece", "session"), ["uid", "slice", "piece"])
    return placed.select(*_SESSION, "slice", "ts_seconds", "categories")


def _next_visits(moments: DataFrame, categories: list[str]) -> DataFrame:
    """For each moment of a session, when each category is visited next: ``(uid, session, ts_seconds, next)``."""
    name = lambda i: f"next_{i}"
    order = F.desc("ts_seconds")
    later = Window.partitionBy(*_SESSION, "slice").orderBy(order).rangeBetween(Window.unboundedPreceding, -1)
    visited = [F.when(F.array_contains("categories", c), F.col("ts_seconds")) for c in categories]
    inside = moments.select(*_SESSION, "slice", "ts_seconds", *[F.min(v).over(later).alias(name(i)) for i, v in enumerate(visited)])
    hours = moments.groupBy(*_SESSION, "slice").agg(*[F.min(v).alias(name(i)) for i, v in enumerate(visited)])
    after = Window.partitionBy(*_SESSION).orderBy(F.desc("slice")).rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select(*_SESSION, "slice", *[F.min(name(i)).over(after).alias(f"after_{i}") for i in range(len(categories))])
    both = inside.join(hours, [*_SESSION, "slice"])
    found = [
        F.struct(F.lit(c).alias("category"), F.coalesce(name(i), f"after_{i}").alias("ts_seconds")) for i, c in enumerate(categories)
    ]
    return both.select(*_SESSION, "ts_seconds", F.filter(F.array(*found), lambda v: v["ts_seconds"].isNotNull()).alias("next"))


def frequent_category_paths(
    click_lines: DataFrame, rule_set: RuleSet, sessions_per_path: int = SESSIONS_PER_PATH, pause: int = SESSION_PAUSE_SECONDS
) -> DataFrame:
    """``(path, sessions, share)``: the orders of two or more categories that many sessions follow.

    Other visits may lie between; each step is at a later second. For every
    session and path only the earliest way to follow it is kept. One more step
    needs one join with the next visits from there, so the work grows with
    what sessions have in common, not with their length.
    """
    moments = materialized(session_moments(click_lines, rule_set, pause))
    sessions = moments.select(*_SESSION).distinct().count()
    # As many as the rules name, at most.
    categories = sorted(r[0] for r in moments.select(F.explode("categories")).distinct().collect())
    empty = moments.sparkSession.createDataFrame([], "path array<string>, sessions bigint, share double")
    if not sessions:
        return empty
    following = materialized(_next_visits(moments, categories))
    firsts = moments.select(*_SESSION, "ts_seconds", F.explode("categories").alias("category"))
    firsts = firsts.groupBy(*_SESSION, "category").agg(F.min("ts_seconds").alias("ts_seconds"))
    reached = firsts.select(*_SESSION, F.array("category").alias("path"), "ts_seconds")
    result = empty
    while True:
        reached = materialized(reached)
        counts = reached.groupBy("path").agg(F.count(F.lit(1)).alias("sessions"))
        frequent = materialized(counts.where(F.col("sessions") * sessions_per_path >= sessions))
        if frequent.isEmpty():
            return result
        if frequent.first()["path"][1:]:
            result = result.union(frequent.withColumn("share", F.col("sessions") / F.lit(sessions)))
        onward = reached.join(frequent.select("path"), "path", "left_semi").join(following, [*_SESSION, "ts_seconds"])
        steps = onward.select(*_SESSION, "path", F.inline("next"))
        reached = steps.select(*_SESSION, F.array_append("path", F.col("category")).alias("path"), "ts_seconds")


def category_steps(visits: DataFrame, target: str) -> DataFrame:
    """``(uid, source, category)``: each step of each user's path, which ends at the first visit to ``target``.

    ``source`` is null for the first step. A step without a category ends a
    path that never reaches the target. ``visits`` needs ts_seconds.
    """
    hour = F.floor(F.col("ts_seconds") / _SLICE_SECONDS).alias("slice")
    seen = F.array_sort(F.collect_set(F.struct("ts_seconds", "category")))
    hours = visits.groupBy("uid", hour).agg(F.transform(seen, lambda v: v["category"]).alias("path"))
    at = F.array_position("path", F.lit(target)).cast("int")
    hours = hours.select("uid", "slice", F.when(at > 0, F.slice("path", 1, at)).otherwise(F.col("path")).alias("path"), (at > 0).alias("arrived"))
    order = Window.partitionBy("uid").orderBy("slice")
    hours = hours.select(
        "uid",
        "path",
        F.coalesce(F.max("arrived").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(False)).alias("over"),
        F.lag(F.element_at("path", -1)).over(order).alias("before"),
        (F.lead("slice").over(order).isNull() & ~F.col("arrived")).alias("ends"),
    ).where(~F.col("over"))
    none = F.array(F.lit(None).cast("string"))
    whole = F.concat(F.array("before"), F.col("path"), F.when(F.col("ends"), none).otherwise(F.array().cast("array<string>")))
    pairs = F.zip_with(
        F.slice(whole, F.lit(1), F.size(whole) - 1), F.slice(whole, F.lit(2), F.size(whole) - 1), lambda a, b: F.struct(a.alias("source"), b.alias("category"))
    )
    return hours.select("uid", F.inline(F.filter(pairs, lambda p: ~p["source"].eqNullSafe(p["category"]))))


def _chance(steps: np.ndarray, without: int | None = None) -> float:
    """Chance to reach the last state from the first one; steps into ``without`` lead nowhere."""
    steps = steps.copy()
    if without is not None:
        steps[:, without] = 0
    moving = steps[:-1, :-1]
    return float(np.linalg.solve(np.eye(len(moving)) - moving, steps[:-1, -1])[0])


def category_attribution(visits: DataFrame, target: str = TARGET) -> DataFrame:
    """``(category, users, removal_effect, credit)``: what share of users would not reach ``target`` without a category.

    Paths are summed up as a Markov chain. Its table of steps is as large as
    the rules have categories, squared; only that reaches the driver.
    """
    steps = materialized(category_steps(visits, target).groupBy("uid", "source", "category").agg(F.count(F.lit(1)).alias("n")))
    counts = steps.groupBy("source", "category").agg(F.sum("n")).collect()
    users = dict(map(tuple, steps.where(F.col("category").isNotNull()).groupBy("category").agg(F.count_distinct("uid")).collect()))
    others = sorted(set(users) - {target})
    place = {None: 0, **{c: i + 1 for i, c in enumerate(others)}, target: len(others) + 1}
    chain = np.zeros((len(place), len(place)))
    left = np.zeros(len(place))
    for source, category, n in counts:
        left[place[source]] += n
        if category is not None:
            chain[place[source], place[category]] += n
    chain /= np.maximum(left, 1)[:, None]
    rows = []
    if target in users:
        whole = _chance(chain)
        effects = {c: max(1 - _chance(chain, place[c]) / whole, 0.0) for c in others}
        # Where nobody visits another category before the target, rounding alone must not give credit.
        total = sum(effects.values()) if any(s is not None and c == target for s, c, _ in counts) else 0.0
        rows = [(c, users[c], effects[c], effects[c] / total if total else None) for c in others]
    return visits.sparkSession.createDataFrame(rows, "category string, users bigint, removal_effect double, credit double")


def run_frequent_category_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return frequent_category_paths(t.clicks("line"), t.rules())


def run_category_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return category_attribution(category_visits(t.clicks("line"), t.rules(), extra=("ts_seconds",)))
