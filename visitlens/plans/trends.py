"""How categories gain and lose traffic and users over time."""

from __future__ import annotations

import datetime as dt
from math import log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from visitlens.operators.visits import category_visits
from visitlens.plans.inputs import open_tables
from visitlens.session import workers_find_package

PERIOD = (dt.date(2026, 11, 1), dt.date(2026, 11, 30))
QUIET_DAYS = 7
SHORTEST_STRETCH = 7


def category_survival(visits: DataFrame, first_day: dt.date, last_day: dt.date, quiet_days: int = QUIET_DAYS) -> DataFrame:
    """``(category, days, at_risk, stopped, survival)``: how many users still visit a category after so many days.

    A user's lifetime runs from the first to the last visit day in the
    period. It has ended if ``quiet_days`` days without a visit follow before
    the period ends; the others only tell that it is no shorter (Kaplan-Meier).
    """
    within = visits.where(F.col("day").between(first_day, last_day))
    users = within.groupBy("uid", "category").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    has_stopped = F.date_diff(F.lit(last_day), F.col("last")) >= quiet_days
    lifetimes = users.groupBy("category", F.date_diff("last", "first").cast("bigint").alias("days")).agg(
        F.count(F.lit(1)).alias("pairs"), F.count_if(has_stopped).alias("stopped")
    )
    # At most one row for each category and day of the period.
    longer = Window.partitionBy("category").orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, 0)
    shorter = Window.partitionBy("category").orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    counted = lifetimes.withColumn("at_risk", F.sum("pairs").over(longer))
    left = F.product(1 - F.col("stopped") / F.col("at_risk")).over(shorter)
    return counted.select("category", "days", "at_risk", "stopped", left.alias("survival"))


def stretches(values: np.ndarray, shortest: int) -> list[int]:
    """First days of the stretches that ``values`` falls into at the least cost.

    The cost adds squared differences from each stretch's mean, and for every
    break 2 ln(n) times the noise, half the mean squared step from one value
    to the next. Equal costs: fewest breaks, then the earliest.
    """
    n = len(values)
    sums, squares = (np.concatenate([[0.0], np.cumsum(values**k)]) for k in (1, 2))
    penalty = 2 * log(n) * float(np.mean(np.diff(values) ** 2)) / 2 if n > 1 else 0.0
    spread = lambda a, b: max(squares[b] - squares[a] - (sums[b] - sums[a]) ** 2 / (b - a), 0.0)
    slack = 1e-9 * max(float(squares[-1]), 1e-9)
    best: dict[int, tuple[float, int, list[int]]] = {0: (-penalty, -1, [])}
    for end in range(min(shortest, n), n + 1):
        found = None
        for start in [s for s in best if s == 0 or end - s >= shortest]:
            cost, breaks, starts = best[start]
            way = (cost + penalty + spread(start, end), breaks + 1, [*starts, start])
            if found is None or way[0] < found[0] - slack or (way[0] <= found[0] + slack and way[1:] < found[1:]):
                found = way
        best[end] = found
    return best[n][2]


def category_traffic_breaks(
    visits: DataFrame, first_day: dt.date, last_day: dt.date, shortest: int = SHORTEST_STRETCH
) -> DataFrame:
    """``(category, from_day, to_day, visits_per_day, change)``: stretches of days with a steady level of traffic.

    Levels are compared on a logarithmic scale after taking out what is usual
    for each weekday. ``change`` is the relative step from the stretch before.
    Spark counts the visits; what is left for each category is one number a day.
    """
    within = visits.where(F.col("day").between(first_day, last_day))
    daily = within.groupBy("category", "day").agg(F.count(F.lit(1)).alias("visits"))
    length = (last_day - first_day).days + 1

    def cut(days: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros(length)
        counts[[(day - first_day).days for day in days["day"]]] = days["visits"]
        level = np.log1p(counts)
        weekday = np.arange(length) % 7
        usual = np.bincount(weekday, level) / np.maximum(np.bincount(weekday), 1)
        level = level - usual[weekday]
        starts = stretches(level, shortest)
        bounds = list(zip(starts, [*starts[1:], length]))
        means = np.array([level[a:b].mean() for a, b in bounds])
        return pd.DataFrame(
            {
                "category": days["category"].iloc[0],
                "from_day": [first_day + dt.timedelta(days=a) for a, _ in bounds],
                "to_day": [first_day + dt.timedelta(days=b - 1) for _, b in bounds],
                "visits_per_day": [counts[a:b].mean() for a, b in bounds],
                "change": [None, *np.expm1(np.diff(means))],
            }
        )

    workers_find_package(visits.sparkSession)
    schema = "category string, from_day date, to_day date, visits_per_day double, change double"
    return daily.groupBy("category").applyInPandas(cut, schema)


def run_category_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return category_survival(category_visits(t.clicks("line"), t.rules()), *PERIOD)


def run_category_traffic_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return category_traffic_breaks(category_visits(t.clicks("line"), t.rules()), *PERIOD)
