"""Who comes back: the chance that a user of a category visits it again the week after."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from visitlens.operators.rules import RuleSet
from visitlens.operators.visits import category_visits
from visitlens.plans.inputs import open_tables
from visitlens.session import materialized

WEEK_START = dt.date(2026, 11, 16)
COUNTS = ["days", "days_before", "user_days", "user_categories", "user_days_before"]


def weekly_activity(visits: DataFrame, weeks: list[dt.date]) -> DataFrame:
    """One row for each (uid, category) with a visit in the seven days from each of ``weeks``.

    Columns: ``uid, category, week_start``; ``returned``: a visit in the seven
    days after; and what is known by the end of the week: days with a visit in
    it and in the week before, days since the last one, and the same of the
    user over all categories. Repeated visits of a day change nothing.
    """
    days = visits.select("uid", "category", "day").distinct()
    placed = days.withColumn("week_start", F.explode(F.array(*map(F.lit, weeks))))
    at = F.date_diff("day", "week_start")
    placed = placed.where(at.between(-7, 13))
    pairs = placed.groupBy("uid", "category", "week_start").agg(
        F.count_if(at.between(0, 6)).alias("days"),
        F.count_if(at < 0).alias("days_before"),
        (6 - F.max(F.when(at < 7, at))).alias("since_last"),
        F.bool_or(at > 6).alias("returned"),
    )
    # A user has at most one row for each category here, so no user's window is large.
    user = Window.partitionBy("uid", "week_start")
    return pairs.select(
        "*",
        F.sum("days").over(user).alias("user_days"),
        F.count_if(F.col("days") > 0).over(user).alias("user_categories"),
        F.sum("days_before").over(user).alias("user_days_before"),
    ).where("days > 0")


def _features() -> list[Column]:
    counts = [F.log1p(F.col(name)) for name in COUNTS]
    return [*counts, F.col("since_last").cast("double"), (F.col("days_before") > 0).cast("double")]


def returning_users(visits: DataFrame, week_start: dt.date) -> DataFrame:
    """``(uid, category, returned, probability)`` for every user of a category in the week from ``week_start``.

    A logistic regression learns from the week before, whose users have had
    their chance to return by the end of this one. ``returned`` tells what
    happened in the following week and plays no part in ``probability``.
    """
    activity = materialized(weekly_activity(visits, [week_start - dt.timedelta(days=7), week_start]))
    features = _features()
    past = activity.where(F.col("week_start") < F.lit(week_start)).select(
        array_to_vector(F.array(*features)).alias("features"), F.col("returned").cast("double").alias("label"), F.lit(1.0).alias("weight")
    )
    # One doubtful case of each outcome, so that short logs, or weeks in which all or none return, give no certainty.
    blank = array_to_vector(F.array(*[F.lit(0.0)] * len(features)))
    doubt = visits.sparkSession.range(2).select(blank.alias("features"), F.col("id").cast("double").alias("label"), F.lit(0.5).alias("weight"))
    model = LogisticRegression(weightCol="weight", regParam=0.001).fit(past.union(doubt))
    # The plan gets plain numbers: a model object would carry the session it was fitted in to the executors.
    margin = sum((F.lit(float(w)) * x for w, x in zip(model.coefficients, features)), F.lit(float(model.intercept)))
    scored = activity.where(F.col("week_start") == F.lit(week_start))
    return scored.select("uid", "category", "returned", (1 / (1 + F.exp(-margin))).alias("probability"))


def run_returning_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return returning_users(category_visits(t.clicks("line"), t.rules()), WEEK_START)
