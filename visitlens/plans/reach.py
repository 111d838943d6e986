"""Reach over any range of days from small daily summaries.

A summary is a sketch of a category's distinct users on one day. It takes the
same few kilobytes however many users there are, and sketches of several days
combine to that of the whole range, with nobody counted twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from visitlens.operators.rules import RuleSet
from visitlens.operators.visits import category_visits
from visitlens.plans.inputs import open_tables
from visitlens.session import fresh_work_path
from visitlens.sources.versions import VersionedTable

# 2^14 registers: a standard error of 0.8 %, in at most 8 KB (16 KB once ranges are combined).
PRECISION = 14
PERIOD = (dt.date(2026, 11, 1), dt.date(2026, 11, 30))
SUMMARY_SCHEMA = "category string, day date, users binary"


class DailyReach:
    """The summaries of a click log, one row for each category and day, kept under ``root``."""

    def __init__(self, spark: SparkSession, root: str, rule_set: RuleSet, tz: str = "UTC"):
        self.table, self.rule_set, self.tz = VersionedTable(spark, root), rule_set, tz

    def add(self, click_lines: DataFrame) -> None:
        """Add a delivery. Only its own lines are read; adding it again changes nothing."""
        visits = category_visits(click_lines, self.rule_set, self.tz)
        fresh = visits.groupBy("category", "day").agg(F.hll_sketch_agg("uid", F.lit(PRECISION)).alias("users"))
        stored = self.table.read(SUMMARY_SCHEMA)
        if stored is not None:
            fresh = fresh.union(stored).groupBy("category", "day").agg(F.hll_union_agg("users").alias("users"))
        # A category has one row a day, so all summaries of a year take some megabytes.
        fresh.coalesce(1).write.parquet(self.table.next_path())

    def reach(self, first_day: dt.date, last_day: dt.date) -> DataFrame:
        """``(category, from_day, to_day, users_estimate)`` for every range within the period that has a visit."""
        summaries = self.table.read(SUMMARY_SCHEMA).where(F.col("day").between(first_day, last_day))
        days = F.sequence(F.lit(first_day), F.lit(last_day))
        calendar = summaries.select("category").distinct().select("category", F.explode(days).alias("day"))
        filled = calendar.join(summaries, ["category", "day"], "left")
        starts = filled.select("category", "day", "users", F.explode(F.sequence(F.lit(first_day), F.col("day"))).alias("from_day"))
        # Each range adds one day to the one before it.
        growing = Window.partitionBy("category", "from_day").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
        ranges = starts.withColumn("_all", F.hll_union_agg("users").over(growing)).withColumn("_seen", F.count("users").over(growing))
        estimate = F.hll_sketch_estimate("_all").cast("double").alias("users_estimate")
        return ranges.where(F.col("_seen") > 0).select("category", "from_day", F.col("day").alias("to_day"), estimate)


def run_category_reach_by_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ranges of PERIOD, from summaries that this run writes first."""
    t = open_tables(spark, tables_dir)
    summaries = DailyReach(spark, fresh_work_path(spark, "daily-reach"), t.rules())
    summaries.add(t.clicks("line"))
    return summaries.reach(*PERIOD)
