"""Audiences under the rules that were in force on the day of each click.

All versions of the rule file lie in one table: a row for each rule and
stretch of days in which it said the same. A change of the rules adds rows
and never alters what earlier clicks count as.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from visitlens.functions.text import evaluate_once
from visitlens.operators.parse import parse_clicks, with_host_and_day
from visitlens.operators.rules import EXACT_BROADCAST_LIMIT, load_rules, resolve_rules
from visitlens.plans.inputs import open_tables
from visitlens.plans.reports import DEFAULT_MIN_DAYS, category_audience_of_visits
from visitlens.session import fresh_work_path
from visitlens.sources import tables

PROPOSAL_DAY = dt.date(2026, 11, 16)
_BETWEEN = "\x00"


def rule_history(versions: Sequence[tuple[dt.date | None, DataFrame]]) -> DataFrame:
    """``(is_wildcard, match_key, category, from_day, to_day)`` of all rule files.

    Each version is the first day it is in force and its rule lines; it
    replaces the one before as a whole. A null first day means from the
    beginning, a null from_day or to_day in the result an open end.
    """
    first_days = [day for day, _ in versions]
    known = first_days[1:] if first_days[:1] == [None] else first_days
    if not versions or None in known or known != sorted(set(known)):
        raise ValueError("rule files must come in the order of their first days, and only the first may lack one")
    resolved = [resolve_rules(load_rules(lines)).withColumn("version", F.lit(i)) for i, (_, lines) in enumerate(versions)]
    rules = reduce(DataFrame.unionByName, resolved)
    # Versions in a row with the same category differ from their place in that row by a constant.
    place = F.row_number().over(Window.partitionBy("is_wildcard", "match_key", "category").orderBy("version"))
    stretches = rules.withColumn("_run", F.col("version") - place).groupBy("is_wildcard", "match_key", "category", "_run")
    days = F.array(*[F.lit(day).cast("date") for day in first_days])
    return stretches.agg(F.min("version").alias("_first"), F.max("version").alias("_last")).select(
        "is_wildcard",
        "match_key",
        "category",
        F.get(days, F.col("_first")).alias("from_day"),
        F.date_sub(F.get(days, F.col("_last") + 1), 1).alias("to_day"),
    )


def _in_force(day: Column, from_day: Column, to_day: Column) -> Column:
    return (from_day.isNull() | (day >= from_day)) & (to_day.isNull() | (day <= to_day))


@dataclass
class DatedRules:
    """A rule history, measured: exact rules to join, and wildcard rules as one value in the plan, winner first."""

    exact: DataFrame
    wildcards: list[tuple[str, str, dt.date | None, dt.date | None]]

    @classmethod
    def from_history(cls, history: DataFrame) -> DatedRules:
        exact = history.where(~F.col("is_wildcard")).select(F.col("match_key").alias("_key"), "category", "from_day", "to_day")
        if exact.count() <= EXACT_BROADCAST_LIMIT:
            exact = F.broadcast(exact)
        rows = history.where("is_wildcard").select("match_key", "category", "from_day", "to_day").collect()
        return cls(exact, sorted(map(tuple, rows), key=lambda r: (-len(r[0]), r[0])))

    def first_wildcard(self, host: Column, day: Column) -> Column:
        """Category of the winning wildcard rule of that day, else null."""
        if not self.wildcards:
            return F.lit(None).cast("string")
        stems, categories, starts, ends = zip(*self.wildcards)
        names = [F.split(F.lit(_BETWEEN.join(column)), _BETWEEN) for column in (stems, categories)]
        days = [F.split(F.lit(",".join(map(str, column))), ",") for column in (starts, ends)]
        days = [F.transform(column, lambda d: d.try_cast("date")) for column in days]
        inside = lambda rule: (F.instr(host, rule["0"]) > 0) & _in_force(day, rule["2"], rule["3"])
        return F.get(F.filter(F.arrays_zip(*names, *days), inside), 0)["1"]


def dated_visits(click_lines: DataFrame, rules: DatedRules, tz: str = "UTC") -> DataFrame:
    """``(uid, host, day, category)`` of every click that the rules of its day classify; repeats kept.

    A host has at most one exact rule on any day, so the join never multiplies
    clicks. They are classified where they are read.
    """
    clicks = with_host_and_day(parse_clicks(click_lines, keep=()), tz=tz).select("uid", "host", "day")
    clicks = clicks.where(F.col("host").isNotNull() & F.col("day").isNotNull())
    exact = rules.exact
    holds = (clicks["host"] == exact["_key"]) & _in_force(clicks["day"], exact["from_day"], exact["to_day"])
    found = clicks.join(exact, holds, "left").select("uid", "host", "day", F.col("category").alias("_exact"))
    wildcard = F.when(F.col("_exact").isNull(), rules.first_wildcard(F.col("host"), F.col("day")))
    found = evaluate_once(found, category=F.coalesce(F.col("_exact"), wildcard))
    return found.where(F.col("category").isNotNull()).select("uid", "host", "day", "category")


def audience_with_dated_rules(
    click_lines: DataFrame, rules: DatedRules, min_days: int = DEFAULT_MIN_DAYS, tz: str = "UTC"
) -> DataFrame:
    """``(category, users)``: habitual users, each click counted under the rules of its own day."""
    return category_audience_of_visits(dated_visits(click_lines, rules, tz), min_days)


def run_audience_with_dated_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The present rules up to PROPOSAL_DAY, the proposed ones from then on."""
    t = open_tables(spark, tables_dir)
    proposed = tables.read_table(spark, tables_dir, tables.PROPOSED_RULES)
    path = fresh_work_path(spark, "rule-history")
    rule_history([(None, t.rule_lines()), (PROPOSAL_DAY, proposed)]).write.parquet(path)
    return audience_with_dated_rules(t.clicks("line"), DatedRules.from_history(spark.read.parquet(path)))
