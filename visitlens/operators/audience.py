"""Audience aggregations: active days, habitual users, user counts and count merging.

All counts are exact. Distinct counts are planned by Spark as a partial
aggregate on the distinct key before the shuffle, so a hot user (a default
cookie holding a large share of all lines) reaches the shuffle as at most one
row per (user, category, day) per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.functions.text import java_trim, tab_fields, to_long_strict

TOTAL_KEY = "AllUIDCount"


def active_days(visits: DataFrame) -> DataFrame:
    """``(uid, category, active_days)``: distinct visit days per user and category."""
    return visits.groupBy("uid", "category").agg(F.count_distinct("day").alias("active_days"))


def habitual_users(visits: DataFrame, min_days: int = 3) -> DataFrame:
    """``(category, uid)`` pairs whose user visited the category on at least ``min_days`` days."""
    if min_days < 1:
        raise ValueError("min_days must be at least 1")
    return active_days(visits).where(F.col("active_days") >= min_days).select("category", "uid")


def count_by_key(pairs: DataFrame, key: str = "category", name: str = "users") -> DataFrame:
    """Rows per key, repeats included (partial counts map-side, then one shuffle by key)."""
    return pairs.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def count_pair_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Text form of ``count_by_key``: trimmed lines with exactly two tab fields add 1 to field one."""
    fields = tab_fields(java_trim(F.col(line_col)))
    return count_by_key(
        lines.select(fields.alias("_f")).where(F.size("_f") == 2).select(F.get(F.col("_f"), 0).alias("category"))
    )


def distinct_users(parsed_clicks: DataFrame) -> DataFrame:
    """Distinct uids of all parsed lines, compared as exact strings."""
    return parsed_clicks.select("uid").distinct()


def count_users(parsed_clicks: DataFrame) -> DataFrame:
    """One row ``users``: the exact distinct uid count (0 for empty input)."""
    return parsed_clicks.agg(F.count_distinct("uid").cast("bigint").alias("users"))


def merge_weights(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``(category, weight)`` for every usable merge line; unusable lines are dropped.

    Two fields add 1 to the first field (the second is ignored, even when
    numeric). One field that is a plain signed 64-bit integer adds its value
    to ``AllUIDCount``. Everything else, three or more fields included, is dropped.
    """
    fields = tab_fields(java_trim(F.col(line_col)))
    n = F.size("_f")
    first = F.get(F.col("_f"), 0)
    total = to_long_strict(first)
    key = F.when(n == 2, first).when((n == 1) & total.isNotNull(), F.lit(TOTAL_KEY))
    weight = F.when(n == 2, F.lit(1).cast("bigint")).otherwise(total)
    return (
        lines.select(fields.alias("_f"))
        .select(key.alias("category"), weight.alias("weight"))
        .where(F.col("category").isNotNull())
    )


def merge_counts(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``(category, users)``: the summed weight per key, totals under ``AllUIDCount``."""
    return merge_weights(lines, line_col).groupBy("category").agg(F.sum("weight").cast("bigint").alias("users"))
