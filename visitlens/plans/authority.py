"""Which sites matter: hosts scored by the click paths that lead to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.functions.urls import http_host
from visitlens.operators.parse import parse_clicks, with_host
from visitlens.plans.inputs import open_tables
from visitlens.session import materialized

# Share of a host's score that it passes on along its links.
DAMPING = 0.85
# Largest relative error of a score.
PRECISION = 0.005


def host_links(click_lines: DataFrame) -> DataFrame:
    """``(source, host, users)``: distinct users who went from one host to another.

    One side is null where a click has no usable referrer, or leads to no
    usable host; the other is still a host of the log.
    """
    clicks = with_host(parse_clicks(click_lines, keep=())).select("uid", http_host(F.col("referrer")).alias("source"), "host")
    seen = clicks.where(F.col("source").isNotNull() | F.col("host").isNotNull())
    return seen.groupBy("source", "host").agg(F.count_distinct("uid").alias("users"))


def host_authority(click_lines: DataFrame, damping: float = DAMPING, precision: float = PRECISION) -> DataFrame:
    """``(host, score)``: PageRank over referrers, a link weighing as much as it has users; scores sum to 1.

    Links inside one host do not count. Hosts that lead nowhere pass their
    score to all hosts alike. That only scales all scores by the same factor,
    so the passes leave it out and the end result is scaled instead.

    The log is read once; each pass joins the scores to the links between
    hosts. If no score moves by more than a part of what every host has
    anyway, all are within that part of the solution; then the passes end.
    """
    links = materialized(host_links(click_lines))
    hosts = links.select(F.explode(F.array("source", "host")).alias("host")).where(F.col("host").isNotNull()).distinct()
    between = links.where("source <> host")
    leaving = between.groupBy("source").agg(F.sum("users").alias("_all"))
    shares = materialized(between.join(leaving, "source").select("source", "host", (F.col("users") / F.col("_all")).alias("share")))
    scores = materialized(hosts.select("host", F.lit(1.0).alias("score")))
    while True:
        passed = shares.join(scores.select(F.col("host").alias("source"), "score"), "source")
        received = passed.groupBy("host").agg(F.sum(F.col("share") * F.col("score")).alias("_received"))
        score = 1 + damping * F.coalesce("_received", F.lit(0.0))
        moved = scores.join(received, "host", "left").select("host", score.alias("score"), F.abs(score - F.col("score")).alias("_moved"))
        moved = materialized(moved)
        total, largest = moved.agg(F.sum("score"), F.max("_moved")).first()
        scores = moved.select("host", "score")
        if largest is None or largest <= precision / 2:
            return scores.select("host", (F.col("score") / F.lit(total)).alias("score"))


def run_host_authority(spark: SparkSession, tables_dir: str) -> DataFrame:
    return host_authority(open_tables(spark, tables_dir).clicks("line"))
