"""Sites that belong together because the same people visit them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.operators.parse import parse_clicks, with_host
from visitlens.plans.inputs import open_tables
from visitlens.session import materialized

COMMUNITIES = 64
# A round that gains less than this share of all (user, host) pairs is the last one.
LEAST_GAIN = 0.002


def _best_labels(pairs: DataFrame, side: str, other: str, labels: DataFrame) -> DataFrame:
    """``side, label, gain``: for each member of one side the label that most of its partners share beyond chance.

    ``labels`` has the partners' labels and their numbers of pairs.
    """
    sizes = labels.groupBy("label").agg(F.sum("pairs").alias("_size"))
    shared = pairs.join(labels.select(other, "label"), other).groupBy(side, "label").agg(F.count(F.lit(1)).alias("_shared"))
    # At most COMMUNITIES sizes.
    shared = shared.join(F.broadcast(sizes), "label").join(pairs.groupBy(side).agg(F.count(F.lit(1)).alias("pairs")), side)
    total = labels.agg(F.sum("pairs")).first()[0] or 1
    gain = F.col("_shared") - F.col("pairs") * F.col("_size") / F.lit(total)
    best = F.max(F.struct(gain.alias("gain"), (-F.col("label")).alias("label"))).alias("best")
    chosen = shared.groupBy(side, "pairs").agg(best)
    return chosen.select(side, "pairs", (-F.col("best.label")).alias("label"), F.col("best.gain").alias("gain"))


def site_communities(click_lines: DataFrame, communities: int = COMMUNITIES, least_gain: float = LEAST_GAIN) -> DataFrame:
    """``(host, community)``: each host with its one community, of at most ``communities``.

    Users and hosts take turns to join the community that most of their
    partners belong to, beyond what its size makes likely. Every turn is the
    best answer to the one before, so the result only gets better; it stops
    when that slows down. Where it starts follows from a hash of the hosts.
    """
    clicks = with_host(parse_clicks(click_lines, keep=())).where(F.col("host").isNotNull())
    pairs = materialized(clicks.select("uid", "host").distinct())
    start = F.pmod(F.xxhash64("host"), F.lit(communities)).alias("label")
    hosts = pairs.groupBy("host").agg(F.count(F.lit(1)).alias("pairs")).select("host", "pairs", start)
    all_pairs, before = pairs.count(), float("-inf")
    while True:
        users = materialized(_best_labels(pairs, "uid", "host", hosts))
        reached = users.agg(F.sum("gain")).first()[0] or 0.0
        if reached - before <= least_gain * all_pairs:
            return hosts.select("host", F.col("label").alias("community"))
        before = reached
        hosts = materialized(_best_labels(pairs, "host", "uid", users))


def run_site_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return site_communities(open_tables(spark, tables_dir).clicks("line"))
