"""Host classification: exact rule first, then the winning wildcard stem.

Exact rules are broadcast and joined on the host (beyond a measured size the
planner chooses the join). Wildcard stems are one array, searched on each row
that no exact rule matched. Clicks are classified where they are read, with
no shuffle of the log, however skewed its hosts are.

A stem matches anywhere inside the host, case-sensitively. Among matching
stems the longest wins, ties going to the smaller stem in binary order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.functions.text import evaluate_once
from visitlens.operators.rules import RuleSet


def attach_exact(df: DataFrame, rule_set: RuleSet, host_col: str = "host") -> DataFrame:
    """Add ``exact_category``: the category of the exact rule equal to the host, else null."""
    exact = rule_set.exact().select(F.col("match_key").alias("_exact_key"), F.col("category").alias("exact_category"))
    if rule_set.broadcast_exact:
        exact = F.broadcast(exact)
    return df.join(exact, df[host_col] == exact["_exact_key"], "left").drop("_exact_key")


def attach_wildcard(df: DataFrame, rule_set: RuleSet, host_col: str = "host", only_if_null: str | None = None) -> DataFrame:
    """Add ``stem`` and ``wildcard_category`` of the winning wildcard rule, else nulls.

    With ``only_if_null`` naming a column, stems are tested only on rows where
    that column is null (an exact match makes the wildcard irrelevant).
    """
    host = F.col(host_col)
    applies = host.isNotNull() & F.col(only_if_null).isNull() if only_if_null else host.isNotNull()
    kept = [c for c in df.columns if c not in ("stem", "wildcard_category")]
    staged = evaluate_once(df.select(*kept), _wild=F.when(applies, rule_set.first_wildcard(host)))
    return staged.select(*kept, F.col("_wild.stem").alias("stem"), F.col("_wild.category").alias("wildcard_category"))


def attach_categories(df: DataFrame, rule_set: RuleSet, host_col: str = "host", keep_rule: bool = False) -> DataFrame:
    """Add ``category`` and ``match_kind`` ('exact', 'wildcard' or null). Never changes the row count.

    ``keep_rule`` also keeps ``exact_category``, ``stem`` and ``wildcard_category``.
    """
    with_exact = attach_exact(df, rule_set, host_col)
    with_wild = attach_wildcard(with_exact, rule_set, host_col, only_if_null="exact_category")
    rule_cols = ("exact_category", "stem", "wildcard_category")
    kept = [c for c in with_wild.columns if keep_rule or c not in rule_cols]
    kind = F.when(F.col("exact_category").isNotNull(), F.lit("exact")).when(
        F.col("wildcard_category").isNotNull(), F.lit("wildcard")
    )
    return with_wild.select(
        *[c for c in kept if c not in ("category", "match_kind")],
        F.coalesce("exact_category", "wildcard_category").alias("category"),
        kind.alias("match_kind"),
    )


def distinct_hosts(parsed_with_host: DataFrame) -> DataFrame:
    """Distinct non-null hosts (partial aggregation map-side, so a hot host costs nothing extra)."""
    return parsed_with_host.select("host").where(F.col("host").isNotNull()).distinct()


def match_exact(hosts: DataFrame, rule_set: RuleSet) -> DataFrame:
    """``(host, exact_category)`` per distinct host."""
    return attach_exact(hosts, rule_set).select("host", "exact_category")


def match_wildcard(hosts: DataFrame, rule_set: RuleSet) -> DataFrame:
    """``(host, stem, wildcard_category)`` per distinct host; nulls when no stem occurs in it."""
    return attach_wildcard(hosts, rule_set).select("host", "stem", "wildcard_category")


def classify_hosts(hosts: DataFrame, rule_set: RuleSet) -> DataFrame:
    """``(host, category, match_kind)`` per distinct host."""
    return attach_categories(hosts, rule_set).select("host", "category", "match_kind")


def wildcard_candidates(hosts: DataFrame, rule_set: RuleSet) -> DataFrame:
    """``hosts`` plus ``stems`` and ``categories``: every stem inside each host, winner first.

    The lists are bounded by the number of wildcard rules that occur inside one host.
    """
    others = [c for c in hosts.columns if c != "host"]
    staged = evaluate_once(hosts.select("host", *others), _m=rule_set.all_wildcards(F.col("host")))
    return staged.select(
        "host",
        *others,
        F.transform("_m", lambda r: r["stem"]).alias("stems"),
        F.transform("_m", lambda r: r["category"]).alias("categories"),
    )
