"""Host rules: parsing, resolution and auditing of the hand-kept rule file.

A rule line is ``host<TAB>category`` (exact rule) or ``*.stem<TAB>category``
(wildcard rule: the stem may occur anywhere inside a host). Lines are not
trimmed; trailing tabs are dropped and exactly two fields must remain. When
an exact host repeats, the first line wins; when a stem repeats, the last
line wins.

The rule table is a dimension: it does not grow with the log. ``RuleSet``
still measures the exact rules before choosing to broadcast them. Wildcard
rules are tested on every row, however many there are.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from visitlens.functions.text import strip_trailing_tabs, tab_fields

# Rules at most this many are broadcast for the exact-host join (a hash table of
# a few tens of megabytes at typical host lengths).
EXACT_BROADCAST_LIMIT = 500_000
# Stands between stems when they are handed to Spark as one value; no line of text holds it.
_BETWEEN = "\x00"


def load_rules(rule_lines: DataFrame) -> DataFrame:
    """``(line_no, line)`` -> ``(line_no, pattern, is_wildcard, match_key, category)``, valid lines only."""
    parts = tab_fields(strip_trailing_tabs(F.col("line")))
    pattern = F.get(F.col("_parts"), 0)
    is_wildcard = pattern.startswith("*.")
    return (
        rule_lines.select("line_no", parts.alias("_parts"))
        .where(F.size("_parts") == 2)
        .select(
            F.col("line_no").cast("bigint").alias("line_no"),
            pattern.alias("pattern"),
            is_wildcard.alias("is_wildcard"),
            F.when(is_wildcard, F.substring(pattern, 3, 1 << 30)).otherwise(pattern).alias("match_key"),
            F.get(F.col("_parts"), 1).alias("category"),
        )
    )


def resolve_rules(rules: DataFrame) -> DataFrame:
    """One effective rule per ``(is_wildcard, match_key)``: first exact line, last wildcard line."""
    precedence = F.when(F.col("is_wildcard"), -F.col("line_no")).otherwise(F.col("line_no"))
    winner = F.min_by(F.struct("category", "line_no"), precedence)
    return (
        rules.groupBy("is_wildcard", "match_key")
        .agg(winner.alias("_w"))
        .select("is_wildcard", "match_key", F.col("_w.category").alias("category"), F.col("_w.line_no").alias("line_no"))
    )


def audit_rules(rule_lines: DataFrame) -> DataFrame:
    """Rule lines that do nothing: ``malformed`` ones and exact rules losing to an earlier line.

    A repeated wildcard stem is not listed: the later line silently wins.
    """
    parts = tab_fields(strip_trailing_tabs(F.col("line")))
    tagged = rule_lines.select("line_no", "line", parts.alias("_parts"))
    malformed = tagged.where(F.size("_parts") != 2).select(
        F.col("line_no").cast("bigint").alias("line_no"), "line", F.lit("malformed").alias("reason")
    )
    pattern = F.get(F.col("_parts"), 0)
    exact = tagged.where((F.size("_parts") == 2) & ~pattern.startswith("*.")).select(
        "line_no", "line", pattern.alias("match_key")
    )
    first_line = F.min("line_no").over(Window.partitionBy("match_key"))
    duplicates = (
        exact.withColumn("_first", first_line)
        .where(F.col("line_no") > F.col("_first"))
        .select(F.col("line_no").cast("bigint").alias("line_no"), "line", F.lit("duplicate_exact").alias("reason"))
    )
    return malformed.unionByName(duplicates)


def _winner_first(rules: list[tuple[str, str]]) -> list[tuple[str, str]]:
    """(stem, category) pairs, longest stem first, ties by code point (binary UTF-8) order."""
    return sorted(rules, key=lambda r: (-len(r[0]), r[0]))


@dataclass
class RuleSet:
    """Resolved rules, the measured number of exact ones, and the wildcard rules, winner first.

    Wildcard rules are fetched once and become a single array value in the
    plan, which is searched where a row is read. That needs no shuffle and
    works alike in batches and streams.
    """

    resolved: DataFrame
    exact_count: int
    wildcard_rules: list[tuple[str, str]]

    @classmethod
    def from_lines(cls, rule_lines: DataFrame) -> RuleSet:
        rules = load_rules(rule_lines)
        # The count of parsed lines bounds the resolved rules from above.
        exact_count = rules.where(~F.col("is_wildcard")).count()
        resolved = resolve_rules(rules)
        rows = resolved.where(F.col("is_wildcard")).select("match_key", "category").collect()
        return cls(resolved, exact_count, _winner_first([(r["match_key"], r["category"]) for r in rows]))

    @property
    def broadcast_exact(self) -> bool:
        return self.exact_count <= EXACT_BROADCAST_LIMIT

    def exact(self) -> DataFrame:
        """``(match_key, category)`` of the effective exact rules."""
        return self.resolved.where(~F.col("is_wildcard")).select("match_key", "category")

    def all_wildcards(self, host: Column) -> Column:
        """Array of ``struct(stem, category)`` for every stem inside the host, winner first."""
        if not self.wildcard_rules:
            return F.array().cast("array<struct<stem:string,category:string>>")
        stems, categories = (F.split(F.lit(_BETWEEN.join(column)), _BETWEEN) for column in zip(*self.wildcard_rules))
        # Both arrays are constants, so they are put together once, not for each row.
        found = F.filter(F.arrays_zip(stems, categories), lambda rule: F.instr(host, rule["0"]) > 0)
        return found.cast("array<struct<stem:string,category:string>>")

    def first_wildcard(self, host: Column) -> Column:
        """``struct(stem, category)`` of the winning stem inside the host, else null."""
        return F.get(self.all_wildcards(host), 0)
