"""Small builders for hand-made test rows."""

from __future__ import annotations

from visitlens.operators.rules import RuleSet


def click_table(spark, lines: list[str], file_name: str = "/logs/dt=2026-11-01/urldatav2-r-00000"):
    rows = [(file_name, i * 1000, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, byte_offset bigint, line string")


def rule_lines(spark, lines: list[str]):
    return spark.createDataFrame([(i + 1, line) for i, line in enumerate(lines)], "line_no bigint, line string")


def rule_set(spark, lines: list[str]) -> RuleSet:
    return RuleSet.from_lines(rule_lines(spark, lines))
