"""Opening the raw inputs of one analysis run from a folder of Parquet tables."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from visitlens.operators.rules import RuleSet
from visitlens.sources import tables


@dataclass
class LogTables:
    """The click log, rule file and merge input kept as tables in ``tables_dir``."""

    spark: SparkSession
    tables_dir: str
    _rules: RuleSet | None = field(default=None, repr=False)

    def clicks(self, *columns: str) -> DataFrame:
        return tables.click_lines(self.spark, self.tables_dir, *columns)

    def rule_lines(self) -> DataFrame:
        return tables.host_rule_lines(self.spark, self.tables_dir)

    def rules(self) -> RuleSet:
        if self._rules is None:
            self._rules = RuleSet.from_lines(self.rule_lines())
        return self._rules

    def proposed_rules(self) -> RuleSet:
        """The rule file that may replace the present one."""
        return RuleSet.from_lines(tables.read_table(self.spark, self.tables_dir, tables.PROPOSED_RULES))

    def merge_lines(self, *columns: str) -> DataFrame:
        return tables.merge_lines(self.spark, self.tables_dir, *columns)


def open_tables(spark: SparkSession, tables_dir: str) -> LogTables:
    return LogTables(spark, tables_dir)
