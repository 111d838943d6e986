"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ("click_lines", "host_rules", "merge_lines")


def duckdb_rows(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(value):
    if isinstance(value, float):
        return ("f", round(value, 9)) if math.isfinite(value) else ("f", str(value))
    if isinstance(value, decimal.Decimal):
        return int(value) if value == value.to_integral_value() else ("f", round(float(value), 9))
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, bool):
        return value
    return value


def bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def differences(spark_rows, reference_rows, limit: int = 5) -> str:
    """Empty string when the two bags of rows are equal, else a short report."""
    left, right = bag(spark_rows), bag(reference_rows)
    if left == right:
        return ""
    only_spark = list((left - right).items())[:limit]
    only_ref = list((right - left).items())[:limit]
    return (
        f"spark rows={sum(left.values())} reference rows={sum(right.values())}\n"
        f"only in spark: {only_spark}\nonly in reference: {only_ref}"
    )
