"""Stored click tables: split by day, classified anew, and daily summaries of reach."""

import datetime as dt
from collections import defaultdict

import pytest
from helpers import rule_set
from pyspark.sql import functions as F
from visitlens.operators.visits import category_visits
from visitlens.plans import reach
from visitlens.plans.inputs import open_tables
from visitlens.sources.versions import VersionedTable

COLUMNS = ("file_name", "byte_offset", "file_time", "line")


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_unfinished_versions_do_not_count(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    assert table.read() is None
    spark.range(3).write.parquet(table.next_path())
    unfinished = tmp_path / "version=2"
    unfinished.mkdir()
    assert table.read().count() == 3 and table.next_path().endswith("version=3")


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_reach_of_every_range_is_close(spark, request, tmp_path, tables):
    t = open_tables(spark, request.getfixturevalue(tables))
    summaries = reach.DailyReach(spark, str(tmp_path), t.rules())
    lines = t.clicks("file_time", "line")
    for delivery in (lines.where("file_time < '2026-11-15'"), lines.where("file_time >= '2026-11-10'")):
        summaries.add(delivery)
    stored = summaries.table.read()
    assert stored.count() == stored.select("category", "day").distinct().count()
    first, last = reach.PERIOD
    users = defaultdict(lambda: defaultdict(set))
    for r in category_visits(lines, t.rules()).where(F.col("day").between(first, last)).select("uid", "category", "day").collect():
        users[r.category][(r.day - first).days].add(r.uid)
    expected = {}
    for category, days in users.items():
        for start in range(30):
            seen = set()
            for end in range(start, 30):
                seen = seen | days.get(end, set())
                if seen:
                    expected[category, first + dt.timedelta(start), first + dt.timedelta(end)] = len(seen)
    got = {tuple(r)[:3]: r.users_estimate for r in summaries.reach(first, last).collect()}
    assert got.keys() == expected.keys()
    assert all(abs(got[key] - n) <= 0.05 * n for key, n in expected.items())
