"""Threshold, user-count and count-merge rules, plus invariants on the real tables."""

import pytest
from helpers import click_table, rule_set
from pyspark.sql import functions as F

from visitlens.operators.audience import count_users, merge_counts
from visitlens.operators.parse import parse_clicks
from visitlens.plans.inputs import open_tables
from visitlens.plans.reports import audience_with_total, category_audience

T = "\t"
DAY = 86400


def _line(uid, host, seconds):
    return f"{uid}{T}http://{host}/{T}{T}{seconds}{T}"


@pytest.fixture(scope="module")
def rules(spark):
    return rule_set(spark, [f"n1.test{T}news", f"n2.test{T}news", f"n3.test{T}news", f"v.test{T}video"])


def _audience(spark, rules, lines, tz="UTC", min_days=3):
    rows = category_audience(click_table(spark, lines), rules, min_days, tz).collect()
    return {r.category: r.users for r in rows}


def test_many_clicks_one_day_do_not_qualify(spark, rules):
    assert _audience(spark, rules, [_line("u", "n1.test", 10 + i) for i in range(10)]) == {}


def test_days_in_different_categories_do_not_add_up(spark, rules):
    lines = [_line("u", "n1.test", 0), _line("u", "n1.test", DAY), _line("u", "v.test", 2 * DAY), _line("u", "v.test", 3 * DAY)]
    assert _audience(spark, rules, lines) == {}


def test_three_scattered_days_on_three_hosts_qualify(spark, rules):
    lines = [_line("u", "n1.test", 0), _line("u", "n2.test", 5 * DAY), _line("u", "n3.test", 20 * DAY)]
    assert _audience(spark, rules, lines) == {"news": 1}


def test_user_can_qualify_in_two_categories(spark, rules):
    lines = [_line("u", h, d * DAY) for h in ("n1.test", "v.test") for d in range(3)]
    assert _audience(spark, rules, lines) == {"news": 1, "video": 1}


def test_time_zone_moves_days(spark, rules):
    lines = [_line("u", "n1.test", s) for s in (0, 57600, 172800)]
    assert _audience(spark, rules, lines) == {}
    assert _audience(spark, rules, lines, tz="Asia/Shanghai") == {"news": 1}


def test_raising_threshold_never_raises_counts(spark, sf001):
    t = open_tables(spark, sf001)
    previous = None
    for m in (1, 2, 3, 5):
        current = {r.category: r.users for r in category_audience(t.clicks(), t.rules(), m).collect()}
        if previous is not None:
            assert all(current.get(k, 0) <= v for k, v in previous.items())
            assert set(current) <= set(previous)
        previous = current


def test_duplicating_and_repartitioning_changes_nothing(spark, sf001):
    t = open_tables(spark, sf001)
    clicks = t.clicks()
    doubled = clicks.unionAll(clicks).repartition(7)
    base = sorted(category_audience(clicks, t.rules()).collect())
    assert sorted(category_audience(doubled, t.rules()).collect()) == base
    assert count_users(parse_clicks(doubled)).first().users == count_users(parse_clicks(clicks)).first().users


def test_count_users_is_zero_on_empty_input(spark):
    empty = click_table(spark, [f"only{T}three{T}fields"])
    assert count_users(parse_clicks(empty)).first().users == 0


def test_merge_rules(spark):
    # Made-up merge input covering every kind of line.
    lines = [f"news{T}u1", f"news{T}u1", f"news{T}7", f"video{T}u2", "40", " 5\t", "-2", f"1{T}58",
             "junk", f"a{T}b{T}c", "", "1.5", "0x10", "1_000", "12abc", "99999999999999999999",
             f"AllUIDCount{T}u9"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = {r.category: r.users for r in merge_counts(df).collect()}
    assert got == {"news": 3, "video": 1, "AllUIDCount": 44, "1": 1}


def test_audience_with_total_has_user_total(spark, sf001):
    t = open_tables(spark, sf001)
    rows = {r.category: r.users for r in audience_with_total(t.clicks(), t.rules()).collect()}
    users = count_users(parse_clicks(t.clicks())).first().users
    assert rows.pop("AllUIDCount") == users
    assert rows == {r.category: r.users for r in category_audience(t.clicks(), t.rules()).collect()}


def test_visits_plus_rejections_equal_lines(spark, sf001):
    from visitlens.plans.log_quality import rejection_summary

    t = open_tables(spark, sf001)
    total = rejection_summary(t.clicks(), t.rules()).agg(F.sum("lines")).first()[0]
    assert total == t.clicks().count()
