"""Sessions, referrals, search terms and change reports against plain Python and simpler reports."""

import datetime as dt
from collections import Counter, defaultdict

import pytest
from helpers import click_table, rule_set
from pyspark.sql import functions as F

from visitlens.operators.classify import attach_categories
from visitlens.operators.parse import parse_clicks, with_host_and_day
from visitlens.plans import journeys
from visitlens.plans.inputs import open_tables
from visitlens.plans.reports import category_audience

RULES = ["news.test\tnews", "shop.test\tshop", "*.mail.test\tmail"]


def _line(uid, url, referrer, seconds):
    return f"{uid}\t{url}\t{referrer}\t{seconds}\ttitle"


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_rule_change_equals_two_audiences(spark, request, tables):
    t = open_tables(spark, request.getfixturevalue(tables))
    rows = journeys.run_rule_change_impact(spark, request.getfixturevalue(tables)).collect()
    before = dict(map(tuple, category_audience(t.clicks("line"), t.rules()).collect()))
    after = dict(map(tuple, category_audience(t.clicks("line"), t.proposed_rules()).collect()))
    assert {r.category: r.users_before for r in rows if r.users_before} == before
    assert {r.category: r.users_after for r in rows if r.users_after} == after
    assert all(r.users_after - r.users_before == r.gained - r.lost for r in rows)
    same = journeys.rule_change_impact(t.clicks("line"), t.rules(), t.rules())
    assert same.where("gained > 0 or lost > 0").count() == 0


def test_audience_by_file_date_equals_each_window(spark, sf001):
    t = open_tables(spark, sf001)
    clicks = t.clicks("file_time", "line")
    got = defaultdict(dict)
    for r in journeys.run_habitual_users_by_file_date(spark, sf001).collect():
        got[r.file_date][r.category] = r.users
    dates = sorted(got)
    for date in (dates[0], dates[len(dates) // 2], dates[-1]):
        window = clicks.where(F.to_date("file_time").between(date - dt.timedelta(days=6), date))
        assert got[date] == dict(map(tuple, category_audience(window, t.rules()).collect()))


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_sessions_equal_plain_python(spark, request, tables):
    t = open_tables(spark, request.getfixturevalue(tables))
    clicks = attach_categories(with_host_and_day(parse_clicks(t.clicks("line"), keep=())), t.rules())
    by_user = defaultdict(list)
    for r in clicks.where("ts_seconds is not null").select("uid", "ts_seconds", "category").collect():
        by_user[r.uid].append((r.ts_seconds, r.category))
    expected = Counter()
    for uid, seen in by_user.items():
        seen.sort(key=lambda x: x[0])
        start = 0
        for i in range(1, len(seen) + 1):
            if i == len(seen) or seen[i][0] - seen[i - 1][0] > 1800:
                kinds = sorted({c for _, c in seen[start:i] if c is not None}, key=str.encode)
                expected[uid, seen[start][0], seen[i - 1][0], i - start, tuple(kinds)] += 1
                start = i
    rows = journeys.run_browsing_sessions(spark, request.getfixturevalue(tables)).select(
        "uid", F.unix_seconds("session_start"), F.unix_seconds("session_end"), "clicks", "categories"
    )
    assert Counter((*r[:4], tuple(r[4])) for r in map(tuple, rows.collect())) == expected


def test_referrals_have_a_direction(spark):
    lines = [
        _line("u1", "http://shop.test/", "http://news.test/a", 1793500000),
        _line("u2", "http://shop.test/", "http://news.test:80/b", 1793500000),
        _line("u1", "http://news.test/", "http://x.mail.test/", 1793500000),
        _line("u1", "http://news.test/", "http://unknown.test/", 1793500000),
        _line("u1", "http://news.test/", "https://shop.test/", 1793500000),
        _line("u1", "http://news.test/", "", 1793500000),
    ]
    got = sorted(map(tuple, journeys.category_referrals(click_table(spark, lines), rule_set(spark, RULES)).collect()))
    assert got == [("mail", "news", 1, 1), ("news", "shop", 2, 2)]


def test_search_terms(spark):
    cases = {
        "http://s.test/?a=1&q=red+shoes&q=no#q=x": "red shoes",
        "https://s.test/?q=%E4%BD%A0": "你",
        "https://s.test/?q=%EF%BF%BD": "�",
        "http://s.test/?Q=x": None,
        "http://s.test/?q=": None,
        "http://s.test/?q=%zz": None,
        "http://s.test/?q=%+1": None,
        "http://s.test/?q=%FF": None,
        "http://s.test/?q=%C3%EF%BF%BD%A9": None,
        "http://s.test/?q=a%EF%BF%BDb": "a�b",
        "http://s.test/?q=100%": None,
        "ftp://s.test/?q=x": None,
        "http://s.test/": None,
        "": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "r string")
    assert {r.r: r.t for r in df.select("r", journeys.search_term(F.col("r")).alias("t")).collect()} == cases
    lines = [_line(u, f"http://{h}.test/", "http://s.test/?q=a", 1793500000) for u, h in [("1", "shop"), ("2", "shop"), ("1", "shop"), ("1", "news")]]
    got = sorted(map(tuple, journeys.search_term_categories(click_table(spark, lines), rule_set(spark, RULES)).collect()))
    assert got == [("a", "news", 1, 1, 0.25), ("a", "shop", 3, 2, 0.75)]


def test_rule_change_reads_the_log_once(spark, sf001):
    plan = journeys.run_rule_change_impact(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [file_name#") == 1
