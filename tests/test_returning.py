"""Return predictions: outcomes against plain Python, and the quality of the probabilities."""

import datetime as dt

import pytest
from helpers import click_table, rule_set
from pyspark.sql import functions as F

from visitlens.operators.visits import category_visits
from visitlens.plans.inputs import open_tables
from visitlens.plans.jobs import count_merge_job
from visitlens.plans.returning import WEEK_START, returning_users, run_returning_users


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_every_user_of_the_week_has_the_right_outcome(spark, request, tables):
    folder = request.getfixturevalue(tables)
    t = open_tables(spark, folder)
    days = category_visits(t.clicks("line"), t.rules()).select("uid", "category", "day").distinct().collect()
    week = lambda first: {(r.uid, r.category) for r in days if 0 <= (r.day - first).days < 7}
    now, later = week(WEEK_START), week(WEEK_START + dt.timedelta(days=7))
    rows = run_returning_users(spark, folder).collect()
    assert sorted((r.uid, r.category, r.returned) for r in rows) == sorted((*pair, pair in later) for pair in now)
    assert all(0 <= r.probability <= 1 for r in rows)


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_probabilities_beat_the_average(spark, data_root, size):
    rows = run_returning_users(spark, f"{data_root}/{size}")
    back = F.col("returned").cast("double")
    error, share = rows.agg(F.avg((F.col("probability") - back) ** 2), F.avg(back)).first()
    assert error <= 0.87 * share * (1 - share)


def test_later_clicks_do_not_change_probabilities(spark):
    rules = rule_set(spark, ["n.test\tnews"])
    line = lambda uid, day: f"{uid}\thttp://n.test/\t\t{int(dt.datetime(2026, 11, day, 12, tzinfo=dt.timezone.utc).timestamp())}\tt"
    known = [line("a", 10), line("a", 17), line("b", 11), line("b", 18), line("c", 22), line("d", 12)]
    predict = lambda lines: {r.uid: r for r in returning_users(category_visits(click_table(spark, lines), rules), WEEK_START).collect()}
    before, after = predict(known), predict([*known, line("a", 23), line("d", 29), line("c", 30)])
    assert {uid: r.returned for uid, r in after.items()} == {"a": True, "b": False, "c": False}
    assert {uid: r.probability for uid, r in after.items()} == pytest.approx({uid: r.probability for uid, r in before.items()})
    assert predict([]) == {}
    only_new = predict([line("e", 20)])
    assert 0 < only_new["e"].probability < 1


def test_predictions_work_after_an_observed_job(spark, sf001, tmp_path):
    source = tmp_path / "merge"
    source.mkdir()
    (source / "part-0").write_text("news\tu1\n7\n")
    count_merge_job(spark, [str(source)], str(tmp_path / "out"), 1)
    assert run_returning_users(spark, sf001).count() > 0
    assert len(run_returning_users(spark, sf001).collect()) > 0
