"""Approximate reports stay within their stated bounds of the exact answers."""

from pyspark.sql import functions as F

from visitlens.operators.audience import active_days
from visitlens.operators.visits import category_visits
from visitlens.plans import basics, insights, reports
from visitlens.plans.inputs import open_tables


def test_approx_count_users_within_five_percent_and_ignores_duplicates(spark, sf001):
    exact = basics.run_count_users(spark, sf001).first().users
    estimate = basics.run_approx_count_users(spark, sf001).first().users_estimate
    assert abs(estimate - exact) <= 0.05 * exact
    t = open_tables(spark, sf001)
    doubled = t.clicks("line").unionAll(t.clicks("line"))
    from visitlens.operators.parse import parse_clicks

    again = parse_clicks(doubled, keep=()).agg(F.approx_count_distinct("uid", rsd=0.01)).first()[0]
    assert abs(again - exact) <= 0.05 * exact


def test_approx_category_reach_within_five_percent(spark, sf001):
    exact = {r.category: r.users for r in reports.run_category_reach(spark, sf001).collect()}
    approx = {r.category: r.users_estimate for r in insights.run_approx_category_reach(spark, sf001).collect()}
    assert set(approx) == set(exact)
    for category, users in exact.items():
        assert abs(approx[category] - users) <= 0.05 * users


def test_approx_quantiles_rank_within_one_percent(spark, sf001):
    t = open_tables(spark, sf001)
    days = active_days(category_visits(t.clicks(), t.rules())).toPandas()
    rows = insights.run_approx_active_days_quantiles(spark, sf001).collect()
    assert len(rows) == days["category"].nunique()
    for r in rows:
        values = sorted(days.loc[days.category == r.category, "active_days"])
        assert r.pairs == len(values)
        slack = max(1, 0.01 * len(values))
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            # Ranks (1-based) that hold the returned value; one must lie near the target rank.
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - q * len(values)) for k in ranks) <= slack
