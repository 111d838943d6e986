"""Category paths, attribution, survival, traffic breaks, communities and look-alikes against plain Python."""

import datetime as dt
import itertools
import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from helpers import click_table, rule_lines, rule_set
from pyspark.sql import functions as F

from visitlens.operators.audience import habitual_users
from visitlens.operators.classify import attach_categories
from visitlens.operators.parse import parse_clicks, with_host, with_host_and_day
from visitlens.operators.visits import category_visits
from visitlens.plans import communities, dated_rules, lookalikes, paths, trends
from visitlens.plans.inputs import open_tables
from visitlens.plans.reports import category_audience
from visitlens.sources import tables as sources

FIRST, LAST = trends.PERIOD


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def _visits(spark, folder):
    t = open_tables(spark, folder)
    return category_visits(t.clicks("line"), t.rules(), extra=("ts_seconds",)).select("uid", "category", "day", "ts_seconds").collect()


def test_dated_rules_classify_by_the_click_day(spark, folder):
    t = open_tables(spark, folder)
    change = dated_rules.PROPOSAL_DAY
    days = defaultdict(set)
    for rules, inside in ((t.rules(), lambda d: d < change), (t.proposed_rules(), lambda d: d >= change)):
        for r in category_visits(t.clicks("line"), rules).select("uid", "category", "day").distinct().collect():
            if inside(r.day):
                days[r.category, r.uid].add(r.day)
    expected = Counter(category for (category, _), seen in days.items() if len(seen) >= 3)
    assert dict(map(tuple, dated_rules.run_audience_with_dated_rules(spark, folder).collect())) == expected


def test_one_or_equal_rule_files_give_the_plain_audience(spark, sf001):
    t = open_tables(spark, sf001)
    plain = dict(map(tuple, category_audience(t.clicks("line"), t.rules()).collect()))
    for later in ([], [(dt.date(2026, 11, 9), t.rule_lines()), (dt.date(2026, 11, 20), t.rule_lines())]):
        history = dated_rules.rule_history([(None, t.rule_lines()), *later])
        assert history.where("from_day is not null or to_day is not null").count() == 0
        rules = dated_rules.DatedRules.from_history(history)
        assert dict(map(tuple, dated_rules.audience_with_dated_rules(t.clicks("line"), rules).collect())) == plain


def test_rule_history_has_the_days_of_each_rule(spark):
    day = lambda n: dt.date(2026, 11, n)
    files = [["a.test\tx", "*.b\ty"], ["a.test\tz"], ["a.test\tx", "*.b\ty"], ["a.test\tx"]]
    versions = list(zip([None, day(5), day(10), day(20)], [rule_lines(spark, lines) for lines in files]))
    rows = {tuple(r)[1:] for r in dated_rules.rule_history(versions).collect()}
    assert rows == {
        ("a.test", "x", None, day(4)), ("a.test", "z", day(5), day(9)), ("a.test", "x", day(10), None),
        ("b", "y", None, day(4)), ("b", "y", day(10), day(19)),
    }
    with pytest.raises(ValueError):
        dated_rules.rule_history(versions[::-1])


def _follows(seconds, path):
    at = -math.inf
    for category in path:
        at = min((t for t, c in seconds if c == category and t > at), default=None)
        if at is None:
            return False
    return True


def test_frequent_paths_equal_plain_python(spark, folder):
    t = open_tables(spark, folder)
    clicks = attach_categories(with_host_and_day(parse_clicks(t.clicks("line"), keep=())), t.rules())
    by_user = defaultdict(set)
    for r in clicks.where("ts_seconds is not null").select("uid", "ts_seconds", "category").collect():
        by_user[r.uid].add((r.ts_seconds, r.category))
    sessions = []
    for seen in by_user.values():
        last = -math.inf
        for second, category in sorted(seen, key=lambda x: x[0]):
            if second - last > 1800:
                sessions.append([])
            last = second
            sessions[-1].append((second, category))
    sessions = [kept for s in sessions if (kept := [v for v in s if v[1] is not None])]
    limit, expected = len(sessions) / 500, {}
    kinds = {c for s in sessions for _, c in s}
    level = {(c,) for c in kinds if sum(_follows(s, (c,)) for s in sessions) >= limit}
    ones = set(level)
    while level:
        longer = {path + one for path in level for one in ones}
        counts = {path: sum(_follows(s, path) for s in sessions) for path in longer}
        level = {path for path, n in counts.items() if n >= limit}
        expected |= {path: counts[path] for path in level}
    rows = paths.run_frequent_category_paths(spark, folder).collect()
    assert {tuple(r.path): r.sessions for r in rows} == expected and len(rows) == len(expected)
    assert all(r.share == pytest.approx(r.sessions / len(sessions)) for r in rows)


def test_attribution_equals_plain_python(spark, folder):
    by_user = defaultdict(list)
    for r in _visits(spark, folder):
        by_user[r.uid].append((r.ts_seconds, r.category.encode()))
    steps, users, target = Counter(), Counter(), paths.TARGET.encode()
    for seen in by_user.values():
        path = [c for c, _ in itertools.groupby(c for _, c in sorted(seen))]
        path = path[: path.index(target) + 1] if target in path else [*path, None]
        users.update(set(path) - {None, target})
        steps.update(zip(["start", *path], path))
    leaving = Counter()
    for (a, _), n in steps.items():
        leaving[a] += n

    def chance(without=None):
        # Repeated substitution instead of solving equations.
        reach = Counter()
        for _ in range(3000):
            value = lambda b: 0.0 if b is None or b == without else 1.0 if b == target else reach[b]
            new = Counter()
            for (a, b), n in steps.items():
                new[a] += n / leaving[a] * value(b)
            if max(abs(new[k] - reach[k]) for k in new) < 1e-13:
                break
            reach = new
        return reach["start"]

    effects = {c: 1 - chance(c) / chance() for c in users}
    rows = {r.category.encode(): r for r in paths.run_category_attribution(spark, folder).collect()}
    assert {c: r.users for c, r in rows.items()} == users
    assert {c: r.removal_effect for c, r in rows.items()} == pytest.approx(effects, abs=1e-9)
    assert {c: r.credit for c, r in rows.items()} == pytest.approx({c: e / sum(effects.values()) for c, e in effects.items()}, abs=1e-9)


def test_attribution_of_direct_and_missing_targets(spark):
    visits = lambda rows: spark.createDataFrame(rows, "uid string, category string, ts_seconds bigint")
    direct = paths.category_attribution(visits([("a", "T", 1), ("a", "x", 2), ("b", "y", 5)]), "T").collect()
    assert [tuple(r) for r in direct] == [("y", 1, 0.0, None)]
    assert paths.category_attribution(visits([("a", "x", 1)]), "T").collect() == []
    assert paths.category_attribution(visits([]), "T").collect() == []


def test_survival_equals_plain_python(spark, folder):
    days = defaultdict(set)
    for r in _visits(spark, folder):
        if FIRST <= r.day <= LAST:
            days[r.category, r.uid].add(r.day)
    lives = defaultdict(list)
    for (category, _), seen in days.items():
        lives[category].append(((max(seen) - min(seen)).days, max(seen) <= dt.date(2026, 11, 23)))
    expected = {}
    for category, found in lives.items():
        left = 1.0
        for n in sorted({life for life, _ in found}):
            at_risk, stopped = sum(life >= n for life, _ in found), found.count((n, True))
            left *= 1 - stopped / at_risk
            expected[category, n] = (at_risk, stopped, pytest.approx(left))
    got = {(r.category, r.days): (r.at_risk, r.stopped, r.survival) for r in trends.run_category_survival(spark, folder).collect()}
    assert got == expected


def _cheapest(level, shortest=7):
    """Every way to cut the days, compared one by one."""
    n, noise = len(level), np.mean(np.diff(level) ** 2) / 2
    ways = []
    for breaks in range(n // shortest):
        for cuts in itertools.combinations(range(shortest, n - shortest + 1), breaks):
            bounds = [0, *cuts, n]
            if all(b - a >= shortest for a, b in zip(bounds, bounds[1:])):
                cost = sum(((level[a:b] - level[a:b].mean()) ** 2).sum() for a, b in zip(bounds, bounds[1:]))
                ways.append((round(cost + 2 * math.log(n) * noise * breaks, 10), breaks, bounds[:-1]))
    return min(ways)[2]


def test_traffic_breaks_cost_least(spark, folder):
    counts = defaultdict(lambda: np.zeros(30))
    for r in _visits(spark, folder):
        if FIRST <= r.day <= LAST:
            counts[r.category][(r.day - FIRST).days] += 1
    rows = defaultdict(list)
    for r in trends.run_category_traffic_breaks(spark, folder).orderBy("from_day").collect():
        rows[r.category].append(r)
    assert rows.keys() == counts.keys()
    for category, visits in counts.items():
        level = np.log1p(visits)
        level = level - np.array([level[d % 7 :: 7].mean() for d in range(30)])
        starts = _cheapest(level)
        got = rows[category]
        assert [(r.from_day - FIRST).days for r in got] == starts
        bounds = list(zip(starts, [*starts[1:], 30]))
        assert [r.visits_per_day for r in got] == pytest.approx([visits[a:b].mean() for a, b in bounds])
        means = [level[a:b].mean() for a, b in bounds]
        assert got[0].change is None
        assert [r.change for r in got[1:]] == pytest.approx([math.expm1(b - a) for a, b in zip(means, means[1:])])


def test_steps_and_ties_in_traffic(spark):
    assert trends.stretches(np.zeros(30), 7) == [0]
    assert trends.stretches(np.array([0.0, 0.1] * 5 + [5.0, 5.1] * 10), 7) == [0, 10]
    assert trends.stretches(np.array([1.0, 9.0]), 7) == [0]


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_communities_share_users(spark, data_root, size):
    folder = f"{data_root}/{size}"
    found = dict(map(tuple, communities.run_site_communities(spark, folder).collect()))
    clicks = with_host(parse_clicks(open_tables(spark, folder).clicks("line"), keep=()))
    pairs = clicks.where("host is not null").select("uid", "host").distinct().collect()
    assert found.keys() == {r.host for r in pairs} and None not in found.values()
    sizes, hosts, shared = Counter(found[r.host] for r in pairs), Counter(r.uid for r in pairs), defaultdict(Counter)
    for r in pairs:
        shared[r.uid][found[r.host]] += 1
    best = {uid: max(n - hosts[uid] * sizes[c] / len(pairs) for c, n in own.items()) for uid, own in shared.items()}
    assert sum(best.values()) / len(pairs) >= 0.4


def test_members_score_higher_than_others(spark, sf001):
    """Members' own visits do not count for their scores, so this is what unknown users would show."""
    t = open_tables(spark, sf001)
    pairs = with_host(parse_clicks(t.clicks("line"), keep=())).where("host is not null").select("uid", "host").distinct()
    audience = habitual_users(category_visits(t.clicks("line"), t.rules()))
    scores = lookalikes.audience_scores(pairs, audience).toPandas()
    ranks = scores.groupby("category")["score"].rank(pct=True)
    assert ranks[scores.member].mean() > 0.65
    rows = lookalikes.run_lookalike_audiences(spark, sf001)
    assert rows.count() > 0 and rows.join(audience, ["category", "uid"]).count() == 0


def test_empty_log(spark):
    none, rules = click_table(spark, []), rule_set(spark, ["a.test\ta"])
    visits = category_visits(none, rules, extra=("ts_seconds",))
    assert communities.site_communities(none).collect() == []
    assert lookalikes.lookalike_audiences(none, rules).collect() == []
    assert paths.frequent_category_paths(none, rules).collect() == []
    assert trends.category_survival(visits, FIRST, LAST).collect() == []
    assert trends.category_traffic_breaks(visits, FIRST, LAST).collect() == []
