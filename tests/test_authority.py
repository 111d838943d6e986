"""Host scores against the exact solution of their equations."""

import numpy as np
import pytest
from helpers import click_table
from pyspark.sql import functions as F

from visitlens.functions.urls import http_host
from visitlens.operators.parse import parse_clicks, with_host
from visitlens.plans.authority import host_authority, run_host_authority
from visitlens.plans.inputs import open_tables


def _exact(clicks):
    """Solve score = 0.15/N + 0.85 (received + stranded/N) for ``(uid, source, host)`` rows."""
    names = sorted({h for _, g, h in clicks if h is not None} | {g for _, g, h in clicks if g is not None})
    at, n = {h: i for i, h in enumerate(names)}, len(names)
    weights = np.zeros((n, n))
    for _, g, h in {c for c in clicks if None not in c and c[1] != c[2]}:
        weights[at[h], at[g]] += 1
    leaving = weights.sum(axis=0)
    passed = np.where(leaving > 0, weights / np.maximum(leaving, 1), 1 / n)
    return dict(zip(names, np.linalg.solve(np.eye(n) - 0.85 * passed, np.full(n, 0.15 / n))))


def _assert_close(got, expected):
    assert got.keys() == expected.keys()
    assert max(abs(got[h] / expected[h] - 1) for h in expected) < 0.01
    assert sum(got.values()) == pytest.approx(1)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_scores_solve_the_equations(spark, request, tables):
    folder = request.getfixturevalue(tables)
    clicks = with_host(parse_clicks(open_tables(spark, folder).clicks("line"), keep=()))
    rows = clicks.select("uid", http_host(F.col("referrer")), "host").distinct().collect()
    _assert_close(dict(map(tuple, run_host_authority(spark, folder).collect())), _exact([tuple(r) for r in rows]))


def test_a_ring_with_a_tail_and_repeated_rows(spark):
    hops = [("u1", "a", "b"), ("u2", "a", "b"), ("u1", "b", "a"), ("u1", "b", "c"), ("u1", "c", "c"), ("u1", None, "d")]
    url = lambda host: "" if host is None else f"http://{host}/"
    lines = [f"{uid}\t{url(h)}\t{url(g)}\t1793500000\tt" for uid, g, h in hops]
    _assert_close(dict(map(tuple, host_authority(click_table(spark, lines + lines[:2])).collect())), _exact(hops))


def test_no_hosts(spark):
    assert host_authority(click_table(spark, ["", "u\t\t\t1\tt"])).collect() == []
