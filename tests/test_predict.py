"""Host category suggestions: held-out accuracy against the rule categories."""

from helpers import click_table, rule_set

from visitlens.plans.inputs import open_tables
from visitlens.plans.predict import held_out_accuracy, predict_host_category

T = "\t"


def test_held_out_accuracy_beats_majority_guess(spark, sf001):
    t = open_tables(spark, sf001)
    row = held_out_accuracy(t.clicks("line"), t.rules()).first()
    assert row.held_out_hosts > 100
    assert row.accuracy > 0.7
    assert row.accuracy > 2 * row.majority_accuracy


def test_unmatched_hosts_get_the_category_of_their_tokens(spark):
    rules = rule_set(spark, [f"news.a.test{T}news", f"news.b.test{T}news", f"game.a.test{T}games", f"game.b.test{T}games"])
    lines = []
    for host in ("news.a.test", "news.b.test", "game.a.test", "game.b.test", "news.c.test", "game.c.test"):
        path = "read" if host.startswith("news") else "play"
        lines += [f"u{i}{T}http://{host}/{path}/1{T}{T}86400" for i in range(3)]
    got = {r.host: r.category for r in predict_host_category(click_table(spark, lines), rules).collect()}
    assert got == {"news.c.test": "news", "game.c.test": "games"}
