"""Classifiers, rules and rates on made-up documents and on held-out labels."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from visitlens.llm import decision_lists, factorisation, mixing
from visitlens.llm.tables import training_rows


def test_quality_on_held_out_documents(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    rows = factorisation.run_document_quality(spark, sf001).join(labels, "doc_id").where("held_out and quality is not null")
    right = [r.predicted == r.quality for r in rows.collect()]
    assert len(right) > 40 and np.mean(right) > 0.9


def test_interactions_equal_the_sum_over_pairs():
    draw = np.random.default_rng(0)
    model = factorisation.FactorisationMachine(
        0.1, draw.normal(size=factorisation.SLOTS), draw.normal(0, 0.3, (factorisation.SLOTS, 3))
    )
    slots, values = np.array([3, 9, 40]), np.array([0.5, 0.2, 0.9])
    v = model.factors[slots]
    pairs = sum(v[i] @ v[j] * values[i] * values[j] for i in range(3) for j in range(i))
    margin = 0.1 + model.weights[slots] @ values + pairs
    assert np.isclose(model.score(slots, values), 1 / (1 + np.exp(-margin)))


def test_every_text_gets_a_score(spark, docs):
    labels = spark.createDataFrame([(0, 1), (1, 0), (2, None)], "doc_id bigint, label int")
    texts = ["fine words here", "BAD!! BAD!!", None, "", "x " * 50_000]
    model = factorisation.train(docs(texts), labels)
    rows = factorisation.scored(docs(texts), model).collect()
    assert len(rows) == 5 and all(0 <= r.score <= 1 for r in rows)
    empty = factorisation.train(docs(texts), labels.limit(0))
    assert {r.score for r in factorisation.scored(docs(texts), empty).collect()} == {0.5}
    assert factorisation.scored(docs([]), model).collect() == []


def test_text_statistics_against_plain_counting():
    words = [f"w{i}" for i in range(30)]
    text = " ".join(words + ["é#*"] + words[:10]) + "\nline\n\nline\n \n"
    counts, _ = decision_lists.text_statistics(text.encode())
    split = text.split()
    windows = [tuple(split[i : i + 8]) for i in range(len(split) - 7)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    assert counts == [len(split), sum(map(len, split)), 2, 1, len(inside)]
    assert decision_lists.text_statistics(b"")[0] == [0, 0, 0, 0, 0]


def test_rules_are_learned_and_applied(docs, spark):
    good = [" ".join(f"word{i * 31 + k}" for k in range(30)) for i in range(60)]
    bad = [text.replace(" ", "### ") for text in good]
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(120)], "doc_id bigint, quality int")
    rules = decision_lists.learned_rules(docs(good + bad), labels)
    assert rules.rules and "symbol" in str(rules)
    rows = decision_lists.judged(docs(good + bad + [None, "", "few words"]), rules).collect()
    assert [r.kept for r in sorted(rows)] == [True] * 60 + [False] * 63
    assert [r.base_failed for r in sorted(rows)][-3:] == [True] * 3
    keep_all = decision_lists.learned_rules(docs(good), labels.limit(0))
    assert keep_all.rules == [] and decision_lists.judged(docs(good), keep_all).where("kept").count() == 60


def test_rates_meet_the_targets(spark, docs):
    texts = [" ".join(["apple", "pear", f"n{i}"] * 10) for i in range(80)]
    texts += [" ".join(["bolt", "screw", f"n{i}"] * 10) for i in range(20)] + [None, ""]
    labels = [(i, "fruit" if i < 80 else "tools") for i in range(0, 100, 2)] + [(1, "other"), (3, None)]
    labels = spark.createDataFrame(labels, "doc_id bigint, domain string")
    targets = {"fruit": 0.5, "tools": 0.5}
    rated = mixing.mixed(docs(texts), labels, targets)
    shares = mixing.expected_shares(rated, list(targets))
    assert abs(shares["fruit"] - 0.5) < 0.01
    rows = rated.collect()
    assert len(rows) == 102 and all(r.rate >= 0 and abs(r.copies - r.rate) < 1 for r in rows)
    few = mixing.mixed(docs(texts), labels, {"fruit": 0.6, "tools": 0.4}, at_most=["tools"]).collect()
    assert {r.copies for r in few} == {1}
    many = mixing.mixed(docs(texts), labels, {"fruit": 0.9, "tools": 0.1}, at_most=["tools"])
    assert abs(mixing.expected_shares(many, ["fruit", "tools"])["tools"] - 0.1) < 0.01
    assert mixing.mixed(docs([]), labels, targets).agg(F.count("*")).first()[0] == 0


def test_rates_equal_plain_descent(spark, caplog):
    draw = np.random.default_rng(4)
    posterior, tokens = draw.dirichlet([0.5, 0.5, 0.5], 400), draw.integers(0, 500, 400)
    rows = [(int(n), p.tolist()) for n, p in zip(tokens, posterior)]
    table = spark.createDataFrame(rows, "tokens bigint, posterior array<double>")
    targets, rate = np.array([0.4, 0.35, 0.25]), np.ones(400)
    reached = present = (tokens[:, None] * posterior).sum(axis=0)
    while np.abs(reached - tokens.sum() * targets).max() > mixing.TOLERANCE * tokens.sum():
        rate = np.maximum(rate - posterior @ ((reached - tokens.sum() * targets) / present), 0)
        reached = ((tokens * rate)[:, None] * posterior).sum(axis=0)
    got = [r[0] for r in table.select(mixing.fitted_rates(table, targets.tolist())).collect()]
    assert got == pytest.approx(rate.tolist())
    mixing.fitted_rates(table, targets.tolist(), max_steps=1)
    assert "misses its target" in caplog.text


def test_training_documents_are_bounded(docs, spark):
    texts = [" ".join(f"w{k}" for k in range(100)) for _ in range(50)] + ["long " + " ".join(map(str, range(60_000)))]
    prepared = docs(texts).selectExpr("doc_id", "cast(repeat('abcd', size(split(text, ' '))) as binary) as slots")
    assert training_rows(prepared, 10**9).num_rows == 51
    assert 0 < training_rows(prepared, 1000).num_rows <= 10
    assert training_rows(prepared, 5).num_rows == 0
