"""Rule loading, resolution and host classification on hand-made rules."""

from helpers import rule_lines, rule_set

from visitlens.operators import rules as rules_module
from visitlens.operators.classify import attach_categories, classify_hosts, wildcard_candidates
from visitlens.operators.rules import audit_rules, load_rules, resolve_rules

T = "\t"
RULES = [
    f"lotto.shop.test{T}lottery",
    f"lotto.shop.test{T}sports",
    f"*.shop.test{T}retail",
    f"*.shop.test{T}shopping",
    f"*.books.shop.test{T}小说",
    f"mail.test{T}web_mail{T}{T}",
    f"lonely.test{T}",
    f"x.test{T}a{T}b",
    "*.",
    "",
    f"{T}empty_host",
]


def test_load_rules_tags_and_keeps_order(spark):
    rows = load_rules(rule_lines(spark, RULES)).orderBy("line_no").collect()
    got = [(r.line_no, r.pattern, r.is_wildcard, r.match_key, r.category) for r in rows]
    assert got == [
        (1, "lotto.shop.test", False, "lotto.shop.test", "lottery"),
        (2, "lotto.shop.test", False, "lotto.shop.test", "sports"),
        (3, "*.shop.test", True, "shop.test", "retail"),
        (4, "*.shop.test", True, "shop.test", "shopping"),
        (5, "*.books.shop.test", True, "books.shop.test", "小说"),
        (6, "mail.test", False, "mail.test", "web_mail"),
        (11, "", False, "", "empty_host"),
    ]


def test_resolve_first_exact_last_wildcard(spark):
    rows = resolve_rules(load_rules(rule_lines(spark, RULES))).collect()
    got = {(r.is_wildcard, r.match_key): (r.category, r.line_no) for r in rows}
    assert got[(False, "lotto.shop.test")] == ("lottery", 1)
    assert got[(True, "shop.test")] == ("shopping", 4)
    assert len(got) == 5


def test_audit_rules(spark):
    rows = audit_rules(rule_lines(spark, RULES)).orderBy("line_no").collect()
    assert [(r.line_no, r.reason) for r in rows] == [
        (2, "duplicate_exact"),
        (7, "malformed"),
        (8, "malformed"),
        (9, "malformed"),
        (10, "malformed"),
    ]


def _classify(spark, hosts, rules):
    df = spark.createDataFrame([(h,) for h in hosts], "host string")
    return {r.host: r.category for r in classify_hosts(df, rules).collect()}


def test_exact_beats_wildcard_and_longest_stem_wins(spark):
    rules = rule_set(spark, RULES)
    got = _classify(
        spark,
        ["lotto.shop.test", "a.shop.test", "shop.test", "workshop.test", "shop.test.other.test",
         "m.books.shop.test", "mail.test", "A.SHOP.TEST", "www.mail.test", "lonely.test", ""],
        rules,
    )
    assert got == {
        "lotto.shop.test": "lottery",
        "a.shop.test": "shopping",
        "shop.test": "shopping",
        "workshop.test": "shopping",
        "shop.test.other.test": "shopping",
        "m.books.shop.test": "小说",
        "mail.test": "web_mail",
        "A.SHOP.TEST": None,
        "www.mail.test": None,
        "lonely.test": None,
        "": "empty_host",
    }


def test_tie_on_length_goes_to_smaller_stem(spark):
    rules = rule_set(spark, [f"*.bb.test{T}second", f"*.aa.test{T}first"])
    assert _classify(spark, ["x.aa.test.bb.test"], rules) == {"x.aa.test.bb.test": "first"}


def test_classification_keeps_row_count(spark):
    rules = rule_set(spark, RULES)
    df = spark.createDataFrame([("m.books.shop.test",)] * 3 + [(None,)], "host string")
    assert attach_categories(df, rules).count() == 4


def test_candidates_come_winner_first(spark):
    rules = rule_set(spark, RULES + [f"*.t{T}short", f"*.{T}everything", f"*.hop{T}hop"])
    df = spark.createDataFrame([("workshop.test",), ("zzz",)], "host string")
    stems = {r.host: r.stems for r in wildcard_candidates(df, rules).collect()}
    assert stems == {"workshop.test": ["shop.test", "hop", "t", ""], "zzz": [""]}


def test_any_number_of_wildcard_rules_gives_the_same_plan(spark):
    for n in (0, 300, 2000):
        rules = rule_set(spark, [f"*.site{i:04d}.test{T}c{i}" for i in range(n)] + [f"exact.test{T}exact"])
        df = spark.createDataFrame([("www.site0299.test",), ("exact.test",), ("other",), (None,)], "host string")
        found = classify_hosts(df, rules)
        assert {r.host: r.category for r in found.collect()} == {
            "www.site0299.test": "c299" if n else None, "exact.test": "exact", "other": None, None: None
        }
        assert "hashpartitioning(host" not in found._jdf.queryExecution().executedPlan().toString()


def test_exact_rules_beyond_the_broadcast_limit(spark, monkeypatch):
    hosts = ["lotto.shop.test", "mail.test", "zzz"]
    df = spark.createDataFrame([(h,) for h in hosts], "host string")
    expected = sorted(classify_hosts(df, rule_set(spark, RULES)).collect())
    monkeypatch.setattr(rules_module, "EXACT_BROADCAST_LIMIT", 0)
    assert sorted(classify_hosts(df, rule_set(spark, RULES)).collect()) == expected
