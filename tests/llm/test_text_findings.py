"""Identifiers, credentials and repeated lines. All personal data and credentials here are made up for the test."""

import hashlib
import random
import re
import string
from collections import Counter, defaultdict

from visitlens.llm import identifiers, joins, line_windows, secrets


def _texts_of(rows, texts):
    """Found spans as kind and text."""
    found = {}
    for r in rows:
        parts = [p.split(":") for p in r.spans.split(",") if p]
        found[r.doc_id] = [(kind, texts[r.doc_id][int(a) : int(b)]) for kind, a, b in parts]
    return found


def test_known_identifiers(docs):
    texts = [
        "Ünï a.b@x-y.example.com, c@d and e@f.g@h.i",
        "1.2.3.4.5 1.2.3.256 0001.2.3.4 call +1 (407) 555-7710 or +12",
        "card 4111 1111 1111 1111 not 4111 1111 1111 1112",
        None,
        "",
        "9" * 50_000 + "@" * 2000 + "+" * 2000,
    ]
    rows = identifiers.personal_identifiers(docs(texts)).collect()
    found = _texts_of(rows, texts)
    assert found[0] == [("email", "a.b@x-y.example.com"), ("email", "e@f.g")]
    assert found[1] == [("ip", "1.2.3.4"), ("ip", "0001.2.3.4"), ("phone", "+1 (407) 555-7710")]
    assert found[2] == [("card", "4111 1111 1111 1111")]
    assert found[3] == found[4] == found[5] == []
    assert all(r.base_sha256 == hashlib.sha256(r.spans.encode()).hexdigest() for r in rows)
    assert identifiers.personal_identifiers(docs([])).collect() == []


def test_patterns_find_identifiers_of_unknown_shape(docs):
    texts = [f"Please write to user{i}@mail.example.com soon" for i in range(12)]
    texts += ["Please write to agent-00734/x soon", "In the year of 2024-11-05 nothing happened", "Plain words only"]
    found = _texts_of(identifiers.personal_identifiers(docs(texts)).collect(), texts)
    assert found[12] == [("email", "agent-00734/x")]
    assert found[13] == found[14] == []


def test_found_identifiers_lead_to_further_patterns(docs):
    texts = [f"Please write to user{i}@mail.example.com soon" for i in range(60)]
    texts += [f"Please write to agent-{i:05}/x soon" for i in range(12)]
    texts += [f"Show badge no agent-{i:05}/x here" for i in range(12)] + ["Show badge no agent-77777/x here"]
    found = _texts_of(identifiers.personal_identifiers(docs(texts)).collect(), texts)
    assert found[60] == [("email", "agent-00000/x")]
    assert found[84] == [("email", "agent-77777/x")]


def test_known_credentials(docs):
    texts = [
        'Ä API_KEY = "abcd1234efgh" token: short token=token :abcdefghijk',
        "AKIAABCDEFGHIJKL AKIASHORT " + "0123456789abcdef" * 2,
        None,
        "",
        "a" * 100_000,
    ]
    rows = secrets.secrets(docs(texts)).collect()
    found = _texts_of(rows, texts)
    assert found[0] == [("assign", 'API_KEY = "abcd1234efgh')]
    assert found[1] == [("access", "AKIAABCDEFGHIJKL"), ("hex", "0123456789abcdef" * 2)]
    assert found[2] == found[3] == []
    assert found[4] == [("hex", texts[4])]
    assert secrets.secrets(docs([])).collect() == []


def test_random_strings_are_told_from_words(spark):
    draw = random.Random(3)
    alphabet = string.ascii_letters + string.digits + "+/"
    words = ["user", "profile", "setting", "Version", "network", "Interface", "2024", "default", "path"]
    rows = [("".join(draw.choice(alphabet) for _ in range(40)), True) for _ in range(60)]
    rows += [("".join(draw.choice(words) for _ in range(6)) + "7", False) for _ in range(200)]
    table = spark.createDataFrame(rows, "value string, random boolean")
    found = [r.random for r in secrets.discoveries(secrets.randomness(table)).collect()]
    assert all(found) and len(found) > 45


def test_random_values_are_found_after_their_names(docs):
    draw = random.Random(8)
    key = lambda: "".join(draw.choice(string.ascii_letters + string.digits) for _ in range(40))
    forms = ["AWS_SECRET_ACCESS_KEY={}", "DB_PASS={}\n", "https://a.test/f?sig={}&x=1", "DB_PASS: {}", "pass='{}'", 'x = "{}"', "k={}=="]
    keys = [key() for _ in range(10 * len(forms))]
    texts = [forms[i % len(forms)].format(k) for i, k in enumerate(keys)]
    found = _texts_of(secrets.secrets(docs(texts)).collect(), texts)
    for form in range(len(forms)):
        right = [found[i] in ([("random", keys[i])], [("random", keys[i] + "==")]) for i in range(form, len(keys), len(forms))]
        assert sum(right) >= 8, forms[form]


def _without_repeats(texts):
    """Plain version of the line deduplication, over all texts in order of their ids."""
    places = defaultdict(list)
    for doc_id, text in enumerate(texts):
        lines = [(i, line.strip(" \t\r\x0b\x0c")) for i, line in enumerate((text or "").split("\n"))]
        lines = [line for line in lines if line[1]]
        for nth in range(len(lines) - 2):
            window = lines[nth : nth + 3]
            places[tuple(line for _, line in window)].append((doc_id, nth, set(range(window[0][0], window[2][0] + 1))))
    cut, stay = defaultdict(set), defaultdict(set)
    for (first, first_nth, lines), *later in (found for found in places.values() if len(found) > 1):
        stay[first] |= lines
        for doc_id, nth, covered in later:
            if doc_id != first or nth - first_nth >= 3:
                cut[doc_id] |= covered
    gone = {doc_id: lines - stay[doc_id] for doc_id, lines in cut.items() if lines - stay[doc_id]}
    return [
        "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone[doc_id]) if doc_id in gone else text
        for doc_id, text in enumerate(texts)
    ]


def test_later_repeated_passages_are_cut(docs):
    texts = ["a\nb\nc\nd\nown", "start\na\n\n b \nc\nd\nend", "b\nc\nx", None, "", "a\nb", "q\nq\nq\nq\nq", "a\nb\nc", "}\n{\n}\n{\n}"]
    rows = {r.doc_id: r for r in line_windows.without_repeated_lines(docs(texts)).collect()}
    assert [rows[i].text for i in range(9)] == [texts[0], "start\nend", texts[2], None, "", "a\nb", texts[6], "", texts[8]]
    assert rows[1].removed_lines == 5 and rows[7].removed_lines == 3 and rows[0].part == "x"
    assert line_windows.without_repeated_lines(docs([])).collect() == []


def test_repeated_passages_equal_plain_python(docs):
    draw = random.Random(5)
    texts = ["\n".join(draw.choice(["a", "b", "c", "", " a", "d\r"]) for _ in range(draw.randrange(12))) for _ in range(300)]
    texts += ["long\n" * 20_000, "\n" * 500, None]
    rows = {r.doc_id: r.text for r in line_windows.without_repeated_lines(docs(texts)).collect()}
    assert [rows[i] for i in range(len(texts))] == _without_repeats(texts)


def test_hot_and_rare_keys_join_alike(spark, monkeypatch):
    monkeypatch.setattr(joins, "HOT_SHARE", 4)
    rows = spark.createDataFrame([(k, i) for i, k in enumerate("aaaaaabbc")], "k string, i int")
    keys = spark.createDataFrame([("a", 6, "hot"), ("b", 2, "rare")], "k string, n bigint, v string")
    got = joins.join_with_hot_keys(rows, keys, ["k"], rows.count())
    assert Counter((r.k, r.v) for r in got.collect()) == {("a", "hot"): 6, ("b", "rare"): 2}


def test_documents_may_have_columns_of_any_name(docs):
    odd = docs(["a\nb\nc", "a\nb\nc\nd"]).selectExpr("doc_id", "text", "doc_id as _covered", "'x' as `a.b`", "1 as start", "'y' as removed_lines")
    rows = {r.doc_id: r.asDict() for r in line_windows.without_repeated_lines(odd).collect()}
    assert rows[1] == {"doc_id": 1, "text": "d", "_covered": 1, "a.b": "x", "start": 1, "removed_lines": 3}


def _matches(text, pattern, good=lambda match: True):
    return [(m.start(), m.end()) for m in re.finditer(pattern, text) if good(m)]


def _luhn(text):
    digits = [int(c) for c in text if c.isdigit()]
    doubled = [d * 2 - 9 * (d > 4) if i % 2 else d for i, d in enumerate(reversed(digits))]
    return 13 <= len(digits) <= 19 and sum(doubled) % 10 == 0


def _known_identifiers(text):
    found = {
        "email": _matches(text, r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
        "ip": _matches(text, r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) < 256 for p in m[0].split("."))),
        "card": _matches(text, r"[0-9]([\x20-]?[0-9])+", lambda m: _luhn(m[0])),
        "phone": _matches(text, r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= sum(c.isdigit() for c in m[0]) <= 15),
    }
    return ",".join(f"{kind}:{a}:{b}" for kind, spans in found.items() for a, b in spans)


def _known_credentials(text):
    assign = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = [(a, 0, b, "assign") for a, b in _matches(text, assign, lambda m: len(m[2]) >= 8)]
    found += [(a, 1, b, "access") for a, b in _matches(text, "AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16)]
    found += [(a, 2, b, "hex") for a, b in _matches(text, "[0-9a-f]+", lambda m: len(m[0]) >= 32)]
    return ",".join(f"{kind}:{a}:{b}" for a, _, b, kind in sorted(found))


def test_known_forms_equal_plain_patterns(docs):
    draw = random.Random(9)
    parts = ["a", "b@", ".", "-", " ", "4", "255", "256", "+1", "(", ")", "4111 1111 1111 1111", "@x.y", "é", "%", "_"]
    parts += ["password", "TOKEN", "api_key", "apikey", "=", ":", '"', "'", "AKIA", "ABCD1234", "0123456789abcdef", "A", "/", "\n"]
    texts = ["".join(draw.choice(parts) for _ in range(draw.randrange(25))) for _ in range(3000)]
    digest = lambda spans: hashlib.sha256(spans.encode()).hexdigest()
    for row in identifiers.personal_identifiers(docs(texts)).collect():
        assert row.base_sha256 == digest(_known_identifiers(texts[row.doc_id])), texts[row.doc_id]
    for row in secrets.secrets(docs(texts)).collect():
        assert row.base_sha256 == digest(_known_credentials(texts[row.doc_id])), texts[row.doc_id]


def test_short_random_keys_are_told_from_names(spark):
    """22 characters are a key of 128 bits. All keys and names here are made up."""
    draw = random.Random(12)
    words = "user profile Setting version Network interface default Path request Handler index Buffer stream Value".split()
    key = lambda: "".join(draw.choice(string.ascii_letters + string.digits + "+/") for _ in range(22))
    names = {("_".join(draw.choice(words) for _ in range(4)) + str(draw.randrange(100)))[-22:] for _ in range(3000)}
    rows = [(key(), True) for _ in range(500)] + [(name, False) for name in sorted(names)]
    found = secrets.discoveries(secrets.randomness(spark.createDataFrame(rows, "value string, random boolean"))).collect()
    assert sum(r.random for r in found) >= 450 and sum(not r.random for r in found) <= 0.01 * len(names)
