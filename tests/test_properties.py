"""Parsing, host and day rules against plain-Python versions, on generated odd lines."""

import datetime as dt
import re

from helpers import click_table
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from visitlens.operators.parse import parse_clicks, with_day, with_host

EPOCH = dt.date(1970, 1, 1)


def trim_like_java(s: str) -> str:
    i, j = 0, len(s)
    while i < j and ord(s[i]) <= 0x20:
        i += 1
    while j > i and ord(s[j - 1]) <= 0x20:
        j -= 1
    return s[i:j]


def split_like_java(s: str, sep: str) -> list[str]:
    if s == "":
        return [""]
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def expected_fields(line: str):
    fields = split_like_java(trim_like_java(line), "\t")
    if len(fields) < 4:
        return None
    return fields[0], fields[1], fields[2], fields[3], fields[4] if len(fields) > 4 else None


def expected_host(url: str):
    if not url.startswith("http://"):
        return None
    parts = split_like_java(url, "/")
    if len(parts) < 3:
        return None
    piece = parts[2]
    halves = split_like_java(piece, ":")
    return halves[0] if len(halves) == 2 else piece


def expected_day(ts: str):
    if not re.fullmatch(r"[+-]?[0-9]+", ts, flags=re.ASCII):
        return None
    value = int(ts)
    if not -62135510400 <= value <= 253402214399:
        return None
    return EPOCH + dt.timedelta(days=value // 86400)


pieces = st.sampled_from(["", " ", "\t", "\r", "\x00", "\ufeff", ":", "/", "//", "80", "a.test", "例", "?q=1", "#f", "@", "\u3000"])
urls = st.builds(
    lambda scheme, parts: scheme + "".join(parts),
    st.sampled_from(["http://", "https://", "HTTP://", "http:/", "", "http:///", "ftp://"]),
    st.lists(pieces, max_size=6),
)
stamps = st.one_of(
    st.integers(min_value=-70_000_000_000, max_value=260_000_000_000).map(str),
    st.sampled_from(["", "n/a", "-", " 12", "12 ", "1.5", "1.7e9", "+86400", "-0", "00086400", "99999999999999999999", "１２"]),
)
lines = st.builds(
    lambda lead, uid, url, ref, ts, title, tail: lead + "\t".join([uid, url, ref, ts] + title) + tail,
    st.sampled_from(["", " ", "\t", "\x00", "\ufeff"]),
    st.sampled_from(["", "u1", "U1", "00000000000000000000000000000000", "\ufeffu2"]),
    urls,
    st.sampled_from(["", "http://a.test/"]),
    stamps,
    st.lists(st.sampled_from(["", "t", "标题", "a b"]), max_size=2),
    st.sampled_from(["", "\t", "\t\r", "\r", " \t ", "\t\t"]),
) | st.text(alphabet="\t a:/\r0", max_size=12)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(lines, min_size=40, max_size=80))
def test_parse_host_and_day_match_plain_python(spark, generated):
    parsed = with_day(with_host(parse_clicks(click_table(spark, generated))))
    got = {r.byte_offset: r for r in parsed.collect()}
    for i, line in enumerate(generated):
        want = expected_fields(line)
        row = got.get(i * 1000)
        if want is None:
            assert row is None, repr(line)
            continue
        assert (row.uid, row.url, row.referrer, row.ts_raw, row.title) == want, repr(line)
        assert row.host == expected_host(row.url), repr(row.url)
        assert row.day == expected_day(row.ts_raw), repr(row.ts_raw)
