"""Line parsing, host extraction and day rules on hand-made rows."""

import datetime as dt

import pytest
from helpers import click_table, rule_set
from pyspark.sql import functions as F

from visitlens.operators.parse import parse_clicks, with_day, with_host
from visitlens.operators.visits import audit_clicks, category_visits

T = "\t"


def test_trim_then_split_shifts_fields_and_keeps_inner_empties(spark):
    lines = [
        f"u1{T}http://a.test/{T}{T}86400{T}t{T}",
        f"u1{T}http://a.test/{T}r{T}86400{T}{T}",
        f"u1{T}http://a.test/{T}r{T}-1{T}t{T}extra",
        f"u2{T}http://a.test/{T}r{T}{T}{T}",
        "",
        f"{T}http://a.test/{T}r{T}86400{T}t",
        f"\x00 u9{T}x{T}y{T}1\r",
    ]
    rows = parse_clicks(click_table(spark, lines)).orderBy("byte_offset").collect()
    got = [(r.uid, r.url, r.referrer, r.ts_raw, r.title) for r in rows]
    assert got == [
        ("u1", "http://a.test/", "", "86400", "t"),
        ("u1", "http://a.test/", "r", "86400", None),
        ("u1", "http://a.test/", "r", "-1", "t"),
        ("http://a.test/", "r", "86400", "t", None),
        ("u9", "x", "y", "1", None),
    ]


def test_bom_is_not_trimmed(spark):
    rows = parse_clicks(click_table(spark, [f"﻿u1{T}http://a.test/{T}r{T}1"])).collect()
    assert rows[0].uid == "﻿u1"


@pytest.mark.parametrize(
    "url, host",
    [
        ("http://a.test/x", "a.test"),
        ("http://a.test", "a.test"),
        ("http://a.test:8014/i#f", "a.test"),
        ("http://A.Test/", "A.Test"),
        ("http://", None),
        ("http:///", None),
        ("", None),
        ("https://a.test/", None),
        ("HTTP://a.test/", None),
        ("http:///p", ""),
        ("http://:80/", ""),
        ("http://a.test?q=1", "a.test?q=1"),
        ("http://a.test#f", "a.test#f"),
        ("http://a.test:/", "a.test:"),
        ("http://a.test:80:/", "a.test"),
        ("http://u@a.test/", "u@a.test"),
        ("http://u:p@a.test/", "u"),
        ("http://u:p@a.test:80/", "u:p@a.test:80"),
        ("http://[::1]:80/", "[::1]:80"),
        ("http://a.test/a b", "a.test"),
        ("http://例子.test/", "例子.test"),
    ],
)
def test_host_rules(spark, url, host):
    df = spark.createDataFrame([(url,)], "url string")
    assert with_host(df).first().host == host


@pytest.mark.parametrize(
    "ts, seconds, day",
    [
        ("86400", 86400, dt.date(1970, 1, 2)),
        ("-1", -1, dt.date(1969, 12, 31)),
        ("+86400", 86400, dt.date(1970, 1, 2)),
        ("1793491663", 1793491663, dt.date(2026, 11, 1)),
        ("", None, None),
        ("n/a", None, None),
        ("1.5", None, None),
        (" 12", None, None),
        ("12 ", None, None),
        ("1.7e9", None, None),
        ("0x10", None, None),
        ("9223372036854775807", None, None),
        ("99999999999999999999", None, None),
        ("1793491663000", None, None),
        ("-62135510400", -62135510400, dt.date(1, 1, 2)),
        ("-62135510401", None, None),
        ("253402214399", 253402214399, dt.date(9999, 12, 30)),
        ("253402214400", None, None),
    ],
)
def test_day_rules(spark, ts, seconds, day):
    df = spark.createDataFrame([(ts,)], "ts_raw string")
    row = with_day(df).first()
    assert (row.ts_seconds, row.day) == (seconds, day)


def test_day_in_other_zone(spark):
    df = spark.createDataFrame([("57600",), ("0",)], "ts_raw string")
    days = [r.day for r in with_day(df, tz="Asia/Shanghai").collect()]
    assert days == [dt.date(1970, 1, 2), dt.date(1970, 1, 1)]


def test_rejection_order(spark):
    rules = rule_set(spark, [f"a.test{T}news"])
    lines = [
        f"u1{T}http://a.test/{T}{T}86400{T}t{T}",
        f"u2{T}http://a.test/{T}r{T}{T}{T}",
        "",
        f"u3{T}https://a.test/{T}r{T}86400",
        f"{T}http://a.test/{T}r{T}86400{T}t",
        f"u4{T}http://b.test/{T}r{T}n/a",
        f"u5{T}http://a.test/{T}r{T}{T}t",
        f"u6{T}http://a.test/{T}r{T}1.5",
        f"u7{T}http://a.test/{T}r{T} 12{T}t",
        f"u8{T}http://a.test/{T}r{T}9223372036854775807",
    ]
    clicks = click_table(spark, lines)
    reasons = [r.reason for r in audit_clicks(clicks, rules).orderBy("byte_offset").collect()]
    assert reasons == [
        "short_line",
        "short_line",
        "bad_url",
        "bad_url",
        "unclassified",
        "empty_timestamp",
        "bad_timestamp",
        "bad_timestamp",
        "bad_timestamp",
    ]
    visits = category_visits(clicks, rules)
    assert visits.count() + audit_clicks(clicks, rules).count() == len(lines)


def test_referrer_never_classifies(spark):
    rules = rule_set(spark, [f"a.test{T}news"])
    clicks = click_table(spark, [f"u1{T}http://other.test/{T}http://a.test/{T}86400"])
    assert category_visits(clicks, rules).count() == 0


def test_parse_keeps_duplicates(spark):
    line = f"u1{T}http://a.test/{T}r{T}86400"
    clicks = click_table(spark, [line, line, line])
    assert parse_clicks(clicks).where(F.col("uid") == "u1").count() == 3
