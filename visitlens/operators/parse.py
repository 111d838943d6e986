"""Log-line parsing: fields, host and day.

A log line is ``uid<TAB>url<TAB>referrer<TAB>epoch_seconds[<TAB>title]``. The
whole line is trimmed of every character up to U+0020 before it is split, so
an empty leading uid disappears and the other fields shift left; lines with
fewer than four fields cannot be parsed. Everything here is a projection or
filter over built-in expressions, so it stays inside whole-stage codegen and
runs map-side with no shuffle. Costly values (the split fields, the host, the
epoch seconds) are computed once per row with ``evaluate_once``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.functions.epoch import day_of_epoch, epoch_seconds
from visitlens.functions.text import evaluate_once, java_trim, tab_fields
from visitlens.functions.urls import http_host

MIN_FIELDS = 4
CLICK_FIELDS = ("uid", "url", "referrer", "ts_raw", "title")


def with_fields(click_lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``_fields`` (the trimmed line split on tab) and ``n_fields``."""
    split = evaluate_once(click_lines, _fields=tab_fields(java_trim(F.col(line_col))))
    return split.withColumn("n_fields", F.size("_fields"))


def _field_columns():
    return [F.get(F.col("_fields"), i).alias(name) for i, name in enumerate(CLICK_FIELDS)]


def parse_clicks(click_lines: DataFrame, keep: tuple[str, ...] = ("file_name", "byte_offset")) -> DataFrame:
    """Rows with at least four fields, as ``keep`` columns plus uid, url, referrer, ts_raw, title.

    ``title`` is null when the line has only four fields; later fields are ignored.
    """
    source = click_lines.select(*dict.fromkeys((*keep, "line")))
    split = evaluate_once(source, _fields=tab_fields(java_trim(F.col("line"))))
    return split.where(F.size("_fields") >= MIN_FIELDS).select(*keep, *_field_columns())


def all_lines_parsed(click_lines: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """Every row, with ``n_fields`` and the five field columns (null fields past the end)."""
    split = with_fields(click_lines)
    return split.select(*keep, "n_fields", *_field_columns())


def with_host(df: DataFrame, url_col: str = "url") -> DataFrame:
    """Add ``host``: the URL's host without port, or null when the URL has none."""
    return evaluate_once(df, host=http_host(F.col(url_col)))


def with_host_and_day(df: DataFrame, url_col: str = "url", ts_col: str = "ts_raw", tz: str = "UTC") -> DataFrame:
    """``with_host`` and ``with_day`` in one step (both read only their own field)."""
    pinned = evaluate_once(df, host=http_host(F.col(url_col)), ts_seconds=epoch_seconds(F.col(ts_col)))
    return pinned.withColumn("day", day_of_epoch(F.col("ts_seconds"), tz))


def with_day(df: DataFrame, ts_col: str = "ts_raw", tz: str = "UTC") -> DataFrame:
    """Add ``ts_seconds`` (validated epoch seconds) and ``day`` (its calendar date in ``tz``)."""
    with_seconds = evaluate_once(df, ts_seconds=epoch_seconds(F.col(ts_col)))
    return with_seconds.withColumn("day", day_of_epoch(F.col("ts_seconds"), tz))
