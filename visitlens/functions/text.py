"""Line-level text expressions shared by the log and merge parsers.

Log lines come from systems that trim and split the way Java's
``String.trim`` and ``String.split`` do, so these helpers reproduce those
rules with Spark's built-in string functions (no Python in the row path).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every code point from U+0000 to U+0020 inclusive: the set Java's trim removes.
CONTROL_AND_SPACE = "".join(chr(code) for code in range(0x21))


def java_trim(col: Column) -> Column:
    """Strip every character up to U+0020 from both ends (tabs, CR and NUL too).

    Spark's ``trim`` only removes spaces, so ``btrim`` with the full set is used.
    U+FEFF and other Unicode spaces are kept, as Java keeps them.
    """
    return F.btrim(col, F.lit(CONTROL_AND_SPACE))


def tab_fields(col: Column) -> Column:
    """Split on tab, keeping inner empty fields (trailing ones are gone after trimming)."""
    return F.split(col, "\t", -1)


def field(fields: Column, index: int) -> Column:
    """0-based field access that yields null past the end instead of raising under ANSI mode."""
    return F.get(fields, index)


def strip_trailing_tabs(col: Column) -> Column:
    """Drop trailing tab characters only, the way Java's split drops trailing empty fields."""
    return F.regexp_replace(col, r"\t+\z", "")


def is_signed_integer_text(col: Column) -> Column:
    """True when the text is ASCII digits with an optional sign and nothing else.

    ``try_cast`` alone would also accept surrounding spaces, so the pattern is
    checked first; ``\\z`` (not ``$``) keeps a trailing CR or LF from matching.
    """
    return col.rlike(r"^[+-]?[0-9]+\z")


def to_long_strict(col: Column) -> Column:
    """The text as a 64-bit integer when it is a plain signed integer that fits, else null."""
    return F.when(is_signed_integer_text(col), col.try_cast("bigint"))


def last_path_component(col: Column) -> Column:
    """Text after the final '/', or the whole text when it has none."""
    return F.substring_index(col, "/", -1)


def evaluate_once(df, **exprs):
    """Add columns computed exactly once per row.

    Catalyst pushes a filter on a derived column down through the projection
    that defines it, re-evaluating the expression inside the filter (a split or
    a regex per reference). A one-element ``inline`` is a generator, which
    filters on its outputs cannot pass, so each expression runs once per row;
    on long log lines this made parsing about four times faster.
    """
    kept = [c for c in df.columns if c not in exprs]
    pinned = F.struct(*[expr.alias(name) for name, expr in exprs.items()])
    return df.select(*kept, F.inline(F.array(pinned)))
