"""Epoch-second timestamps and calendar days.

Clicks carry their time as epoch seconds in text. Only plain signed integers
inside the years 1 to 9999 are valid; anything else (milliseconds out of
range, ``1.5``, ``' 12'``, ``n/a``, 20-digit values) gives null and the click
has no day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from visitlens.functions.text import is_signed_integer_text

# Valid epoch seconds: 0001-01-02T00:00:00Z to 9999-12-30T23:59:59Z inclusive. One day is
# kept clear at each end of years 1 to 9999 so a shift into any time zone stays inside them.
MIN_EPOCH_SECONDS = -62135510400
MAX_EPOCH_SECONDS = 253402214399

SECONDS_PER_DAY = 86400


def epoch_seconds(ts_raw: Column) -> Column:
    """Epoch seconds from text, or null when not a plain in-range integer."""
    value = ts_raw.try_cast("bigint")
    return F.when(is_signed_integer_text(ts_raw) & value.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS), value)


def day_of_epoch(seconds: Column, tz: str = "UTC") -> Column:
    """Calendar date of an epoch-seconds instant in the zone ``tz``.

    UTC uses integer arithmetic (no time-zone lookup in the hot path); other
    zones shift an NTZ timestamp with ``convert_timezone``, which does not
    depend on the session time zone.
    """
    if tz.upper() in ("UTC", "Z", "GMT", "ETC/UTC", "+00:00"):
        unix_day = (seconds - F.pmod(seconds, F.lit(SECONDS_PER_DAY))) / F.lit(SECONDS_PER_DAY)
        return F.date_from_unix_date(unix_day.cast("int"))
    instant = F.timestamp_add("SECOND", seconds, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return F.to_date(F.convert_timezone(F.lit("UTC"), F.lit(tz), instant))


def hour_start(seconds: Column) -> Column:
    """Start of the UTC hour holding the instant, as a TIMESTAMP."""
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600)))
