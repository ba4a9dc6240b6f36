"""Time conversions as Column expressions.

All conversions produce ``timestamp_ntz`` wall-clock values computed by
arithmetic on the Unix epoch, so they do not depend on the session zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F



def ntz_literal(value: dt.datetime) -> Column:
    """A timestamp_ntz literal of a naive wall-clock value (no zone involved)."""
    return F.lit(value.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")


def _epoch_ntz() -> Column:
    return ntz_literal(dt.datetime(1970, 1, 1))


# Local-time text with optional milliseconds, as device logs write it.
LOCAL_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSS]"
# Day-first local time, as phones write device_time.
DAY_FIRST_FORMAT = "dd/MM/yyyy HH:mm:ss"


def epoch_seconds_to_utc(col: Column | str) -> Column:
    """Epoch seconds (possibly fractional) as a UTC wall-clock timestamp_ntz."""
    c = F.col(col) if isinstance(col, str) else col
    micros = (c * F.lit(1_000_000)).try_cast("bigint")
    return F.timestamp_add("MICROSECOND", micros, _epoch_ntz())


def epoch_millis_to_utc(col: Column | str) -> Column:
    """Epoch milliseconds as a UTC wall-clock timestamp_ntz."""
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_add("MILLISECOND", c, _epoch_ntz())


def parse_local_time(col: Column | str, fmt: str = LOCAL_TIME_FORMAT,
                     trim: bool = True) -> Column:
    """Parse local-time text to timestamp_ntz; unreadable text gives NULL."""
    c = F.col(col) if isinstance(col, str) else col
    if trim:
        c = F.trim(c)
    parsed = F.try_to_timestamp(c, F.lit(fmt))
    # The session zone is UTC, so the parsed instant's wall clock is the text.
    return parsed.cast("timestamp_ntz")


def shift(col: Column, hours: int = 0, minutes: int = 0, seconds: int = 0) -> Column:
    """Add a fixed offset to a timestamp column."""
    total = hours * 3600 + minutes * 60 + seconds
    return F.timestamp_add("SECOND", F.lit(total), col)


def parse_bound(text: str) -> tuple[dt.datetime, bool]:
    """Read a range bound ``yyyy-MM-dd HH:mm:ss[.SSS]``.

    Returns the instant and whether it is inclusive.  An hour of 24 means
    the next midnight and is exclusive.
    """
    text = text.strip()
    day, _, clock = text.partition(" ")
    clock = clock or "00:00:00"
    hms, _, frac = clock.partition(".")
    hour, minute, second = (int(x) for x in hms.split(":"))
    micros = int((frac + "000000")[:6]) if frac else 0
    base = dt.datetime.strptime(day, "%Y-%m-%d")
    if hour == 24:
        if minute or second or micros:
            raise ValueError(f"hour 24 must be exactly midnight: {text!r}")
        return base + dt.timedelta(days=1), False
    return base.replace(hour=hour, minute=minute, second=second, microsecond=micros), True


def within_local_range(ts: Column, lower: str, upper: str) -> Column:
    """``lower <= ts <= upper`` on local-time text bounds (hour 24 exclusive)."""
    lo, lo_inclusive = parse_bound(lower)
    hi, hi_inclusive = parse_bound(upper)
    lo_c = ntz_literal(lo)
    hi_c = ntz_literal(hi)
    low_ok = ts >= lo_c if lo_inclusive else ts > lo_c
    high_ok = ts <= hi_c if hi_inclusive else ts < hi_c
    return low_ok & high_ok
