"""Local-time and bucketing expressions.

Local time is UTC minus a constant 3 hours (no daylight saving).  All wall-clock
work is done on a ``long`` count of local microseconds since 1970-01-01 00:00,
so results never depend on the session time zone; ``timestamp_ntz`` columns
are only built for output.

Buckets round to the *nearest* multiple of the width, an exact half going to
the even multiple (the rounding of pandas ``Series.dt.round``), not the floor
that ``window()`` or ``date_trunc`` would give.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Local time offset of the metropolitan area: UTC minus 3 hours, all year.
LOCAL_OFFSET_HOURS = 3
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * 60 * MICROS_PER_MINUTE
LOCAL_OFFSET_MICROS = LOCAL_OFFSET_HOURS * 60 * MICROS_PER_MINUTE

# Day of week of 1970-01-01 with Monday = 0 (it was a Thursday).
EPOCH_WEEKDAY = 3


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _div(value: Column, n: int) -> Column:
    """Integer division of a non-negative long by a positive constant (exact)."""
    return F.call_function("div", value, F.lit(n).cast("long"))


def local_micros(utc_ts: Column | str) -> Column:
    """Local wall-clock microseconds of a UTC instant (``timestamp``)."""
    return F.unix_micros(_col(utc_ts)) - F.lit(LOCAL_OFFSET_MICROS)


def ntz_from_micros(us: Column | str) -> Column:
    """``timestamp_ntz`` wall time for a count of microseconds since 1970-01-01."""
    us = _col(us)
    days = _div(us, MICROS_PER_DAY)
    rest = us - days * MICROS_PER_DAY
    secs = (rest.cast("decimal(20,0)") / F.lit(MICROS_PER_SECOND)).cast("decimal(18,6)")
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return epoch + F.make_dt_interval(days.cast("int"), F.lit(0), F.lit(0), secs)


def round_micros(us: Column | str, minutes: int) -> Column:
    """Round microseconds to the nearest multiple of ``minutes``; halves to even."""
    us = _col(us)
    width = minutes * MICROS_PER_MINUTE
    q = _div(us, width)
    r = us - q * F.lit(width)
    up = (r * 2 > width) | ((r * 2 == width) & (F.pmod(q, F.lit(2)) == 1))
    return (q + F.when(up, 1).otherwise(0)) * F.lit(width)


def hm_label(us: Column | str) -> Column:
    """'HH:MM' of a local wall time given in microseconds."""
    minute_of_day = F.pmod(_div(_col(us), MICROS_PER_MINUTE), F.lit(1440))
    return F.format_string("%02d:%02d", _div(minute_of_day, 60).cast("int"),
                           F.pmod(minute_of_day, F.lit(60)).cast("int"))


def local_date(us: Column | str) -> Column:
    """Calendar date of a local wall time given in microseconds."""
    days = _div(_col(us), MICROS_PER_DAY).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)


def utc_date(utc_ts: Column | str) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    days = _div(F.unix_micros(_col(utc_ts)), MICROS_PER_DAY).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)


def hour_of(us: Column | str) -> Column:
    return _div(F.pmod(_div(_col(us), MICROS_PER_MINUTE), F.lit(1440)), 60).cast("int")


def minute_of(us: Column | str) -> Column:
    return F.pmod(_div(_col(us), MICROS_PER_MINUTE), F.lit(60)).cast("int")


def weekday_number(us: Column | str) -> Column:
    """Day of week of a local wall time in microseconds, Monday = 0 ... Sunday = 6."""
    days = _div(_col(us), MICROS_PER_DAY)
    return F.pmod(days + EPOCH_WEEKDAY, F.lit(7)).cast("int")


def day_class(week: Column | str) -> Column:
    """'FD' (weekend: Saturday, Sunday) or 'BD' (business day) from a Monday = 0 weekday."""
    return F.when(_col(week) >= 5, F.lit("FD")).otherwise(F.lit("BD"))


def day_start_micros(day: str) -> int:
    """Local microseconds of 00:00 on a 'YYYY-MM-DD' date (computed in Python when the plan is built)."""
    d = dt.date.fromisoformat(str(day))
    return (d - dt.date(1970, 1, 1)).days * MICROS_PER_DAY


def utc_micros_of_local(local_us: int) -> int:
    """UTC microseconds of a local wall time in microseconds (computed in Python when the plan is built)."""
    return local_us + LOCAL_OFFSET_MICROS
