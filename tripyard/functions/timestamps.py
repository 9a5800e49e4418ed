"""Time expressions that never consult the session time zone.

Raw trips carry epoch microseconds of naive wall-clock time.  Spark's
``timestampdiff``, ``date_trunc`` and ``date_format`` route timestamp_ntz
values through the session zone, which bends results on daylight-saving
days, so everything here is field arithmetic on dates, hours, minutes and
seconds.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000


def _epoch_ntz() -> Column:
    # A string cast, not a Python datetime literal, which would carry a zone.
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def floor_seconds(micros: Column | str) -> Column:
    """Whole seconds of epoch microseconds, sub-seconds cut (floor)."""
    m = _c(micros)
    return (m - F.pmod(m, F.lit(MICROS_PER_SECOND))).cast("long") / F.lit(MICROS_PER_SECOND)


def micros_to_ntz(micros: Column | str) -> Column:
    """Epoch microseconds → timestamp_ntz at whole seconds."""
    m = _c(micros)
    secs = F.floor(floor_seconds(m)).cast("long")
    return F.timestamp_add("SECOND", secs, _epoch_ntz())


def micros_to_date(micros: Column | str) -> Column:
    """Calendar date of epoch microseconds read as naive wall-clock time."""
    m = _c(micros)
    days = F.floor(m / F.lit(86_400 * MICROS_PER_SECOND)).cast("int")
    return F.date_add(F.lit(_dt.date(1970, 1, 1)), days)


def epoch_seconds(ts: Column | str) -> Column:
    """Seconds since 1970-01-01 of a timestamp_ntz, as a long."""
    t = _c(ts)
    return (F.unix_date(F.to_date(t)).cast("long") * 86_400
            + F.hour(t).cast("long") * 3_600 + F.minute(t).cast("long") * 60
            + F.second(t).cast("long"))


def epoch_minutes(ts: Column | str) -> Column:
    """Whole minutes since 1970-01-01 of a timestamp_ntz, as a long."""
    t = _c(ts)
    return (F.unix_date(F.to_date(t)).cast("long") * 1_440
            + F.hour(t).cast("long") * 60 + F.minute(t).cast("long"))


def date_key(ts_or_date: Column | str) -> Column:
    """yyyymmdd as an integer."""
    d = F.to_date(_c(ts_or_date))
    return (F.year(d) * 10_000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def time_key(ts: Column | str) -> Column:
    """hhmmss as an integer, so 00:05:07 is 507."""
    t = _c(ts)
    return (F.hour(t) * 10_000 + F.minute(t) * 100 + F.second(t)).cast("int")


def clock_text(ts: Column | str) -> Column:
    """Wall-clock time as 'HH:mm:ss'."""
    t = _c(ts)
    return F.format_string("%02d:%02d:%02d", F.hour(t), F.minute(t), F.second(t))


def month_start(d: Column | str) -> Column:
    """First day of the month, as a date."""
    return F.trunc(F.to_date(_c(d)), "month")


def week_start(d: Column | str) -> Column:
    """The Monday on or before the date."""
    return F.trunc(F.to_date(_c(d)), "week")
