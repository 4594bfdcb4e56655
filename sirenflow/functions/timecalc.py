"""Time arithmetic on zone-free timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros_between(start, end) -> Column:
    """Signed microseconds from `start` to `end`; NULL if either is NULL.

    Microseconds, not seconds: 300.5 s must stay above a 300 s threshold.
    """
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end))


def seconds_between(start, end) -> Column:
    """Signed seconds with microsecond precision as decimal(18,6)."""
    us = micros_between(start, end)
    return (us.cast("decimal(24,6)") / F.lit(1000000)).cast("decimal(18,6)")


def day_start(ts) -> Column:
    """Midnight of the timestamp's day, still a zone-free timestamp."""
    return _col(ts).cast("date").cast("timestamp_ntz")


def sunday_zero_dow(d) -> Column:
    """Day of week with Sunday 0 through Saturday 6."""
    return (F.dayofweek(_col(d)) - 1).cast("int")


def month_start(d) -> Column:
    """First day of the calendar month as a date."""
    return F.trunc(_col(d).cast("date"), "month")


def ntz_literal(value) -> Column:
    """A TIMESTAMP_NTZ literal from a datetime, date or ISO text.

    Built from text so no time zone ever shifts it.
    """
    import datetime as dt
    if isinstance(value, dt.datetime):
        text = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        text = value.isoformat() + " 00:00:00"
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")


def date_literal(value) -> Column:
    import datetime as dt
    if isinstance(value, dt.datetime):
        value = value.date()
    return F.lit(str(value)[:10]).cast("date")


def hour_start(ts) -> Column:
    """The timestamp cut to its hour, still zone-free."""
    c = _col(ts)
    return day_start(c) + F.make_dt_interval(F.lit(0), F.hour(c))


def timestamp_text(ts) -> Column:
    """'YYYY-MM-DD HH:MM:SS', plus '.ffffff' (six digits) when there is a fraction."""
    c = _col(ts)
    frac = F.date_format(c, "SSSSSS")
    return F.when(c.isNotNull(), F.concat(
        F.date_format(c, "yyyy-MM-dd HH:mm:ss"),
        F.when(frac != "000000", F.concat(F.lit("."), frac)).otherwise(F.lit(""))))
