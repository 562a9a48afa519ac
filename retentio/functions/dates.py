"""Calendar expressions shared by the retention reports.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation.  They assume a UTC session (see :mod:`retentio.session`).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Seconds in one day; the reports measure windows such as "90 days" as exact
#: multiples of it, since UTC has no daylight-saving shifts.
SECONDS_PER_DAY = 86_400


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant (the session is UTC); NULL stays NULL."""
    return F.to_date(col(ts))


def month_start(d: Column | str) -> Column:
    """First day of the month of a date or instant, as a DATE."""
    return F.trunc(col(d), "month")


def month_index(d: Column | str) -> Column:
    """Months since year 0 of a date; differences count calendar months."""
    d = col(d)
    return F.year(d) * 12 + F.month(d) - 1


def calendar_month_diff(end: Column | str, start: Column | str) -> Column:
    """Whole calendar-month boundaries from ``start`` to ``end`` as BIGINT.

    31 January to 1 February is 1; 1 January to 31 January is 0.
    """
    return (month_index(end) - month_index(start)).cast("bigint")


def month_from_index(idx: Column | str) -> Column:
    """Inverse of :func:`month_index`: the first day of that month."""
    idx = col(idx)
    return F.make_date(F.floor(idx / 12).cast("int"), (F.pmod(idx, F.lit(12)) + 1).cast("int"), F.lit(1))


def first_boundary_index(ts: Column) -> Column:
    """Index of the first month whose first instant is at or after ``ts``."""
    idx = month_index(F.to_date(ts))
    on_boundary = ts == F.trunc(F.to_date(ts), "month").cast("timestamp")
    return F.when(on_boundary, idx).otherwise(idx + 1)


def cohort_label(month: Column | str) -> Column:
    """A cohort month written as ``yyyy/MM``, which sorts in date order."""
    return F.date_format(col(month).cast("timestamp"), "yyyy/MM")


def add_seconds(ts: Column | str, seconds: int) -> Column:
    """Shift an instant by a fixed number of seconds."""
    return col(ts) + F.make_interval(secs=F.lit(seconds))


def micros(ts: Column | str) -> Column:
    """Microseconds since the epoch, for ordering and range frames."""
    return F.unix_micros(col(ts))
