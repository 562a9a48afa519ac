"""Cohorts and tenure.

A subscription's cohort is the first day of its start month.  Its tenure is the
number of calendar months it touches, from the cohort month to its end: the
cancellation date, or the report date while it is open.  A cancellation after
the report date is not capped, so it fills months that have not happened yet.

Both columns are plain projections of the cleaned rows (no shuffle).  The
histogram of (cohort, tenure) is the compact form every waterfall is derived
from: it is aggregated map-side, so a hot cohort costs one partial row per task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retentio.functions.dates import calendar_month_diff, month_start
from retentio.session import as_of_date

START_DATE = "subscription_start_date"
CANCEL_DATE = "cancel_date"


def cohort_month(start_date: str = START_DATE) -> Column:
    return month_start(start_date)


def end_date(as_of: dt.datetime | None, cancel_date: str = CANCEL_DATE) -> Column:
    """Cancellation date, or the report date for an open subscription."""
    return F.coalesce(F.col(cancel_date), as_of_date(as_of))


def tenure_months(
    as_of: dt.datetime | None, start_date: str = START_DATE, cancel_date: str = CANCEL_DATE
) -> Column:
    """Calendar months touched from the cohort month through the end date."""
    return calendar_month_diff(end_date(as_of, cancel_date), month_start(start_date)) + F.lit(1).cast("bigint")


def with_tenure(
    cleaned: DataFrame,
    as_of: dt.datetime | None = None,
    start_date: str = START_DATE,
    cancel_date: str = CANCEL_DATE,
) -> DataFrame:
    """Add ``cohort_month`` and ``total_active_months`` to cleaned rows."""
    return cleaned.withColumns(
        {
            "cohort_month": cohort_month(start_date),
            "total_active_months": tenure_months(as_of, start_date, cancel_date),
        }
    )


def subscription_tenure(cleaned: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """One row per cleaned row: its cohort month and tenure in months."""
    return with_tenure(cleaned, as_of).select("cohort_month", "total_active_months")


def tenure_histogram(
    cleaned: DataFrame,
    as_of: dt.datetime | None = None,
    group_cols: tuple[str, ...] = (),
    cap: int | None = None,
) -> DataFrame:
    """Count cleaned rows by cohort (plus ``group_cols``) and exact tenure.

    With ``cap`` the tenure is clipped to it first, which is all a waterfall of
    that horizon needs and keeps the histogram at most ``cap`` rows per group.
    """
    tenure = tenure_months(as_of)
    if cap is not None:
        tenure = F.least(tenure, F.lit(cap).cast("bigint"))
    return (
        cleaned.groupBy(cohort_month().alias("cohort_month"), *group_cols, tenure.alias("total_active_months"))
        .agg(F.count(F.lit(1)).alias("subscriptions"))
    )
