"""Cleaning: which subscription rows the reports may use.

A row is valid when its start is present, not after the report instant and not
after its cancellation.  Full instants are compared, so both bounds are
inclusive: a zero-length subscription is kept, while a cancellation earlier on
the same day as the start drops the row.  Nothing is deduplicated, trimmed or
case-folded; repeated rows all count.

The two single-column predicates reach the Parquet scan as pushed filters; the
column-to-column comparison runs right after the scan in the same code-generated
stage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retentio.functions.dates import utc_date
from retentio.session import as_of_timestamp

START = "subscription_started"
CANCEL = "cancel_time"
PLAN = "subscription_plan_type"

CLEANED_COLUMNS = ("subscription_start_date", "cancel_date", "subscription_plan_type")

#: Rejection reasons, in the order they are tested.
NO_START = "no_start"
FUTURE_START = "future_start"
CANCEL_BEFORE_START = "cancel_before_start"


def has_start(start: str = START) -> Column:
    return F.col(start).isNotNull()


def not_in_future(as_of: dt.datetime | None, start: str = START) -> Column:
    return F.col(start) <= as_of_timestamp(as_of)


def valid_interval(start: str = START, cancel: str = CANCEL) -> Column:
    return F.col(cancel).isNull() | (F.col(cancel) >= F.col(start))


def is_valid(as_of: dt.datetime | None, start: str = START, cancel: str = CANCEL) -> Column:
    """The cleaning predicate; never NULL for any input row."""
    return has_start(start) & not_in_future(as_of, start) & valid_interval(start, cancel)


def valid_rows(raw: DataFrame, as_of: dt.datetime | None, start: str = START, cancel: str = CANCEL) -> DataFrame:
    """Raw rows that pass cleaning, with all their columns."""
    return raw.where(is_valid(as_of, start, cancel))


def to_cleaned(valid: DataFrame, start: str = START, cancel: str = CANCEL, plan: str = PLAN) -> DataFrame:
    """Reduce valid rows to the cleaned table's three columns."""
    return valid.select(
        utc_date(start).alias("subscription_start_date"),
        utc_date(cancel).alias("cancel_date"),
        F.col(plan).alias("subscription_plan_type"),
    )


def clean_subscriptions(
    raw: DataFrame,
    as_of: dt.datetime | None = None,
    start: str = START,
    cancel: str = CANCEL,
    plan: str = PLAN,
) -> DataFrame:
    """The cleaned table: UTC start date, UTC cancel date and plan of valid rows.

    ``as_of=None`` uses the clock at the time the plan runs.
    """
    return to_cleaned(valid_rows(raw, as_of, start, cancel), start, cancel, plan)


def reject_reason(as_of: dt.datetime | None, start: str = START, cancel: str = CANCEL) -> Column:
    """The first cleaning rule a row breaks, or NULL for a valid row."""
    return (
        F.when(F.col(start).isNull(), F.lit(NO_START))
        .when(F.col(start) > as_of_timestamp(as_of), F.lit(FUTURE_START))
        .when(F.col(cancel).isNotNull() & (F.col(cancel) < F.col(start)), F.lit(CANCEL_BEFORE_START))
    )


def cleaning_rejects(raw: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Rows that cleaning drops, each with the first rule it breaks.

    Together with :func:`clean_subscriptions` it partitions the input: every raw
    row is either cleaned or rejected, exactly once.
    """
    return (
        raw.select(
            "subscription_id",
            "account_id",
            START,
            CANCEL,
            PLAN,
            reject_reason(as_of).alias("reject_reason"),
        )
        .where(F.col("reject_reason").isNotNull())
    )
