"""Retention waterfalls: per cohort, how many subscriptions reached month k.

Two shapes are offered.

* :func:`waterfall_view` is the published wide view: one row per cohort label
  with ``Month_1`` .. ``Month_H`` columns.
* :func:`waterfall_long` is the long form ``(label, month, retained)``.

Both start from the (cohort, capped tenure) histogram: the scan of the
subscription rows feeds one small hash aggregation (two keys, one counter),
which is combined map-side and holds at most ``H`` rows per cohort whatever
the data size.  The per-month columns or rows are then computed from that
small table, so any horizon costs the scan the same.

Months nobody reached are 0, never NULL, and months without starts have no row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio.functions.dates import cohort_label
from retentio.operators.tenure import tenure_histogram

HORIZON = 63
LABEL = "subscription_started"


def month_column(k: int) -> str:
    return f"Month_{k}"


def waterfall_view(
    cleaned: DataFrame,
    as_of: dt.datetime | None = None,
    horizon: int = HORIZON,
    sort: bool = True,
) -> DataFrame:
    """Wide waterfall: ``subscription_started`` then ``Month_1`` .. ``Month_<horizon>``.

    Rows are sorted by label unless ``sort`` is false (a caller that aggregates
    further does not need the sort).
    """
    hist = tenure_histogram(cleaned, as_of, cap=horizon)
    t, n = F.col("total_active_months"), F.col("subscriptions")
    counts = [
        F.sum(F.when(t >= F.lit(k), n).otherwise(F.lit(0))).cast("bigint").alias(month_column(k))
        for k in range(1, horizon + 1)
    ]
    wide = hist.groupBy("cohort_month").agg(*counts)
    out = wide.select(cohort_label("cohort_month").alias(LABEL), *[month_column(k) for k in range(1, horizon + 1)])
    return out.orderBy(LABEL) if sort else out


def survivors_by_month(hist: DataFrame, group_cols: tuple[str, ...], horizon: int) -> DataFrame:
    """Turn a capped (cohort, groups, tenure) histogram into per-month survivor counts.

    Returns ``cohort_month``, the groups, ``month`` (1 .. horizon), ``retained``
    and ``cohort_size``; every group gets every month, zero-filled.
    """
    expanded = hist.select(
        "cohort_month",
        *group_cols,
        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("month"),
        "total_active_months",
        "subscriptions",
    )
    return expanded.groupBy("cohort_month", *group_cols, "month").agg(
        F.sum(F.when(F.col("total_active_months") >= F.col("month"), F.col("subscriptions")).otherwise(F.lit(0)))
        .cast("bigint")
        .alias("retained"),
        F.sum("subscriptions").cast("bigint").alias("cohort_size"),
    )


def waterfall_long(
    cleaned: DataFrame,
    as_of: dt.datetime | None = None,
    horizon: int = HORIZON,
    group_cols: tuple[str, ...] = (),
    sort: bool = True,
) -> DataFrame:
    """Long waterfall ``(subscription_started, *group_cols, month, retained)``.

    ``group_cols`` splits each cohort further, for example by plan; NULL is a
    group of its own.
    """
    hist = tenure_histogram(cleaned, as_of, group_cols, cap=horizon)
    per_month = survivors_by_month(hist, group_cols, horizon)
    out = per_month.select(
        cohort_label("cohort_month").alias(LABEL),
        *group_cols,
        F.col("month").cast("int").alias("month"),
        "retained",
    )
    return out.orderBy(LABEL, *group_cols, "month") if sort else out


def retention_curve_percent(
    cleaned: DataFrame, as_of: dt.datetime | None = None, horizon: int = HORIZON
) -> DataFrame:
    """Each cohort's waterfall as the percentage of its starters reaching month k."""
    hist = tenure_histogram(cleaned, as_of, cap=horizon)
    per_month = survivors_by_month(hist, (), horizon)
    return per_month.select(
        cohort_label("cohort_month").alias(LABEL),
        F.col("month").cast("int").alias("month"),
        F.col("cohort_size"),
        (F.lit(100.0) * F.col("retained") / F.col("cohort_size")).alias("pct"),
    )


def waterfall_from_histogram(hist: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Long waterfall from an existing (cohort, tenure, subscriptions) histogram."""
    capped = hist.groupBy(
        "cohort_month", F.least("total_active_months", F.lit(horizon).cast("bigint")).alias("total_active_months")
    ).agg(F.sum("subscriptions").alias("subscriptions"))
    per_month = survivors_by_month(capped, (), horizon)
    return per_month.select(
        cohort_label("cohort_month").alias(LABEL), F.col("month").cast("int").alias("month"), "retained"
    )
