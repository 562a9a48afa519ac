"""Cohort sizes and retention rates.

The published rate report counts, per (cohort month, plan), the cleaned rows and
those still active after the report date, then divides.  Stated literally, it
scans the cleaned table twice and joins the group sizes back to the survivors;
here one aggregation computes both counts (``count`` and ``count_if``) in a
single scan and one shuffle of partial aggregates.  The report's two rules are
kept by filtering afterwards:

* groups whose plan is NULL are left out (an equi-join on the plan never
  matches NULL), and
* groups with no survivor are left out (rows are narrowed to survivors before
  they are grouped).

:func:`retention_rate_all_groups` and :func:`retention_by` keep those groups.
The rate divides first, in double precision, then multiplies by 100 and rounds
half away from zero to two places: 23 of 160 gives 14.37.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retentio.operators.joins import join_lookup
from retentio.operators.tenure import cohort_month, tenure_months
from retentio.session import as_of_date

PLAN = "subscription_plan_type"


def is_active(as_of: dt.datetime | None, cancel_date: str = "cancel_date") -> Column:
    """Still active after the report date: open, or cancelled on a later date.

    A cancellation dated on the report date itself is not active, even when its
    time of day is still ahead.
    """
    return F.col(cancel_date).isNull() | (F.col(cancel_date) > as_of_date(as_of))


def rate_percent(retained: str = "retained_users", users: str = "user_count") -> Column:
    """``round((retained / users) * 100, 2)``, dividing first in double precision."""
    return F.round((F.col(retained) / F.col(users)) * F.lit(100), 2)


def cohort_sizes(cleaned: DataFrame) -> DataFrame:
    """Cleaned rows per (cohort month, exact plan text); a NULL plan is one group."""
    return cleaned.groupBy(cohort_month().alias("cohort_month"), F.col(PLAN)).agg(
        F.count(F.lit(1)).alias("user_count")
    )


def _group_counts(cleaned: DataFrame, as_of: dt.datetime | None, keys: list[Column]) -> DataFrame:
    return cleaned.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("user_count"),
        F.count_if(is_active(as_of)).alias("retained_users"),
    )


def retained_subscriptions(cleaned: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Group size and survivors per (cohort, plan), as the published report keeps them."""
    counts = _group_counts(cleaned, as_of, [cohort_month().alias("cohort_month"), F.col(PLAN)])
    return counts.where(F.col(PLAN).isNotNull() & (F.col("retained_users") > 0))


def retention_rate(cleaned: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """The published retention-rate report; no row order is promised."""
    return retained_subscriptions(cleaned, as_of).withColumn("retention_rate", rate_percent())


def retention_rate_all_groups(cleaned: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Retention rate for every (cohort, plan) group, NULL plans and 0% groups included."""
    counts = _group_counts(cleaned, as_of, [cohort_month().alias("cohort_month"), F.col(PLAN)])
    return counts.withColumn("retention_rate", rate_percent())


def retention_by(rows: DataFrame, as_of: dt.datetime | None, dimension: Column | str) -> DataFrame:
    """Retention rate per (cohort month, dimension), keeping every group.

    ``rows`` are cleaned rows carrying ``subscription_start_date``,
    ``cancel_date`` and the dimension column.
    """
    dim = F.col(dimension) if isinstance(dimension, str) else dimension
    counts = _group_counts(rows, as_of, [cohort_month().alias("cohort_month"), dim])
    return counts.withColumn("retention_rate", rate_percent())


def cohort_size_per_subscription(cleaned: DataFrame) -> DataFrame:
    """Each cleaned row with the size of its (cohort, plan) group.

    This is the published report's join of rows to their group totals: an inner
    equi-join, so rows with a NULL plan find no group and drop out.  The group
    totals are small (cohorts times plans) and are broadcast once measured.
    """
    rows = cleaned.withColumn("cohort_month", cohort_month())
    sizes = cohort_sizes(cleaned).where(F.col(PLAN).isNotNull())
    joined = join_lookup(rows.where(F.col(PLAN).isNotNull()), sizes, ["cohort_month", PLAN])
    return joined.select("subscription_start_date", "cancel_date", PLAN, "cohort_month", "user_count")


def plan_mix_by_cohort(cleaned: DataFrame) -> DataFrame:
    """Per cohort, the count and percentage share of each exact plan text."""
    sizes = cohort_sizes(cleaned)
    per_cohort = sizes.groupBy("cohort_month").agg(F.sum("user_count").alias("cohort_total"))
    return sizes.join(per_cohort, "cohort_month").select(
        "cohort_month",
        PLAN,
        F.col("user_count").alias("subscriptions"),
        F.round(F.lit(100.0) * F.col("user_count") / F.col("cohort_total"), 2).alias("share_pct"),
    )


def cohort_average_tenure(cleaned: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Per cohort: cleaned rows, mean tenure and longest tenure in months."""
    tenure = tenure_months(as_of)
    return cleaned.groupBy(cohort_month().alias("cohort_month")).agg(
        F.count(F.lit(1)).alias("subscriptions"),
        F.avg(tenure).alias("avg_tenure"),
        F.max(tenure).alias("max_tenure"),
    )
