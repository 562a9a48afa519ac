"""Calendar-month activity: active counts, starts and cancellations, churn, revenue.

Counting "rows active in month M" by expanding every subscription into its months
would multiply the data by its average tenure.  Instead one pass counts the rows per
start and cancellation month, and each of these few counts becomes change records:
plus where the activity begins and minus where it stops.  A running sum over them
gives the level in every month, and each level is repeated until the next change, so
there are no gaps.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retentio.functions.dates import first_boundary_index, month_from_index, month_index
from retentio.operators.cleaning import is_valid
from retentio.session import as_of_date

PLAN = "subscription_plan_type"


def _as_of_month_index(as_of: dt.datetime | None) -> Column:
    return month_index(as_of_date(as_of))


def _record(month: Column, **values: Column | int) -> Column:
    """A change record: what begins or ends in a month."""
    return F.struct(month.cast("bigint").alias("m"), *[(F.lit(v).cast("bigint") if isinstance(v, int) else v).alias(name) for name, v in values.items()])


def _levels(
    counts: DataFrame, records: list[Column], last: Column, group_cols: list[str], running: list[str], monthly: tuple[str, ...] = ()
) -> DataFrame:
    """Values per group and month, from the group's first change through ``last``.

    ``running`` values add up over the months; ``monthly`` ones belong to their own
    month only.  Records without a month do not count.
    """
    changes = counts.select(*group_cols, F.inline(F.array(*records))).where(F.col("m") <= last)
    per_month = changes.groupBy(*group_cols, "m").agg(*[F.sum(c).alias(c) for c in (*running, *monthly)])
    order = Window.partitionBy(*group_cols).orderBy("m")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    until = F.coalesce(F.lead("m").over(order) - 1, last.cast("bigint"))
    levels = per_month.select(*group_cols, F.col("m").alias("since"), until.alias("until"), *[F.sum(c).over(so_far).alias(c) for c in running], *monthly)
    filled = levels.select("*", F.explode(F.sequence("since", "until")).alias("m"))
    return filled.select(*group_cols, "m", *running, *[F.when(F.col("m") == F.col("since"), F.col(c)).otherwise(0).alias(c) for c in monthly])


def monthly_active_subscriptions(snapshot: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Cleaned rows touching each month, from the earliest cohort through the report month."""
    end = month_index(F.coalesce(F.to_date("cancel_time"), as_of_date(as_of)))
    counts = (
        snapshot.where(is_valid(as_of))
        .groupBy(month_index(F.to_date("subscription_started")).alias("s"), end.alias("e"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    records = [_record(F.col("s"), active=F.col("n")), _record(F.col("e") + 1, active=-F.col("n"))]
    levels = _levels(counts, records, _as_of_month_index(as_of), [], ["active"])
    return levels.select(month_from_index("m").alias("month"), F.col("active").alias("active_subscriptions"))


def _start_and_cancel_months(snapshot: DataFrame, as_of: dt.datetime | None, group_cols: list[str]) -> DataFrame:
    """Cleaned rows ``n`` per start month ``s`` and cancellation month ``c``."""
    months = [month_index(F.to_date("subscription_started")).alias("s"), month_index(F.to_date("cancel_time")).alias("c")]
    return snapshot.where(is_valid(as_of)).groupBy(*group_cols, *months).agg(F.count(F.lit(1)).alias("n"))


def monthly_starts_and_cancellations(snapshot: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Per month: cleaned rows starting, cleaned rows cancelling, and the difference."""
    counts = _start_and_cancel_months(snapshot, as_of, [])
    records = [
        _record(F.col("s"), new_subscriptions=F.col("n"), cancellations=0),
        _record(F.col("c"), new_subscriptions=0, cancellations=F.col("n")),
    ]
    per_month = counts.select(F.inline(F.array(*records))).where("m is not null").groupBy("m").agg(
        F.sum("new_subscriptions").alias("new_subscriptions"), F.sum("cancellations").alias("cancellations")
    )
    return per_month.select(
        month_from_index("m").alias("month"),
        "new_subscriptions",
        "cancellations",
        (F.col("new_subscriptions") - F.col("cancellations")).alias("net_change"),
    )


def _churn(snapshot: DataFrame, as_of: dt.datetime | None, group_cols: list[str]) -> DataFrame:
    """Opening and churned rows per month (and group), up to the report month.

    Cleaned rows cancel on or after their start date, so the rows open at the
    start of month M are those started before M minus those cancelled before M,
    and those churned in M are the cancellations in M of rows started before M.
    """
    counts = _start_and_cancel_months(snapshot, as_of, group_cols)
    later = F.when(F.col("c") > F.col("s"), F.col("c"))
    records = [
        _record(F.col("s") + 1, opening=F.col("n"), churned=0),
        _record(F.col("c") + 1, opening=-F.col("n"), churned=0),
        _record(later, opening=0, churned=F.col("n")),
    ]
    levels = _levels(counts, records, _as_of_month_index(as_of), group_cols, ["opening"], ("churned",))
    return levels.where(F.col("opening") > 0).select(
        month_from_index("m").alias("month"),
        *group_cols,
        "opening",
        "churned",
        (F.col("churned") / F.col("opening")).alias("churn_rate"),
    )


def monthly_churn_rate(snapshot: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Share of rows open at each month's start that cancel within the month."""
    return _churn(snapshot, as_of, [])


def churn_rate_by_plan_month(snapshot: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Monthly churn rate per exact plan text; NULL plans form one group."""
    return _churn(snapshot, as_of, [PLAN])


def _revenue_levels(rows: DataFrame, group_cols: list[str], first_month: Column, last_month: Column) -> DataFrame:
    """Monthly revenue ``mrr`` and ``subscriptions`` per group and month.

    ``rows`` carry ``subscription_started``, ``cancel_time`` and ``monthly``
    (revenue per month).  A row counts at a month's first instant F when it
    started at or before F and is open or cancelled after F.  Every group begins in
    ``first_month``, if with nothing.
    """
    lo = F.greatest(first_boundary_index(F.col("subscription_started")), first_month)
    stop = F.coalesce(first_boundary_index(F.col("cancel_time")), last_month + 1)
    revenue = F.sum(F.col("monthly").cast("decimal(38,12)")).alias("revenue")
    spans = rows.groupBy(*group_cols, first_month.cast("bigint").alias("first"), lo.alias("lo"), F.greatest(lo, stop).alias("hi")).agg(revenue, F.count(F.lit(1)).alias("n"))
    nothing = F.lit(0).cast("decimal(38,12)")
    records = [
        _record(F.col("first"), mrr=nothing, subscriptions=0),
        _record(F.col("lo"), mrr=F.col("revenue"), subscriptions=F.col("n")),
        _record(F.col("hi"), mrr=-F.col("revenue"), subscriptions=-F.col("n")),
    ]
    return _levels(spans, records, last_month, group_cols, ["mrr", "subscriptions"])


MRR_FIRST_MONTH = dt.date(2020, 1, 1)


def monthly_recurring_revenue(priced: DataFrame, as_of: dt.datetime | None = None, first=MRR_FIRST_MONTH) -> DataFrame:
    """Recurring revenue per month and currency from rows active at each month's first instant.

    ``priced`` are cleaned rows with ``price``, ``currency`` and the plan's
    ``billing_months``; rows without a price or a billing period of at least one
    month do not contribute.
    """
    first_month = month_index(F.lit(first))
    last_month = _as_of_month_index(as_of)
    rows = priced.where(F.col("price").isNotNull() & (F.col("billing_months") >= 1)).withColumn(
        "monthly", F.col("price") / F.col("billing_months")
    )
    levels = _revenue_levels(rows, ["currency"], first_month, last_month)
    return levels.where(F.col("subscriptions") > 0).select(
        month_from_index("m").alias("month"),
        "currency",
        "subscriptions",
        F.col("mrr").cast("double").alias("mrr"),
    )


def revenue_retention_by_cohort(priced: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Net revenue retention per signup cohort and currency.

    Revenue of a cohort at month offset k is the monthly revenue of its rows
    active at the first instant of cohort month + k.  The base is the revenue at
    offset 1, the first month boundary every starter of the cohort has passed;
    ``nrr_pct`` is revenue relative to that base, in percent.
    """
    last_month = _as_of_month_index(as_of)
    rows = (
        priced.where(F.col("price").isNotNull() & (F.col("billing_months") >= 1))
        .withColumn("monthly", F.col("price") / F.col("billing_months"))
        .withColumn("cohort", month_index(F.to_date("subscription_started")))
    )
    levels = _revenue_levels(rows, ["cohort", "currency"], F.col("cohort") + 1, last_month)
    base = Window.partitionBy("cohort", "currency").orderBy("m")
    with_base = levels.withColumn("base_mrr", F.first("mrr").over(base))
    return with_base.select(
        month_from_index("cohort").alias("cohort_month"),
        "currency",
        (F.col("m") - F.col("cohort")).cast("int").alias("month_offset"),
        "subscriptions",
        F.col("mrr").cast("double").alias("mrr"),
        F.col("base_mrr").cast("double").alias("base_mrr"),
        F.when(F.col("base_mrr") > 0, F.lit(100.0) * F.col("mrr").cast("double") / F.col("base_mrr").cast("double")).alias(
            "nrr_pct"
        ),
    )


HISTORY_FIRST_MONTH = dt.date(2020, 1, 1)
HISTORY_LAST_MONTH = dt.date(2026, 9, 1)


def retention_rate_history(
    snapshot: DataFrame, first: dt.date = HISTORY_FIRST_MONTH, last: dt.date = HISTORY_LAST_MONTH
) -> DataFrame:
    """Each cohort's retention rate as it stood at the end of every report month.

    At the end of month M a row counts when it started by then (its cohort is no
    later than M) and its interval is valid; it is retained when it is open or
    cancels after M.  So a cohort's size is constant from its own month on and
    its survivors drop in each row's cancellation month: per (cohort, month)
    change records and a running sum over the calendar give every point, without
    copying rows into every report month.
    """
    first_idx, last_idx = month_index(F.lit(first)), month_index(F.lit(last))
    counts = (
        snapshot.where(
            F.col("subscription_started").isNotNull()
            & (F.col("cancel_time").isNull() | (F.col("cancel_time") >= F.col("subscription_started")))
        )
        .groupBy(month_index(F.to_date("subscription_started")).alias("cohort"), month_index(F.to_date("cancel_time")).alias("c"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    left = F.when(F.col("c").isNotNull(), F.greatest(F.col("c"), first_idx))
    records = [
        _record(F.greatest(F.col("cohort"), first_idx), user_count=F.col("n"), retained_users=F.col("n")),
        _record(left, user_count=0, retained_users=-F.col("n")),
    ]
    levels = _levels(counts, records, last_idx, ["cohort"], ["user_count", "retained_users"])
    return levels.where(F.col("user_count") > 0).select(
        month_from_index("m").alias("report_month"),
        month_from_index("cohort").alias("cohort_month"),
        "user_count",
        "retained_users",
        F.round((F.col("retained_users") / F.col("user_count")) * F.lit(100), 2).alias("retention_rate"),
    )
