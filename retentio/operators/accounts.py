"""Reports per paying account.

One reseller account holds a large share of all rows, so nothing here sends a
whole account to one task:

* counts per account are aggregations, combined map-side before the shuffle;
* reports that join accounts aggregate the snapshot per account first, so the
  join sees one row per account id;
* time-ordered questions (overlapping subscriptions, re-subscriptions) are
  answered per (account, time bucket); running totals are carried from bucket to
  bucket in a table of one row each, and no row is copied into several buckets.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retentio.functions.dates import SECONDS_PER_DAY, micros
from retentio.operators.cleaning import is_valid
from retentio.operators.rates import rate_percent
from retentio.operators.tenure import cohort_month
from retentio.session import as_of_date

#: Width of the time buckets that split one account's timeline across tasks.
BUCKET_DAYS = 30


def _active_cleaned(as_of: dt.datetime | None):
    """A valid row that is still active after the report date."""
    return is_valid(as_of) & (F.col("cancel_time").isNull() | (F.to_date("cancel_time") > as_of_date(as_of)))


def top_accounts_by_active(snapshot: DataFrame, as_of: dt.datetime | None = None, top: int = 100) -> DataFrame:
    """The ``top`` accounts with the most active cleaned rows; ties go to the smaller id.

    The per-account counts are a map-side combined aggregation; the top-k is
    taken per partition and merged (``TakeOrderedAndProject``).
    """
    counts = (
        snapshot.where(F.col("account_id").isNotNull() & _active_cleaned(as_of))
        .groupBy("account_id")
        .agg(F.count(F.lit(1)).alias("active_rows"))
    )
    leaders = counts.orderBy(F.col("active_rows").desc(), F.col("account_id").asc()).limit(top)
    ranked = leaders.withColumn(
        "top_rank", F.row_number().over(Window.orderBy(F.col("active_rows").desc(), F.col("account_id").asc()))
    )
    return ranked.select(F.col("top_rank").cast("int"), "account_id", "active_rows")


def account_subscription_summary(snapshot: DataFrame, accounts: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Per account id in the snapshot: rows, distinct ids, active rows, first start, segment."""
    per_account = (
        snapshot.where(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct("subscription_id").alias("distinct_subscriptions"),
            F.count_if(_active_cleaned(as_of)).alias("active_rows"),
            F.min("subscription_started").alias("first_start"),
        )
    )
    return per_account.join(accounts.select("account_id", "segment"), "account_id", "left")


def retention_by_segment(snapshot: DataFrame, accounts: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Retention rate per (cohort month, account segment); unknown accounts form the NULL segment."""
    valid = snapshot.where(is_valid(as_of))
    per_account = valid.groupBy(
        cohort_month(F.to_date("subscription_started")).alias("cohort_month"), "account_id"
    ).agg(
        F.count(F.lit(1)).alias("user_count"),
        F.count_if(F.col("cancel_time").isNull() | (F.to_date("cancel_time") > as_of_date(as_of))).alias("retained_users"),
    )
    with_segment = per_account.join(accounts.select("account_id", "segment"), "account_id", "left")
    grouped = with_segment.groupBy("cohort_month", "segment").agg(
        F.sum("user_count").alias("user_count"), F.sum("retained_users").alias("retained_users")
    )
    return grouped.withColumn("retention_rate", rate_percent())


SIZE_BANDS = (("1", 1, 1), ("2-5", 2, 5), ("6-50", 6, 50), ("51+", 51, None))


def _size_band(size):
    band = F.when(F.col("account_id").isNull(), F.lit("none"))
    for name, low, high in SIZE_BANDS:
        cond = size >= low if high is None else size.between(low, high)
        band = band.when(cond, F.lit(name))
    return band


def retention_by_account_size(snapshot: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Retention rate by the size band of the paying account (its snapshot rows)."""
    per_account = snapshot.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("size"),
        F.count_if(is_valid(as_of)).alias("user_count"),
        F.count_if(_active_cleaned(as_of)).alias("retained_users"),
    )
    banded = per_account.where(F.col("user_count") > 0).withColumn("size_band", _size_band(F.col("size")))
    grouped = banded.groupBy("size_band").agg(
        F.sum("user_count").alias("user_count"), F.sum("retained_users").alias("retained_users")
    )
    return grouped.withColumn("retention_rate", rate_percent())


def heavy_accounts(snapshot: DataFrame, share: float = 0.01) -> DataFrame:
    """Accounts holding at least ``share`` of all snapshot rows, with their row counts.

    The counts are exact: a map-side combined aggregation per account, so the
    reported numbers carry no sketch error at all.
    """
    per_account = snapshot.groupBy("account_id").agg(F.count(F.lit(1)).alias("estimated_rows"))
    total_rows = per_account.agg(F.sum("estimated_rows")).scalar()
    heavy = per_account.where(F.col("account_id").isNotNull())
    return heavy.where(F.col("estimated_rows") >= F.lit(share) * total_rows).select("account_id", "estimated_rows")


def _bucket(ts_micros, days: int = BUCKET_DAYS):
    return F.floor(ts_micros / F.lit(days * SECONDS_PER_DAY * 1_000_000)).cast("bigint")


def _event(t: Column, **counts: Column | int) -> Column:
    return F.struct(t.alias("t"), *[(F.lit(n) if isinstance(n, int) else n).cast("bigint").alias(name) for name, n in counts.items()])


def _per_instant(rows: DataFrame, events: list[Column], counts: list[str]) -> DataFrame:
    """Add up the events of all rows per account and instant ``t``, in one scan; events without an instant don't count."""
    events = rows.select("account_id", F.inline(F.array(*events))).where(F.col("t").isNotNull())
    return events.groupBy("account_id", "t").agg(*[F.sum(c).alias(c) for c in counts]).withColumn("bucket", _bucket(F.col("t")))


def _with_earlier(
    instants: DataFrame, value: Column, total: Callable[[Column], Column], combined: Callable[[Column, Column], Column]
) -> DataFrame:
    """Add ``earlier``: the ``total`` of a value over the account's earlier instants.

    The total runs within each time bucket, and a small table of one row per bucket
    carries it on from the earlier ones, so no task needs a whole account.
    """
    valued = instants.withColumn("value", value)
    within = Window.partitionBy("account_id", "bucket").orderBy("t").rowsBetween(Window.unboundedPreceding, -1)
    buckets = valued.groupBy("account_id", "bucket").agg(total(F.col("value")).alias("value"))
    before = Window.partitionBy("account_id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = buckets.select("account_id", "bucket", total(F.col("value")).over(before).alias("carried"))
    running = valued.withColumn("running", total(F.col("value")).over(within)).join(carried, ["account_id", "bucket"])
    return running.withColumn("earlier", combined(F.col("carried"), F.col("running"))).drop("carried", "running", "value")


def account_concurrent_peak(snapshot: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Per account: the most subscriptions active at one instant, and when first reached.

    Each row is active on ``[start, cancel)``.  Starts add one and cancellations
    subtract one; the level at an instant is the sum of all changes up to and at it, so an
    ending row no longer counts where another begins.  A zero-length row changes nothing.
    """
    rows = snapshot.where(is_valid(as_of) & F.col("account_id").isNotNull())
    start, cancel = micros("subscription_started"), micros("cancel_time")
    instants = _per_instant(rows, [_event(start, change=1), _event(cancel, change=-1)], ["change"])
    levels = _with_earlier(instants, F.col("change"), F.sum, lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)))
    level = F.struct((F.col("earlier") + F.col("change")).alias("level"), (-F.col("t")).alias("sooner"))
    best = levels.groupBy("account_id").agg(F.max(level).alias("best"))
    return best.select(
        "account_id",
        F.col("best.level").alias("peak_active"),
        F.when(F.col("best.level") > 0, F.timestamp_micros(-F.col("best.sooner"))).alias("peak_at"),
    )


def account_resubscriptions(
    snapshot: DataFrame, as_of: dt.datetime | None = None, window_days: int = 90
) -> DataFrame:
    """Per account, cleaned rows starting within ``window_days`` after another row's cancellation.

    Row R counts when another row P of the same account has
    ``P.cancel <= R.start <= P.cancel + window_days``.  Only the last cancellation before
    a start matters, or one at the same instant.  A zero-length row cancels at its own
    start, so it needs a second one there.
    """
    window_us = window_days * SECONDS_PER_DAY * 1_000_000
    rows = snapshot.where(is_valid(as_of) & F.col("account_id").isNotNull())
    start, cancel = micros("subscription_started"), micros("cancel_time")
    at_once = F.coalesce(start == cancel, F.lit(False)).cast("int")
    events = [_event(start, starts=1 - at_once, at_once=at_once, cancels=0), _event(cancel, starts=0, at_once=0, cancels=1)]
    instants = _per_instant(rows, events, ["starts", "at_once", "cancels"])
    last = _with_earlier(instants, F.when(F.col("cancels") > 0, F.col("t")), F.max, F.greatest)
    recent = F.coalesce(F.col("earlier") >= F.col("t") - window_us, F.lit(False))
    found = F.when(recent | (F.col("cancels") > 0), F.col("starts")).otherwise(0) + F.when(recent | (F.col("cancels") > 1), F.col("at_once")).otherwise(0)
    counts = last.groupBy("account_id").agg(F.sum(found).alias("resubscriptions"))
    return counts.where(F.col("resubscriptions") > 0)
