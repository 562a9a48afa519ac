"""What moved recurring revenue from one month to the next, account by account.

An account's revenue only changes where one of its subscriptions starts or stops to
count.  So accounts are followed from one change to the next; the months in between,
in which nothing moves, are never written out per account.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retentio.functions.dates import first_boundary_index, month_from_index, month_index
from retentio.session import as_of_date

MOVEMENTS = ("new_revenue", "returned_revenue", "expansion", "contraction", "lost_revenue")
MONEY = "decimal(38,4)"


def monthly_revenue_movements(priced: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Revenue per month and currency, and what new, returning, growing, shrinking and lost accounts moved.

    ``priced`` are subscriptions with ``price``, ``currency`` and their plan's
    ``billing_months``.  One counts at a month's first instant when it has started by then
    and is not cancelled; it brings its price divided by the billing months.  An
    account's revenue is rounded to four decimals in each month.  Subscriptions without an
    account are accounts of their own.  Prices that are not finite do not count.
    """
    last = month_index(as_of_date(as_of)).cast("bigint")
    price = F.col("price")
    counted = (price > 0) & (price < F.lit(float("inf"))) & (F.col("billing_months") >= 1)
    since, until = first_boundary_index(F.col("subscription_started")), first_boundary_index(F.col("cancel_time"))
    rows = priced.where(counted & F.col("subscription_started").isNotNull()).select(
        "account_id",
        "currency",
        (price / F.col("billing_months")).cast("decimal(38,12)").alias("amount"),
        since.cast("bigint").alias("since"),
        F.coalesce(until, last + 1).cast("bigint").alias("until"),
    )
    rows = rows.where((F.col("since") < F.col("until")) & (F.col("since") <= last))

    named = _account_changes(rows.where("account_id is not null"))
    # Equal subscriptions without an account are added up: each is new once and lost once.
    single = rows.where("account_id is null").withColumn("amount", F.col("amount").cast(MONEY))
    single = single.groupBy("currency", "amount", "since", "until").agg(F.count(F.lit(1)).alias("n"))
    total = (F.col("amount") * F.col("n")).cast(MONEY)
    comes, goes = _movement(F.col("since"), new_revenue=total), _movement(F.col("until"), lost_revenue=total)
    moved = named.unionByName(single.select("currency", F.inline(F.array(comes, goes)))).where(F.col("m") <= last)
    return _by_month(moved, last)


def _movement(month: Column, **values: Column) -> Column:
    nothing = F.lit(0).cast(MONEY)
    return F.struct(month.alias("m"), *[values.get(name, nothing).cast(MONEY).alias(name) for name in MOVEMENTS])


def _account_changes(rows: DataFrame) -> DataFrame:
    """The movement of every account's revenue in the months in which it changes."""
    ends = [F.struct(F.col("since").alias("m"), F.col("amount").alias("change")), F.struct(F.col("until").alias("m"), (-F.col("amount")).alias("change"))]
    keys = ["account_id", "currency"]
    changes = rows.select(*keys, F.inline(F.array(*ends))).groupBy(*keys, "m").agg(F.sum("change").alias("change"))
    order = Window.partitionBy(*keys).orderBy("m")
    revenue = F.round(F.sum("change").over(order.rowsBetween(Window.unboundedPreceding, 0)), 4).cast(MONEY)
    levels = changes.select(*keys, "m", revenue.alias("b"))
    before = F.coalesce(F.lag("b").over(order), F.lit(0).cast(MONEY))
    ever = F.coalesce(F.max("b").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0).cast(MONEY)) > 0
    both = levels.select("currency", "m", "b", before.alias("a"), ever.alias("ever"))
    a, b, nothing = F.col("a"), F.col("b"), F.lit(0).cast(MONEY)
    kinds = {
        "new_revenue": F.when(~F.col("ever"), b),
        "returned_revenue": F.when(F.col("ever") & (a == 0), b),
        "expansion": F.when((a > 0) & (b > a), b - a),
        "contraction": F.when((b > 0) & (b < a), a - b),
        "lost_revenue": F.when(b == 0, a),
    }
    return both.select("currency", "m", *[F.coalesce(value, nothing).cast(MONEY).alias(name) for name, value in kinds.items()])


def _by_month(moved: DataFrame, last: Column) -> DataFrame:
    """Add movements up per currency and month, with the revenue that results, in every month that has some or had some before."""
    months = moved.groupBy("currency", "m").agg(*[F.sum(name).cast(MONEY).alias(name) for name in MOVEMENTS])
    order = Window.partitionBy("currency").orderBy("m")
    net = F.col("new_revenue") + F.col("returned_revenue") + F.col("expansion") - F.col("contraction") - F.col("lost_revenue")
    revenue = F.sum(net).over(order.rowsBetween(Window.unboundedPreceding, 0))
    until = F.coalesce(F.lead("m").over(order) - 1, last)
    levels = months.select("*", revenue.alias("revenue"), until.alias("until")).withColumn("month", F.explode(F.sequence("m", "until")))
    moves = [F.when(F.col("month") == F.col("m"), F.col(name)).otherwise(0).cast("double").alias(name) for name in MOVEMENTS]
    shown = (F.col("revenue") > 0) | ((F.col("month") == F.col("m")) & (F.col("lost_revenue") > 0))
    return levels.where(shown).select(month_from_index("month").alias("month"), "currency", *moves, F.col("revenue").cast("double").alias("revenue"))
