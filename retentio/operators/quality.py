"""Snapshot data quality: copies, versions, and rule-by-rule failure counts.

The worksheet behind the snapshot has no key, so exact copies and edited copies
of a subscription both occur.  These operators find them and pick one current
row per subscription id.  The pick is an aggregation (``max`` over a struct of
the ranking keys), not a window, so it is combined map-side and a subscription
id with many rows never lands whole in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retentio.operators.joins import join_lookup
from retentio.session import as_of_timestamp

PLAN = "subscription_plan_type"


def _latest_key() -> Column:
    """Ranking struct: greatest edit time, then cancel time (NULL highest), then plan (NULL highest).

    Rows still tied are ranked by start time, latest first with NULL lowest,
    so the pick never depends on the order rows arrive in.
    """
    return F.struct(
        F.col("row_updated_at").alias("k1"),
        F.col("cancel_time").isNull().alias("k2"),
        F.col("cancel_time").alias("k3"),
        F.col(PLAN).isNull().alias("k4"),
        F.col(PLAN).alias("k5"),
        F.col("subscription_started").alias("k6"),
    )


def latest_rows(snapshot: DataFrame, columns: tuple[str, ...] | None = None) -> DataFrame:
    """One row per non-NULL subscription id: its latest edit, plus ``versions``.

    ``columns`` are the columns kept from the picked row (default: all).
    """
    keep = [c for c in (columns or snapshot.columns) if c != "subscription_id"]
    picked = F.max(F.struct(_latest_key().alias("key"), *[F.col(c) for c in keep])).alias("picked")
    grouped = (
        snapshot.where(F.col("subscription_id").isNotNull())
        .groupBy("subscription_id")
        .agg(picked, F.count(F.lit(1)).alias("versions"))
    )
    return grouped.select("subscription_id", *[F.col(f"picked.{c}").alias(c) for c in keep], "versions")


def latest_subscription_version(snapshot: DataFrame) -> DataFrame:
    return latest_rows(snapshot, ("subscription_started", "cancel_time", PLAN, "row_updated_at"))


def deduplicated_snapshot(snapshot: DataFrame, columns: tuple[str, ...] | None = None) -> DataFrame:
    """The snapshot reduced to one latest row per id; rows without an id are all kept.

    ``columns`` are the columns kept beside the id (default: all).
    """
    latest = latest_rows(snapshot, columns).drop("versions")
    no_id = snapshot.where(F.col("subscription_id").isNull())
    return latest.unionByName(no_id.select(*latest.columns))


def _row_hash(df: DataFrame) -> list[Column]:
    """Two independent 64-bit hashes of every column; equal rows have equal hashes."""
    cols = [F.col(c) for c in df.columns]
    return [F.xxhash64(*cols).alias("_h1"), F.hash(*cols).alias("_h2")]


def duplicate_snapshot_rows(snapshot: DataFrame) -> DataFrame:
    """Sets of two or more rows equal in every column (NULL equals NULL), with their size.

    Copies are found in two steps so that whole rows are not shuffled: first the
    hashes of all rows are counted (a few bytes per row, combined map-side), then
    only rows whose hash occurs more than once are grouped on every column.  A
    hash collision only adds candidates, which the exact grouping sorts out.
    """
    hashed = snapshot.select("*", *_row_hash(snapshot))
    repeated = hashed.groupBy("_h1", "_h2").count().where(F.col("count") >= 2).select("_h1", "_h2")
    candidates = join_lookup(hashed, repeated, ["_h1", "_h2"], "left_semi")
    return (
        candidates.groupBy(*snapshot.columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


QUALITY_CHECKS = (
    "null_id",
    "repeated_id",
    "extra_copies",
    "null_start",
    "future_start",
    "cancel_before_start",
    "null_plan",
    "nonstandard_plan",
    "null_account",
    "orphan_account",
)


def snapshot_quality_report(
    snapshot: DataFrame, accounts: DataFrame, catalog: DataFrame, as_of: dt.datetime | None = None
) -> DataFrame:
    """One row per data-quality check with the number of snapshot rows failing it."""
    row_checks = snapshot.agg(
        F.count_if(F.col("subscription_id").isNull()).alias("null_id"),
        F.count_if(F.col("subscription_started").isNull()).alias("null_start"),
        F.count_if(F.col("subscription_started") > as_of_timestamp(as_of)).alias("future_start"),
        F.count_if(F.col("cancel_time") < F.col("subscription_started")).alias("cancel_before_start"),
        F.count_if(F.col(PLAN).isNull()).alias("null_plan"),
        F.count_if(F.col("account_id").isNull()).alias("null_account"),
    )
    per_row = row_checks.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("check_name"), F.col(c).alias("failing_rows")) for c in row_checks.columns])
        ).alias("c")
    ).select("c.*")

    per_id = snapshot.where(F.col("subscription_id").isNotNull()).groupBy("subscription_id").count()
    repeated = per_id.where(F.col("count") >= 2).agg(
        F.lit("repeated_id").alias("check_name"), F.sum("count").alias("failing_rows")
    )

    extra = duplicate_snapshot_rows(snapshot).agg(
        F.lit("extra_copies").alias("check_name"), F.sum(F.col("copies") - 1).alias("failing_rows")
    )

    per_plan = snapshot.where(F.col(PLAN).isNotNull()).groupBy(PLAN).count()
    codes = catalog.select(F.col("plan_code").alias(PLAN)).distinct()
    nonstandard = per_plan.join(codes, PLAN, "left_anti").agg(
        F.lit("nonstandard_plan").alias("check_name"), F.sum("count").alias("failing_rows")
    )

    per_account = snapshot.where(F.col("account_id").isNotNull()).groupBy("account_id").count()
    orphan = per_account.join(accounts.select("account_id"), "account_id", "left_anti").agg(
        F.lit("orphan_account").alias("check_name"), F.sum("count").alias("failing_rows")
    )

    report = per_row.unionByName(repeated).unionByName(extra).unionByName(nonstandard).unionByName(orphan)
    return report.select("check_name", F.coalesce(F.col("failing_rows"), F.lit(0)).cast("bigint").alias("failing_rows"))


def orphan_account_references(snapshot: DataFrame, accounts: DataFrame) -> DataFrame:
    """Account ids used by snapshot rows that match no account, with their row counts.

    Rows are counted per account first, so the join sees one row per account id.
    """
    per_account = (
        snapshot.where(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    return per_account.join(accounts.select("account_id"), "account_id", "left_anti")
