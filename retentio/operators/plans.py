"""Mapping raw plan texts to catalog plan codes, and the reports that use it.

The lookup from raw text to plan code is built over the distinct raw texts of
the snapshot (a map-side aggregation, so the hot ``monthly`` text costs one
partial row per task), normalized, and matched to the catalog.  It is then
joined back to rows by exact raw text, broadcast once its size is measured.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio.functions.plans import normalize_plan_udf
from retentio.operators.joins import join_lookup, measured_lookup
from retentio.operators.rates import is_active, rate_percent
from retentio.operators.tenure import cohort_month

PLAN = "subscription_plan_type"


def plan_code_lookup(raw_plans: DataFrame, catalog: DataFrame, plan: str = PLAN) -> DataFrame:
    """One row per distinct raw plan text: ``raw_plan``, ``normalized``, ``plan_code``.

    ``raw_plans`` is any DataFrame with the plan column; NULL is one value and
    maps to NULL.
    """
    distinct = raw_plans.select(F.col(plan).alias("raw_plan")).distinct()
    normalized = distinct.withColumn("normalized", normalize_plan_udf("raw_plan"))
    codes = measured_lookup(catalog.select(F.col("plan_code")).distinct())
    return normalized.join(codes, normalized["normalized"] == codes["plan_code"], "left").select(
        "raw_plan", "normalized", "plan_code"
    )


def with_plan_code(rows: DataFrame, catalog: DataFrame, plan: str = PLAN) -> DataFrame:
    """Add ``plan_code`` (NULL when unmatched) to rows by their exact raw plan text."""
    lookup = plan_code_lookup(rows, catalog, plan).where(F.col("raw_plan").isNotNull())
    joined = join_lookup(rows, lookup.select("raw_plan", "plan_code"), rows[plan] == F.col("raw_plan"), "left")
    return joined.drop("raw_plan")


def plan_label_normalization(snapshot: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every distinct raw plan text with its row count, normalized key and plan code."""
    counts = snapshot.groupBy(F.col(PLAN).alias("raw_plan")).agg(F.count(F.lit(1)).alias("row_count"))
    lookup = counts.withColumn("normalized", normalize_plan_udf("raw_plan"))
    codes = measured_lookup(catalog.select("plan_code").distinct())
    return lookup.join(codes, lookup["normalized"] == codes["plan_code"], "left").select(
        "raw_plan", "row_count", "normalized", "plan_code"
    )


def retention_rate_by_plan_code(cleaned: DataFrame, catalog: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """The published retention rate, grouped by catalog plan code instead of raw text."""
    coded = with_plan_code(cleaned, catalog).where(F.col("plan_code").isNotNull())
    counts = coded.groupBy(cohort_month().alias("cohort_month"), "plan_code").agg(
        F.count(F.lit(1)).alias("user_count"),
        F.count_if(is_active(as_of)).alias("retained_users"),
    )
    return counts.where(F.col("retained_users") > 0).withColumn("retention_rate", rate_percent())


def price_anomalies(snapshot: DataFrame, catalog: DataFrame) -> DataFrame:
    """Snapshot rows priced below zero or above ten times their plan's list price."""
    coded = with_plan_code(snapshot.select("subscription_id", PLAN, "price"), catalog)
    prices = measured_lookup(catalog.select("plan_code", "list_price").where(F.col("list_price").isNotNull()))
    priced = coded.join(prices, "plan_code")
    return priced.where(
        F.col("price").isNotNull() & ((F.col("price") < 0) | (F.col("price") > F.lit(10) * F.col("list_price")))
    ).select("subscription_id", PLAN, "plan_code", "price", "list_price")
