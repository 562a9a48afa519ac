"""Approximate counts, quantiles and samples over cleaned subscriptions.

* Distinct counts use HyperLogLog++ (``approx_count_distinct``) at a relative
  standard deviation of 1%, so a 5% bound holds with a wide margin; sketches
  merge map-side, so a hot cohort costs one sketch per task.
* Quantiles use Spark's ``percentile_approx`` (Greenwald-Khanna summaries),
  whose rank error is at most ``n / accuracy``.
* The stratified sample picks exactly ``ceil(fraction * n)`` rows per stratum,
  uniformly: every row gets a random key, a histogram of keys per stratum
  (65,536 buckets, aggregated map-side) finds the bucket holding the k-th
  smallest key, and only the rows of that one bucket are ranked.  No stratum,
  however large, is sorted in one task.
"""

from __future__ import annotations

import datetime as dt
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retentio.operators.joins import join_lookup
from retentio.operators.tenure import cohort_month, tenure_months

PLAN = "subscription_plan_type"
KEY_BUCKETS = 65_536


def approx_distinct_accounts_by_cohort(rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-NULL accounts per cohort month of cleaned rows."""
    return rows.groupBy(cohort_month().alias("cohort_month")).agg(
        F.approx_count_distinct("account_id", rsd).cast("double").alias("distinct_accounts")
    )


def approx_tenure_quantiles_by_plan(cleaned: DataFrame, as_of: dt.datetime | None = None, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of tenure per exact plan text."""
    tenure = tenure_months(as_of)
    q = F.percentile_approx(tenure, [0.5, 0.9, 0.99], accuracy)
    grouped = cleaned.groupBy(PLAN).agg(F.count(F.lit(1)).alias("subscriptions"), q.alias("q"))
    return grouped.select(
        PLAN,
        "subscriptions",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )


def _ceil_share(n, fraction: float):
    """``ceil(fraction * n)`` in exact integer arithmetic (0.01 * 300 is not 3 in floating point)."""
    share = Fraction(fraction).limit_denominator(1_000_000_000)
    return ((n * F.lit(share.numerator) + F.lit(share.denominator - 1)) / F.lit(share.denominator)).cast("bigint")


def stratified_sample(rows: DataFrame, stratum: str, fraction: float, seed: int = 17) -> DataFrame:
    """Exactly ``ceil(fraction * n)`` uniformly chosen rows from each stratum of ``n`` rows.

    Returns the chosen rows with ``stratum_size``.  ``stratum`` may hold NULL,
    which is one stratum.
    """
    keyed = rows.withColumn("_key", F.rand(seed)).withColumn("_bucket", F.floor(F.col("_key") * KEY_BUCKETS).cast("int"))
    keyed = keyed.checkpoint(eager=True)
    counts = keyed.groupBy(stratum, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    per_stratum = Window.partitionBy(stratum)
    upto = Window.partitionBy(stratum).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)
    plan = (
        counts.withColumn("stratum_size", F.sum("_n").over(per_stratum))
        .withColumn("_take", _ceil_share(F.col("stratum_size"), fraction))
        .withColumn("_through", F.sum("_n").over(upto))
        .withColumn("_before", F.col("_through") - F.col("_n"))
        .where(F.col("_before") < F.col("_take"))
        .select(
            F.col(stratum).alias("_stratum"),
            F.col("_bucket").alias("_b"),
            "stratum_size",
            (F.col("_take") - F.col("_before")).alias("_need"),
            "_n",
        )
    )
    chosen = join_lookup(keyed, plan, F.col(stratum).eqNullSafe(F.col("_stratum")) & (F.col("_bucket") == F.col("_b")))
    whole = chosen.where(F.col("_need") >= F.col("_n"))
    edge = chosen.where(F.col("_need") < F.col("_n"))
    ranked = edge.withColumn(
        "_rank", F.row_number().over(Window.partitionBy(stratum, "_bucket").orderBy("_key"))
    ).where(F.col("_rank") <= F.col("_need")).drop("_rank")
    out = whole.unionByName(ranked)
    return out.select(*rows.columns, "stratum_size")
