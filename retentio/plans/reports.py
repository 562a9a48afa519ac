"""Runnable retention reports over a folder of source tables.

Each function takes a Spark session and the folder holding the source Parquet
tables, pins the session to UTC and returns a lazy DataFrame; nothing is
collected to the driver.  ``as_of`` is the report instant (UTC) and defaults to
:data:`retentio.session.DEFAULT_AS_OF`.  Reports that the refresh keeps as
tables also write them, under the ``database`` given.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.operators import accounts as account_ops
from retentio.operators import activity, cleaning, quality, rates, revenue, rollup, tenure, waterfall
from retentio.operators import plans as plan_ops
from retentio.operators.joins import measured_lookup
from retentio.session import DEFAULT_AS_OF, as_of_timestamp, use_utc
from retentio.sources.catalog import DEFAULT_DATABASE, replace_table
from retentio.sources.keyed import AppendedTable
from retentio.sources.tables import read_accounts, read_plan_catalog, read_snapshot

CLEANED_TABLE = "subscription_cleaned"
REJECTS_TABLE = "subscription_rejects"


def cleaned_rows(spark: SparkSession, folder: str, as_of: dt.datetime | None = DEFAULT_AS_OF) -> DataFrame:
    """The cleaned subscription rows of the folder's snapshot, not written anywhere."""
    use_utc(spark)
    return cleaning.clean_subscriptions(read_snapshot(spark, folder), as_of)


def clean_subscriptions_report(
    spark: SparkSession, folder: str, as_of: dt.datetime | None = DEFAULT_AS_OF, database: str = DEFAULT_DATABASE
) -> DataFrame:
    """Replace the cleaned table with the snapshot's valid rows and return it."""
    return replace_table(cleaned_rows(spark, folder, as_of), database, CLEANED_TABLE)


def cleaning_rejects_report(
    spark: SparkSession, folder: str, as_of: dt.datetime | None = DEFAULT_AS_OF, database: str = DEFAULT_DATABASE
) -> DataFrame:
    """Write the rows cleaning drops, with their reason, to a quarantine table."""
    use_utc(spark)
    rejects = cleaning.cleaning_rejects(read_snapshot(spark, folder), as_of)
    return replace_table(rejects, database, REJECTS_TABLE)


def subscription_tenure_report(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each cleaned subscription's cohort month and tenure in calendar months."""
    return tenure.subscription_tenure(cleaned_rows(spark, folder, as_of), as_of)


def tenure_histogram_report(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Cleaned subscriptions counted by cohort month and exact tenure."""
    return tenure.tenure_histogram(cleaned_rows(spark, folder, as_of), as_of)


def retention_waterfall_report(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """63-month waterfall in long form, ordered by cohort label then month."""
    return waterfall.waterfall_long(cleaned_rows(spark, folder, as_of), as_of)


def retention_waterfall_wide_report(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """63-month waterfall as the published wide view (``Month_1`` .. ``Month_63``)."""
    return waterfall.waterfall_view(cleaned_rows(spark, folder, as_of), as_of)


def retention_waterfall_by_plan_report(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The 63-month waterfall per cohort and exact plan text (NULL plans form one group)."""
    return waterfall.waterfall_long(
        cleaned_rows(spark, folder, as_of), as_of, group_cols=("subscription_plan_type",)
    )


def retention_waterfall_long_horizon_report(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The retention waterfall over 120 months instead of 63."""
    return waterfall.waterfall_long(cleaned_rows(spark, folder, as_of), as_of, horizon=120)


def retention_curve_percent_report(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each cohort's waterfall as the percentage of its starters reaching each month."""
    return waterfall.retention_curve_percent(cleaned_rows(spark, folder, as_of), as_of)


def six_month_rollup_report(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Waterfall months added into the published ten blocks per cohort (months 55-60 in no block)."""
    hist = tenure.tenure_histogram(cleaned_rows(spark, folder, as_of), as_of, cap=waterfall.HORIZON)
    return rollup.rollup_from_histogram(hist)


def six_month_rollup_contiguous_report(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Waterfall months added into eleven contiguous blocks per cohort."""
    hist = tenure.tenure_histogram(cleaned_rows(spark, folder, as_of), as_of, cap=waterfall.HORIZON)
    return rollup.rollup_from_histogram(hist, rollup.CONTIGUOUS_BLOCKS)


def cohort_sizes_report(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Cleaned subscriptions per cohort month and exact plan text."""
    return rates.cohort_sizes(cleaned_rows(spark, folder, as_of))


def retained_subscriptions_report(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Group size and survivors per cohort and plan, without NULL plans or fully churned groups."""
    return rates.retained_subscriptions(cleaned_rows(spark, folder, as_of), as_of)


def retention_rate_report(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The published retention rate per cohort month and plan, in percent with two decimals."""
    return rates.retention_rate(cleaned_rows(spark, folder, as_of), as_of)


def retention_rate_all_groups_report(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Retention rate per cohort and plan, keeping NULL plans and fully churned groups."""
    return rates.retention_rate_all_groups(cleaned_rows(spark, folder, as_of), as_of)


def cohort_size_per_subscription_report(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each cleaned subscription with the size of its cohort-and-plan group."""
    return rates.cohort_size_per_subscription(cleaned_rows(spark, folder, as_of))


def plan_mix_by_cohort_report(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per cohort, counts and percentage shares of each exact plan text."""
    return rates.plan_mix_by_cohort(cleaned_rows(spark, folder, as_of))


def cohort_average_tenure_report(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per cohort, its cleaned subscriptions and their mean and longest tenure."""
    return rates.cohort_average_tenure(cleaned_rows(spark, folder, as_of), as_of)


def _valid_with(spark: SparkSession, folder: str, as_of, *extra: str) -> DataFrame:
    """Valid snapshot rows as cleaned columns plus the named raw columns."""
    use_utc(spark)
    valid = cleaning.valid_rows(read_snapshot(spark, folder), as_of)
    return valid.select(
        F.to_date("subscription_started").alias("subscription_start_date"),
        F.to_date("cancel_time").alias("cancel_date"),
        "subscription_plan_type",
        *extra,
    )


def retention_by_country_report(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Retention rate per cohort month and billing country, every group kept."""
    return rates.retention_by(_valid_with(spark, folder, as_of, "billing_country"), as_of, "billing_country")


def retention_by_channel_report(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Retention rate per cohort month and signup channel, every group kept."""
    return rates.retention_by(_valid_with(spark, folder, as_of, "signup_channel"), as_of, "signup_channel")


def future_cancellation_backlog_report(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Cleaned rows whose cancellation is scheduled after the report instant."""
    use_utc(spark)
    valid = cleaning.valid_rows(read_snapshot(spark, folder), as_of)
    later = valid.where(F.col("cancel_time") > as_of_timestamp(as_of))
    return later.groupBy(
        F.trunc(F.to_date("cancel_time"), "month").alias("cancel_month"), "subscription_plan_type"
    ).agg(F.count(F.lit(1)).alias("scheduled"))


QUALITY_TABLE = "snapshot_quality_history"


def retention_by_segment_report(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Retention rate per cohort month and the paying account's segment."""
    use_utc(spark)
    return account_ops.retention_by_segment(read_snapshot(spark, folder), read_accounts(spark, folder), as_of)


def retention_by_account_size_report(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Retention rate by the size band of the paying account."""
    use_utc(spark)
    return account_ops.retention_by_account_size(read_snapshot(spark, folder), as_of)


def top_accounts_by_active_report(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The 100 paying accounts with the most active subscriptions."""
    use_utc(spark)
    return account_ops.top_accounts_by_active(read_snapshot(spark, folder), as_of)


def account_subscription_summary_report(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per paying account: rows, distinct subscriptions, active rows, first start and segment."""
    use_utc(spark)
    return account_ops.account_subscription_summary(read_snapshot(spark, folder), read_accounts(spark, folder), as_of)


def account_resubscriptions_report(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per account, subscriptions started within 90 days after another of its subscriptions ended."""
    use_utc(spark)
    return account_ops.account_resubscriptions(read_snapshot(spark, folder), as_of)


def account_concurrent_peak_report(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per account, the most subscriptions active at one instant and when that was first reached."""
    use_utc(spark)
    return account_ops.account_concurrent_peak(read_snapshot(spark, folder), as_of)


def heavy_accounts_report(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts holding at least one percent of all snapshot rows, with their row counts."""
    use_utc(spark)
    return account_ops.heavy_accounts(read_snapshot(spark, folder))


def orphan_account_references_report(spark: SparkSession, folder: str) -> DataFrame:
    """Account ids used by snapshot rows that match no account."""
    use_utc(spark)
    return quality.orphan_account_references(read_snapshot(spark, folder), read_accounts(spark, folder))


def duplicate_snapshot_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot rows that occur more than once with every column equal, with their number of copies."""
    use_utc(spark)
    return quality.duplicate_snapshot_rows(read_snapshot(spark, folder))


def latest_subscription_version_report(spark: SparkSession, folder: str) -> DataFrame:
    """One current row per subscription id, by the latest edit."""
    use_utc(spark)
    return quality.latest_subscription_version(read_snapshot(spark, folder))


def retention_waterfall_deduplicated_report(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The 63-month waterfall after reducing the snapshot to one latest row per subscription id."""
    use_utc(spark)
    deduplicated = quality.deduplicated_snapshot(read_snapshot(spark, folder), ("subscription_started", "cancel_time", "subscription_plan_type"))
    return waterfall.waterfall_long(cleaning.clean_subscriptions(deduplicated, as_of), as_of)


def snapshot_quality_report(
    spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, database: str = DEFAULT_DATABASE
) -> DataFrame:
    """Failure counts per check; also appended, once per load of a snapshot, to a history table.

    A load is known by the snapshot's folder and the time at which its files were written.
    """
    use_utc(spark)
    snapshot = read_snapshot(spark, folder)
    report = quality.snapshot_quality_report(snapshot, read_accounts(spark, folder), read_plan_catalog(spark, folder), as_of)
    loaded_at = snapshot.agg(F.max("_metadata.file_modification_time")).first()[0]
    load = {"snapshot": F.lit(folder), "loaded_at": F.lit(loaded_at).cast("timestamp")}
    history = AppendedTable(spark, database, QUALITY_TABLE, ["check_name", *load]).append(report.withColumns(load))
    return history.where((F.col("snapshot") == load["snapshot"]) & (F.col("loaded_at") == load["loaded_at"])).select("check_name", "failing_rows")


def plan_label_normalization_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw plan text with its row count, normalized key and catalog plan code."""
    use_utc(spark)
    return plan_ops.plan_label_normalization(read_snapshot(spark, folder), read_plan_catalog(spark, folder))


def retention_rate_by_plan_code_report(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Retention rate per cohort month and catalog plan code instead of raw plan text."""
    return plan_ops.retention_rate_by_plan_code(cleaned_rows(spark, folder, as_of), read_plan_catalog(spark, folder), as_of)


def price_anomalies_report(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot rows priced below zero or above ten times their plan's list price."""
    use_utc(spark)
    return plan_ops.price_anomalies(read_snapshot(spark, folder), read_plan_catalog(spark, folder))


def monthly_active_subscriptions_report(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Subscriptions active in each calendar month up to the report month."""
    use_utc(spark)
    return activity.monthly_active_subscriptions(read_snapshot(spark, folder), as_of)


def monthly_starts_and_cancellations_report(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per calendar month, starts, cancellations and the net change."""
    use_utc(spark)
    return activity.monthly_starts_and_cancellations(read_snapshot(spark, folder), as_of)


def monthly_churn_rate_report(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per month, the share of subscriptions open at its start that cancel within it."""
    use_utc(spark)
    return activity.monthly_churn_rate(read_snapshot(spark, folder), as_of)


def churn_rate_by_plan_month_report(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Monthly churn rate per exact plan text."""
    use_utc(spark)
    return activity.churn_rate_by_plan_month(read_snapshot(spark, folder), as_of)


def _priced_rows(spark: SparkSession, folder: str, as_of) -> DataFrame:
    """Valid rows with price, currency and the billing period of their catalog plan."""
    use_utc(spark)
    catalog = read_plan_catalog(spark, folder)
    valid = cleaning.valid_rows(read_snapshot(spark, folder), as_of).select(
        "account_id", "subscription_started", "cancel_time", "subscription_plan_type", "price", "currency"
    )
    coded = plan_ops.with_plan_code(valid, catalog)
    periods = catalog.select("plan_code", "billing_months")
    return coded.join(measured_lookup(periods), "plan_code", "left")


def monthly_recurring_revenue_report(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Monthly recurring revenue per month and currency from subscriptions active at each month's start."""
    return activity.monthly_recurring_revenue(_priced_rows(spark, folder, as_of), as_of)


def revenue_retention_by_cohort_report(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Net revenue retention per signup cohort and currency, month by month."""
    return activity.revenue_retention_by_cohort(_priced_rows(spark, folder, as_of), as_of)


def monthly_revenue_movements_report(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """What new, returning, growing, shrinking and lost accounts moved in each month's recurring revenue."""
    return revenue.monthly_revenue_movements(_priced_rows(spark, folder, as_of), as_of)


# Reference SQL ---------------------------------------------------------------------------
#
# The same reports stated in plain SQL (DuckDB dialect) over the source tables
# registered as views under their own names, at the default report instant.
# Tests run them next to the Spark reports and compare the rows.

AS_OF_SQL = "TIMESTAMPTZ '2026-10-01 12:00:00+00'"
AS_OF_DATE_SQL = "DATE '2026-10-01'"

VALID_ROWS_SQL = f"""
SELECT *,
       CAST(subscription_started AT TIME ZONE 'UTC' AS DATE) AS sd,
       CAST(cancel_time AT TIME ZONE 'UTC' AS DATE) AS cd
FROM subscription_snapshot
WHERE subscription_started IS NOT NULL
  AND subscription_started <= {AS_OF_SQL}
  AND (cancel_time IS NULL OR cancel_time >= subscription_started)"""

TENURE_SQL = f"""((year(coalesce(cd, {AS_OF_DATE_SQL})) - year(sd)) * 12
    + month(coalesce(cd, {AS_OF_DATE_SQL})) - month(sd) + 1)"""

COHORT_SQL = "CAST(date_trunc('month', sd) AS DATE)"

ACTIVE_SQL = f"(cd IS NULL OR cd > {AS_OF_DATE_SQL})"

CLEAN_SUBSCRIPTIONS_SQL = f"""
SELECT sd AS subscription_start_date, cd AS cancel_date, subscription_plan_type
FROM ({VALID_ROWS_SQL}) v"""

CLEANING_REJECTS_SQL = f"""
SELECT subscription_id, account_id, subscription_started, cancel_time, subscription_plan_type,
       CASE WHEN subscription_started IS NULL THEN 'no_start'
            WHEN subscription_started > {AS_OF_SQL} THEN 'future_start'
            ELSE 'cancel_before_start' END AS reject_reason
FROM subscription_snapshot
WHERE subscription_started IS NULL
   OR subscription_started > {AS_OF_SQL}
   OR (cancel_time IS NOT NULL AND cancel_time < subscription_started)"""

SUBSCRIPTION_TENURE_SQL = f"""
SELECT {COHORT_SQL} AS cohort_month, CAST({TENURE_SQL} AS BIGINT) AS total_active_months
FROM ({VALID_ROWS_SQL}) v"""

TENURE_HISTOGRAM_SQL = f"""
SELECT {COHORT_SQL} AS cohort_month, CAST({TENURE_SQL} AS BIGINT) AS total_active_months,
       COUNT(*) AS subscriptions
FROM ({VALID_ROWS_SQL}) v
GROUP BY 1, 2"""


def _waterfall_sql(horizon: int, by_plan: bool = False) -> str:
    plan = ", subscription_plan_type" if by_plan else ""
    return f"""
WITH t AS (SELECT {COHORT_SQL} AS cohort{plan}, {TENURE_SQL} AS tenure FROM ({VALID_ROWS_SQL}) v)
SELECT strftime(cohort, '%Y/%m') AS subscription_started{plan},
       CAST(m.month AS INTEGER) AS month,
       CAST(SUM(CASE WHEN tenure >= m.month THEN 1 ELSE 0 END) AS BIGINT) AS retained
FROM t, range(1, {horizon + 1}) AS m(month)
GROUP BY cohort{plan}, m.month
ORDER BY 1{', 2' if by_plan else ''}, month"""


RETENTION_WATERFALL_SQL = _waterfall_sql(63)
RETENTION_WATERFALL_BY_PLAN_SQL = _waterfall_sql(63, by_plan=True)
RETENTION_WATERFALL_LONG_HORIZON_SQL = _waterfall_sql(120)

RETENTION_CURVE_PERCENT_SQL = f"""
WITH t AS (SELECT {COHORT_SQL} AS cohort, {TENURE_SQL} AS tenure FROM ({VALID_ROWS_SQL}) v)
SELECT strftime(cohort, '%Y/%m') AS subscription_started,
       CAST(m.month AS INTEGER) AS month,
       COUNT(*) AS cohort_size,
       CAST(100.0 AS DOUBLE) * SUM(CASE WHEN tenure >= m.month THEN 1 ELSE 0 END) / COUNT(*) AS pct
FROM t, range(1, 64) AS m(month)
GROUP BY cohort, m.month"""


def _wide_waterfall_sql(horizon: int = 63) -> str:
    months = ",\n       ".join(
        f"CAST(COUNT(*) FILTER (WHERE tenure >= {k}) AS BIGINT) AS Month_{k}" for k in range(1, horizon + 1)
    )
    return f"""
WITH t AS (SELECT {COHORT_SQL} AS cohort, {TENURE_SQL} AS tenure FROM ({VALID_ROWS_SQL}) v)
SELECT strftime(cohort, '%Y/%m') AS subscription_started,
       {months}
FROM t
GROUP BY cohort
ORDER BY 1"""


RETENTION_WATERFALL_VIEW_SQL = _wide_waterfall_sql()


def _rollup_sql(blocks) -> str:
    def block(first: int, last: int) -> str:
        return f"CAST(SUM(GREATEST(0, LEAST(tenure, {last}) - {first} + 1)) AS BIGINT)"

    cols = ",\n       ".join(f"{block(first, last)} AS {name}" for name, first, last in blocks)
    return f"""
WITH t AS (SELECT {COHORT_SQL} AS cohort, {TENURE_SQL} AS tenure FROM ({VALID_ROWS_SQL}) v)
SELECT strftime(cohort, '%Y/%m') AS cohort_start_date,
       {cols}
FROM t
GROUP BY cohort"""


SIX_MONTH_ROLLUP_SQL = _rollup_sql(rollup.DEFAULT_BLOCKS)
SIX_MONTH_ROLLUP_CONTIGUOUS_SQL = _rollup_sql(rollup.CONTIGUOUS_BLOCKS)

COHORT_SIZES_SQL = f"""
SELECT {COHORT_SQL} AS cohort_month, subscription_plan_type, COUNT(*) AS user_count
FROM ({VALID_ROWS_SQL}) v
GROUP BY 1, 2"""

RETAINED_SUBSCRIPTIONS_SQL = f"""
SELECT {COHORT_SQL} AS cohort_month, subscription_plan_type, COUNT(*) AS user_count,
       COUNT(*) FILTER (WHERE {ACTIVE_SQL}) AS retained_users
FROM ({VALID_ROWS_SQL}) v
WHERE subscription_plan_type IS NOT NULL
GROUP BY 1, 2
HAVING retained_users > 0"""

RETENTION_RATE_SQL = f"""
SELECT *, round((retained_users / user_count) * 100, 2) AS retention_rate
FROM ({RETAINED_SUBSCRIPTIONS_SQL}) r"""


def _rate_by_sql(dimension: str) -> str:
    return f"""
SELECT {COHORT_SQL} AS cohort_month, {dimension}, COUNT(*) AS user_count,
       COUNT(*) FILTER (WHERE {ACTIVE_SQL}) AS retained_users,
       round((COUNT(*) FILTER (WHERE {ACTIVE_SQL}) / COUNT(*)) * 100, 2) AS retention_rate
FROM ({VALID_ROWS_SQL}) v
GROUP BY 1, 2"""


RETENTION_RATE_ALL_GROUPS_SQL = _rate_by_sql("subscription_plan_type")
RETENTION_BY_COUNTRY_SQL = _rate_by_sql("billing_country")
RETENTION_BY_CHANNEL_SQL = _rate_by_sql("signup_channel")

COHORT_SIZE_PER_SUBSCRIPTION_SQL = f"""
SELECT sd AS subscription_start_date, cd AS cancel_date, subscription_plan_type, {COHORT_SQL} AS cohort_month,
       COUNT(*) OVER (PARTITION BY {COHORT_SQL}, subscription_plan_type) AS user_count
FROM ({VALID_ROWS_SQL}) v
WHERE subscription_plan_type IS NOT NULL"""

PLAN_MIX_BY_COHORT_SQL = f"""
WITH g AS (SELECT {COHORT_SQL} AS cohort_month, subscription_plan_type, COUNT(*) AS subscriptions
           FROM ({VALID_ROWS_SQL}) v GROUP BY 1, 2)
SELECT cohort_month, subscription_plan_type, subscriptions,
       round(CAST(100.0 AS DOUBLE) * subscriptions / SUM(subscriptions) OVER (PARTITION BY cohort_month), 2) AS share_pct
FROM g"""

COHORT_AVERAGE_TENURE_SQL = f"""
SELECT {COHORT_SQL} AS cohort_month, COUNT(*) AS subscriptions,
       AVG({TENURE_SQL}) AS avg_tenure, CAST(MAX({TENURE_SQL}) AS BIGINT) AS max_tenure
FROM ({VALID_ROWS_SQL}) v
GROUP BY 1"""

FUTURE_CANCELLATION_BACKLOG_SQL = f"""
SELECT CAST(date_trunc('month', cd) AS DATE) AS cancel_month, subscription_plan_type, COUNT(*) AS scheduled
FROM ({VALID_ROWS_SQL}) v
WHERE cancel_time > {AS_OF_SQL}
GROUP BY 1, 2"""

RETENTION_BY_SEGMENT_SQL = f"""
SELECT {COHORT_SQL} AS cohort_month, a.segment, COUNT(*) AS user_count,
       COUNT(*) FILTER (WHERE {ACTIVE_SQL}) AS retained_users,
       round((COUNT(*) FILTER (WHERE {ACTIVE_SQL}) / COUNT(*)) * 100, 2) AS retention_rate
FROM ({VALID_ROWS_SQL}) v LEFT JOIN accounts a ON v.account_id = a.account_id
GROUP BY 1, 2"""

RETENTION_BY_ACCOUNT_SIZE_SQL = f"""
WITH sizes AS (SELECT account_id, COUNT(*) AS size FROM subscription_snapshot WHERE account_id IS NOT NULL GROUP BY 1),
banded AS (
  SELECT v.*, CASE WHEN v.account_id IS NULL THEN 'none'
                   WHEN s.size = 1 THEN '1'
                   WHEN s.size <= 5 THEN '2-5'
                   WHEN s.size <= 50 THEN '6-50'
                   ELSE '51+' END AS size_band
  FROM ({VALID_ROWS_SQL}) v LEFT JOIN sizes s ON v.account_id = s.account_id)
SELECT size_band, COUNT(*) AS user_count,
       COUNT(*) FILTER (WHERE {ACTIVE_SQL}) AS retained_users,
       round((COUNT(*) FILTER (WHERE {ACTIVE_SQL}) / COUNT(*)) * 100, 2) AS retention_rate
FROM banded GROUP BY 1"""

TOP_ACCOUNTS_BY_ACTIVE_SQL = f"""
WITH a AS (SELECT account_id, COUNT(*) AS active_rows FROM ({VALID_ROWS_SQL}) v
           WHERE account_id IS NOT NULL AND {ACTIVE_SQL} GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY active_rows DESC, account_id) AS INTEGER) AS top_rank, account_id, active_rows
FROM a ORDER BY active_rows DESC, account_id LIMIT 100"""

ACCOUNT_SUBSCRIPTION_SUMMARY_SQL = f"""
WITH per AS (
  SELECT s.account_id, COUNT(*) AS row_count, COUNT(DISTINCT s.subscription_id) AS distinct_subscriptions,
         COUNT(*) FILTER (WHERE s.subscription_started IS NOT NULL AND s.subscription_started <= {AS_OF_SQL}
                          AND (s.cancel_time IS NULL OR s.cancel_time >= s.subscription_started)
                          AND (s.cancel_time IS NULL OR CAST(s.cancel_time AT TIME ZONE 'UTC' AS DATE) > {AS_OF_DATE_SQL})) AS active_rows,
         MIN(s.subscription_started) AS first_start
  FROM subscription_snapshot s WHERE s.account_id IS NOT NULL GROUP BY 1)
SELECT per.*, a.segment FROM per LEFT JOIN accounts a ON per.account_id = a.account_id"""

ORPHAN_ACCOUNT_REFERENCES_SQL = """
SELECT s.account_id, COUNT(*) AS row_count
FROM subscription_snapshot s
WHERE s.account_id IS NOT NULL AND s.account_id NOT IN (SELECT account_id FROM accounts)
GROUP BY 1"""

DUPLICATE_SNAPSHOT_ROWS_SQL = """
SELECT *, COUNT(*) AS copies FROM subscription_snapshot GROUP BY ALL HAVING COUNT(*) >= 2"""

LATEST_SUBSCRIPTION_VERSION_SQL = """
SELECT subscription_id, subscription_started, cancel_time, subscription_plan_type, row_updated_at, versions
FROM (
  SELECT *, COUNT(*) OVER (PARTITION BY subscription_id) AS versions,
         row_number() OVER (PARTITION BY subscription_id
                            ORDER BY row_updated_at DESC, cancel_time DESC NULLS FIRST,
                                     subscription_plan_type DESC NULLS FIRST,
                                     subscription_started DESC NULLS LAST) AS rn
  FROM subscription_snapshot WHERE subscription_id IS NOT NULL) x
WHERE rn = 1"""

APPROX_HEAVY_ACCOUNTS_SQL = """
SELECT account_id, COUNT(*) AS estimated_rows FROM subscription_snapshot
WHERE account_id IS NOT NULL GROUP BY 1
HAVING COUNT(*) >= 0.01 * (SELECT COUNT(*) FROM subscription_snapshot)"""

MONTHLY_STARTS_AND_CANCELLATIONS_SQL = f"""
WITH v AS ({VALID_ROWS_SQL}),
e AS (SELECT CAST(date_trunc('month', sd) AS DATE) AS month, 1 AS n, 0 AS c FROM v
      UNION ALL
      SELECT CAST(date_trunc('month', cd) AS DATE), 0, 1 FROM v WHERE cd IS NOT NULL)
SELECT month, CAST(SUM(n) AS BIGINT) AS new_subscriptions, CAST(SUM(c) AS BIGINT) AS cancellations,
       CAST(SUM(n) - SUM(c) AS BIGINT) AS net_change
FROM e GROUP BY 1"""

MONTHLY_ACTIVE_SUBSCRIPTIONS_SQL = f"""
WITH v AS ({VALID_ROWS_SQL}),
months AS (
  SELECT CAST(m AS DATE) AS month
  FROM range((SELECT CAST(date_trunc('month', MIN(sd)) AS TIMESTAMP) FROM v),
             CAST({AS_OF_DATE_SQL} AS TIMESTAMP) + INTERVAL 1 DAY, INTERVAL 1 MONTH) AS r(m))
SELECT months.month,
       (SELECT COUNT(*) FROM v
        WHERE CAST(date_trunc('month', v.sd) AS DATE) <= months.month
          AND CAST(date_trunc('month', coalesce(v.cd, {AS_OF_DATE_SQL})) AS DATE) >= months.month) AS active_subscriptions
FROM months"""


def _churn_sql(by_plan: bool) -> str:
    plan = "subscription_plan_type, " if by_plan else ""
    plan_match = "AND v.subscription_plan_type IS NOT DISTINCT FROM grid.subscription_plan_type" if by_plan else ""
    plans = (
        "SELECT subscription_plan_type, MIN(sd) AS first FROM v GROUP BY 1"
        if by_plan
        else "SELECT MIN(sd) AS first FROM v"
    )
    return f"""
WITH v AS ({VALID_ROWS_SQL}),
p AS ({plans}),
grid AS (
  SELECT {'p.subscription_plan_type, ' if by_plan else ''}CAST(m AS DATE) AS month
  FROM p, range(CAST(date_trunc('month', p.first) AS TIMESTAMP),
                CAST({AS_OF_DATE_SQL} AS TIMESTAMP) + INTERVAL 1 DAY, INTERVAL 1 MONTH) AS r(m)),
counts AS (
  SELECT {'grid.subscription_plan_type AS subscription_plan_type, ' if by_plan else ''}grid.month,
         COUNT(v.sd) AS opening,
         COUNT(v.sd) FILTER (WHERE v.cd < grid.month + INTERVAL 1 MONTH) AS churned
  FROM grid LEFT JOIN v
    ON v.sd < grid.month AND (v.cd IS NULL OR v.cd >= grid.month)
   {plan_match}
  GROUP BY ALL)
SELECT month, {plan}opening, churned, churned / opening AS churn_rate
FROM counts WHERE opening > 0"""


MONTHLY_CHURN_RATE_SQL = _churn_sql(False)
CHURN_RATE_BY_PLAN_MONTH_SQL = _churn_sql(True)


def retention_rate_history_report(spark: SparkSession, folder: str) -> DataFrame:
    """Cohort retention rates at the end of every month from 2020-01 through 2026-09."""
    use_utc(spark)
    return activity.retention_rate_history(read_snapshot(spark, folder))


RETENTION_RATE_HISTORY_SQL = """
WITH months AS (
  SELECT CAST(m AS DATE) AS report_month
  FROM range(TIMESTAMP '2020-01-01', TIMESTAMP '2026-09-02', INTERVAL 1 MONTH) AS r(m)),
v AS (
  SELECT CAST(subscription_started AT TIME ZONE 'UTC' AS DATE) AS sd,
         CAST(cancel_time AT TIME ZONE 'UTC' AS DATE) AS cd
  FROM subscription_snapshot
  WHERE subscription_started IS NOT NULL
    AND (cancel_time IS NULL OR cancel_time >= subscription_started))
SELECT months.report_month, CAST(date_trunc('month', v.sd) AS DATE) AS cohort_month,
       COUNT(*) AS user_count,
       COUNT(*) FILTER (WHERE v.cd IS NULL OR v.cd >= months.report_month + INTERVAL 1 MONTH) AS retained_users,
       round((COUNT(*) FILTER (WHERE v.cd IS NULL OR v.cd >= months.report_month + INTERVAL 1 MONTH) / COUNT(*)) * 100, 2)
         AS retention_rate
FROM months JOIN v ON v.sd < months.report_month + INTERVAL 1 MONTH
GROUP BY 1, 2"""


RETENTION_WATERFALL_DEDUPLICATED_SQL = f"""
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY subscription_id
                                 ORDER BY row_updated_at DESC, cancel_time DESC NULLS FIRST,
                                          subscription_plan_type DESC NULLS FIRST,
                                          subscription_started DESC NULLS LAST) AS rn
    FROM subscription_snapshot WHERE subscription_id IS NOT NULL) x
  WHERE rn = 1
  UNION ALL
  SELECT * FROM subscription_snapshot WHERE subscription_id IS NULL),
v AS (
  SELECT CAST(subscription_started AT TIME ZONE 'UTC' AS DATE) AS sd,
         CAST(cancel_time AT TIME ZONE 'UTC' AS DATE) AS cd
  FROM latest
  WHERE subscription_started IS NOT NULL AND subscription_started <= {AS_OF_SQL}
    AND (cancel_time IS NULL OR cancel_time >= subscription_started)),
t AS (SELECT {COHORT_SQL} AS cohort, {TENURE_SQL} AS tenure FROM v)
SELECT strftime(cohort, '%Y/%m') AS subscription_started, CAST(m.month AS INTEGER) AS month,
       CAST(SUM(CASE WHEN tenure >= m.month THEN 1 ELSE 0 END) AS BIGINT) AS retained
FROM t, range(1, 64) AS m(month)
GROUP BY cohort, m.month
ORDER BY 1, 2"""

ACCOUNT_CONCURRENT_PEAK_SQL = f"""
WITH v AS ({VALID_ROWS_SQL}),
accounts_seen AS (SELECT DISTINCT account_id FROM v WHERE account_id IS NOT NULL),
events AS (
  SELECT account_id, subscription_started AS t, 1 AS delta FROM v
  WHERE account_id IS NOT NULL AND (cancel_time IS NULL OR cancel_time > subscription_started)
  UNION ALL
  SELECT account_id, cancel_time, -1 FROM v
  WHERE account_id IS NOT NULL AND cancel_time IS NOT NULL AND cancel_time > subscription_started),
per_instant AS (SELECT account_id, t, SUM(delta) AS delta FROM events GROUP BY 1, 2),
levels AS (SELECT account_id, t, SUM(delta) OVER (PARTITION BY account_id ORDER BY t) AS level FROM per_instant),
peaks AS (SELECT account_id, MAX(level) AS peak FROM levels GROUP BY 1),
firsts AS (SELECT l.account_id, MIN(l.t) AS peak_at FROM levels l JOIN peaks p
           ON l.account_id = p.account_id AND l.level = p.peak GROUP BY 1)
SELECT a.account_id, CAST(coalesce(p.peak, 0) AS BIGINT) AS peak_active,
       CASE WHEN coalesce(p.peak, 0) > 0 THEN f.peak_at END AS peak_at
FROM accounts_seen a LEFT JOIN peaks p ON a.account_id = p.account_id
LEFT JOIN firsts f ON a.account_id = f.account_id"""

ACCOUNT_RESUBSCRIPTIONS_SQL = f"""
WITH v AS (SELECT *, row_number() OVER () AS pos FROM ({VALID_ROWS_SQL}) x WHERE account_id IS NOT NULL)
SELECT r.account_id, COUNT(*) AS resubscriptions
FROM v r
WHERE EXISTS (
  SELECT 1 FROM v p
  WHERE p.account_id = r.account_id AND p.pos <> r.pos AND p.cancel_time IS NOT NULL
    AND p.cancel_time <= r.subscription_started
    AND r.subscription_started <= p.cancel_time + INTERVAL 90 DAY)
GROUP BY 1"""

SNAPSHOT_QUALITY_REPORT_SQL = f"""
SELECT 'null_id' AS check_name, COUNT(*) FILTER (WHERE subscription_id IS NULL) AS failing_rows FROM subscription_snapshot
UNION ALL SELECT 'repeated_id', COALESCE(SUM(n), 0) FROM (
  SELECT COUNT(*) AS n FROM subscription_snapshot WHERE subscription_id IS NOT NULL GROUP BY subscription_id HAVING COUNT(*) >= 2) r
UNION ALL SELECT 'extra_copies', (SELECT COUNT(*) FROM subscription_snapshot)
                                 - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM subscription_snapshot) d)
UNION ALL SELECT 'null_start', COUNT(*) FILTER (WHERE subscription_started IS NULL) FROM subscription_snapshot
UNION ALL SELECT 'future_start', COUNT(*) FILTER (WHERE subscription_started > {AS_OF_SQL}) FROM subscription_snapshot
UNION ALL SELECT 'cancel_before_start', COUNT(*) FILTER (WHERE cancel_time < subscription_started) FROM subscription_snapshot
UNION ALL SELECT 'null_plan', COUNT(*) FILTER (WHERE subscription_plan_type IS NULL) FROM subscription_snapshot
UNION ALL SELECT 'nonstandard_plan', COUNT(*) FILTER (
  WHERE subscription_plan_type IS NOT NULL AND subscription_plan_type NOT IN (SELECT plan_code FROM plan_catalog))
  FROM subscription_snapshot
UNION ALL SELECT 'null_account', COUNT(*) FILTER (WHERE account_id IS NULL) FROM subscription_snapshot
UNION ALL SELECT 'orphan_account', COUNT(*) FILTER (
  WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM accounts))
  FROM subscription_snapshot"""
