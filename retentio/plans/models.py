"""Estimates, samples, survival curves and models over the snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retentio.operators import cleaning, drivers, estimates, risk, survival
from retentio.operators.plans import with_plan_code
from retentio.plans.reports import cleaned_rows
from retentio.session import DEFAULT_AS_OF, use_utc
from retentio.sources.tables import read_accounts, read_plan_catalog, read_snapshot


def _coded_cleaned(spark: SparkSession, folder: str, as_of) -> DataFrame:
    """Cleaned rows with the catalog plan code of their plan text (NULL when unmatched)."""
    return with_plan_code(cleaned_rows(spark, folder, as_of), read_plan_catalog(spark, folder))


def approx_distinct_accounts_by_cohort(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Estimated distinct paying accounts per cohort month (HyperLogLog, 1% standard error)."""
    use_utc(spark)
    valid = cleaning.valid_rows(read_snapshot(spark, folder), as_of)
    rows = valid.selectExpr("to_date(subscription_started) AS subscription_start_date", "account_id")
    return estimates.approx_distinct_accounts_by_cohort(rows)


def approx_tenure_quantiles_by_plan(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of tenure per exact plan text."""
    return estimates.approx_tenure_quantiles_by_plan(cleaned_rows(spark, folder, as_of), as_of)


def stratified_sample_by_plan(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, fraction: float = 0.01) -> DataFrame:
    """An exact one-percent uniform sample of cleaned subscriptions within each plan text."""
    return estimates.stratified_sample(cleaned_rows(spark, folder, as_of), "subscription_plan_type", fraction)


def survival_curve_by_plan(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Product-limit survival curve of subscription lifetime per exact plan text."""
    return survival.survival_curve_by_plan(cleaned_rows(spark, folder, as_of), as_of)


def median_lifetime_by_plan(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Median subscription lifetime in months per exact plan text."""
    return survival.median_lifetime_by_plan(cleaned_rows(spark, folder, as_of), as_of)


def fit_retention_model_by_plan(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Shifted-beta-geometric churn model per catalog plan, fitted by maximum likelihood."""
    return survival.fit_retention_model(_coded_cleaned(spark, folder, as_of), as_of).drop("months_at_risk")


def forecast_cohort_retention(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each cohort's survivors to month 63, observed where known and projected from the fitted models after.

    Subscriptions whose plan text matches no catalog plan share one model.
    """
    coded = _coded_cleaned(spark, folder, as_of).fillna(risk.UNMATCHED_PLAN, ["plan_code"])
    fits = survival.fit_retention_model(coded, as_of).checkpoint(eager=True)
    return survival.forecast_cohort_retention(coded, fits, as_of)


def churn_risk_scores(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Probability of cancelling within 90 days for recent, still active subscriptions."""
    use_utc(spark)
    return risk.churn_risk_scores(read_snapshot(spark, folder), as_of)


def churn_drivers(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """How plan, signup channel, account segment and age each change the odds of cancelling, the others held equal."""
    use_utc(spark)
    return drivers.churn_drivers(read_snapshot(spark, folder), read_accounts(spark, folder), read_plan_catalog(spark, folder), as_of)


def cancellation_volume_forecast(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Monthly cancellations per plan code forecast for the twelve months after the report month."""
    use_utc(spark)
    valid = cleaning.valid_rows(read_snapshot(spark, folder), as_of).select(
        "subscription_started", "cancel_time", "subscription_plan_type"
    )
    return risk.cancellation_volume_forecast(with_plan_code(valid, read_plan_catalog(spark, folder)), as_of)
