"""Command line: run the refresh job or write one report as Parquet.

    python -m retentio refresh --folder /data/snapshots/2026-10-01 --database retention
    python -m retentio refresh --csv /data/snapshots/latest-csv --database retention
    python -m retentio report retention_waterfall --folder /data/snapshots/2026-10-01 --out /data/out/waterfall
    python -m retentio list

``--as-of`` takes an ISO instant (UTC when no zone is given); without it the
reports use their default report instant, and the refresh uses the clock.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from retentio.plans import feed, models, refresh, reports, sheets, streams

#: Reports that take (spark, folder) and return a DataFrame, by name.
REPORTS = {
    "clean_subscriptions": reports.clean_subscriptions_report,
    "cleaning_rejects": reports.cleaning_rejects_report,
    "subscription_tenure": reports.subscription_tenure_report,
    "tenure_histogram": reports.tenure_histogram_report,
    "retention_waterfall": reports.retention_waterfall_report,
    "retention_waterfall_view": reports.retention_waterfall_wide_report,
    "retention_waterfall_by_plan": reports.retention_waterfall_by_plan_report,
    "retention_waterfall_long_horizon": reports.retention_waterfall_long_horizon_report,
    "retention_waterfall_deduplicated": reports.retention_waterfall_deduplicated_report,
    "retention_curve_percent": reports.retention_curve_percent_report,
    "six_month_rollup": reports.six_month_rollup_report,
    "six_month_rollup_contiguous": reports.six_month_rollup_contiguous_report,
    "cohort_sizes": reports.cohort_sizes_report,
    "retained_subscriptions": reports.retained_subscriptions_report,
    "retention_rate": reports.retention_rate_report,
    "retention_rate_all_groups": reports.retention_rate_all_groups_report,
    "retention_rate_history": reports.retention_rate_history_report,
    "retention_rate_by_plan_code": reports.retention_rate_by_plan_code_report,
    "retention_by_country": reports.retention_by_country_report,
    "retention_by_channel": reports.retention_by_channel_report,
    "retention_by_segment": reports.retention_by_segment_report,
    "retention_by_account_size": reports.retention_by_account_size_report,
    "cohort_size_per_subscription": reports.cohort_size_per_subscription_report,
    "plan_mix_by_cohort": reports.plan_mix_by_cohort_report,
    "cohort_average_tenure": reports.cohort_average_tenure_report,
    "future_cancellation_backlog": reports.future_cancellation_backlog_report,
    "monthly_active_subscriptions": reports.monthly_active_subscriptions_report,
    "monthly_starts_and_cancellations": reports.monthly_starts_and_cancellations_report,
    "monthly_churn_rate": reports.monthly_churn_rate_report,
    "churn_rate_by_plan_month": reports.churn_rate_by_plan_month_report,
    "monthly_recurring_revenue": reports.monthly_recurring_revenue_report,
    "monthly_revenue_movements": reports.monthly_revenue_movements_report,
    "revenue_retention_by_cohort": reports.revenue_retention_by_cohort_report,
    "top_accounts_by_active": reports.top_accounts_by_active_report,
    "account_subscription_summary": reports.account_subscription_summary_report,
    "account_resubscriptions": reports.account_resubscriptions_report,
    "account_concurrent_peak": reports.account_concurrent_peak_report,
    "heavy_accounts": reports.heavy_accounts_report,
    "approx_heavy_accounts": reports.heavy_accounts_report,
    "orphan_account_references": reports.orphan_account_references_report,
    "duplicate_snapshot_rows": reports.duplicate_snapshot_rows_report,
    "latest_subscription_version": reports.latest_subscription_version_report,
    "snapshot_quality_report": reports.snapshot_quality_report,
    "plan_label_normalization": reports.plan_label_normalization_report,
    "price_anomalies": reports.price_anomalies_report,
    "export_sheet_snapshot": sheets.export_sheet_snapshot,
    "load_sheet_snapshot": sheets.load_sheet_snapshot,
    "parse_sheet_times": sheets.parse_sheet_times,
    "quarantine_sheet_rows": sheets.quarantine_sheet_rows,
    "sheet_to_retention_waterfall": sheets.sheet_to_retention_waterfall,
    "refresh_from_csv_snapshot": refresh.refresh_from_csv_snapshot,
    "upsert_sheet_rows": sheets.upsert_sheet_rows,
    "dedup_change_feed": feed.dedup_change_feed,
    "apply_changes_to_snapshot": feed.apply_changes_to_snapshot,
    "subscription_history_versions": feed.subscription_history_versions,
    "snapshot_vs_feed_diff": feed.snapshot_vs_feed_diff,
    "retention_change_explained": feed.retention_change_explained,
    "plan_transition_matrix": feed.plan_transition_matrix,
    "late_change_report": feed.late_change_report,
    "change_feed_validation": feed.change_feed_validation,
    "approx_distinct_subscriptions_by_month": feed.approx_distinct_subscriptions_by_month,
    "incremental_waterfall_refresh": feed.incremental_waterfall_refresh,
    "approx_distinct_accounts_by_cohort": models.approx_distinct_accounts_by_cohort,
    "approx_tenure_quantiles_by_plan": models.approx_tenure_quantiles_by_plan,
    "stratified_sample_by_plan": models.stratified_sample_by_plan,
    "survival_curve_by_plan": models.survival_curve_by_plan,
    "median_lifetime_by_plan": models.median_lifetime_by_plan,
    "fit_retention_model_by_plan": models.fit_retention_model_by_plan,
    "forecast_cohort_retention": models.forecast_cohort_retention,
    "churn_drivers": models.churn_drivers,
    "churn_risk_scores": models.churn_risk_scores,
    "cancellation_volume_forecast": models.cancellation_volume_forecast,
    "stream_change_ingest": streams.stream_change_ingest,
    "stream_subscription_state": streams.stream_subscription_state,
    "stream_daily_change_counts": streams.stream_daily_change_counts,
    "stream_arrivals_by_hour": streams.stream_arrivals_by_hour,
    "stream_new_subscriptions_by_plan": streams.stream_new_subscriptions_by_plan,
    "stream_account_daily_changes": streams.stream_account_daily_changes,
}


def parse_instant(text: str) -> dt.datetime:
    moment = dt.datetime.fromisoformat(text)
    return moment if moment.tzinfo else moment.replace(tzinfo=dt.timezone.utc)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(
        prog="retentio", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter
    )
    sub = parser.add_subparsers(dest="command", required=True)
    run_refresh = sub.add_parser("refresh", help="rebuild the tables and republish the views")
    source = run_refresh.add_mutually_exclusive_group(required=True)
    source.add_argument("--folder", help="folder of the Parquet tables")
    source.add_argument("--csv", help="CSV files of the snapshot, with a header row")
    run_refresh.add_argument("--database", default="retentio")
    run_refresh.add_argument("--as-of", type=parse_instant)
    run_report = sub.add_parser("report", help="write one report as Parquet")
    run_report.add_argument("name", choices=sorted(REPORTS))
    run_report.add_argument("--folder", required=True)
    run_report.add_argument("--out", required=True)
    run_report.add_argument("--as-of", type=parse_instant)
    sub.add_parser("list", help="list the report names")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(REPORTS):
            summary = (REPORTS[name].__doc__ or "").strip().splitlines()[0]
            print(f"{name:40s} {summary}")
        return 0

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"retentio-{args.command}").getOrCreate()
    if args.command == "refresh" and args.csv:
        refresh.refresh_from_csv(spark, args.csv, args.database, args.as_of)
        return 0
    if args.command == "refresh":
        refresh.refresh_reports(
            refresh.read_snapshot(spark, args.folder), args.database, args.as_of, args.as_of
        )
        return 0
    job = REPORTS[args.name]
    kwargs = {}
    if args.as_of is not None and "as_of" in inspect.signature(job).parameters:
        kwargs["as_of"] = args.as_of
    job(spark, args.folder, **kwargs).write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
