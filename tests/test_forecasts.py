"""Plan-code rates, revenue retention, forecasts and feed estimates against direct computations."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from retentio.functions.plans import normalize_plan
from retentio.plans import feed, models, reports
from retentio.sources.tables import read_changes, read_plan_catalog, read_snapshot

AS_OF = dt.datetime(2026, 10, 1, 12)  # naive UTC, as collected timestamps are
AS_OF_DATE = AS_OF.date()


@pytest.fixture(scope="module")
def odd(spark, data_root):
    folder = f"{data_root}/odd"
    rows = read_snapshot(spark, folder).collect()
    catalog = {r.plan_code: r for r in read_plan_catalog(spark, folder).collect()}
    return folder, rows, catalog


def _valid(r):
    return (
        r.subscription_started is not None
        and r.subscription_started <= AS_OF
        and (r.cancel_time is None or r.cancel_time >= r.subscription_started)
    )


def _round_half_up(x: float) -> float:
    """Two decimals, halves away from zero, as the reports round (Python's round goes to even)."""
    return float(Decimal(repr(x)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def _month_index(d):
    return d.year * 12 + d.month - 1


def test_rate_by_plan_code(spark, odd):
    folder, rows, catalog = odd
    groups = defaultdict(lambda: [0, 0])
    for r in rows:
        code = normalize_plan(r.subscription_plan_type)
        if not _valid(r) or code not in catalog:
            continue
        key = (r.subscription_started.date().replace(day=1), code)
        groups[key][0] += 1
        groups[key][1] += int(r.cancel_time is None or r.cancel_time.date() > AS_OF_DATE)
    want = {k: (n, a, _round_half_up(a / n * 100)) for k, (n, a) in groups.items() if a > 0}
    got = {(r.cohort_month, r.plan_code): (r.user_count, r.retained_users, r.retention_rate) for r in reports.retention_rate_by_plan_code_report(spark, folder).collect()}
    assert got == want


def test_distinct_subscriptions_by_month_within_bounds(spark, data_root):
    folder = f"{data_root}/sf0.01"
    exact = defaultdict(set)
    for r in read_changes(spark, folder).collect():
        exact[r.effective_at.date().replace(day=1)].add(r.subscription_id)
    got = {r.month: r.distinct_subscriptions for r in feed.approx_distinct_subscriptions_by_month(spark, folder).collect()}
    assert set(got) == set(exact)
    for month, ids in exact.items():
        bound = 1 if len(ids) < 20 else 0.05 * len(ids)
        assert abs(got[month] - len(ids)) <= bound


def _first_boundary(ts):
    idx = _month_index(ts.date())
    on_boundary = ts == dt.datetime(ts.year, ts.month, 1)
    return idx if on_boundary else idx + 1


def test_revenue_retention(spark, odd):
    folder, rows, catalog = odd
    last = _month_index(AS_OF_DATE)
    mrr = defaultdict(float)
    for r in rows:
        plan = catalog.get(normalize_plan(r.subscription_plan_type))
        if not _valid(r) or r.price is None or plan is None or plan.billing_months is None or plan.billing_months < 1:
            continue
        cohort = _month_index(r.subscription_started.date())
        lo = max(_first_boundary(r.subscription_started), cohort + 1)
        hi = last + 1 if r.cancel_time is None else min(_first_boundary(r.cancel_time), last + 1)
        for m in range(lo, hi):
            mrr[(cohort, r.currency, m - cohort)] += r.price / plan.billing_months
    got = reports.revenue_retention_by_cohort_report(spark, folder).collect()
    by_group = defaultdict(dict)
    for r in got:
        by_group[(_month_index(r.cohort_month), r.currency)][r.month_offset] = r
    for (cohort, currency, offset), value in mrr.items():
        row = by_group[(cohort, currency)][offset]
        assert abs(row.mrr - value) <= 1e-6 * max(1.0, value)
    for group in by_group.values():
        first = group[min(group)]
        assert min(group) == 1
        for row in group.values():
            assert row.base_mrr == first.mrr
            if first.mrr > 0:
                assert abs(row.nrr_pct - 100.0 * row.mrr / first.mrr) < 1e-9


def test_cohort_forecast_keeps_observed_months(spark, odd):
    folder, rows, catalog = odd
    observed = defaultdict(Counter)
    for r in rows:
        if not _valid(r):
            continue
        start = r.subscription_started.date()
        end = r.cancel_time.date() if r.cancel_time is not None else AS_OF_DATE
        tenure = _month_index(end) - _month_index(start) + 1
        for k in range(1, min(tenure, 63) + 1):
            observed[start.strftime("%Y/%m")][k] += 1
    got = defaultdict(dict)
    for r in models.forecast_cohort_retention(spark, folder).collect():
        got[r.subscription_started][r.month] = r
    assert set(got) == set(observed)
    for label, months in got.items():
        age = _month_index(AS_OF_DATE) - _month_index(dt.date(int(label[:4]), int(label[5:]), 1)) + 1
        for k, r in months.items():
            if k <= age:
                assert not r.projected and r.retained == observed[label][k]
            else:
                assert r.projected and r.retained <= months[k - 1].retained + 1e-9


def test_cancellation_forecast_reports_scheduled_cancellations(spark, odd):
    folder, rows, catalog = odd
    last = _month_index(AS_OF_DATE)
    scheduled = Counter()
    for r in rows:
        if not _valid(r) or r.cancel_time is None:
            continue
        code = normalize_plan(r.subscription_plan_type)
        code = code if code in catalog else "unmatched"
        m = _month_index(r.cancel_time.date())
        if last < m <= last + 12:
            scheduled[(code, m)] += 1
    for r in models.cancellation_volume_forecast(spark, folder).collect():
        m = _month_index(r.month)
        assert last < m <= last + 12
        assert r.scheduled_cancellations == scheduled[(r.plan_code, m)]
        assert r.forecast_cancellations >= r.scheduled_cancellations


BACKTEST = dt.datetime(2024, 10, 1, 12, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def past(spark, sf001, tmp_path_factory):
    """The snapshot as it stood two years earlier: later starts and cancellations are not known yet."""
    folder = tmp_path_factory.mktemp("past")
    known = F.when(F.col("cancel_time") <= F.lit(BACKTEST), F.col("cancel_time"))
    snapshot = read_snapshot(spark, sf001).where(F.col("subscription_started") <= F.lit(BACKTEST)).withColumn("cancel_time", known)
    snapshot.write.parquet(f"{folder}/subscription_snapshot.parquet")
    read_plan_catalog(spark, sf001).write.parquet(f"{folder}/plan_catalog.parquet")
    return str(folder)


def test_cohort_forecast_meets_what_followed(spark, sf001, past):
    later = {(r.subscription_started, r.month): r.retained for r in reports.retention_waterfall_long_horizon_report(spark, sf001).collect()}
    predicted = actual = 0.0
    for r in models.forecast_cohort_retention(spark, past, BACKTEST).collect():
        age = _month_index(BACKTEST) - _month_index(dt.date(int(r.subscription_started[:4]), int(r.subscription_started[5:]), 1)) + 1
        if r.month == age + 12:
            predicted += r.retained
            actual += later[r.subscription_started, r.month]
    assert abs(predicted - actual) <= 0.15 * actual


def test_cancellation_forecast_meets_what_followed(spark, sf001, past):
    actual = Counter(_month_index(r.cancel_time) for r in read_snapshot(spark, sf001).collect() if _valid(r) and r.cancel_time is not None)
    rows = models.cancellation_volume_forecast(spark, past, BACKTEST).collect()
    expected = sum(actual[m] for m in {_month_index(r.month) for r in rows})
    assert abs(sum(r.forecast_cancellations for r in rows) - expected) <= 0.15 * expected
