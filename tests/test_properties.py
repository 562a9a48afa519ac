"""Invariants of the reports, and the physical plans they run as."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from retentio.operators import cleaning, rates, rollup, tenure, waterfall
from retentio.sources.tables import read_snapshot

UTC = dt.timezone.utc
AS_OF = dt.datetime(2026, 10, 1, 12, tzinfo=UTC)


@pytest.fixture(scope="module")
def snapshot(spark, data_root):
    return read_snapshot(spark, f"{data_root}/sf0.01")


@pytest.fixture(scope="module")
def cleaned(snapshot):
    return cleaning.clean_subscriptions(snapshot, AS_OF)


def test_waterfall_laws(cleaned):
    wide = waterfall.waterfall_view(cleaned, AS_OF).collect()
    months = [[r[f"Month_{k}"] for k in range(1, 64)] for r in wide]
    assert all(a >= b for row in months for a, b in zip(row, row[1:]))
    assert sum(row[0] for row in months) == cleaned.count()
    capped = tenure.with_tenure(cleaned, AS_OF).agg(F.sum(F.least("total_active_months", F.lit(63)))).first()[0]
    assert sum(sum(row) for row in months) == capped
    blocks = rollup.six_month_rollup(waterfall.waterfall_view(cleaned, AS_OF)).collect()
    gap = sum(sum(row[54:60]) for row in months)
    assert sum(sum(r[1:]) for r in blocks) + gap == capped


def test_rate_bounds(cleaned):
    for r in rates.retention_rate(cleaned, AS_OF).collect():
        assert 1 <= r.retained_users <= r.user_count
        assert 0 < r.retention_rate <= 100


def test_doubling_doubles_counts_and_keeps_rates(cleaned):
    once = {(r.cohort_month, r.subscription_plan_type): r for r in rates.retention_rate(cleaned, AS_OF).collect()}
    twice = {(r.cohort_month, r.subscription_plan_type): r for r in rates.retention_rate(cleaned.unionAll(cleaned), AS_OF).collect()}
    assert once.keys() == twice.keys()
    for k, r in once.items():
        assert twice[k].user_count == 2 * r.user_count and twice[k].retained_users == 2 * r.retained_users
        assert twice[k].retention_rate == r.retention_rate


def test_repartitioning_changes_nothing(cleaned):
    base = waterfall.waterfall_long(cleaned, AS_OF).collect()
    assert waterfall.waterfall_long(cleaned.repartition(13), AS_OF).collect() == base


def test_rate_is_one_scan_and_no_join(snapshot):
    plan = rates.retention_rate(cleaning.clean_subscriptions(snapshot, AS_OF), AS_OF)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1 or plan.count("Scan parquet") == 1
    assert "Join" not in plan


def test_core_reports_run_without_python(snapshot):
    cleaned = cleaning.clean_subscriptions(snapshot, AS_OF)
    for df in (
        waterfall.waterfall_view(cleaned, AS_OF),
        waterfall.waterfall_long(cleaned, AS_OF),
        rates.retention_rate(cleaned, AS_OF),
        rollup.six_month_rollup(waterfall.waterfall_view(cleaned, AS_OF, sort=False)),
    ):
        explained = df._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in explained and "ArrowEval" not in explained


def test_scan_prunes_columns_and_pushes_filters(snapshot):
    cleaned = cleaning.clean_subscriptions(snapshot, AS_OF)
    explained = waterfall.waterfall_long(cleaned, AS_OF)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(subscription_started), LessThanOrEqual(subscription_started" in explained
    assert "ReadSchema: struct<subscription_started:timestamp,cancel_time:timestamp>" in explained


# Random small snapshots against a direct Python computation --------------------------------

START = dt.datetime(2024, 1, 1)
instants = st.one_of(st.none(), st.integers(min_value=0, max_value=24 * 900).map(lambda h: START + dt.timedelta(hours=h)))
plans = st.sampled_from([None, "monthly", "Monthly", " monthly", "annual"])


def _months(end: dt.date, start: dt.date) -> int:
    return (end.year - start.year) * 12 + end.month - start.month + 1


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(instants, instants, plans), min_size=0, max_size=40))
def test_random_snapshots_match_direct_computation(spark, rows):
    as_of = dt.datetime(2025, 6, 15, 12)
    schema = "subscription_started timestamp, cancel_time timestamp, subscription_plan_type string"
    raw = spark.createDataFrame(rows, schema)
    cleaned = cleaning.clean_subscriptions(raw, as_of.replace(tzinfo=UTC))
    kept = [(s, c, p) for s, c, p in rows if s is not None and s <= as_of and (c is None or c >= s)]
    assert cleaned.count() == len(kept)
    expected_wf = defaultdict(lambda: [0] * 63)
    groups = defaultdict(lambda: [0, 0])
    for s, c, p in kept:
        end = c.date() if c is not None else as_of.date()
        t = _months(end, s.date())
        label = s.strftime("%Y/%m")
        for k in range(1, min(t, 63) + 1):
            expected_wf[label][k - 1] += 1
        key = (s.date().replace(day=1), p)
        groups[key][0] += 1
        groups[key][1] += int(c is None or c.date() > as_of.date())
    got_wf = defaultdict(lambda: [0] * 63)
    for r in waterfall.waterfall_long(cleaned, as_of.replace(tzinfo=UTC)).collect():
        got_wf[r.subscription_started][r.month - 1] = r.retained
    assert dict(got_wf) == dict(expected_wf)
    got_rates = {(r.cohort_month, r.subscription_plan_type): (r.user_count, r.retained_users) for r in rates.retention_rate(cleaned, as_of.replace(tzinfo=UTC)).collect()}
    want_rates = {k: tuple(v) for k, v in groups.items() if k[1] is not None and v[1] > 0}
    assert got_rates == want_rates


def test_reports_do_not_depend_on_the_session_time_zone(spark, data_root):
    from retentio.plans import reports

    folder = f"{data_root}/sf0.001"
    baseline = reports.retention_waterfall_report(spark, folder).collect()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert reports.retention_waterfall_report(spark, folder).collect() == baseline
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
