"""Plan-code reports against direct Python computations over the collected rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from retentio.functions.plans import normalize_plan
from retentio.plans import reports
from retentio.sources.tables import read_plan_catalog, read_snapshot

UTC = dt.timezone.utc
AS_OF = dt.datetime(2026, 10, 1, 12)  # naive UTC, as collected timestamps are


@pytest.fixture(scope="module")
def inputs(spark, data_root):
    folder = f"{data_root}/odd"
    snapshot = read_snapshot(spark, folder).collect()
    catalog = {r.plan_code: r for r in read_plan_catalog(spark, folder).collect()}
    return folder, snapshot, catalog


@pytest.mark.parametrize(
    "raw, key",
    [
        (" Monthly", "monthly"),
        ("MONTHLY", "monthly"),
        ("ｍonthly", "monthly"),
        ("annual  ", "annual"),
        ("\tstudent monthly ", "student_monthly"),
        ("Family - Annual", "family_annual"),
        ("mensual", "mensual"),
        (None, None),
    ],
)
def test_normalized_key(raw, key):
    assert normalize_plan(raw) == key


def test_label_normalization(spark, inputs):
    folder, snapshot, catalog = inputs
    counts = Counter(r.subscription_plan_type for r in snapshot)
    got = {r.raw_plan: (r.row_count, r.normalized, r.plan_code) for r in reports.plan_label_normalization_report(spark, folder).collect()}
    expected = {}
    for raw, n in counts.items():
        key = normalize_plan(raw)
        expected[raw] = (n, key, key if key in catalog else None)
    assert got == expected


def _text_key(row):
    return tuple("" if x is None else str(x) for x in row)


def test_price_anomalies(spark, inputs):
    folder, snapshot, catalog = inputs
    expected = []
    for r in snapshot:
        code = normalize_plan(r.subscription_plan_type)
        plan = catalog.get(code)
        if plan is None or plan.list_price is None or r.price is None:
            continue
        if r.price < 0 or r.price > 10 * plan.list_price:
            expected.append((r.subscription_id, r.subscription_plan_type, code, r.price, plan.list_price))
    got = [tuple(r) for r in reports.price_anomalies_report(spark, folder).collect()]
    assert sorted(got, key=_text_key) == sorted(expected, key=_text_key)


def _valid(r):
    return (
        r.subscription_started is not None
        and r.subscription_started <= AS_OF
        and (r.cancel_time is None or r.cancel_time >= r.subscription_started)
    )


def test_monthly_recurring_revenue(spark, inputs):
    folder, snapshot, catalog = inputs
    months = []
    y, m = 2020, 1
    while (y, m) <= (AS_OF.year, AS_OF.month):
        months.append(dt.datetime(y, m, 1))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    mrr = defaultdict(float)
    subs = Counter()
    for r in snapshot:
        if not _valid(r) or r.price is None:
            continue
        plan = catalog.get(normalize_plan(r.subscription_plan_type))
        if plan is None or plan.billing_months is None or plan.billing_months < 1:
            continue
        for first in months:
            if r.subscription_started <= first and (r.cancel_time is None or r.cancel_time > first):
                mrr[(first.date(), r.currency)] += r.price / plan.billing_months
                subs[(first.date(), r.currency)] += 1
    got = {(r.month, r.currency): (r.subscriptions, r.mrr) for r in reports.monthly_recurring_revenue_report(spark, folder).collect()}
    assert set(got) == set(subs)
    for k, (n, value) in got.items():
        assert n == subs[k]
        assert abs(value - mrr[k]) <= 1e-6 * max(1.0, abs(mrr[k]))
