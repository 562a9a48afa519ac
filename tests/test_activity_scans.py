"""Calendar reports read the snapshot once, whatever the number of months and change records."""

from __future__ import annotations

import pytest

from retentio.operators import activity, survival
from retentio.operators.cleaning import clean_subscriptions
from retentio.session import DEFAULT_AS_OF
from retentio.sources.tables import read_snapshot


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "report",
    [
        activity.monthly_active_subscriptions,
        activity.monthly_starts_and_cancellations,
        activity.monthly_churn_rate,
        activity.churn_rate_by_plan_month,
        lambda snapshot, as_of: activity.retention_rate_history(snapshot),
    ],
)
def test_one_scan_per_report(spark, sf0001, report):
    assert plan_of(report(read_snapshot(spark, sf0001), DEFAULT_AS_OF)).count("FileScan") == 1


def test_survival_curves_need_no_python(spark, sf0001):
    curve = survival.survival_curve_by_plan(clean_subscriptions(read_snapshot(spark, sf0001), DEFAULT_AS_OF), DEFAULT_AS_OF)
    assert "Pandas" not in plan_of(curve) and "Python" not in plan_of(curve)
