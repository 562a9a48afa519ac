"""Hand-made subscriptions with known answers: every cleaning rule and report quirk."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from retentio.operators import cleaning, rates, rollup, tenure, waterfall
from retentio.plans.refresh import (
    CLEANED_TABLE,
    RATE_VIEW,
    WATERFALL_VIEW,
    refresh_reports,
)

UTC = dt.timezone.utc
AS_OF = dt.datetime(2024, 12, 18, 12, 0, 0, tzinfo=UTC)


def ts(text: str | None):
    return None if text is None else dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


# Made-up subscriptions for the test: (start, cancel, plan, expected tenure or None when
# cleaning drops the row).
ROWS = [
    ("2024-01-31 23:00:00", "2024-02-01 01:00:00", "monthly", 2),  # two hours touch two months
    ("2024-01-01 00:00:00", "2024-01-31 23:59:59", "monthly", 1),  # 31 days touch one month
    ("2024-01-15 10:00:00", None, "monthly", 12),  # open
    ("2024-01-15 10:00:00", None, "monthly", 12),  # an exact copy still counts
    ("2024-01-20 08:00:00", "2024-01-20 08:00:00", "annual", 1),  # zero length; group fully churned
    ("2024-01-10 09:00:00", None, None, 12),  # NULL plan
    ("2024-11-05 00:00:00", "2025-03-01 00:00:00", "annual", 5),  # future cancellation
    ("2024-11-06 00:00:00", "2024-12-18 23:00:00", "annual", 2),  # cancels later on the report date
    ("2024-11-07 00:00:00", "2024-12-19 00:00:00", "annual", 2),  # cancels the next day
    ("2019-01-10 00:00:00", None, "annual", 72),  # past the horizon
    ("2019-01-20 00:00:00", "2023-09-05 00:00:00", "annual", 57),  # ends inside months 55-60
    ("2024-12-18 12:00:00", None, "monthly", 1),  # starts exactly at the report instant
    (None, "2024-05-01 00:00:00", "monthly", None),  # no start
    ("2024-03-10 15:00:00", "2024-03-10 09:00:00", "monthly", None),  # cancelled earlier that day
    ("2024-12-18 12:00:01", None, "monthly", None),  # one second in the future
]


@pytest.fixture
def raw(spark):
    data = [(f"sub_{i:02d}", 1000 + i, ts(s), ts(c), p) for i, (s, c, p, _) in enumerate(ROWS)]
    schema = "subscription_id string, account_id bigint, subscription_started timestamp, cancel_time timestamp, subscription_plan_type string"
    return spark.createDataFrame(data, schema)


def test_cleaning_keeps_twelve_rows_and_rejects_three(raw):
    cleaned = cleaning.clean_subscriptions(raw, AS_OF)
    assert cleaned.count() == 12
    reasons = sorted(r.reject_reason for r in cleaning.cleaning_rejects(raw, AS_OF).collect())
    assert reasons == ["cancel_before_start", "future_start", "no_start"]


def test_tenures(raw):
    cleaned = cleaning.clean_subscriptions(raw, AS_OF)
    got = sorted(r.total_active_months for r in tenure.subscription_tenure(cleaned, AS_OF).collect())
    assert got == sorted(t for *_, t in ROWS if t is not None)


EXPECTED_WATERFALL = {
    "2019/01": [2] * 57 + [1] * 6,
    "2024/01": [6, 4] + [3] * 10 + [0] * 51,
    "2024/11": [3, 3, 1, 1, 1] + [0] * 58,
    "2024/12": [1] + [0] * 62,
}


def test_waterfall_wide_and_long(raw):
    cleaned = cleaning.clean_subscriptions(raw, AS_OF)
    wide = waterfall.waterfall_view(cleaned, AS_OF).collect()
    assert [r.subscription_started for r in wide] == sorted(EXPECTED_WATERFALL)
    for r in wide:
        assert [r[f"Month_{k}"] for k in range(1, 64)] == EXPECTED_WATERFALL[r.subscription_started]
    long = waterfall.waterfall_long(cleaned, AS_OF).collect()
    assert [(r.subscription_started, r.month) for r in long] == sorted((c, k) for c in EXPECTED_WATERFALL for k in range(1, 64))
    for r in long:
        assert r.retained == EXPECTED_WATERFALL[r.subscription_started][r.month - 1]


def test_rollups(raw):
    wide = waterfall.waterfall_view(cleaning.clean_subscriptions(raw, AS_OF), AS_OF)
    default = {r[0]: list(r[1:]) for r in rollup.six_month_rollup(wide).collect()}
    assert default == {
        "2019/01": [12] * 9 + [3],
        "2024/01": [22, 18] + [0] * 8,
        "2024/11": [9] + [0] * 9,
        "2024/12": [1] + [0] * 9,
    }
    contiguous = {r[0]: list(r[1:]) for r in rollup.six_month_rollup(wide, rollup.CONTIGUOUS_BLOCKS).collect()}
    assert contiguous["2019/01"] == [12] * 9 + [9, 3]
    hist = tenure.tenure_histogram(cleaning.clean_subscriptions(raw, AS_OF), AS_OF, cap=63)
    assert {r[0]: list(r[1:]) for r in rollup.rollup_from_histogram(hist).collect()} == default


def test_retention_rate_drops_null_plans_and_churned_groups(raw):
    cleaned = cleaning.clean_subscriptions(raw, AS_OF)
    got = {(str(r.cohort_month), r.subscription_plan_type): tuple(r[2:]) for r in rates.retention_rate(cleaned, AS_OF).collect()}
    assert got == {
        ("2019-01-01", "annual"): (2, 1, 50.0),
        ("2024-01-01", "monthly"): (4, 2, 50.0),
        ("2024-11-01", "annual"): (3, 2, 66.67),
        ("2024-12-01", "monthly"): (1, 1, 100.0),
    }
    sizes = {(str(r.cohort_month), r.subscription_plan_type): r.user_count for r in rates.cohort_sizes(cleaned).collect()}
    assert sizes[("2024-01-01", "annual")] == 1 and sizes[("2024-01-01", None)] == 1
    all_groups = rates.retention_rate_all_groups(cleaned, AS_OF).where(F.col("retention_rate") == 0).count()
    assert all_groups == 1


def test_rate_divides_before_rounding(spark):
    # 160 rows of one group, 23 still open: 23 / 160 * 100 = 14.374999... rounds to 14.37.
    start = dt.datetime(2024, 1, 5, tzinfo=UTC)
    rows = [(start.date(), None if i < 23 else dt.date(2024, 2, 1), "monthly") for i in range(160)]
    cleaned = spark.createDataFrame(rows, "subscription_start_date date, cancel_date date, subscription_plan_type string")
    (row,) = rates.retention_rate(cleaned, AS_OF).collect()
    assert row.retention_rate == 14.37


def test_refresh_views_match_dataframe_reports(spark, raw):
    database = "golden_refresh"
    rollup_view = refresh_reports(raw, database, AS_OF, AS_OF)
    cleaned = spark.table(f"{database}.{CLEANED_TABLE}")
    assert cleaned.count() == 12
    expected_wide = waterfall.waterfall_view(cleaning.clean_subscriptions(raw, AS_OF), AS_OF).collect()
    assert spark.table(f"{database}.{WATERFALL_VIEW}").collect() == expected_wide
    expected_rate = sorted(rates.retention_rate(cleaning.clean_subscriptions(raw, AS_OF), AS_OF).collect())
    assert sorted(spark.table(f"{database}.{RATE_VIEW}").collect()) == expected_rate
    assert sorted(rollup_view.collect()) == sorted(
        rollup.six_month_rollup(waterfall.waterfall_view(cleaning.clean_subscriptions(raw, AS_OF), AS_OF)).collect()
    )


def test_two_clocks(spark, raw):
    """Cleaning is fixed at refresh time; the views follow the date they are read."""
    database = "golden_clocks"
    later = dt.datetime(2025, 1, 18, 12, 0, 0, tzinfo=UTC)
    refresh_reports(raw, database, AS_OF, later)
    wide = {r.subscription_started: r for r in spark.table(f"{database}.{WATERFALL_VIEW}").collect()}
    assert wide["2024/01"]["Month_13"] == 3  # the open rows now reach month 13
    assert "2024/12" in wide and wide["2024/12"]["Month_1"] == 1  # the future row stays out
    rate = {(str(r.cohort_month), r.subscription_plan_type): r for r in spark.table(f"{database}.{RATE_VIEW}").collect()}
    assert rate[("2024-11-01", "annual")].retained_users == 1  # the row cancelling 2024-12-19 is gone
