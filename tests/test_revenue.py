"""Revenue movements against accounts followed month by month."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from retentio.operators.revenue import MOVEMENTS, monthly_revenue_movements
from retentio.plans import reports

UTC = dt.timezone.utc
AS_OF = dt.datetime(2024, 6, 20, tzinfo=UTC)
SCHEMA = "account_id long, currency string, price double, billing_months int, subscription_started timestamp, cancel_time timestamp"
MONTHS = [dt.datetime(2022 + m // 12, m % 12 + 1, 1, tzinfo=UTC) for m in range(30)]  # through June 2024


def expected(rows: list[tuple]) -> dict[tuple, list[Decimal]]:
    """Every account's revenue at the first instant of every month, compared with the month before."""
    accounts = defaultdict(list)
    for i, (account, currency, *rest) in enumerate(rows):
        accounts[("row", i) if account is None else account, currency].append(rest)
    moved = defaultdict(lambda: [Decimal(0)] * 6)
    for (_, currency), subscriptions in accounts.items():
        before, ever = Decimal(0), False
        for first in MONTHS:
            now = sum(
                (Decimal(price / months) for price, months, start, end in subscriptions if price and price > 0 and months and start and start <= first and (end is None or end > first)),
                Decimal(0),
            ).quantize(Decimal("0.0001"), ROUND_HALF_UP)
            kinds = [now if not ever else 0, now if ever and not before else 0, max(now - before, 0) if before else 0, max(before - now, 0) if now else 0, before if not now else 0, now]
            if now or before:
                moved[first.date(), currency] = [a + b for a, b in zip(moved[first.date(), currency], kinds)]
            before, ever = now, ever or now > 0
    return moved


def test_movements_match_accounts_followed_month_by_month(spark):
    draw = random.Random(9)
    instants = MONTHS + [m + dt.timedelta(days=draw.randrange(28), seconds=draw.randrange(90000)) for m in MONTHS for _ in range(2)] + [None]
    rows = []
    for _ in range(1500):
        start, end = draw.choice(instants), draw.choice(instants)
        if start and end and end < start:
            start, end = end, start
        rows.append((draw.choice((None, *range(60))), draw.choice(("USD", "EUR", None)), draw.choice((9.99, 100.0, 0.0, -5.0, None, 0.00001)), draw.choice((1, 3, 12, 0, None)), start, end))
    found = monthly_revenue_movements(spark.createDataFrame(rows + rows[:20], SCHEMA), AS_OF).collect()
    want = expected(rows + rows[:20])
    assert {(r.month, r.currency) for r in found} == set(want)
    for row in found:
        assert [round(row[name], 6) for name in (*MOVEMENTS, "revenue")] == [round(float(v), 6) for v in want[row.month, row.currency]]


def test_no_rows_no_movements(spark):
    assert monthly_revenue_movements(spark.createDataFrame([], SCHEMA), AS_OF).count() == 0


def test_movements_add_up_to_recurring_revenue(spark, sf001):
    moved = {(r.month, r.currency): r for r in reports.monthly_revenue_movements_report(spark, sf001).collect()}
    recurring = reports.monthly_recurring_revenue_report(spark, sf001).where(F.col("mrr") > 0).collect()
    assert len(recurring) > 100
    for r in recurring:
        assert abs(moved[r.month, r.currency].revenue - r.mrr) < 0.2  # rounded per account
