"""The churn regression against the months at risk written out one by one."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np

from retentio.operators.drivers import FEATURES, churn_drivers
from retentio.plans import models

UTC = dt.timezone.utc
AS_OF = dt.datetime(2024, 6, 20, 12, tzinfo=UTC)
SNAPSHOT = "account_id long, subscription_plan_type string, signup_channel string, subscription_started timestamp, cancel_time timestamp"


def written_out(rows, segments):
    """The features of every month at risk and whether the subscription cancelled in it."""
    months = []
    for account, plan, channel, start, cancel in rows:
        if start is None or start > AS_OF or (cancel and cancel < start):
            continue
        ended = cancel is not None and cancel.date() <= AS_OF.date()
        end = cancel if ended else AS_OF
        life = (end.year - start.year) * 12 + end.month - start.month + 1
        code = (plan or "").strip().lower() if (plan or "").strip().lower() in ("monthly", "annual") else None
        for age in range(1, life + 1):
            months.append((str(min(age, 63)), code, channel, segments.get(account), ended and age == life))
    return months


def test_coefficients_minimise_the_penalised_likelihood(spark):
    draw = random.Random(2)
    segments = {1: "business", 2: "consumer", 3: "consumer"}
    rows = []
    for _ in range(600):
        start = dt.datetime(2018, 1, 31, 8, tzinfo=UTC) + dt.timedelta(days=draw.randrange(2400))
        cancel = draw.choice((None, start, start + dt.timedelta(days=draw.randrange(3000)), start - dt.timedelta(days=1)))
        rows.append((draw.choice((1, 2, 3, 4, None)), draw.choice((" Monthly", "annual", "other", None)), draw.choice(("web", "ios", None)), draw.choice((start, start, start, None)), cancel))
    accounts = spark.createDataFrame(list(segments.items()), "account_id long, segment string")
    catalog = spark.createDataFrame([("monthly",), ("annual",)], "plan_code string")
    found = churn_drivers(spark.createDataFrame(rows, SNAPSHOT), accounts, catalog, AS_OF).collect()

    months = written_out(rows, segments)
    names = sorted({(f, m[i]) for m in months for i, f in enumerate(FEATURES)}, key=str)
    of = {(r.feature, r.value): r for r in found}
    assert set(of) == set(names)
    for i, feature in enumerate(FEATURES):
        for value in {m[i] for m in months}:
            held = [m for m in months if m[i] == value]
            assert (of[feature, value].months_at_risk, of[feature, value].churned) == (len(held), sum(m[4] for m in held))

    # At the minimum of a convex function all its slopes are zero; that of the intercept gives the intercept.
    design = np.array([[(f, m[i]) == name for name in names for i, f in enumerate(FEATURES) if f == name[0]] for m in months], dtype=float)
    churned = np.array([m[4] for m in months], dtype=float)
    coefficients = np.log([of[name].odds_ratio for name in names])
    low, high = -20.0, 20.0
    for _ in range(200):
        intercept = (low + high) / 2
        chance = 1 / (1 + np.exp(-(intercept + design @ coefficients)))
        low, high = (intercept, high) if chance.sum() < churned.sum() else (low, intercept)
    assert np.abs(design.T @ (chance - churned) + coefficients).max() < 1e-6


def test_without_cancellations_all_ratios_are_one(spark):
    start = dt.datetime(2024, 5, 1, tzinfo=UTC)
    accounts = spark.createDataFrame([(1, "business")], "account_id long, segment string")
    catalog = spark.createDataFrame([("monthly",)], "plan_code string")
    open_rows = spark.createDataFrame([(1, "monthly", "web", start, None)], SNAPSHOT)
    assert {r.odds_ratio for r in churn_drivers(open_rows, accounts, catalog, AS_OF).collect()} == {1.0}
    assert churn_drivers(open_rows.where("false"), accounts, catalog, AS_OF).count() == 0


def test_report_covers_all_months_at_risk(spark, sf0001):
    rows = models.churn_drivers(spark, sf0001).collect()
    totals = {f: sum(r.months_at_risk for r in rows if r.feature == f) for f in FEATURES}
    assert len(set(totals.values())) == 1 and totals["age"] > 10_000
