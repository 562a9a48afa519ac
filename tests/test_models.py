"""Survival curves, estimates, samples and models checked against direct computations."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from retentio.operators import estimates, risk, survival
from retentio.operators.cleaning import clean_subscriptions
from retentio.operators.survival import fit_sbg
from retentio.operators.tenure import with_tenure
from retentio.sources.tables import read_snapshot

UTC = dt.timezone.utc
AS_OF = dt.datetime(2026, 10, 1, 12, tzinfo=UTC)
AS_OF_DATE = AS_OF.date()


@pytest.fixture(scope="module")
def cleaned(spark, data_root):
    return clean_subscriptions(read_snapshot(spark, f"{data_root}/sf0.01"), AS_OF)


def _months(end, start):
    return (end.year - start.year) * 12 + end.month - start.month + 1


def test_product_limit_curve_matches_direct_product(cleaned):
    per_plan = defaultdict(list)
    for r in cleaned.collect():
        event = r.cancel_date is not None and r.cancel_date <= AS_OF_DATE
        end = r.cancel_date if event else AS_OF_DATE
        per_plan[r.subscription_plan_type].append((_months(end, r.subscription_start_date), event))
    got = defaultdict(dict)
    for r in survival.survival_curve_by_plan(cleaned, AS_OF).collect():
        got[r.subscription_plan_type][r.k] = (r.at_risk, r.events, r.survival)
    assert set(got) == set(per_plan)
    for plan, obs in per_plan.items():
        s = 1.0
        top = max(d for d, _ in obs)
        assert sorted(got[plan]) == list(range(1, top + 1))
        for k in range(1, top + 1):
            at_risk = sum(1 for d, _ in obs if d >= k)
            events = sum(1 for d, e in obs if e and d == k)
            s *= 1 - events / at_risk
            a, e, v = got[plan][k]
            assert (a, e) == (at_risk, events) and math.isclose(v, s, rel_tol=1e-12, abs_tol=1e-15)


def test_median_lifetime_is_first_month_at_half(cleaned):
    curve = defaultdict(list)
    for r in survival.survival_curve_by_plan(cleaned, AS_OF).collect():
        curve[r.subscription_plan_type].append((r.k, r.survival))
    for r in survival.median_lifetime_by_plan(cleaned, AS_OF).collect():
        below = [k for k, s in sorted(curve[r.subscription_plan_type]) if s <= 0.5]
        assert r.median_months == (below[0] if below else None)


def test_sbg_fit_recovers_simulated_parameters():
    rng = np.random.default_rng(3)
    p = rng.beta(1.2, 3.0, 30_000)
    churn = rng.geometric(p)
    censor = rng.integers(1, 36, 30_000)
    d = np.minimum(churn, censor)
    event = churn <= censor
    ks = np.arange(1, d.max() + 1)
    n_event = np.array([np.sum((d == k) & event) for k in ks], float)
    n_cens = np.array([np.sum((d == k) & ~event) for k in ks], float)
    alpha, beta, _ = fit_sbg(ks, n_event, n_cens)
    assert abs(alpha - 1.2) < 0.15 and abs(beta - 3.0) < 0.4
    assert fit_sbg(ks, np.zeros_like(n_event), n_cens)[:2] == (None, None)


def test_tenure_quantiles_within_rank_bounds(cleaned):
    tenures = defaultdict(list)
    for r in with_tenure(cleaned, AS_OF).collect():
        tenures[r.subscription_plan_type].append(r.total_active_months)
    for r in estimates.approx_tenure_quantiles_by_plan(cleaned, AS_OF).collect():
        values = sorted(tenures[r.subscription_plan_type])
        n = len(values)
        assert r.subscriptions == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in values
            assert sum(1 for x in values if x < v) <= (q + 0.01) * n
            assert sum(1 for x in values if x <= v) >= (q - 0.01) * n


def test_approx_distinct_accounts_within_bounds(spark, data_root):
    snapshot = read_snapshot(spark, f"{data_root}/sf0.01")
    valid = snapshot.where(
        F.col("subscription_started").isNotNull()
        & (F.col("subscription_started") <= F.lit(AS_OF))
        & (F.col("cancel_time").isNull() | (F.col("cancel_time") >= F.col("subscription_started")))
    ).select(F.to_date("subscription_started").alias("subscription_start_date"), "account_id")
    exact = defaultdict(set)
    for r in valid.collect():
        month = r.subscription_start_date.replace(day=1)
        exact.setdefault(month, set())
        if r.account_id is not None:
            exact[month].add(r.account_id)
    for r in estimates.approx_distinct_accounts_by_cohort(valid).collect():
        true = len(exact[r.cohort_month])
        bound = 1 if true < 20 else 0.05 * true
        assert abs(r.distinct_accounts - true) <= bound


def test_stratified_sample_takes_exact_counts(cleaned):
    sizes = Counter(r.subscription_plan_type for r in cleaned.collect())
    sample = estimates.stratified_sample(cleaned, "subscription_plan_type", 0.01).collect()
    got = Counter(r.subscription_plan_type for r in sample)
    assert got == {plan: -(-n // 100) for plan, n in sizes.items()}
    assert all(r.stratum_size == sizes[r.subscription_plan_type] for r in sample)


def _auc(scores, labels):
    order = sorted(zip(scores, labels))
    pos = sum(labels)
    neg = len(labels) - pos
    rank_sum, i = 0.0, 0
    while i < len(order):
        j = i
        while j < len(order) and order[j][0] == order[i][0]:
            j += 1
        avg_rank = (i + j + 1) / 2
        rank_sum += avg_rank * sum(l for _, l in order[i:j])
        i = j
    return (rank_sum - pos * (pos + 1) / 2) / (pos * neg)


def test_risk_model_beats_plan_rate_on_held_out_rows(spark, data_root):
    snapshot = read_snapshot(spark, f"{data_root}/sf0.01")
    training, _ = risk.split_rows(snapshot, AS_OF)
    marked = risk.assign_folds(training, seed=11)
    fitting, held_out = marked.where(~F.col("_holdout")), marked.where(F.col("_holdout"))
    model = risk.fit_risk_model(risk.add_rate_features(fitting, fitting, "_fold"))
    scored = risk.score_rows(model, risk.add_rate_features(held_out, fitting)).select(
        "label", "churn_probability", "subscription_plan_type_rate"
    ).collect()
    labels = [int(r.label) for r in scored]
    model_auc = _auc([r.churn_probability for r in scored], labels)
    plan_auc = _auc([r.subscription_plan_type_rate for r in scored], labels)
    assert model_auc >= plan_auc - 0.01
    assert all(0.0 <= r.churn_probability <= 1.0 for r in scored)
