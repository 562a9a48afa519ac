"""Survival of subscriptions in months: product-limit curves and churn models.

Every subscription is either an *event* (cancelled on or before the report
date, at its tenure ``d``) or *censored* (open, or cancelled after the report
date, observed through tenure ``d`` at the report date).  All models here only
need the counts of (group, d, event) — a histogram aggregated map-side whose
size is bounded by groups times months, not by rows.  The curves are running
products over that small table; the likelihood is maximized with ``applyInPandas``,
one group per call.
"""

from __future__ import annotations

import datetime as dt
import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retentio.functions.dates import calendar_month_diff, month_start
from retentio.operators.joins import measured_lookup
from retentio.operators.tenure import tenure_histogram
from retentio.operators.waterfall import survivors_by_month
from retentio.session import as_of_date

PLAN = "subscription_plan_type"

# Ship this module's functions to Python workers by value, so the UDFs below run
# on executors where this package is not installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def lifetime_months(as_of: dt.datetime | None) -> tuple[Column, Column]:
    """(d, is_event) of cleaned rows: months touched up to the end, and whether it ended."""
    event = F.col("cancel_date").isNotNull() & (F.col("cancel_date") <= as_of_date(as_of))
    end = F.when(event, F.col("cancel_date")).otherwise(as_of_date(as_of))
    d = calendar_month_diff(end, month_start("subscription_start_date")) + F.lit(1).cast("bigint")
    return d, event


def lifetime_histogram(cleaned: DataFrame, group: Column | str, as_of: dt.datetime | None) -> DataFrame:
    """Counts of rows per (group, d): all rows ``n`` and events ``e``."""
    d, event = lifetime_months(as_of)
    g = F.col(group) if isinstance(group, str) else group
    return cleaned.groupBy(g.alias("grp"), d.alias("d")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(event).alias("e")
    )


#: Products of fractions may land this far above the value they stand for.
ROUNDING = 1e-9

def survival_curve_by_plan(cleaned: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Product-limit survival per exact plan text for k = 1 .. the plan's longest lifetime."""
    hist = lifetime_histogram(cleaned, PLAN, as_of).where(F.col("d") >= 1)
    order = Window.partitionBy("grp").orderBy("d")
    at_risk = hist.withColumns(
        {
            "at_risk": F.sum("n").over(order.rowsBetween(0, Window.unboundedFollowing)),
            "since": F.coalesce(F.lag("d").over(order), F.lit(0).cast("bigint")) + 1,
        }
    )
    kept = F.product(1 - F.col("e") / F.col("at_risk"))
    curve = at_risk.withColumns(
        {
            "before": F.coalesce(kept.over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(1.0)),
            "after": kept.over(order.rowsBetween(Window.unboundedPreceding, 0)),
        }
    )
    # Months in which no lifetime ends have no histogram row; they keep the level of the row before.
    months = curve.select("*", F.explode(F.sequence("since", "d")).alias("k"))
    ends = F.col("k") == F.col("d")
    return months.select(
        F.col("grp").alias(PLAN),
        "k",
        "at_risk",
        F.when(ends, F.col("e")).otherwise(0).alias("events"),
        F.when(ends, F.col("after")).otherwise(F.col("before")).alias("survival"),
    )


def median_lifetime_by_plan(cleaned: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Smallest k with survival at or below one half per plan (NULL when never reached)."""
    curve = survival_curve_by_plan(cleaned, as_of)
    medians = curve.groupBy(PLAN).agg(F.min(F.when(F.col("survival") <= 0.5 + ROUNDING, F.col("k"))).alias("median_months"))
    sizes = cleaned.groupBy(PLAN).agg(F.count(F.lit(1)).alias("subscriptions"))
    return sizes.join(medians, sizes[PLAN].eqNullSafe(medians[PLAN]), "left").select(
        sizes[PLAN], "subscriptions", "median_months"
    )


# Shifted-beta-geometric churn model -------------------------------------------------------

def sbg_log_survival(alpha: float, beta: float, t: np.ndarray) -> np.ndarray:
    """log S(t) with S(t) = B(alpha, beta + t) / B(alpha, beta), for integer t >= 0.

    The Beta ratio telescopes: S(t) = prod over i = 1..t of (beta + i - 1) / (alpha + beta + i - 1).
    """
    t = np.asarray(t, dtype=np.int64)
    top = int(t.max()) if t.size else 0
    i = np.arange(1, top + 1, dtype=float)
    steps = np.log(beta + i - 1.0) - np.log(alpha + beta + i - 1.0)
    cumulative = np.concatenate([[0.0], np.cumsum(steps)])
    return cumulative[t]


def sbg_log_churn(alpha: float, beta: float, t: np.ndarray) -> np.ndarray:
    """log (S(t - 1) - S(t)) = log S(t - 1) + log(alpha / (alpha + beta + t - 1)), for t >= 1."""
    t = np.asarray(t, dtype=np.int64)
    return sbg_log_survival(alpha, beta, t - 1) + np.log(alpha) - np.log(alpha + beta + t - 1.0)


def sbg_log_likelihood(alpha: float, beta: float, d: np.ndarray, n_event: np.ndarray, n_censored: np.ndarray) -> float:
    """Summed log-likelihood: events add log(S(d-1) - S(d)), censored rows add log S(d-1)."""
    return float(
        np.sum(n_event * sbg_log_churn(alpha, beta, d)) + np.sum(n_censored * sbg_log_survival(alpha, beta, d - 1))
    )


def _nelder_mead(f, x0: np.ndarray, step: float = 0.5, iterations: int = 2000, tol: float = 1e-10) -> np.ndarray:
    """Minimize ``f`` from ``x0`` with the Nelder-Mead simplex method."""
    dim = len(x0)
    simplex = [x0] + [x0 + step * np.eye(dim)[i] for i in range(dim)]
    values = [f(x) for x in simplex]
    for _ in range(iterations):
        order = np.argsort(values)
        simplex = [simplex[i] for i in order]
        values = [values[i] for i in order]
        if abs(values[-1] - values[0]) < tol and np.max(np.abs(simplex[-1] - simplex[0])) < 1e-8:
            break
        centroid = np.mean(simplex[:-1], axis=0)
        reflected = centroid + (centroid - simplex[-1])
        fr = f(reflected)
        if fr < values[0]:
            expanded = centroid + 2.0 * (centroid - simplex[-1])
            fe = f(expanded)
            simplex[-1], values[-1] = (expanded, fe) if fe < fr else (reflected, fr)
        elif fr < values[-2]:
            simplex[-1], values[-1] = reflected, fr
        else:
            contracted = centroid + 0.5 * (simplex[-1] - centroid)
            fc = f(contracted)
            if fc < values[-1]:
                simplex[-1], values[-1] = contracted, fc
            else:
                simplex = [simplex[0] + 0.5 * (x - simplex[0]) for x in simplex]
                values = [f(x) for x in simplex]
    return simplex[int(np.argmin(values))]


#: Fits whose log-parameters run past this bound have no finite maximum.
_LOG_BOUND = 14.0


def fit_sbg(d: np.ndarray, n_event: np.ndarray, n_censored: np.ndarray) -> tuple[float | None, float | None, float | None]:
    """Maximum-likelihood (alpha, beta, loglik); alpha and beta are None without a finite maximum."""
    if n_event.sum() == 0:
        return None, None, 0.0

    def objective(x: np.ndarray) -> float:
        if np.any(np.abs(x) > _LOG_BOUND + 4):
            return 1e300
        value = sbg_log_likelihood(math.exp(x[0]), math.exp(x[1]), d, n_event, n_censored)
        return -value if math.isfinite(value) else 1e300

    best = None
    for start in (np.array([0.0, 0.0]), np.array([-1.0, 1.0]), np.array([1.0, 2.0])):
        x = _nelder_mead(objective, start)
        x = _nelder_mead(objective, x, step=0.05)
        if best is None or objective(x) < objective(best):
            best = x
    loglik = -objective(best)
    if np.any(np.abs(best) >= _LOG_BOUND):
        return None, None, loglik
    return math.exp(best[0]), math.exp(best[1]), loglik


FIT_SCHEMA = "plan_code string, row_count bigint, events bigint, alpha double, beta double, loglik double, months_at_risk bigint"


def _fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
    d = pdf["d"].to_numpy(dtype=np.int64)
    n = pdf["n"].to_numpy(dtype=float)
    e = pdf["e"].to_numpy(dtype=float)
    alpha, beta, loglik = fit_sbg(d, e, n - e)
    return pd.DataFrame(
        {
            "plan_code": [pdf["grp"].iloc[0]],
            "row_count": [int(n.sum())],
            "events": [int(e.sum())],
            "alpha": [alpha],
            "beta": [beta],
            "loglik": [loglik],
            "months_at_risk": [int((n * (d - 1) + e).sum())],
        }
    )


def fit_retention_model(coded: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Shifted-beta-geometric fit per ``plan_code`` of cleaned rows carrying a plan code.

    ``months_at_risk`` counts the months in which a subscription could have ended.
    """
    hist = lifetime_histogram(coded.where(F.col("plan_code").isNotNull()), "plan_code", as_of).where(F.col("d") >= 1)
    return hist.groupBy("grp").applyInPandas(_fit_group, FIT_SCHEMA)


SURVIVAL_TABLE_SCHEMA = "plan_code string, t bigint, log_s double"


def survival_table(fits: DataFrame, horizon: int) -> DataFrame:
    """log S(t) for t = 0 .. ``horizon`` of every plan in ``fits``.

    Where churn does not slow down with age, the fit has no finite maximum and
    approaches a constant monthly churn; such plans get that constant.  The churn of
    all plans together counts as one more month at risk, so a plan that has lost
    nobody yet is not taken to last for ever.
    """

    def table(pdf: pd.DataFrame) -> pd.DataFrame:
        t = np.arange(0, horizon + 1)
        plan = pdf.iloc[0]
        if pd.isna(plan["alpha"]):
            log_s = t * math.log1p(-min(plan["churn"], 1 - 1e-12))
        else:
            log_s = sbg_log_survival(plan["alpha"], plan["beta"], t)
        return pd.DataFrame({"plan_code": plan["plan_code"], "t": t, "log_s": log_s})

    every_plan = Window.partitionBy(F.lit(0))
    overall = F.coalesce(F.try_divide(F.sum("events").over(every_plan), F.sum("months_at_risk").over(every_plan)), F.lit(0.0))
    churn = (F.col("events") + overall) / (F.col("months_at_risk") + F.lit(1))
    return fits.select("plan_code", "alpha", "beta", churn.alias("churn")).groupBy("plan_code").applyInPandas(table, SURVIVAL_TABLE_SCHEMA)


def forecast_cohort_retention(
    coded: DataFrame, fits: DataFrame, as_of: dt.datetime | None = None, horizon: int = 63
) -> DataFrame:
    """Each cohort's survivors per month to ``horizon``, observed where known, projected beyond.

    Observed months are those a cohort has lived through by the report month, and
    equal the retention waterfall.  After them, each (cohort, plan code) group's
    last observed survivors are carried forward with its plan's conditional
    survival ``S(k - 1) / S(age - 1)``.  Every row of ``coded`` needs a plan code
    that ``fits`` covers.
    """
    hist = tenure_histogram(coded, as_of, ("plan_code",), cap=horizon)
    observed = survivors_by_month(hist, ("plan_code",), horizon).withColumn(
        "age", calendar_month_diff(as_of_date(as_of), F.col("cohort_month")) + F.lit(1).cast("bigint")
    )
    last_seen = observed.where(F.col("month") == F.least(F.col("age"), F.lit(horizon))).select(
        "cohort_month", "plan_code", F.col("retained").alias("last_retained")
    )
    curve = measured_lookup(survival_table(fits, horizon))
    at_k = curve.select("plan_code", F.col("t").alias("k_minus_1"), F.col("log_s").alias("log_s_k"))
    at_age = curve.select("plan_code", F.col("t").alias("age_minus_1"), F.col("log_s").alias("log_s_age"))
    joined = (
        observed.join(last_seen, ["cohort_month", "plan_code"])
        .withColumn("k_minus_1", F.col("month").cast("bigint") - 1)
        .withColumn("age_minus_1", F.col("age") - 1)
        .join(at_k, ["plan_code", "k_minus_1"], "left")
        .join(at_age, ["plan_code", "age_minus_1"], "left")
    )
    projected = F.col("last_retained") * F.exp(F.col("log_s_k") - F.col("log_s_age"))
    value = F.when(F.col("month") <= F.col("age"), F.col("retained").cast("double")).otherwise(projected)
    per_cohort = joined.groupBy("cohort_month", "month").agg(
        F.sum(value).alias("retained"), F.max(F.col("month") > F.col("age")).alias("projected")
    )
    return per_cohort.select(
        F.date_format(F.col("cohort_month").cast("timestamp"), "yyyy/MM").alias("subscription_started"),
        F.col("month").cast("int").alias("month"),
        "retained",
        "projected",
    )
