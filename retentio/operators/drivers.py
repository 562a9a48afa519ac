"""What makes subscriptions cancel: odds of plan, channel, segment and age, each with the others held equal.

The model is a discrete-time hazard: in every month in which a subscription is at risk it
cancels with a probability whose log-odds are a sum of one coefficient per feature.  The
months at risk are never written out.  Subscriptions are first counted by their features and
lifetime, and these counts give the months at risk at every age.  The fit reads only that
table, once per Newton step, and each step sends the driver one matrix of the features'
values, whatever the number of subscriptions.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio.functions.dates import month_index
from retentio.operators.cleaning import is_valid
from retentio.operators.plans import with_plan_code
from retentio.session import as_of_date, checkpoint_root

FEATURES = ("age", "plan_code", "signup_channel", "segment")
#: Later months count as this age.
OLDEST = 63


def months_at_risk(snapshot: DataFrame, accounts: DataFrame, catalog: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Months at risk and cancellations per combination of features.

    A valid subscription is at risk in every month from its start through its
    cancellation, or through the report month when it is open or cancelled later.  It
    cancels in the last of these months if it did so by the report date.
    """
    ended = F.coalesce(F.to_date("cancel_time") <= as_of_date(as_of), F.lit(False))
    last = F.when(ended, month_index(F.to_date("cancel_time"))).otherwise(month_index(as_of_date(as_of)))
    months = (last - month_index(F.to_date("subscription_started")) + 1).alias("months")
    keys = ["subscription_plan_type", "signup_channel"]
    # Accounts are joined to counts, so a large one is a few rows only.
    per_account = snapshot.where(is_valid(as_of)).groupBy("account_id", *keys, months, ended.alias("ended")).agg(F.count(F.lit(1)).alias("n"))
    with_segment = per_account.join(accounts.select("account_id", "segment"), "account_id", "left")
    lives = with_segment.groupBy(*keys, "segment", "months", "ended").agg(F.sum("n").alias("n"))
    coded = with_plan_code(lives, catalog).groupBy("plan_code", "signup_channel", "segment", "months", "ended").agg(F.sum("n").alias("n"))
    ages = coded.withColumn("age", F.explode(F.sequence(F.lit(1), F.least("months", F.lit(OLDEST)))))
    at_risk = F.when(F.col("age") == OLDEST, F.col("n") * (F.col("months") - (OLDEST - 1))).otherwise(F.col("n"))
    churned = F.when(F.col("ended") & (F.col("age") == F.least("months", F.lit(OLDEST))), F.col("n")).otherwise(0)
    return ages.withColumn("age", F.col("age").cast("string")).groupBy(*FEATURES).agg(F.sum(at_risk).alias("months_at_risk"), F.sum(churned).alias("churned"))


def _slopes(places: dict[tuple[str, str | None], int], coefficients: np.ndarray):
    """The negative log-likelihood at some coefficients (at -1, -1) and its first (at i, -1) and second (at i, j) derivatives."""

    def slopes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(coefficients)
        loss, first, second = 0.0, np.zeros(size), np.zeros(size * size)
        for batch in batches:
            at = np.array([[0] * batch.num_rows, *[[places[f, v] for v in batch.column(f).to_pylist()] for f in FEATURES]])
            months, churned = (batch.column(c).to_numpy().astype(float) for c in ("months_at_risk", "churned"))
            odds = coefficients[at].sum(0)
            chance = 1 / (1 + np.exp(-odds))
            loss += float((months * np.logaddexp(0, odds) - churned * odds).sum())
            for one in at:
                first += np.bincount(one, months * chance - churned, size)
                for other in at:
                    second += np.bincount(one * size + other, months * chance * (1 - chance), size * size)
        i, j = np.divmod(np.flatnonzero(second), size)
        rows = np.concatenate([[-1], np.arange(size), i]), np.concatenate([[-1], np.full(size, -1), j])
        values = np.concatenate([[loss], first, second[i * size + j]])
        yield pa.record_batch({"i": pa.array(rows[0], pa.int32()), "j": pa.array(rows[1], pa.int32()), "value": pa.array(values)})

    return slopes


def fitted_coefficients(cells: DataFrame, places: dict[tuple[str, str | None], int], rate: float) -> np.ndarray:
    """Minimise the negative log-likelihood plus half the sum of squares of all coefficients but the first, the intercept.

    Newton steps square their error, so after one of 1e-5 what is left is about 1e-10.
    """
    size = len(places) + 1
    penalised = np.r_[0.0, np.ones(size - 1)]
    here = np.r_[np.log(rate / (1 - rate)), np.zeros(size - 1)]
    step, least = np.zeros(size), np.inf
    while True:
        loss, first, second = 0.0, np.zeros(size), np.zeros((size, size))
        sums = cells.mapInArrow(_slopes(places, here), "i int, j int, value double").groupBy("i", "j").agg(F.sum("value").alias("value"))
        for i, j, value in sums.collect():
            if i < 0:
                loss = value
            elif j < 0:
                first[i] = value
            else:
                second[i, j] = value
        loss += 0.5 * float((penalised * here**2).sum())
        if loss > least * (1 + 1e-12):  # too far: go back half of the way
            step = step / 2
            here = here - step
            continue
        least = loss
        step = -np.linalg.solve(second + np.diag(penalised), first + penalised * here)
        here = here + step
        if np.abs(step).max() < 1e-5:
            return here


def churn_drivers(snapshot: DataFrame, accounts: DataFrame, catalog: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """How much each value of each feature multiplies the odds of cancelling in a month.

    One row per ``feature`` and ``value`` (null is a value) with its ``months_at_risk``,
    the number that ``churned`` and the ``odds_ratio``.  The ratios are shrunk towards 1, so
    rare values don't stand out by chance; all are 1 when nobody or everybody cancels.
    The features are meant to have up to some thousand values together.
    """
    spark = snapshot.sparkSession
    checkpoint_root(spark)
    cells = months_at_risk(snapshot, accounts, catalog, as_of).checkpoint()
    counted = [F.struct(F.lit(f).alias("feature"), F.col(f).alias("value"), "months_at_risk", "churned") for f in FEATURES]
    values = cells.select(F.inline(F.array(*counted))).groupBy("feature", "value").agg(F.sum("months_at_risk"), F.sum("churned")).collect()
    places = {(r["feature"], r["value"]): i for i, r in enumerate(values, 1)}
    months, churned = (sum(r[k] for r in values if r["feature"] == "age") for k in (2, 3))
    ratios = np.exp(fitted_coefficients(cells, places, churned / months)) if 0 < churned < months else np.ones(len(values) + 1)
    rows = [(*r, float(ratio)) for r, ratio in zip(values, ratios[1:])]
    return spark.createDataFrame(rows, "feature string, value string, months_at_risk bigint, churned bigint, odds_ratio double")
