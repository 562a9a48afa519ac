"""Early-cancellation risk and cancellation volume forecasts.

The risk model is a distributed logistic regression (Spark ML) over features
taken from each subscription's own columns: smoothed historical churn rates of
its exact plan text and of its account (learned from the fitting rows only),
its signup channel, billing country and currency, its price, and the calendar
position of its start.  Rates are looked up with joins against small
per-value tables, so no feature requires Python.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retentio.functions.dates import SECONDS_PER_DAY, add_seconds, month_from_index, month_index
from retentio.operators.cleaning import is_valid
from retentio.session import as_of_date, as_of_timestamp

EARLY_DAYS = 90
UNMATCHED_PLAN = "unmatched"
CATEGORICAL = ("signup_channel", "billing_country", "currency")
#: Pseudo-count pulling rare values' churn rates toward the overall rate.
SMOOTHING = 20.0


def early_cancel_label() -> Column:
    """1 when the subscription was cancelled within 90 days of its start."""
    limit = add_seconds("subscription_started", EARLY_DAYS * SECONDS_PER_DAY)
    return (F.col("cancel_time").isNotNull() & (F.col("cancel_time") < limit)).cast("double")


def split_rows(snapshot: DataFrame, as_of: dt.datetime | None) -> tuple[DataFrame, DataFrame]:
    """(training rows with ``label``, rows to score) among cleaned snapshot rows."""
    cutoff = add_seconds(as_of_timestamp(as_of), -EARLY_DAYS * SECONDS_PER_DAY)
    valid = snapshot.where(is_valid(as_of)).select("subscription_id", "subscription_started", "cancel_time", *RATE_KEYS, *CATEGORICAL, "price")
    training = valid.where(F.col("subscription_started") <= cutoff).withColumn("label", early_cancel_label())
    scored = valid.where(
        (F.col("subscription_started") > cutoff)
        & (F.col("cancel_time").isNull() | (F.col("cancel_time") > as_of_timestamp(as_of)))
    )
    return training, scored


def _logit(p: Column) -> Column:
    clipped = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(clipped / (F.lit(1.0) - clipped))


RATE_KEYS = ("subscription_plan_type", "account_id")


def add_rate_features(rows: DataFrame, fitting: DataFrame, fold_col: str | None = None) -> DataFrame:
    """Attach the log-odds of smoothed churn rates of the row's plan text and account.

    Rates are learned on ``fitting`` (NULL is a value of its own).  When the rows
    are the fitting rows themselves, pass ``fold_col``: each row then gets the
    rate computed without its own fold, so its own label never leaks into its
    features.
    """
    prior = fitting.agg(F.avg("label")).scalar()
    out = rows
    for key in RATE_KEYS:
        value = f"{key}_value"
        totals = fitting.groupBy(F.col(key).alias(value)).agg(
            F.sum("label").alias("pos"), F.count(F.lit(1)).alias("cnt")
        )
        if fold_col is None:
            out = out.join(totals, out[key].eqNullSafe(totals[value]), "left").drop(value)
        else:
            per_fold = fitting.groupBy(F.col(key).alias(value), F.col(fold_col).alias("_f")).agg(
                F.sum("label").alias("fold_pos"), F.count(F.lit(1)).alias("fold_cnt")
            )
            out = (
                out.join(totals, out[key].eqNullSafe(totals[value]), "left")
                .drop(value)
                .join(per_fold, out[key].eqNullSafe(per_fold[value]) & (out[fold_col] == per_fold["_f"]), "left")
                .drop(value, "_f")
                .withColumn("pos", F.col("pos") - F.coalesce(F.col("fold_pos"), F.lit(0.0)))
                .withColumn("cnt", F.col("cnt") - F.coalesce(F.col("fold_cnt"), F.lit(0)))
                .drop("fold_pos", "fold_cnt")
            )
        rate = (F.coalesce(F.col("pos"), F.lit(0.0)) + F.lit(SMOOTHING) * prior) / (
            F.coalesce(F.col("cnt"), F.lit(0)) + F.lit(SMOOTHING)
        )
        out = out.withColumn(f"{key}_rate", rate).withColumn(f"{key}_logit", _logit(rate)).drop("pos", "cnt")
    return out


def add_plain_features(rows: DataFrame) -> DataFrame:
    """Numeric features from the row's own price and start time."""
    return rows.select(
        "*",
        F.log1p(F.greatest(F.coalesce(F.col("price"), F.lit(0.0)), F.lit(0.0))).alias("log_price"),
        F.col("price").isNull().cast("double").alias("price_missing"),
        F.coalesce(F.col("price") == 0, F.lit(False)).cast("double").alias("price_zero"),
        F.month("subscription_started").cast("double").alias("start_month"),
        F.dayofweek("subscription_started").cast("double").alias("start_weekday"),
        *[F.coalesce(F.col(c), F.lit("(null)")).alias(f"{c}_text") for c in CATEGORICAL],
    )


def _pipeline() -> Pipeline:
    indexers = [StringIndexer(inputCol=f"{c}_text", outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(
        inputCols=[f"{c}_idx" for c in CATEGORICAL],
        outputCols=[f"{c}_vec" for c in CATEGORICAL],
        handleInvalid="keep",
    )
    numeric = [
        "subscription_plan_type_logit",
        "account_id_logit",
        "log_price",
        "price_missing",
        "price_zero",
        "start_month",
        "start_weekday",
    ]
    assembler = VectorAssembler(
        inputCols=numeric + [f"{c}_vec" for c in CATEGORICAL], outputCol="features", handleInvalid="keep"
    )
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=25, regParam=0.001)
    return Pipeline(stages=[*indexers, encoder, assembler, model])


def fit_risk_model(fitting: DataFrame):
    """Fit the early-cancellation model on labelled rows (rate features already attached).

    The featurized rows are checkpointed once, since every pipeline stage and
    every optimizer iteration reads them again.
    """
    return _pipeline().fit(add_plain_features(fitting).checkpoint(eager=True))


def score_rows(model, rows: DataFrame) -> DataFrame:
    """Probability of early cancellation per row, as ``churn_probability``."""
    scored = model.transform(add_plain_features(rows))
    return scored.withColumn("churn_probability", vector_to_array(F.col("probability"))[1])


FOLDS = 5


def assign_folds(training: DataFrame, seed: int = 7, holdout: float = 0.2) -> DataFrame:
    """Mark a random ``holdout`` share of training rows and split the rest into folds.

    The result is checkpointed, so the random split stays fixed however often
    it is read, even when an executor is lost.
    """
    u = F.rand(seed)
    marked = training.withColumn("_u", u).withColumns(
        {
            "_holdout": F.col("_u") >= F.lit(1 - holdout),
            "_fold": F.least(F.floor(F.col("_u") / F.lit((1 - holdout) / FOLDS)), F.lit(FOLDS - 1)).cast("int"),
        }
    )
    return marked.checkpoint(eager=True)


def churn_risk_scores(snapshot: DataFrame, as_of: dt.datetime | None = None, seed: int = 7) -> DataFrame:
    """Train on older subscriptions (80% of them; 20% held out) and score recent active ones."""
    training, scored = split_rows(snapshot, as_of)
    marked = assign_folds(training, seed)
    fitting = marked.where(~F.col("_holdout"))
    model = fit_risk_model(add_rate_features(fitting, fitting, "_fold"))
    out = score_rows(model, add_rate_features(scored, fitting))
    return out.select("subscription_id", "subscription_started", "churn_probability")


def cancellation_volume_forecast(coded: DataFrame, as_of: dt.datetime | None = None, months: int = 12) -> DataFrame:
    """Forecast monthly cancellations per plan code for the months after the report month.

    A plan's churn rate is its share of subscriptions cancelled per month over its
    whole history.  It applies to the subscriptions open in the last complete month,
    which are carried forward at the average monthly growth of all plans together.
    The cancellations already scheduled for a month are reported beside the
    forecast, which never falls below them.  ``coded`` are valid rows with
    ``plan_code``; rows whose plan matches no catalog code are forecast together as
    ``unmatched``.
    """
    report = month_index(as_of_date(as_of))
    last = report - 1
    counts = coded.groupBy(
        F.coalesce("plan_code", F.lit(UNMATCHED_PLAN)).alias("plan_code"),
        month_index(F.to_date("subscription_started")).alias("start"),
        month_index(F.to_date("cancel_time")).alias("end"),
    ).agg(F.count(F.lit(1)).alias("n"))

    every_plan = Window.partitionBy(F.lit(0))
    started = F.col("start") <= last
    ended = F.coalesce(F.col("end") <= last, F.lit(False))
    open_months = F.least(F.coalesce("end", last), last) - F.col("start") + 1

    def total(value: Column | int, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n") * value).otherwise(0))

    scheduled = F.when(F.col("end").between(report + 1, report + months), F.struct(F.col("end").alias("m"), "n"))
    plans = (
        counts.withColumn("first", F.min("start").over(every_plan))
        .groupBy("plan_code")
        .agg(
            total(1, ended).alias("cancelled"),
            total(open_months, started).alias("open_months"),
            total(1, started & F.coalesce(F.col("end") >= last, F.lit(True))).alias("open"),
            (total(1, started & (F.col("start") > F.col("first"))) - total(1, ended)).alias("gained"),
            F.collect_list(scheduled).alias("scheduled"),
        )
    )
    growth = 1 + F.coalesce(F.try_divide(F.sum("gained").over(every_plan), F.sum("open_months").over(every_plan)), F.lit(0.0))
    churn = F.coalesce(F.try_divide("cancelled", "open_months"), F.lit(0.0))
    grid = plans.select(
        "plan_code", "scheduled", (churn * F.col("open")).alias("level"), growth.alias("growth"), F.explode(F.sequence(report + 1, report + months)).alias("m")
    )
    due = F.aggregate(F.filter("scheduled", lambda s: s["m"] == F.col("m")), F.lit(0).cast("bigint"), lambda sum_, s: sum_ + s["n"])
    return grid.select(
        "plan_code",
        month_from_index("m").alias("month"),
        F.greatest(F.col("level") * F.pow("growth", F.col("m") - last), due.cast("double")).alias("forecast_cancellations"),
        due.alias("scheduled_cancellations"),
    )
