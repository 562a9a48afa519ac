"""Runnable streaming jobs over a folder's change feed.

Each job streams ``subscription_changes`` from the folder to completion
(``availableNow``, up to 64 files per micro-batch), with its checkpoint and
output in a fresh folder below the work root, and returns the output as read
afterwards.
Running the same job again with the same output and checkpoint folders resumes
where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retentio.operators import changes as feed_ops
from retentio.session import fresh_folder, use_utc
from retentio.sources.tables import CHANGES, read_snapshot
from retentio.streaming import changes as streams

#: The feed's files: each is one delivery or, as Spark writes tables, a folder of part files.
FEED_PATTERN = f"{CHANGES}*.parquet"


def _folders(spark: SparkSession, name: str) -> tuple[str, str]:
    base = fresh_folder(spark, f"streams/{name}")
    return f"{base}/out", f"{base}/checkpoint"


def _feed(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return streams.change_stream(spark, f"{folder.rstrip('/')}/{FEED_PATTERN}")


def stream_change_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """The change feed ingested as a stream, each change once."""
    out, checkpoint = _folders(spark, "change_ingest")
    streams.ingest_changes(_feed(spark, folder), out, checkpoint)
    return streams.read_ingested(spark, out)


def stream_daily_change_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Streamed changes counted per day of effect and change type."""
    out, checkpoint = _folders(spark, "daily_change_counts")
    streams.daily_change_counts(_feed(spark, folder), out, checkpoint)
    return streams.read_counts(spark, out, ["effective_date", "change_type"], ["changes"])


def stream_arrivals_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Streamed changes per arrival hour and source, with the late ones."""
    out, checkpoint = _folders(spark, "arrivals_by_hour")
    streams.arrivals_by_hour(_feed(spark, folder), out, checkpoint)
    return streams.read_counts(spark, out, ["hour", "source"], ["arrivals", "late_arrivals"])


def stream_new_subscriptions_by_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Streamed creates per day of effect and plan text."""
    out, checkpoint = _folders(spark, "new_subscriptions_by_plan")
    streams.new_subscriptions_by_plan(_feed(spark, folder), out, checkpoint)
    return streams.read_counts(spark, out, ["effective_date", "plan_type"], ["creates"])


def stream_account_daily_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Streamed changes and cancellations per account and day of effect."""
    out, checkpoint = _folders(spark, "account_daily_changes")
    streams.account_daily_changes(_feed(spark, folder), out, checkpoint)
    return streams.read_counts(spark, out, ["account_id", "effective_date"], ["changes", "cancels"])


def stream_subscription_state(spark: SparkSession, folder: str) -> DataFrame:
    """The subscription state kept current from the streamed change feed."""
    out, checkpoint = _folders(spark, "subscription_state")
    start = feed_ops.start_state(read_snapshot(spark, folder))
    streams.maintain_state(_feed(spark, folder), start, out, checkpoint)
    return streams.read_state(spark, out)


# Reference SQL (DuckDB dialect): a drained stream equals the same count over the whole table.

_DEDUPED = """
(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY change_id) AS rn FROM subscription_changes) c WHERE rn = 1)"""

STREAM_CHANGE_INGEST_SQL = f"""
SELECT change_id, subscription_id, account_id, change_type, effective_at, recorded_at, plan_type, cancel_time, source
FROM {_DEDUPED} d"""

STREAM_DAILY_CHANGE_COUNTS_SQL = f"""
SELECT CAST(effective_at AT TIME ZONE 'UTC' AS DATE) AS effective_date, change_type, COUNT(*) AS changes
FROM {_DEDUPED} d GROUP BY 1, 2"""

STREAM_ARRIVALS_BY_HOUR_SQL = f"""
SELECT date_trunc('hour', recorded_at AT TIME ZONE 'UTC') AS hour, source, COUNT(*) AS arrivals,
       COUNT(*) FILTER (WHERE epoch_us(recorded_at) - epoch_us(effective_at) > 86400000000) AS late_arrivals
FROM {_DEDUPED} d GROUP BY 1, 2"""

STREAM_NEW_SUBSCRIPTIONS_BY_PLAN_SQL = f"""
SELECT CAST(effective_at AT TIME ZONE 'UTC' AS DATE) AS effective_date, plan_type, COUNT(*) AS creates
FROM {_DEDUPED} d WHERE change_type = 'create' GROUP BY 1, 2"""

STREAM_ACCOUNT_DAILY_CHANGES_SQL = f"""
SELECT account_id, CAST(effective_at AT TIME ZONE 'UTC' AS DATE) AS effective_date, COUNT(*) AS changes,
       COUNT(*) FILTER (WHERE change_type = 'cancel') AS cancels
FROM {_DEDUPED} d GROUP BY 1, 2"""
