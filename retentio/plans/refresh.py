"""The refresh job: snapshot to raw and cleaned tables, then the three report views.

One call runs the whole refresh:

1. check the snapshot has the required columns (fail before writing anything);
2. replace the raw table with every snapshot row;
3. replace the cleaned table with the valid rows of the raw table;
4. publish the waterfall, retention-rate and six-month rollup views.

Tables are replaced by writing a new version and then moving the published name to it
(:mod:`retentio.sources.catalog`), so a failed or stopped run leaves the previous
tables readable, takes its own partial version away, and a rerun simply completes the
work.  The columns of the snapshot may change from one refresh to the next.  The views
are SQL over the catalog tables, evaluated when read.  Their text is generated here from the
same block list and horizon as the DataFrame operators, and tests check that
both agree.

The cleaning step uses the refresh instant.  The views use ``as_of`` when
given; with ``as_of=None`` they read the clock each time they are queried.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.operators import cleaning
from retentio.operators.rollup import DEFAULT_BLOCKS
from retentio.operators.waterfall import HORIZON, month_column
from retentio.session import DEFAULT_AS_OF, as_utc, fresh_folder, use_utc
from retentio.sources.catalog import DEFAULT_DATABASE, qualified, replace_table, replace_view, table_exists
from retentio.sources.sheets import UNREADABLE, MalformedSnapshotError, read_typed_csv, require_columns, write_csv
from retentio.sources.tables import read_snapshot

RAW_TABLE = "subscription_raw"
CLEANED_TABLE = "subscription_cleaned"
WATERFALL_VIEW = "waterfall_retention_view_cleaned"
RATE_VIEW = "retention_percentage_cleaned"
ROLLUP_VIEW = "waterfall_retention_6M"

REQUIRED_COLUMNS = ("subscription_started", "cancel_time", "subscription_plan_type")

#: Points at which a test can stop a refresh, after the data is written but
#: before the catalog moves to it.
STOP_POINTS = ("raw_write", "cleaned_write", "views")


class RefreshStopped(RuntimeError):
    """Raised when a refresh is deliberately stopped part way (see ``stop_at``)."""


def _date_sql(as_of: dt.datetime | None) -> str:
    return "current_date()" if as_of is None else f"DATE'{as_utc(as_of).date().isoformat()}'"


def waterfall_view_sql(database: str, as_of: dt.datetime | None, horizon: int = HORIZON) -> str:
    """SQL of the wide waterfall view over the cleaned table.

    The inner query is the (cohort, capped tenure) histogram, so the scan of the
    cleaned table feeds one small aggregation; the month columns are sums over
    that histogram.
    """
    today = _date_sql(as_of)
    months = ",\n  ".join(
        f"CAST(SUM(CASE WHEN total_active_months >= {k} THEN subscriptions ELSE 0 END) AS BIGINT) AS {month_column(k)}"
        for k in range(1, horizon + 1)
    )
    return f"""
SELECT date_format(CAST(cohort_month AS TIMESTAMP), 'yyyy/MM') AS subscription_started,
  {months}
FROM (
  SELECT trunc(subscription_start_date, 'MM') AS cohort_month,
         least(CAST((year(coalesce(cancel_date, {today})) - year(subscription_start_date)) * 12
                    + month(coalesce(cancel_date, {today})) - month(subscription_start_date) + 1 AS BIGINT),
               {horizon}) AS total_active_months,
         COUNT(1) AS subscriptions
  FROM {qualified(database, CLEANED_TABLE)}
  GROUP BY 1, 2
) histogram
GROUP BY cohort_month
ORDER BY subscription_started"""


def retention_rate_view_sql(database: str, as_of: dt.datetime | None) -> str:
    """SQL of the retention-rate view: one aggregation, NULL plans and 0% groups dropped."""
    today = _date_sql(as_of)
    return f"""
SELECT cohort_month, subscription_plan_type, user_count, retained_users,
       round((retained_users / user_count) * 100, 2) AS retention_rate
FROM (
  SELECT trunc(subscription_start_date, 'MM') AS cohort_month,
         subscription_plan_type,
         COUNT(1) AS user_count,
         COUNT_IF(cancel_date IS NULL OR cancel_date > {today}) AS retained_users
  FROM {qualified(database, CLEANED_TABLE)}
  GROUP BY trunc(subscription_start_date, 'MM'), subscription_plan_type
) groups
WHERE subscription_plan_type IS NOT NULL AND retained_users > 0"""


def rollup_view_sql(database: str, blocks=DEFAULT_BLOCKS) -> str:
    """SQL of the six-month rollup view over the waterfall view."""
    sums = ",\n  ".join(
        "CAST(" + " + ".join(month_column(k) for k in range(first, last + 1)) + f" AS BIGINT) AS {name}"
        for name, first, last in blocks
    )
    return f"""
SELECT subscription_started AS cohort_start_date,
  {sums}
FROM {qualified(database, WATERFALL_VIEW)}"""


def _publish_table(df: DataFrame, database: str, name: str, stop: bool) -> None:
    def stopped() -> None:
        raise RefreshStopped(f"refresh stopped after writing {name}, before publishing it")

    replace_table(df, database, name, stopped if stop else None)


def refresh_reports(
    snapshot: DataFrame,
    database: str = DEFAULT_DATABASE,
    clean_as_of: dt.datetime | None = None,
    view_as_of: dt.datetime | None = None,
    stop_at: str | None = None,
) -> DataFrame:
    """Rebuild the raw and cleaned tables from ``snapshot`` and republish the views.

    Returns the rollup view.  ``clean_as_of`` fixes the cleaning instant (default:
    now); ``view_as_of`` fixes the report date of the views (default: the date
    they are read).  ``stop_at`` (one of :data:`STOP_POINTS`) stops the run at
    that point, for testing recovery.
    """
    if stop_at is not None and stop_at not in STOP_POINTS:
        raise ValueError(f"unknown stop point {stop_at!r}")
    spark = use_utc(snapshot.sparkSession)
    require_columns(snapshot, REQUIRED_COLUMNS)

    _publish_table(snapshot, database, RAW_TABLE, stop_at == "raw_write")
    raw = spark.table(f"{database}.{RAW_TABLE}")
    cleaned = cleaning.clean_subscriptions(raw, clean_as_of if clean_as_of is not None else dt.datetime.now(dt.timezone.utc))
    _publish_table(cleaned, database, CLEANED_TABLE, stop_at == "cleaned_write")

    replace_view(spark, database, WATERFALL_VIEW, waterfall_view_sql(database, view_as_of))
    if stop_at == "views":
        raise RefreshStopped("refresh stopped while publishing views")
    replace_view(spark, database, RATE_VIEW, retention_rate_view_sql(database, view_as_of))
    return replace_view(spark, database, ROLLUP_VIEW, rollup_view_sql(database))


def refresh_from_csv(spark: SparkSession, path: str, database: str = DEFAULT_DATABASE, as_of: dt.datetime | None = None) -> DataFrame:
    """Refresh the tables and views from the CSV files below ``path`` alone; returns the retention-rate view.

    A missing required column or an unreadable cell fails the load with
    :class:`MalformedSnapshotError` and leaves the earlier tables and views as they are.
    ``as_of`` fixes the report instant; without it the clock counts, for the views whenever
    they are read.
    """
    use_utc(spark)
    try:
        refresh_reports(read_typed_csv(spark, path, REQUIRED_COLUMNS), database, as_of, as_of)
    except PySparkException as error:
        if UNREADABLE in str(error):
            reason = next(line for line in str(error).splitlines() if UNREADABLE in line)
            raise MalformedSnapshotError(reason[reason.index(UNREADABLE) :]) from error
        raise
    return spark.table(f"{database}.{RATE_VIEW}")


def refresh_from_csv_snapshot(
    spark: SparkSession, folder: str, as_of: dt.datetime | None = DEFAULT_AS_OF, database: str = DEFAULT_DATABASE
) -> DataFrame:
    """Export the snapshot as CSV, refresh everything from that, and return the published retention rates."""
    use_utc(spark)
    path = fresh_folder(spark, "snapshots")
    write_csv(read_snapshot(spark, folder), path)
    return refresh_from_csv(spark, path, database, as_of)


def refresh_with_column_report(snapshot: DataFrame, database: str = DEFAULT_DATABASE, as_of: dt.datetime | None = None) -> DataFrame:
    """Refresh everything from ``snapshot`` and report how the columns of the raw table have changed.

    One row per column of the raw table before or after: ``change`` is added, dropped,
    retyped or kept, ``position`` the column's place now, and ``filled`` the number of its
    values that are not null, for a dropped column in the version that still had it.
    """
    spark = snapshot.sparkSession
    name = f"{database}.{RAW_TABLE}"
    before = spark.table(name) if table_exists(spark, database, RAW_TABLE) else spark.createDataFrame([], "")
    refresh_reports(snapshot, database, as_of, as_of)
    after = spark.table(name)

    old, new = dict(before.dtypes), dict(after.dtypes)
    dropped = [c for c in old if c not in new]
    filled = _filled(after, list(new)) | _filled(before, dropped)
    rows = []
    for column in [*new, *dropped]:
        kinds = old.get(column), new.get(column)
        change = "added" if kinds[0] is None else "dropped" if kinds[1] is None else "kept" if kinds[0] == kinds[1] else "retyped"
        rows.append((column, change, *kinds, after.columns.index(column) + 1 if column in new else None, filled[column]))
    return spark.createDataFrame(rows, "column_name string, change string, type_before string, type_after string, position int, filled bigint")


def _filled(rows: DataFrame, columns: list[str]) -> dict[str, int]:
    return rows.agg(*[F.count(F.col(c)).alias(c) for c in columns]).first().asDict() if columns else {}


def refresh_retention_reports(
    spark: SparkSession, folder: str, as_of: dt.datetime | None = DEFAULT_AS_OF, database: str = DEFAULT_DATABASE
) -> DataFrame:
    """Refresh from the folder's snapshot with one report instant; returns the rollup view."""
    use_utc(spark)
    return refresh_reports(read_snapshot(spark, folder), database, as_of, as_of)


def rerun_refresh_after_stop(
    spark: SparkSession,
    folder: str,
    as_of: dt.datetime | None = DEFAULT_AS_OF,
    database: str = DEFAULT_DATABASE,
    stop_at: str = "cleaned_write",
) -> DataFrame:
    """Stop a refresh part way, run it again, and return the cleaned table.

    The stopped run takes its unpublished output away, so the rerun ends exactly as one
    uninterrupted refresh would.
    """
    use_utc(spark)
    snapshot = read_snapshot(spark, folder)
    try:
        refresh_reports(snapshot, database, as_of, as_of, stop_at=stop_at)
    except RefreshStopped:
        pass
    refresh_reports(snapshot, database, as_of, as_of)
    return spark.table(f"{database}.{CLEANED_TABLE}")


__all__ = [
    "MalformedSnapshotError",
    "RefreshStopped",
    "refresh_from_csv",
    "refresh_from_csv_snapshot",
    "refresh_reports",
    "refresh_retention_reports",
    "refresh_with_column_report",
    "rerun_refresh_after_stop",
]
