"""Reading the source tables.

Sources are Parquet files named after their table, in one folder per snapshot
(``<folder>/subscription_snapshot.parquet`` and so on).  Reading by name keeps
the scan lazy, so Catalyst prunes columns and pushes filters into the Parquet
reader for every report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SNAPSHOT = "subscription_snapshot"
SHEET_EXPORT = "sheet_export"
CHANGES = "subscription_changes"
ACCOUNTS = "accounts"
PLAN_CATALOG = "plan_catalog"
ORDERS = "orders"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Lazily scan one source table of a snapshot folder."""
    return spark.read.parquet(table_path(folder, name))


def read_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, SNAPSHOT)


def read_changes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, CHANGES)


def read_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, ACCOUNTS)


def read_plan_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, PLAN_CATALOG)


def read_sheet_export(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, SHEET_EXPORT)
