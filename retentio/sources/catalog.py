"""Publishing tables and views in the Spark catalog.

Readers know a published table by a name that never goes missing and never shows half
of a write.  The name is a view.  Every new version of the table is written as a table of
its own, and only once it is complete the view moves to it, which is a single change of
the catalog.  Old and new version may have different columns.  A write that fails leaves
the view, and so the earlier rows, as they are, and takes its partial version away.

Versions lie in the database's own location, so with a persistent catalog they outlive
the session.  They are named ``<table>__<version>``; superseded ones stay, for readers that
still use them, until someone drops them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

DEFAULT_DATABASE = "retentio"


def qualified(database: str, name: str) -> str:
    return f"`{database}`.`{name}`"


def ensure_database(spark: SparkSession, database: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")


def table_exists(spark: SparkSession, database: str, name: str) -> bool:
    return spark.catalog.tableExists(f"{database}.{name}")


def write_version(df: DataFrame, database: str, name: str, format: str = "parquet", **options: str) -> str:
    """Write ``df`` as a new version of a table, without publishing it, and return the version's name."""
    ensure_database(df.sparkSession, database)
    version = f"{name}__{uuid.uuid4().hex}"
    try:
        df.write.format(format).options(**options).saveAsTable(qualified(database, version))
    except BaseException:
        drop_version(df.sparkSession, database, version)
        raise
    return version


def drop_version(spark: SparkSession, database: str, version: str) -> None:
    """Take away a version that this run wrote and did not publish."""
    spark.sql(f"DROP TABLE IF EXISTS {qualified(database, version)}")


def replace_table(
    df: DataFrame, database: str, name: str, before_publishing: Callable[[], None] | None = None, format: str = "parquet", **options: str
) -> DataFrame:
    """Replace a published table with the rows and columns of ``df`` and return the table.

    Readers see the old version until the new one is complete.  ``before_publishing`` is
    called in between; if it raises, the old version stays.
    """
    spark = df.sparkSession
    version = write_version(df, database, name, format, **options)
    try:
        if before_publishing:
            before_publishing()
        _define_view(spark, database, name, f"SELECT * FROM {qualified(database, version)}")
    except BaseException:
        drop_version(spark, database, version)
        raise
    return spark.table(f"{database}.{name}")


def _define_view(spark: SparkSession, database: str, name: str, select_sql: str) -> None:
    """Create a view, or alter the one that is there: ``CREATE OR REPLACE`` would drop it first."""
    action = "ALTER" if table_exists(spark, database, name) else "CREATE"
    spark.sql(f"{action} VIEW {qualified(database, name)} AS {select_sql}")


def replace_view(spark: SparkSession, database: str, name: str, select_sql: str) -> DataFrame:
    """Publish ``select_sql`` as a view, replacing any earlier definition without a gap."""
    ensure_database(spark, database)
    _define_view(spark, database, name, select_sql)
    return spark.table(f"{database}.{name}")
