"""The refresh job: reruns, shrinking snapshots, failed loads and stops part way."""

from __future__ import annotations

import datetime as dt
import threading

import pytest
from pyspark.sql import functions as F

from conftest import spark_rows
from retentio.operators import cleaning
from retentio.plans.refresh import (
    CLEANED_TABLE,
    RAW_TABLE,
    RATE_VIEW,
    ROLLUP_VIEW,
    STOP_POINTS,
    WATERFALL_VIEW,
    RefreshStopped,
    refresh_from_csv,
    refresh_reports,
    refresh_with_column_report,
)
from retentio.sources.catalog import replace_table, replace_view
from retentio.sources.tables import read_snapshot

UTC = dt.timezone.utc
AS_OF = dt.datetime(2026, 10, 1, 12, tzinfo=UTC)


@pytest.fixture(scope="module")
def snapshot(spark, data_root):
    return read_snapshot(spark, f"{data_root}/sf0.001")


def _tables(spark, database):
    return (
        spark_rows(spark.table(f"{database}.{RAW_TABLE}")),
        spark_rows(spark.table(f"{database}.{CLEANED_TABLE}")),
        spark_rows(spark.table(f"{database}.{ROLLUP_VIEW}")),
    )


def test_rerun_gives_the_same_tables(spark, snapshot):
    refresh_reports(snapshot, "refresh_rerun", AS_OF, AS_OF)
    first = _tables(spark, "refresh_rerun")
    refresh_reports(snapshot, "refresh_rerun", AS_OF, AS_OF)
    assert _tables(spark, "refresh_rerun") == first
    assert len(first[0]) == snapshot.count()
    assert len(first[1]) == cleaning.clean_subscriptions(snapshot, AS_OF).count()


def test_shrinking_snapshot_drops_cohorts(spark, snapshot):
    refresh_reports(snapshot, "refresh_shrink", AS_OF, AS_OF)
    before = {r.cohort_start_date for r in spark.table(f"refresh_shrink.{ROLLUP_VIEW}").collect()}
    smaller = snapshot.where(F.year("subscription_started") != 2021)
    refresh_reports(smaller, "refresh_shrink", AS_OF, AS_OF)
    after = {r.cohort_start_date for r in spark.table(f"refresh_shrink.{ROLLUP_VIEW}").collect()}
    assert {c for c in before if c.startswith("2021/")} and not {c for c in after if c.startswith("2021/")}
    assert not any(str(r.cohort_month).startswith("2021") for r in spark.table(f"refresh_shrink.{RATE_VIEW}").collect())


@pytest.mark.parametrize("stop_at", STOP_POINTS)
def test_stop_then_rerun_equals_one_clean_run(spark, snapshot, stop_at):
    database = f"refresh_stop_{stop_at}"
    refresh_reports(snapshot.limit(100), database, AS_OF, AS_OF)  # an older refresh is in place
    older = _tables(spark, database)
    with pytest.raises(RefreshStopped):
        refresh_reports(snapshot, database, AS_OF, AS_OF, stop_at=stop_at)
    if stop_at == "raw_write":
        assert _tables(spark, database) == older  # nothing of the stopped run is visible
    spark.table(f"{database}.{WATERFALL_VIEW}").count()  # readers always find the tables
    refresh_reports(snapshot, database, AS_OF, AS_OF)
    refresh_reports(snapshot, "refresh_stop_clean", AS_OF, AS_OF)
    assert _tables(spark, database) == _tables(spark, "refresh_stop_clean")


def test_replacing_a_table_with_other_columns(spark):
    first = replace_table(spark.createDataFrame([(1, "a")], "id bigint, label string"), "catalog_tests", "shape")
    assert first.columns == ["id", "label"]
    second = replace_table(spark.createDataFrame([(2, True, 3.5)], "id bigint, flag boolean, score double"), "catalog_tests", "shape")
    assert second.columns == ["id", "flag", "score"] and second.collect()[0].score == 3.5
    third = replace_table(spark.createDataFrame([(3, False, 1.0)], "id bigint, flag boolean, score double"), "catalog_tests", "shape")
    assert [tuple(r) for r in third.collect()] == [(3, False, 1.0)]


# Refreshing from CSV ----------------------------------------------------------------------


# Changing columns ---------------------------------------------------------------------------


def test_column_report(spark, snapshot):
    first = snapshot.select("notes", F.col("price").cast("string").alias("price"), "subscription_plan_type", "cancel_time", "subscription_started")
    report = {r.column_name: tuple(r)[1:] for r in refresh_with_column_report(first, "refresh_columns", AS_OF).collect()}
    assert report["notes"] == ("added", None, "string", 1, snapshot.where("notes is not null").count())
    rollup = spark_rows(spark.table(f"refresh_columns.{ROLLUP_VIEW}"))
    report = {r.column_name: tuple(r)[1:] for r in refresh_with_column_report(snapshot.drop("notes"), "refresh_columns", AS_OF).collect()}
    assert len(report) == len(snapshot.columns)
    assert report["notes"] == ("dropped", "string", None, None, snapshot.where("notes is not null").count())
    assert report["price"][:3] == ("retyped", "string", "double")
    assert report["cancel_time"][:4] == ("kept", "timestamp", "timestamp", 4)
    assert spark_rows(spark.table(f"refresh_columns.{ROLLUP_VIEW}")) == rollup


def test_readers_always_find_the_table(spark):
    """A reader in a loop sees one whole version after the other while the columns change."""
    shapes = [spark.range(3), spark.range(4).selectExpr("id", "'x' as label")]
    replace_table(shapes[0], "refresh_readers", "shape")
    seen, done = [], threading.Event()

    def read() -> None:
        while not done.is_set():
            try:
                table = spark.table("refresh_readers.shape")
                seen.append((len(table.columns), table.count()))
            except Exception as error:  # noted for the assertion below
                seen.append(error)

    reader = threading.Thread(target=read)
    reader.start()
    for i in range(10):
        replace_table(shapes[i % 2], "refresh_readers", "shape")
        replace_view(spark, "refresh_readers", "over", "SELECT count(*) AS n FROM refresh_readers.shape")
    done.set()
    reader.join()
    assert set(seen) <= {(1, 3), (2, 4)} and len(seen) > 3


def test_a_stopped_refresh_leaves_no_partial_table(spark, snapshot):
    with pytest.raises(RefreshStopped):
        refresh_reports(snapshot, "refresh_partial", AS_OF, AS_OF, stop_at="raw_write")
    assert spark.catalog.listTables("refresh_partial") == []
