"""Tables brought up to date by key: what is written, what readers see, and reruns."""

from __future__ import annotations

import random

import pytest

from retentio.plans import reports
from retentio.sources.keyed import AppendedTable, UpsertedTable

SCHEMA = "id long, area string, value double"


def _rows(df) -> set[tuple]:
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.mark.parametrize("kind", (UpsertedTable, AppendedTable))
def test_random_states_one_after_the_other(spark, kind):
    draw = random.Random(4)
    table = kind(spark, "keyed_tests", f"random_{kind.__name__.lower()}", ["id", "area"])
    for _ in range(4):
        keys = {(draw.randrange(40), draw.choice("ab")) for _ in range(draw.randrange(60))}
        rows = {(*key, draw.choice((None, 1.0, 2.0))) for key in keys}
        assert _rows(table.synchronize(spark.createDataFrame(list(rows), SCHEMA))) == rows


def test_an_upsert_touches_only_the_parts_of_its_keys(spark):
    table = UpsertedTable(spark, "keyed_tests", "parts", ["id"])
    rows = spark.range(1000).selectExpr("id", "'a' AS area", "1.0D AS value")
    table.synchronize(rows)
    current = spark.table("keyed_tests.parts__current")
    versions = {r._part: r._version for r in current.select("_part", "_version").distinct().collect()}
    table.upsert(spark.createDataFrame([(7, "b", 2.0), (5000, "new", 3.0)], SCHEMA))
    now = {r._part: r._version for r in spark.table("keyed_tests.parts__current").select("_part", "_version").distinct().collect()}
    assert len(versions) == 16 and sum(now[p] != v for p, v in versions.items()) in (1, 2)
    assert table.read().count() == 1001 and table.read().where("id = 7").first().area == "b"
    table.upsert(spark.createDataFrame([(7, None, None, True)], f"{SCHEMA}, _removed boolean"))
    assert table.read().where("id = 7").count() == 0 and table.read().count() == 1000


def test_a_rerun_writes_nothing(spark):
    rows = spark.range(300).selectExpr("id", "'a' AS area", "1.0D AS value")
    for kind, stored in ((UpsertedTable, "rerun_u__parts"), (AppendedTable, "rerun_a__log")):
        table = kind(spark, "keyed_tests", stored.split("__")[0], ["id"])
        table.synchronize(rows)
        table.synchronize(rows)
        assert spark.table(f"keyed_tests.{stored}").count() == 300


def test_appended_rows_are_never_rewritten(spark):
    table = AppendedTable(spark, "keyed_tests", "appended", ["id"])
    table.append(spark.createDataFrame([(1, "a", 1.0), (2, "a", 1.0)], SCHEMA))
    files = set(spark.table("keyed_tests.appended__log").inputFiles())
    table.append(spark.createDataFrame([(2, "b", 1.0), (3, "b", 1.0)], SCHEMA))
    assert files < set(spark.table("keyed_tests.appended__log").inputFiles())
    assert _rows(table.read()) == {(1, "a", 1.0), (2, "b", 1.0), (3, "b", 1.0)}


def test_quality_counts_are_kept_once_per_load(spark, data_root):
    small, large = f"{data_root}/sf0.001", f"{data_root}/sf0.01"
    for folder in (small, large, small):
        reports.snapshot_quality_report(spark, folder, database="keyed_quality")
    history = spark.table("keyed_quality.snapshot_quality_history__log")
    assert history.groupBy("snapshot").count().count() == 2
    assert history.count() == 2 * reports.snapshot_quality_report(spark, small, database="keyed_quality").count()
