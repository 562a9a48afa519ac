"""Calendar helpers: month arithmetic, labels and report clocks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from retentio.functions import dates
from retentio.session import as_utc


def test_month_arithmetic_and_labels(spark):
    rows = [
        (dt.date(2024, 1, 31), dt.date(2024, 2, 1), 1),
        (dt.date(2024, 1, 1), dt.date(2024, 1, 31), 0),
        (dt.date(2019, 12, 15), dt.date(2024, 12, 18), 60),
        (dt.date(1970, 1, 1), dt.date(1970, 1, 1), 0),
    ]
    df = spark.createDataFrame(rows, "start date, finish date, months int")
    got = df.select(
        dates.calendar_month_diff("finish", "start").alias("diff"),
        dates.month_start("start").alias("first"),
        dates.month_from_index(dates.month_index("start")).alias("back"),
        dates.cohort_label(dates.month_start("start")).alias("label"),
        "months",
        "start",
    ).collect()
    for r in got:
        assert r.diff == r.months
        assert r.first == r.start.replace(day=1) == r.back
        assert r.label == r.start.strftime("%Y/%m")


def test_seconds_shift_and_micros(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc),)], "t timestamp")
    r = df.select(
        dates.add_seconds("t", -dates.SECONDS_PER_DAY).alias("before"), dates.micros("t").alias("us")
    ).first()
    assert r.before == dt.datetime(2024, 2, 29)
    assert r.us == 1_709_251_200_000_000


def test_report_instants_are_utc():
    assert as_utc(None) is None
    assert as_utc(dt.datetime(2026, 10, 1, 12)) == dt.datetime(2026, 10, 1, 12, tzinfo=dt.timezone.utc)
    shifted = as_utc(dt.datetime(2026, 10, 1, 8, tzinfo=dt.timezone(dt.timedelta(hours=-4))))
    assert shifted == dt.datetime(2026, 10, 1, 12, tzinfo=dt.timezone.utc)


def test_live_clock_when_no_instant(spark):
    from retentio.session import as_of_date, as_of_timestamp

    r = spark.range(1).select(as_of_date(None).alias("d"), as_of_timestamp(None).alias("t"), F.current_date().alias("c")).first()
    assert r.d == r.c and r.t is not None
