"""The command line writes a report with the report instant it is given."""

from __future__ import annotations

import datetime as dt

from retentio.__main__ import REPORTS, main, parse_instant


def test_instants_default_to_utc():
    assert parse_instant("2025-01-01T00:00:00") == dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    assert parse_instant("2025-01-01T00:00:00-05:00").utcoffset() == dt.timedelta(hours=-5)


def test_report_command_writes_parquet(spark, sf0001, scratch):
    out = f"{scratch}/rate"
    assert main(["report", "retention_rate", "--folder", sf0001, "--out", out, "--as-of", "2025-01-01T00:00:00"]) == 0
    months = [r.cohort_month for r in spark.read.parquet(out).collect()]
    assert months and max(months) <= dt.date(2024, 12, 1)
    assert "retention_waterfall" in REPORTS and main(["list"]) == 0
