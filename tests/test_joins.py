"""Lookup tables are broadcast only when their measured size is under the bound."""

from __future__ import annotations

from retentio.operators.joins import join_lookup


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_small_lookup_is_broadcast_and_large_is_not(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # only the measured hint may broadcast
    try:
        big = spark.range(10_000).withColumnRenamed("id", "k")
        small = spark.createDataFrame([(i, f"label {i}") for i in range(10)], "k long, label string")
        broadcast = join_lookup(big, small, "k")
        assert "BroadcastHashJoin" in _plan(broadcast) and broadcast.count() == 10
        shuffled = join_lookup(big, small, "k", max_broadcast_bytes=100)
        assert "BroadcastHashJoin" not in _plan(shuffled) and shuffled.count() == 10
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
