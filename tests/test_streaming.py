"""Streaming jobs: every change once across stops, restarts and redeliveries, equal to batch."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from retentio.operators import changes as feed_ops
from retentio.operators import cleaning
from retentio.session import DEFAULT_AS_OF
from retentio.sources.tables import read_changes, read_snapshot
from retentio.streaming import changes as streams


@pytest.fixture
def feed_parts(spark, sf0001, scratch):
    """The small feed cut into arrival-ordered files, plus redeliveries of earlier rows."""
    changes = read_changes(spark, sf0001)
    rows = changes.orderBy("recorded_at", "change_id").collect()
    cut = [0, len(rows) // 3, 2 * len(rows) // 3, len(rows)]
    parts = [rows[a:b] for a, b in zip(cut, cut[1:])]
    parts.append(rows[: len(rows) // 4])  # redelivered after everything else
    source = f"{scratch}/feed"
    return changes, parts, source


def _deliver(spark, schema, rows, source, index):
    """Drop one Parquet file into the feed folder, as a new delivery arrives."""
    staging = f"{source}_staging/{index:03d}"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(staging)
    (part,) = glob.glob(f"{staging}/part-*.parquet")
    os.makedirs(source, exist_ok=True)
    os.rename(part, f"{source}/part_{index:03d}.parquet")


def test_ingest_once_across_restarts(spark, feed_parts, scratch):
    changes, parts, source = feed_parts
    table, checkpoint = f"{scratch}/ingested", f"{scratch}/ckpt"
    for i, rows in enumerate(parts):
        _deliver(spark, changes.schema, rows, source, i)
        streams.ingest_changes(streams.change_stream(spark, source), table, checkpoint)  # a fresh query each time
    got = streams.read_ingested(spark, table)
    expected = feed_ops.dedup_change_feed(changes)
    assert got.count() == expected.count()
    assert sorted(got.collect()) == sorted(expected.collect())


def test_counts_equal_batch_counts(spark, feed_parts, scratch):
    changes, parts, source = feed_parts
    table, checkpoint = f"{scratch}/daily", f"{scratch}/ckpt_daily"
    for i, rows in enumerate(parts):
        _deliver(spark, changes.schema, rows, source, i)
        streams.daily_change_counts(streams.change_stream(spark, source), table, checkpoint)
    got = streams.read_counts(spark, table, ["effective_date", "change_type"], ["changes"])
    batch = feed_ops.dedup_change_feed(changes).groupBy(
        F.to_date("effective_at").alias("effective_date"), "change_type"
    ).agg(F.count(F.lit(1)).alias("changes"))
    assert sorted(got.collect()) == sorted(batch.collect())


def test_replayed_batch_is_not_counted_twice(spark, feed_parts, scratch):
    changes, parts, source = feed_parts
    table, checkpoint = f"{scratch}/hourly", f"{scratch}/ckpt_hourly"
    _deliver(spark, changes.schema, parts[0], source, 0)
    streams.arrivals_by_hour(streams.change_stream(spark, source), table, checkpoint)
    once = sorted(streams.read_counts(spark, table, ["hour", "source"], ["arrivals", "late_arrivals"]).collect())
    streams.arrivals_by_hour(streams.change_stream(spark, source), table, checkpoint)  # nothing new arrived
    assert sorted(streams.read_counts(spark, table, ["hour", "source"], ["arrivals", "late_arrivals"]).collect()) == once


def test_counts_shuffle_only_the_columns_they_need(spark, scratch, monkeypatch):
    # Made-up changes: with null fields, one of them redelivered.
    rows = [(1, None, None, None, None, None, None, None, None), (2, "sub_a", 1, "create", None, None, None, None, "app")]
    spark.createDataFrame([*rows, rows[1]], streams.CHANGE_SCHEMA).write.parquet(f"{scratch}/feed")
    queries = []

    def run(session, writer, checkpoint):
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        query.awaitTermination()
        queries.append(query._jsq.streamingQuery().lastExecution().optimizedPlan().toString())

    monkeypatch.setattr(streams, "_run", run)
    streams.daily_change_counts(streams.change_stream(spark, f"{scratch}/feed"), f"{scratch}/daily", f"{scratch}/ckpt")
    got = streams.read_counts(spark, f"{scratch}/daily", ["effective_date", "change_type"], ["changes"])
    assert sorted(map(tuple, got.collect()), key=str) == [(None, "create", 1), (None, None, 1)]
    (plan,) = queries
    below = plan[plan.index("Deduplicate") :].splitlines()[1]
    assert "change_id" in below and "effective_at" in below and "change_type" in below
    assert not any(c in below for c in ("subscription_id", "account_id", "recorded_at", "plan_type", "cancel_time", "source#")), plan


def test_state_equals_batch_replay(spark, sf0001, feed_parts, scratch):
    changes, parts, source = feed_parts
    folder, checkpoint = f"{scratch}/state", f"{scratch}/ckpt_state"
    start = feed_ops.start_state(read_snapshot(spark, sf0001))
    # Deliver the later part first, so earlier-effective changes arrive late.
    for i, rows in enumerate([parts[1], parts[0], parts[2], parts[3]]):
        _deliver(spark, changes.schema, rows, source, i)
        streams.maintain_state(streams.change_stream(spark, source), start, folder, checkpoint, compact_every=2)
    got = streams.read_state(spark, folder)
    expected = feed_ops.apply_changes(feed_ops.start_state(read_snapshot(spark, sf0001)), feed_ops.dedup_change_feed(changes))
    assert sorted(got.collect()) == sorted(expected.select(*got.columns).collect())


def test_compaction_keeps_the_state(spark, sf0001, feed_parts, scratch):
    from retentio.sources.state import StateStore

    changes, parts, _ = feed_parts
    store = StateStore(spark, f"{scratch}/store")
    store.initialize(feed_ops.start_state(read_snapshot(spark, sf0001)))
    seen = set()
    for batch_id, rows in enumerate(parts[:3]):
        fresh = [r for r in rows if r.change_id not in seen]
        seen.update(r.change_id for r in rows)
        store.apply(spark.createDataFrame(fresh, changes.schema).dropDuplicates(["change_id"]), batch_id)
        if batch_id == 1:
            before = sorted(store.read().collect(), key=str)
            assert store.compact() == 2
            assert sorted(store.read().collect(), key=str) == before
            assert sorted(store.read(upto=0).collect(), key=str) != before or not parts[1]
    expected = feed_ops.apply_changes(feed_ops.start_state(read_snapshot(spark, sf0001)), feed_ops.dedup_change_feed(changes))
    assert sorted(store.read().collect(), key=str) == sorted(expected.select(*store.read().columns).collect(), key=str)


def test_late_changes_fold_in_their_place(spark, scratch):
    import datetime as dt

    from retentio.sources.state import StateStore

    def at(day: int) -> dt.datetime:
        return dt.datetime(2026, 1, day, tzinfo=dt.timezone.utc)

    # Made-up snapshot and feed for the test.
    start = spark.createDataFrame(
        [("sub_a", at(1), None, "monthly", at(1)), ("sub_b", at(1), None, "annual", at(1))],
        "subscription_id string, subscription_started timestamp, cancel_time timestamp, "
        "subscription_plan_type string, row_updated_at timestamp",
    )
    schema = (
        "change_id bigint, subscription_id string, account_id bigint, change_type string, effective_at timestamp, "
        "recorded_at timestamp, plan_type string, cancel_time timestamp, source string"
    )
    batches = [
        [(1, "sub_a", 1, "plan_change", at(5), at(5), "annual", None, "app"),
         (2, "sub_b", 2, "delete", at(6), at(6), None, None, "app")],
        [(3, "sub_a", 1, "cancel", at(9), at(9), None, at(20), "app"),
         (4, "sub_c", 3, "create", at(3), at(10), "weekly", None, "app")],
        # Late: a create of sub_b before its delete, and a plan change of sub_a before its cancel.
        [(5, "sub_b", 2, "create", at(2), at(11), "monthly", None, "billing"),
         (6, "sub_a", 1, "plan_change", at(7), at(12), "family_annual", None, "billing")],
        [(7, "sub_a", 1, "reactivate", at(15), at(15), None, None, "app")],
    ]
    store = StateStore(spark, f"{scratch}/late_store")
    store.initialize(start)
    for batch_id, rows in enumerate(batches):
        store.apply(spark.createDataFrame(rows, schema), batch_id)
        if batch_id == 1:
            store.compact()
    everything = spark.createDataFrame([r for rows in batches for r in rows], schema)
    expected = feed_ops.apply_changes(feed_ops.start_state(start), everything)
    got = sorted(tuple(r) for r in store.read().collect())
    assert got == sorted(tuple(r) for r in expected.select(*store.read().columns).collect())
    ids = {r[0]: r for r in got}
    assert "sub_b" not in ids  # created late, but deleted after that create
    assert ids["sub_a"][3] == "family_annual" and ids["sub_a"][2] is None and ids["sub_a"][4] == 7


def test_each_batch_of_changes_is_read_once_to_fold_it_in(spark, sf0001, feed_parts, scratch, monkeypatch):
    from retentio.sources.state import StateStore

    changes, parts, _ = feed_parts
    write, reads = StateStore.write, []

    def watching_write(self, df, kind):
        if kind == "updates":
            reads.append(df._jdf.queryExecution().optimizedPlan().toString().count("Relation ["))
        return write(self, df, kind)

    monkeypatch.setattr(StateStore, "write", watching_write)
    store = StateStore(spark, f"{scratch}/reads")
    store.initialize(feed_ops.start_state(read_snapshot(spark, sf0001)))
    for batch_id, rows in enumerate(parts[:2]):
        store.apply(spark.createDataFrame(rows, changes.schema).dropDuplicates(["change_id"]), batch_id)
    # The first batch reads its own changes; a later one also the start state and the earlier log, for late ids.
    assert reads == [1, 3]


def test_changes_that_do_not_apply_leave_the_row_and_its_last_change(spark, scratch):
    import datetime as dt

    from retentio.sources.state import StateStore

    def at(day: int) -> dt.datetime:
        return dt.datetime(2026, 1, day)

    # Made-up snapshot and feed for the test: null ids, types and times, an unknown type, an unknown subscription.
    start = spark.createDataFrame(
        [("sub_a", at(1), None, None), ("sub_b", None, None, "annual"), ("sub_c", at(1), at(2), "weekly")],
        "subscription_id string, subscription_started timestamp, cancel_time timestamp, subscription_plan_type string",
    )
    batches = [
        [(1, "sub_a", None, "plan_change", at(5), at(5), "annual", None, None),
         (2, None, None, "create", at(5), at(5), "annual", None, None),
         (3, "sub_b", None, None, at(5), at(5), "weekly", None, None),
         (4, "sub_d", None, "cancel", at(5), at(5), None, at(6), None),
         (5, "sub_c", None, "reactivate", None, at(5), None, None, None)],
        [(6, "sub_a", None, "pause", at(7), at(7), "monthly", None, None),
         (7, None, None, "delete", at(7), at(7), None, None, None),
         (8, "sub_b", None, "delete", at(7), at(7), None, None, None),
         (9, "sub_c", None, "plan_change", None, at(7), None, None, None)],
    ]
    store = StateStore(spark, f"{scratch}/odd_changes")
    store.initialize(start)
    for batch_id, rows in enumerate(batches):
        store.apply(spark.createDataFrame(rows, streams.CHANGE_SCHEMA), batch_id)
    store.apply(spark.createDataFrame([], streams.CHANGE_SCHEMA), 2)
    assert sorted(tuple(r) for r in store.read().collect()) == [
        ("sub_a", at(1), None, "annual", 1),
        ("sub_c", at(1), None, None, 9),
    ]


class Stopped(Exception):
    """Stands for a job that is killed."""


@pytest.mark.parametrize("step", range(1, 5))
def test_incremental_waterfall_survives_a_stop_after_any_write(spark, sf0001, scratch, monkeypatch, step):
    from retentio.operators import waterfall
    from retentio.plans.feed import IncrementalWaterfall
    from retentio.sources.state import StateStore

    changes, snapshot = read_changes(spark, sf0001), read_snapshot(spark, sf0001)
    name = f"stopped_{step}"

    def job() -> IncrementalWaterfall:
        return IncrementalWaterfall(spark, prefix=name, as_of=DEFAULT_AS_OF, folder=f"{scratch}/{name}")

    write, commit, left = StateStore.write, StateStore.commit, [step]

    def stopping_write(self, df, kind):
        done = write(self, df, kind)
        left[0] -= 1
        if left[0] == 0:
            raise Stopped
        return done

    def stopping_commit(self, batch_id, parts):
        left[0] -= 1
        if left[0] == 0:
            raise Stopped
        commit(self, batch_id, parts)

    job().initialize(snapshot)
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(StateStore, "write", stopping_write)
        patch.setattr(StateStore, "commit", stopping_commit)
        job().apply(changes)
    again = job()
    again.initialize(snapshot)
    again.apply(changes)
    state = feed_ops.apply_changes(feed_ops.start_state(snapshot), feed_ops.dedup_change_feed(changes))
    expected = waterfall.waterfall_long(cleaning.clean_subscriptions(state, DEFAULT_AS_OF), DEFAULT_AS_OF)
    assert sorted(again.result().collect()) == sorted(expected.collect())


def test_incremental_waterfall_reads_the_state_once_for_each_batch(spark, sf0001, feed_parts, scratch, monkeypatch):
    from retentio.plans.feed import IncrementalWaterfall
    from retentio.sources.state import StateStore

    changes, parts, _ = feed_parts
    job = IncrementalWaterfall(spark, prefix="read_once", as_of=DEFAULT_AS_OF, folder=f"{scratch}/read_once")
    job.initialize(read_snapshot(spark, sf0001))
    merged, batches = StateStore._merged, []

    def watching_merged(self, *args, **options):
        batches.append(self.next_batch_id())
        return merged(self, *args, **options)

    monkeypatch.setattr(StateStore, "_merged", watching_merged)
    for rows in (parts[0], parts[1], parts[0]):  # the last one only repeats the first
        job.apply(spark.createDataFrame(rows, changes.schema))
    assert batches == [0, 1]


def test_start_state_survives_a_stop_and_a_batch_its_replay(spark, sf0001, scratch):
    from retentio.sources.state import StateStore

    snapshot = feed_ops.start_state(read_snapshot(spark, sf0001))
    store = StateStore(spark, f"{scratch}/partial")
    store.write(snapshot.limit(100), "base")  # stopped before its commit
    store.initialize(snapshot)
    assert store.read().count() == snapshot.count()
    changes = feed_ops.dedup_change_feed(read_changes(spark, sf0001))
    store.apply(changes, 0)
    once = sorted(store.read().collect(), key=str)
    store.apply(changes, 0)
    assert sorted(store.read().collect(), key=str) == once


def test_ids_seen_are_kept_by_rocksdb_and_survive_a_restart(spark, feed_parts, scratch):
    changes, parts, source = feed_parts
    own = spark.conf.get(streams.STATE_STORE_SETTING)
    for i, rows in enumerate((parts[0], parts[0] + parts[1])):  # the second delivery repeats the first
        _deliver(spark, changes.schema, rows, source, i)
        streams.ingest_changes(streams.change_stream(spark, source), f"{scratch}/table", f"{scratch}/ckpt")
    assert streams.read_ingested(spark, f"{scratch}/table").count() == feed_ops.dedup_change_feed(spark.createDataFrame(parts[0] + parts[1], changes.schema)).count()
    stored = glob.glob(f"{scratch}/ckpt/state/0/*/*")
    assert any(path.endswith(".zip") for path in stored) and not any(path.endswith(".delta") for path in stored)
    assert spark.conf.get(streams.STATE_STORE_SETTING) == own


@pytest.fixture
def feed_in_part_files(spark, scratch):
    """A snapshot folder whose change feed is a folder of part files, as Spark writes tables; made-up rows."""
    from retentio.sources.tables import CHANGES, table_path

    feed = spark.range(60).select(
        F.col("id").alias("change_id"),
        F.format_string("sub_%d", F.col("id") % 20).alias("subscription_id"),
        (F.col("id") % 3).alias("account_id"),
        F.when(F.col("id") % 2 == 0, "create").otherwise("cancel").alias("change_type"),
        F.timestamp_seconds(1_760_000_000 + F.col("id") * 7_200).alias("effective_at"),
        F.timestamp_seconds(1_760_000_000 + F.col("id") * 10_800).alias("recorded_at"),
        F.when(F.col("id") % 4 == 0, "annual").alias("plan_type"),
        F.lit(None).cast("timestamp").alias("cancel_time"),
        F.lit("app").alias("source"),
    )
    feed.union(feed.where("change_id < 10")).repartition(3).write.parquet(table_path(scratch, CHANGES))
    return scratch, feed


def test_account_counts_and_ingest_read_a_feed_in_part_files(spark, feed_in_part_files):
    from retentio.plans.streams import stream_account_daily_changes, stream_change_ingest

    folder, feed = feed_in_part_files
    expected = feed.groupBy("account_id", F.to_date("effective_at")).agg(F.count("*"), F.count_if(F.col("change_type") == "cancel"))
    assert sorted(stream_account_daily_changes(spark, folder).collect()) == sorted(expected.collect())
    assert sorted(stream_change_ingest(spark, folder).collect(), key=str) == sorted(feed.collect(), key=str)


def test_arrivals_by_hour_read_a_feed_in_part_files(spark, feed_in_part_files):
    from retentio.plans.streams import stream_arrivals_by_hour

    folder, feed = feed_in_part_files
    late = F.col("recorded_at") > F.col("effective_at") + F.expr("INTERVAL 24 HOURS")
    expected = feed.groupBy(F.date_trunc("hour", "recorded_at"), "source").agg(F.count("*"), F.count_if(late))
    assert sorted(stream_arrivals_by_hour(spark, folder).collect()) == sorted(expected.collect())


def test_daily_change_counts_read_a_feed_in_part_files(spark, feed_in_part_files):
    from retentio.plans.streams import stream_daily_change_counts

    folder, feed = feed_in_part_files
    expected = feed.groupBy(F.to_date("effective_at"), "change_type").count()
    assert sorted(stream_daily_change_counts(spark, folder).collect()) == sorted(expected.collect())


def test_new_subscriptions_by_plan_read_a_feed_in_part_files(spark, feed_in_part_files):
    from retentio.plans.streams import stream_new_subscriptions_by_plan

    folder, feed = feed_in_part_files
    expected = feed.where("change_type = 'create'").groupBy(F.to_date("effective_at"), "plan_type").count()
    assert sorted(stream_new_subscriptions_by_plan(spark, folder).collect(), key=str) == sorted(expected.collect(), key=str)


def test_waterfall_stays_current_when_joins_shuffle_and_partitions_merge(spark, scratch):
    from retentio.operators import waterfall
    from retentio.plans.feed import IncrementalWaterfall

    # Made-up subscriptions and changes; the settings make small tables run as large ones do.
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    }
    own = {name: spark.conf.get(name, None) for name in settings}
    started = F.timestamp_seconds(1_700_000_000 + F.col("id") * 3_600)
    snapshot = spark.range(2000).select(
        F.format_string("sub_%05d", "id").alias("subscription_id"),
        started.alias("subscription_started"),
        F.lit(None).cast("timestamp").alias("cancel_time"),
        F.lit("monthly").alias("subscription_plan_type"),
        started.alias("row_updated_at"),
    )
    kinds = F.array(*[F.lit(t) for t in feed_ops.KNOWN_TYPES])
    changes = spark.range(3000).select(
        F.col("id").alias("change_id"),
        F.format_string("sub_%05d", F.col("id") * 7 % 2500).alias("subscription_id"),
        F.lit(1).cast("bigint").alias("account_id"),
        F.get(kinds, (F.col("id") % 5).cast("int")).alias("change_type"),
        F.timestamp_seconds(1_720_000_000 + F.col("id") * 7_919 % 100_000).alias("effective_at"),
        F.timestamp_seconds(1_720_200_000 + F.col("id")).alias("recorded_at"),
        F.lit("annual").alias("plan_type"),
        F.timestamp_seconds(1_740_000_000 + F.col("id")).alias("cancel_time"),
        F.lit("app").alias("source"),
    )
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        job = IncrementalWaterfall(spark, prefix="merged_partitions", as_of=DEFAULT_AS_OF, folder=f"{scratch}/merged")
        job.initialize(snapshot)
        job.apply(changes)
        got = sorted(job.result().collect())
    finally:
        for name, value in own.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    state = feed_ops.apply_changes(feed_ops.start_state(snapshot), changes)
    expected = waterfall.waterfall_long(cleaning.clean_subscriptions(state, DEFAULT_AS_OF), DEFAULT_AS_OF)
    assert got == sorted(expected.collect())
