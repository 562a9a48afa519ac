"""The change-feed replay against a plain-Python fold over the same rows."""

from __future__ import annotations

import datetime as dt

import pytest

from retentio.operators import changes as feed_ops
from retentio.plans.feed import IncrementalWaterfall
from retentio.operators import cleaning, waterfall
from retentio.sources.tables import read_changes, read_snapshot

UTC = dt.timezone.utc


def _latest_start_state(snapshot_rows):
    best = {}
    for r in snapshot_rows:
        if r.subscription_id is None:
            continue
        key = (
            r.row_updated_at,
            r.cancel_time is None,
            r.cancel_time or dt.datetime.min.replace(tzinfo=UTC),
            r.subscription_plan_type is None,
            (r.subscription_plan_type or "").encode("utf-8"),
            r.subscription_started is not None,
            r.subscription_started or dt.datetime.min.replace(tzinfo=UTC),
        )
        cur = best.get(r.subscription_id)
        if cur is None or key > cur[0]:
            best[r.subscription_id] = (key, r)
    return {sid: {"start": r.subscription_started, "cancel": r.cancel_time, "plan": r.subscription_plan_type} for sid, (_, r) in best.items()}


def brute_force_replay(snapshot_rows, change_rows):
    """Final state, applied plan transitions and history, folding changes one by one."""
    state = _latest_start_state(snapshot_rows)
    start_state = {k: dict(v) for k, v in state.items()}
    last_applied: dict[str, int] = {}
    transitions: dict[tuple, int] = {}
    versions: dict[str, int] = {k: 1 for k in state}
    changes = {}
    for c in change_rows:
        changes[c.change_id] = c
    for c in sorted(changes.values(), key=lambda c: (c.effective_at, c.change_id)):
        sid, t = c.subscription_id, c.change_type
        exists = sid in state
        applied = False
        if t == "create":
            state[sid] = {"start": c.effective_at, "cancel": None, "plan": c.plan_type}
            applied = True
        elif exists and t == "cancel":
            state[sid]["cancel"] = c.cancel_time
            applied = True
        elif exists and t == "reactivate":
            state[sid]["cancel"] = None
            applied = True
        elif exists and t == "plan_change":
            key = (state[sid]["plan"], c.plan_type)
            transitions[key] = transitions.get(key, 0) + 1
            state[sid]["plan"] = c.plan_type
            applied = True
        elif exists and t == "delete":
            del state[sid]
            applied = True
        if applied:
            last_applied[sid] = c.change_id
            versions[sid] = versions.get(sid, 0) + 1
    return start_state, state, last_applied, transitions, versions


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def feed_inputs(request, spark, data_root):
    folder = f"{data_root}/{request.param}"
    snapshot = read_snapshot(spark, folder)
    changes = read_changes(spark, folder)
    expected = brute_force_replay(snapshot.collect(), changes.collect())
    return folder, snapshot, changes, expected


def test_dedup_is_idempotent(feed_inputs):
    _, _, changes, _ = feed_inputs
    once = feed_ops.dedup_change_feed(changes)
    assert once.count() == changes.select("change_id").distinct().count()
    assert sorted(feed_ops.dedup_change_feed(once).collect()) == sorted(once.collect())


def test_apply_changes_matches_fold(feed_inputs):
    _, snapshot, changes, (_, final, last_applied, _, _) = feed_inputs
    got = feed_ops.apply_changes(feed_ops.start_state(snapshot), feed_ops.dedup_change_feed(changes)).collect()
    assert len(got) == len(final)
    for r in got:
        want = final[r.subscription_id]
        assert (r.subscription_started, r.cancel_time, r.subscription_plan_type) == (want["start"], want["cancel"], want["plan"])
        assert r.last_change_id == last_applied.get(r.subscription_id)


def test_transitions_and_versions_match_fold(feed_inputs):
    _, snapshot, changes, (_, _, _, transitions, versions) = feed_inputs
    state, feed = feed_ops.start_state(snapshot), feed_ops.dedup_change_feed(changes)
    got = {(r.from_plan, r.to_plan): r.transitions for r in feed_ops.plan_transition_matrix(state, feed).collect()}
    assert got == transitions
    history = feed_ops.subscription_history_versions(state, feed).collect()
    counts: dict[str, int] = {}
    for r in history:
        counts[r.subscription_id] = max(counts.get(r.subscription_id, 0), r.version)
    assert counts == versions
    by_id: dict[str, list] = {}
    for r in history:
        by_id.setdefault(r.subscription_id, []).append(r)
    for rows in by_id.values():
        rows.sort(key=lambda r: r.version)
        for a, b in zip(rows, rows[1:]):
            assert a.valid_to == b.valid_from
        assert rows[-1].valid_to is None


def test_diff_matches_fold(feed_inputs):
    _, snapshot, changes, (start, final, _, _, _) = feed_inputs
    got = {r.subscription_id: r.diff_kind for r in feed_ops.snapshot_vs_feed_diff(feed_ops.start_state(snapshot), feed_ops.dedup_change_feed(changes)).collect()}
    want = {}
    for sid in set(start) | set(final):
        if sid not in start:
            want[sid] = "added"
        elif sid not in final:
            want[sid] = "removed"
        elif start[sid] != final[sid]:
            want[sid] = "changed"
    assert got == want


def test_incremental_waterfall_equals_full_recompute(spark, feed_inputs):
    folder, snapshot, changes, _ = feed_inputs
    as_of = dt.datetime(2026, 10, 1, 12, tzinfo=UTC)
    job = IncrementalWaterfall(
        spark, "incremental_test", prefix=f"t_{abs(hash(folder)) % 10_000}", as_of=as_of, compact_every=2
    )
    job.initialize(snapshot)
    ordered = changes.orderBy("recorded_at").collect()
    third = len(ordered) // 3
    schema = changes.schema
    for part in (ordered[:third], ordered[third:], ordered[: third // 2]):  # the last batch is all redeliveries
        job.apply(spark.createDataFrame(part, schema))
    state = feed_ops.apply_changes(feed_ops.start_state(snapshot), feed_ops.dedup_change_feed(changes))
    full = waterfall.waterfall_long(cleaning.clean_subscriptions(state, as_of), as_of)
    assert job.result().collect() == full.collect()
