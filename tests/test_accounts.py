"""Per-account reports against brute-force computations over the same rows."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from retentio.operators import accounts
from retentio.sources.tables import read_snapshot

UTC = dt.timezone.utc
AS_OF = dt.datetime(2026, 10, 1, 12, tzinfo=UTC)
# Collected timestamps come back as naive UTC datetimes (the test processes run in UTC).
AS_OF_NAIVE = AS_OF.replace(tzinfo=None)


def _cleaned(rows):
    return [
        r
        for r in rows
        if r.subscription_started is not None
        and r.subscription_started <= AS_OF_NAIVE
        and (r.cancel_time is None or r.cancel_time >= r.subscription_started)
    ]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def snapshot(request, spark, data_root):
    df = read_snapshot(spark, f"{data_root}/{request.param}")
    return df, df.collect()


def test_concurrent_peak_matches_sweep(snapshot):
    df, rows = snapshot
    by_account = defaultdict(list)
    for r in _cleaned(rows):
        if r.account_id is not None:
            by_account[r.account_id].append(r)
    expected = {}
    for account, subs in by_account.items():
        deltas = defaultdict(int)
        for r in subs:
            if r.cancel_time is not None and r.cancel_time == r.subscription_started:
                continue
            deltas[r.subscription_started] += 1
            if r.cancel_time is not None:
                deltas[r.cancel_time] -= 1
        level, peak, peak_at = 0, 0, None
        for t in sorted(deltas):
            level += deltas[t]
            if level > peak:
                peak, peak_at = level, t
        expected[account] = (peak, peak_at)
    got = {r.account_id: (r.peak_active, r.peak_at) for r in accounts.account_concurrent_peak(df, AS_OF).collect()}
    assert got == expected


def test_resubscriptions_match_pairwise_check(snapshot):
    df, rows = snapshot
    by_account = defaultdict(list)
    for i, r in enumerate(_cleaned(rows)):
        if r.account_id is not None:
            by_account[r.account_id].append((i, r))
    window = dt.timedelta(days=90)
    expected = {}
    for account, subs in by_account.items():
        n = sum(
            1
            for i, r in subs
            if any(
                j != i and p.cancel_time is not None and p.cancel_time <= r.subscription_started <= p.cancel_time + window
                for j, p in subs
            )
        )
        if n:
            expected[account] = n
    got = {r.account_id: r.resubscriptions for r in accounts.account_resubscriptions(df, AS_OF).collect()}
    assert got == expected


def test_heavy_accounts_bounds(snapshot):
    df, rows = snapshot
    total = len(rows)
    counts = defaultdict(int)
    for r in rows:
        if r.account_id is not None:
            counts[r.account_id] += 1
    got = {r.account_id: r.estimated_rows for r in accounts.heavy_accounts(df).collect()}
    for account, n in counts.items():
        if n >= 0.01 * total:
            assert account in got
        if n < 0.005 * total:
            assert account not in got
    for account, est in got.items():
        assert abs(est - counts[account]) <= 0.001 * total
