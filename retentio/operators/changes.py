"""Replaying the billing change feed onto the subscription snapshot.

The feed is delivered at least once: a redelivery repeats a whole row, so one
row per ``change_id`` is the true feed.  Changes are applied per subscription id
in (``effective_at``, ``change_id``) order, whatever order they arrived in:

* ``create`` sets the start to ``effective_at``, the plan to ``plan_type`` and
  clears the cancellation; it also revives a deleted id;
* ``cancel`` sets the cancellation, ``reactivate`` clears it;
* ``plan_change`` sets the plan; ``delete`` removes the id;
* any other type, and any non-create change to an absent id, is not applied.

The fold is expressed with window functions over each id's changes, so it runs
in the JVM with no Python: whether an id exists before a change depends only on
the latest create or delete before it, and each field after a change is the
value of the latest applied change that sets it (a ``last(.., ignorenulls)``
over structs, so a NULL value that was set explicitly is kept).  Windows are
partitioned by subscription id, which spreads evenly; nothing is partitioned by
account.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retentio.functions.dates import month_start
from retentio.operators.cleaning import is_valid
from retentio.operators.quality import latest_rows
from retentio.session import as_of_date

ID = "subscription_id"
PLAN = "subscription_plan_type"

CREATE, CANCEL, PLAN_CHANGE, REACTIVATE, DELETE = "create", "cancel", "plan_change", "reactivate", "delete"
KNOWN_TYPES = (CREATE, CANCEL, PLAN_CHANGE, REACTIVATE, DELETE)

CHANGE_COLUMNS = (
    "change_id",
    "subscription_id",
    "account_id",
    "change_type",
    "effective_at",
    "recorded_at",
    "plan_type",
    "cancel_time",
    "source",
)


def dedup_change_feed(changes: DataFrame) -> DataFrame:
    """One row per ``change_id``; running it on its own output changes nothing."""
    return changes.dropDuplicates(["change_id"]).select(*CHANGE_COLUMNS)


def start_state(snapshot: DataFrame) -> DataFrame:
    """Per non-NULL snapshot id, its latest row: start, cancellation, plan, edit time."""
    return latest_rows(snapshot, ("subscription_started", "cancel_time", PLAN, "row_updated_at")).drop("versions")


def _last_set(value: Column, sets: Column, frame) -> Column:
    """The value of the latest row in ``frame`` where ``sets`` holds, even when that value is NULL."""
    return F.last(F.when(sets, F.struct(value.alias("v"))), ignorenulls=True).over(frame)


def replay(state: DataFrame, changes: DataFrame) -> DataFrame:
    """Every deduplicated change of the ids in ``changes``, with the state around it.

    Adds ``applied``, ``exists_after``, the fields after the change
    (``start_after``, ``cancel_after``, ``plan_after``), the plan just before it
    (``plan_before``) and ``in_snapshot``.  ``state`` is the start state, or one
    that earlier changes led to: its ``last_change_id`` is then added as ``last_change0``.
    """
    earlier = [F.col("last_change_id").alias("last_change0")] if "last_change_id" in state.columns else []
    init = state.select(
        ID,
        F.col("subscription_started").alias("start0"),
        F.col("cancel_time").alias("cancel0"),
        F.col(PLAN).alias("plan0"),
        *earlier,
        F.lit(True).alias("in_snapshot"),
    )
    ev = changes.select("change_id", ID, "change_type", "effective_at", "plan_type", F.col("cancel_time").alias("new_cancel"))
    rows = ev.join(init, ID, "left").withColumn("in_snapshot", F.coalesce(F.col("in_snapshot"), F.lit(False)))

    order = Window.partitionBy(ID).orderBy("effective_at", "change_id")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    upto = order.rowsBetween(Window.unboundedPreceding, 0)

    t = F.col("change_type")
    presence = F.when(t == CREATE, F.lit(True)).when(t == DELETE, F.lit(False))
    exists_before = F.coalesce(F.last(presence, ignorenulls=True).over(before), F.col("in_snapshot"))
    rows = rows.withColumn("exists_before", exists_before)
    applied = (t == CREATE) | (t.isin(CANCEL, PLAN_CHANGE, REACTIVATE, DELETE) & F.col("exists_before"))
    rows = rows.withColumn("applied", applied)

    a = F.col("applied")
    sets_start = a & (t == CREATE)
    sets_plan = a & t.isin(CREATE, PLAN_CHANGE)
    sets_cancel = a & t.isin(CREATE, CANCEL, REACTIVATE)
    cancel_value = F.when(t == CANCEL, F.col("new_cancel"))

    def field(value: Column, sets: Column, initial: str, frame) -> Column:
        got = _last_set(value, sets, frame)
        return F.when(got.isNotNull(), got["v"]).otherwise(F.col(initial))

    return rows.select(
        "*",
        F.coalesce(F.last(presence, ignorenulls=True).over(upto), F.col("in_snapshot")).alias("exists_after"),
        field(F.col("effective_at"), sets_start, "start0", upto).alias("start_after"),
        field(cancel_value, sets_cancel, "cancel0", upto).alias("cancel_after"),
        field(F.col("plan_type"), sets_plan, "plan0", upto).alias("plan_after"),
        field(F.col("plan_type"), sets_plan, "plan0", before).alias("plan_before"),
    )


def apply_changes(state: DataFrame, changes: DataFrame, changed_only: bool = False) -> DataFrame:
    """The state after all changes: one row per id present at the end.

    Columns: id, start, cancellation, plan and ``last_change_id`` (the last
    applied change; when none applied, that of ``state``, which a start state does
    not have).  ``changes`` must already be deduplicated.

    With ``changed_only`` there is one row for each id in ``changes`` and no other.
    Deleted ids are then kept, marked ``is_deleted`` and without values, and every row
    has the position (``last_effective_at``, ``last_logged_id``) of its id's latest change.
    """
    replayed = replay(state, changes)
    earlier = ["last_change0"] if "last_change0" in replayed.columns else []
    final = replayed.groupBy(ID).agg(
        F.max(
            F.struct(
                "effective_at",
                "change_id",
                F.col("exists_after").alias("exists"),
                F.col("start_after").alias("start"),
                F.col("cancel_after").alias("cancel"),
                F.col("plan_after").alias("plan"),
                *earlier,
            )
        ).alias("last"),
        F.max(F.when(F.col("applied"), F.struct("effective_at", "change_id"))).alias("last_applied"),
    )
    exists = F.col("last.exists")
    changed = final.select(
        ID,
        F.when(exists, F.col("last.start")).alias("subscription_started"),
        F.when(exists, F.col("last.cancel")).alias("cancel_time"),
        F.when(exists, F.col("last.plan")).alias(PLAN),
        F.when(exists, F.coalesce("last_applied.change_id", *[f"last.{c}" for c in earlier])).alias("last_change_id"),
        (~exists).alias("is_deleted"),
        F.col("last.effective_at").alias("last_effective_at"),
        F.col("last.change_id").alias("last_logged_id"),
    )
    if changed_only:
        return changed
    last_change = F.col("last_change_id") if earlier else F.lit(None).cast("bigint")
    untouched = state.join(changes.select(ID).distinct(), ID, "left_anti").select(
        ID, "subscription_started", "cancel_time", PLAN, last_change.alias("last_change_id")
    )
    return changed.where(~F.col("is_deleted")).select(*untouched.columns).unionByName(untouched)


def subscription_history_versions(state: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of every subscription with its validity interval.

    Version 1 of a snapshot id is its start-state row, valid from its edit time;
    each applied change adds the next version, valid from its effective time.  A
    delete adds a version with ``is_deleted`` and NULL fields.
    """
    replayed = replay(state, changes).where(F.col("applied"))
    from_changes = replayed.select(
        ID,
        F.col("effective_at").alias("valid_from"),
        F.col("change_id").alias("seq"),
        F.when(F.col("exists_after"), F.col("start_after")).alias("subscription_started"),
        F.when(F.col("exists_after"), F.col("cancel_after")).alias("cancel_time"),
        F.when(F.col("exists_after"), F.col("plan_after")).alias(PLAN),
        (~F.col("exists_after")).alias("is_deleted"),
    )
    initial = state.select(
        ID,
        F.col("row_updated_at").alias("valid_from"),
        F.lit(None).cast("bigint").alias("seq"),
        "subscription_started",
        "cancel_time",
        PLAN,
        F.lit(False).alias("is_deleted"),
    )
    versions = initial.unionByName(from_changes)
    # The start-state row always comes first, then applied changes in effective order.
    order = Window.partitionBy(ID).orderBy(F.col("seq").isNotNull(), F.col("valid_from"), F.col("seq"))
    numbered = versions.withColumn("version", F.row_number().over(order).cast("bigint")).withColumn(
        "valid_to", F.lead("valid_from").over(order)
    )
    return numbered.select(ID, "version", "valid_from", "valid_to", "subscription_started", "cancel_time", PLAN, "is_deleted")


def snapshot_vs_feed_diff(state: DataFrame, changes: DataFrame) -> DataFrame:
    """Ids added, removed or changed (start, cancellation or plan) by the feed."""
    end = apply_changes(state, changes)
    a = state.select(ID, F.struct("subscription_started", "cancel_time", PLAN).alias("before"))
    b = end.select(ID, F.struct("subscription_started", "cancel_time", PLAN).alias("after"))
    both = a.join(b, ID, "full")
    kind = (
        F.when(F.col("before").isNull(), F.lit("added"))
        .when(F.col("after").isNull(), F.lit("removed"))
        .when(~F.col("before").eqNullSafe(F.col("after")), F.lit("changed"))
    )
    return both.select(ID, kind.alias("diff_kind")).where(F.col("diff_kind").isNotNull())


GAINS = ("added", "reactivated", "moved_in")
LOSSES = ("deleted", "lapsed", "moved_out")


def retention_change_explained(state: DataFrame, changes: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Per cohort month and plan, the subscriptions retained before and after the changes, and why the number moved.

    A subscription is retained while it is valid and still active after the report date.
    A group gains those that are new (``added``), were there but not retained
    (``reactivated``) or were retained in another group (``moved_in``), and loses those
    that are gone, no longer retained or retained elsewhere.
    """
    active = F.col("cancel_time").isNull() | (F.to_date("cancel_time") > as_of_date(as_of))
    group = F.struct(month_start("subscription_started").alias("cohort_month"), F.col(PLAN).alias(PLAN))

    def sides(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(F.col(ID).alias(f"{name}_id"), F.when(is_valid(as_of) & active, group).alias(name))

    both = sides(state, "before").join(sides(apply_changes(state, changes), "after"), F.col("before_id") == F.col("after_id"), "full")
    before, after = F.col("before"), F.col("after")
    moved = before.isNotNull() & after.isNotNull() & (before != after)

    def counted(side: Column, **cases: Column) -> Column:
        """A row of counts for the group on one side."""
        names = ("retained_before", *GAINS, *LOSSES, "retained_after")
        return F.struct(side.alias("g"), *[F.coalesce(cases.get(n, F.lit(False)), F.lit(False)).cast("bigint").alias(n) for n in names])

    fresh, gone = F.col("before_id").isNull(), F.col("after_id").isNull()
    gains = counted(after, retained_after=F.lit(True), added=fresh, reactivated=~fresh & before.isNull(), moved_in=moved)
    losses = counted(before, retained_before=F.lit(True), deleted=gone, lapsed=~gone & after.isNull(), moved_out=moved)
    rows = both.select(F.inline(F.array(gains, losses))).where("g is not null")
    names = [c for c in rows.columns if c != "g"]
    return rows.groupBy("g").agg(*[F.sum(c).alias(c) for c in names]).select("g.*", *names)


def plan_transition_matrix(state: DataFrame, changes: DataFrame) -> DataFrame:
    """Applied plan changes counted per (plan before, plan after) pair of exact texts."""
    replayed = replay(state, changes)
    moves = replayed.where(F.col("applied") & (F.col("change_type") == PLAN_CHANGE))
    return moves.groupBy(F.col("plan_before").alias("from_plan"), F.col("plan_type").alias("to_plan")).agg(
        F.count(F.lit(1)).alias("transitions")
    )


def late_change_report(changes: DataFrame) -> DataFrame:
    """Per (effective date, change type): changes, those over a day late, and the worst delay."""
    feed = dedup_change_feed(changes)
    delay_us = F.unix_micros("recorded_at") - F.unix_micros("effective_at")
    grouped = feed.groupBy(F.to_date("effective_at").alias("effective_date"), "change_type").agg(
        F.count(F.lit(1)).alias("changes"),
        F.count_if(delay_us > F.lit(86_400 * 1_000_000)).alias("late_changes"),
        F.max(delay_us).alias("max_delay_us"),
    )
    return grouped.select(
        "effective_date",
        "change_type",
        "changes",
        "late_changes",
        F.floor(F.col("max_delay_us") / F.lit(1_000_000)).cast("bigint").alias("max_delay_seconds"),
    )


VALIDATION_REASONS = (
    "redelivered",
    "unknown_type",
    "missing_plan",
    "missing_cancel_time",
    "recorded_before_effective",
    "unknown_subscription",
)


def flag_changes(changes: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Deduplicated changes with the array of problems each one has."""
    feed = dedup_change_feed(changes)
    known_ids = (
        snapshot.where(F.col(ID).isNotNull())
        .select(ID)
        .unionByName(feed.where(F.col("change_type") == CREATE).select(ID))
        .distinct()
        .withColumn("known", F.lit(True))
    )
    t = F.col("change_type")
    flagged = feed.join(known_ids, ID, "left")
    reasons = F.array_compact(
        F.array(
            F.when(~t.isin(*KNOWN_TYPES), F.lit("unknown_type")),
            F.when(t.isin(CREATE, PLAN_CHANGE) & F.col("plan_type").isNull(), F.lit("missing_plan")),
            F.when((t == CANCEL) & F.col("cancel_time").isNull(), F.lit("missing_cancel_time")),
            F.when(F.col("recorded_at") < F.col("effective_at"), F.lit("recorded_before_effective")),
            F.when((t != CREATE) & F.col("known").isNull(), F.lit("unknown_subscription")),
        )
    )
    return flagged.withColumn("reasons", reasons).drop("known")


def change_feed_validation(flagged: DataFrame, changes: DataFrame) -> DataFrame:
    """Problem counts per reason, all six present: redeliveries plus per-change problems."""
    per_reason = flagged.select(F.explode("reasons").alias("reason")).groupBy("reason").agg(
        F.count(F.lit(1)).alias("changes")
    )
    redelivered = changes.agg(
        F.lit("redelivered").alias("reason"), (F.count(F.lit(1)) - F.count_distinct("change_id")).alias("changes")
    )
    all_reasons = changes.sparkSession.createDataFrame([(r,) for r in VALIDATION_REASONS], "reason string")
    counts = per_reason.unionByName(redelivered)
    return all_reasons.join(counts, "reason", "left").select(
        "reason", F.coalesce(F.col("changes"), F.lit(0)).cast("bigint").alias("changes")
    )
