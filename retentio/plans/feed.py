"""Jobs over the billing change feed: deduplication, replay, history and checks.

Tables written by these jobs go to the ``database`` given.  The state is upserted by
subscription, the history only ever appended to (see :mod:`retentio.sources.keyed`), and
the others are replaced as a whole (:mod:`retentio.sources.catalog`), so reruns with the
same inputs leave all of them unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retentio.operators import changes as feed_ops
from retentio.operators import cleaning, waterfall
from retentio.operators.joins import measured_lookup
from retentio.operators.tenure import tenure_histogram
from retentio.session import DEFAULT_AS_OF, fresh_folder, use_utc
from retentio.sources.catalog import DEFAULT_DATABASE, replace_table
from retentio.sources.keyed import AppendedTable, UpsertedTable
from retentio.sources.state import START, StateStore
from retentio.sources.tables import read_changes, read_snapshot

CHANGES_TABLE = "subscription_changes_dedup"
STATE_TABLE = "subscription_state"
HISTORY_TABLE = "subscription_history"
FEED_QUARANTINE_TABLE = "change_quarantine"


def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    use_utc(spark)
    state = feed_ops.start_state(read_snapshot(spark, folder))
    changes = feed_ops.dedup_change_feed(read_changes(spark, folder))
    return state, changes


def dedup_change_feed(spark: SparkSession, folder: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Write the feed with redeliveries removed and return that table."""
    use_utc(spark)
    return replace_table(feed_ops.dedup_change_feed(read_changes(spark, folder)), database, CHANGES_TABLE)


def apply_changes_to_snapshot(spark: SparkSession, folder: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Replay the feed onto the deduplicated snapshot and upsert the state table with the result."""
    state, changes = _inputs(spark, folder)
    return UpsertedTable(spark, database, STATE_TABLE, [feed_ops.ID]).synchronize(feed_ops.apply_changes(state, changes))


def subscription_history_versions(spark: SparkSession, folder: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Append the new versions of every subscription to the history and return it with validity intervals.

    A stored version is never rewritten.  So the table does not hold when a version ends,
    which the next one decides; and where a late change alters later versions, these are
    appended anew and supersede the earlier ones.
    """
    state, changes = _inputs(spark, folder)
    versions = feed_ops.subscription_history_versions(state, changes).drop("valid_to")
    history = AppendedTable(spark, database, HISTORY_TABLE, [feed_ops.ID, "version"]).synchronize(versions)
    following = F.lead("valid_from").over(Window.partitionBy(feed_ops.ID).orderBy("version"))
    columns = history.columns
    return history.withColumn("valid_to", following).select(*columns[:3], "valid_to", *columns[3:])


def snapshot_vs_feed_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Subscriptions the change feed added, removed or changed relative to the snapshot."""
    state, changes = _inputs(spark, folder)
    return feed_ops.snapshot_vs_feed_diff(state, changes)


def retention_change_explained(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Which cohorts and plans gained or lost retained subscriptions through the feed, and by what kind of change."""
    state, changes = _inputs(spark, folder)
    return feed_ops.retention_change_explained(state, changes, as_of)


def plan_transition_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Applied plan changes counted per pair of plan texts."""
    state, changes = _inputs(spark, folder)
    return feed_ops.plan_transition_matrix(state, changes)


def late_change_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per day and change type, changes arriving more than a day late and the worst delay."""
    use_utc(spark)
    return feed_ops.late_change_report(read_changes(spark, folder))


def change_feed_validation(spark: SparkSession, folder: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Problem counts by reason; the offending changes go to a quarantine table with their reasons."""
    use_utc(spark)
    raw = read_changes(spark, folder)
    flagged = feed_ops.flag_changes(raw, read_snapshot(spark, folder))
    replace_table(flagged.where(F.size("reasons") > 0), database, FEED_QUARANTINE_TABLE)
    return feed_ops.change_feed_validation(spark.table(f"{database}.{FEED_QUARANTINE_TABLE}"), raw)


def approx_distinct_subscriptions_by_month(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Distinct subscription ids per month of effect, estimated with HyperLogLog++."""
    use_utc(spark)
    return (
        read_changes(spark, folder)
        .groupBy(F.trunc(F.to_date("effective_at"), "month").alias("month"))
        .agg(F.approx_count_distinct("subscription_id", rsd).cast("double").alias("distinct_subscriptions"))
    )


class IncrementalWaterfall:
    """A 63-month waterfall kept current as change batches arrive.

    The subscription state lives in a :class:`~retentio.sources.state.StateStore`
    (start rows plus per-batch updates of the ids each batch touched).  The
    waterfall is kept as the (cohort, capped tenure) histogram it derives from,
    plus its rows.  Each batch

    1. drops changes already logged (redeliveries, also across batches),
    2. replays, for the ids it touches only, their start state and every logged
       change in effective order, so a late change lands in its proper place,
    3. subtracts those ids' old rows from the histogram and adds their new ones,
    4. publishes the waterfall of that histogram, and only then
    5. commits the log, the state and the histogram together.

    A run that stops before the last step leaves the committed state as it was, so
    the next run folds the same changes in again and loses or repeats none.  To go
    on with earlier state, pass its ``folder``.  The histogram holds at most 63 rows
    per cohort, and every ``compact_every`` batches the state's updates are folded
    into a new base.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: str = DEFAULT_DATABASE,
        prefix: str = "incremental",
        as_of=DEFAULT_AS_OF,
        folder: str | None = None,
        compact_every: int = 50,
    ):
        self.spark = use_utc(spark)
        self.compact_every = compact_every
        self.database = database
        self.as_of = as_of
        self.store = StateStore(spark, folder or fresh_folder(spark, f"state/{prefix}"))
        self.waterfall_table = f"{prefix}_waterfall"

    def _histogram(self, state: DataFrame) -> DataFrame:
        cleaned = cleaning.clean_subscriptions(state, self.as_of)
        return tenure_histogram(cleaned, self.as_of, cap=waterfall.HORIZON)

    def initialize(self, snapshot: DataFrame) -> None:
        """Start from the deduplicated snapshot with an empty change log."""
        self.store.initialize(feed_ops.start_state(snapshot))
        if not self.store.committed("histogram"):
            self.store.commit(START, {"histogram": self.store.write(self._histogram(self.store.read(START)), "histogram")})
        self._publish(self._committed_histogram())

    def _committed_histogram(self) -> DataFrame:
        versions = self.store.committed("histogram")
        return self.spark.read.parquet(versions[max(versions)])

    def _publish(self, hist: DataFrame) -> None:
        replace_table(waterfall.waterfall_from_histogram(hist), self.database, self.waterfall_table)

    def apply(self, batch: DataFrame) -> None:
        """Fold one batch of (possibly redelivered, possibly late) changes in."""
        new = feed_ops.dedup_change_feed(batch)
        logged = self.store.logged_ids()
        if logged is not None:
            new = new.join(logged, "change_id", "left_anti")
        log = self.store.log(new)
        new = self.store.written(log)
        if new.isEmpty():
            return
        batch_id = self.store.next_batch_id()
        touched = measured_lookup(new.select(feed_ops.ID).distinct())
        current = self.store.rows_of(touched, upto=batch_id - 1)
        parts = self.store.prepare(log, current, batch_id)
        before = self._histogram(current.where("not is_deleted"))
        after = self._histogram(self.store.written(parts["updates"]).where("not is_deleted"))
        hist = (
            self._committed_histogram()
            .unionByName(after)
            .unionByName(before.withColumn("subscriptions", -F.col("subscriptions")))
            .groupBy("cohort_month", "total_active_months")
            .agg(F.sum("subscriptions").alias("subscriptions"))
            .where(F.col("subscriptions") != 0)
        )
        parts["histogram"] = self.store.write(hist, "histogram")
        self._publish(self.store.written(parts["histogram"]))
        self.store.commit(batch_id, parts)
        if (batch_id + 1) % self.compact_every == 0:
            self.store.compact()

    def result(self) -> DataFrame:
        return self.spark.table(f"{self.database}.{self.waterfall_table}").orderBy(waterfall.LABEL, "month")


def incremental_waterfall_refresh(
    spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, database: str = DEFAULT_DATABASE
) -> DataFrame:
    """Keep the waterfall current while the feed arrives in two halves, by arrival time."""
    use_utc(spark)
    changes = read_changes(spark, folder)
    job = IncrementalWaterfall(spark, database, as_of=as_of)
    job.initialize(read_snapshot(spark, folder))
    middle = changes.agg(F.percentile_approx(F.unix_micros("recorded_at"), 0.5).alias("m")).first()["m"]
    if middle is None:
        return job.result()
    job.apply(changes.where(F.unix_micros("recorded_at") <= F.lit(middle)))
    job.apply(changes.where(F.unix_micros("recorded_at") > F.lit(middle)))
    return job.result()



# Reference SQL (DuckDB dialect) over the source tables registered as views under their names.

DEDUP_CHANGE_FEED_SQL = """
SELECT change_id, subscription_id, account_id, change_type, effective_at, recorded_at, plan_type, cancel_time, source
FROM (SELECT *, row_number() OVER (PARTITION BY change_id) AS rn FROM subscription_changes) c
WHERE rn = 1"""

LATE_CHANGE_REPORT_SQL = f"""
WITH d AS ({DEDUP_CHANGE_FEED_SQL}),
x AS (SELECT *, epoch_us(recorded_at) - epoch_us(effective_at) AS delay_us FROM d)
SELECT CAST(effective_at AT TIME ZONE 'UTC' AS DATE) AS effective_date, change_type,
       COUNT(*) AS changes,
       COUNT(*) FILTER (WHERE delay_us > 86400000000) AS late_changes,
       CAST(floor(MAX(delay_us) / 1000000) AS BIGINT) AS max_delay_seconds
FROM x GROUP BY 1, 2"""

CHANGE_FEED_VALIDATION_SQL = f"""
WITH d AS ({DEDUP_CHANGE_FEED_SQL}),
known AS (
  SELECT subscription_id FROM subscription_snapshot WHERE subscription_id IS NOT NULL
  UNION SELECT subscription_id FROM d WHERE change_type = 'create'),
flags AS (
  SELECT d.*,
         change_type NOT IN ('create', 'cancel', 'plan_change', 'reactivate', 'delete') AS unknown_type,
         change_type IN ('create', 'plan_change') AND plan_type IS NULL AS missing_plan,
         change_type = 'cancel' AND cancel_time IS NULL AS missing_cancel_time,
         recorded_at < effective_at AS recorded_before_effective,
         change_type <> 'create' AND d.subscription_id NOT IN (SELECT subscription_id FROM known) AS unknown_subscription
  FROM d)
SELECT 'redelivered' AS reason, (SELECT COUNT(*) - COUNT(DISTINCT change_id) FROM subscription_changes) AS changes
UNION ALL SELECT 'unknown_type', COUNT(*) FILTER (WHERE unknown_type) FROM flags
UNION ALL SELECT 'missing_plan', COUNT(*) FILTER (WHERE missing_plan) FROM flags
UNION ALL SELECT 'missing_cancel_time', COUNT(*) FILTER (WHERE missing_cancel_time) FROM flags
UNION ALL SELECT 'recorded_before_effective', COUNT(*) FILTER (WHERE recorded_before_effective) FROM flags
UNION ALL SELECT 'unknown_subscription', COUNT(*) FILTER (WHERE unknown_subscription) FROM flags"""

_START_STATE_SQL = """
SELECT subscription_id, subscription_started AS start0, cancel_time AS cancel0,
       subscription_plan_type AS plan0, row_updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY subscription_id
                                   ORDER BY row_updated_at DESC, cancel_time DESC NULLS FIRST,
                                            subscription_plan_type DESC NULLS FIRST,
                                            subscription_started DESC NULLS LAST) AS rn
      FROM subscription_snapshot WHERE subscription_id IS NOT NULL) x
WHERE rn = 1"""

_REPLAY_SQL = f"""
WITH ch AS ({DEDUP_CHANGE_FEED_SQL}),
st AS ({_START_STATE_SQL}),
ev AS (
  SELECT ch.*, st.start0, st.cancel0, st.plan0, st.subscription_id IS NOT NULL AS in_snapshot
  FROM ch LEFT JOIN st ON ch.subscription_id = st.subscription_id),
b AS (
  SELECT *, coalesce(last_value(CASE WHEN change_type = 'create' THEN TRUE WHEN change_type = 'delete' THEN FALSE END
                                IGNORE NULLS) OVER (PARTITION BY subscription_id ORDER BY effective_at, change_id
                                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                     in_snapshot) AS exists_before
  FROM ev),
a AS (
  SELECT *, change_type = 'create'
            OR (change_type IN ('cancel', 'plan_change', 'reactivate', 'delete') AND exists_before) AS applied
  FROM b),
r AS (
  SELECT *,
    coalesce(last_value(CASE WHEN change_type = 'create' THEN TRUE WHEN change_type = 'delete' THEN FALSE END
                        IGNORE NULLS) OVER upto, in_snapshot) AS exists_after,
    last_value(CASE WHEN applied AND change_type = 'create' THEN {{'v': effective_at}} END IGNORE NULLS) OVER upto AS s_set,
    last_value(CASE WHEN applied AND change_type IN ('create', 'cancel', 'reactivate')
                    THEN {{'v': CASE WHEN change_type = 'cancel' THEN cancel_time END}} END IGNORE NULLS) OVER upto AS c_set,
    last_value(CASE WHEN applied AND change_type IN ('create', 'plan_change') THEN {{'v': plan_type}} END
               IGNORE NULLS) OVER upto AS p_set,
    last_value(CASE WHEN applied AND change_type IN ('create', 'plan_change') THEN {{'v': plan_type}} END
               IGNORE NULLS) OVER before AS p_before_set,
    last_value(CASE WHEN applied THEN change_id END IGNORE NULLS) OVER upto AS last_applied,
    row_number() OVER (PARTITION BY subscription_id ORDER BY effective_at DESC, change_id DESC) AS from_end
  FROM a
  WINDOW upto AS (PARTITION BY subscription_id ORDER BY effective_at, change_id
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         before AS (PARTITION BY subscription_id ORDER BY effective_at, change_id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
replayed AS (
  SELECT *,
    CASE WHEN s_set IS NULL THEN start0 ELSE s_set.v END AS start_after,
    CASE WHEN c_set IS NULL THEN cancel0 ELSE c_set.v END AS cancel_after,
    CASE WHEN p_set IS NULL THEN plan0 ELSE p_set.v END AS plan_after,
    CASE WHEN p_before_set IS NULL THEN plan0 ELSE p_before_set.v END AS plan_before
  FROM r)"""

APPLY_CHANGES_TO_SNAPSHOT_SQL = _REPLAY_SQL + """
SELECT subscription_id, start_after AT TIME ZONE 'UTC' AS subscription_started,
       cancel_after AT TIME ZONE 'UTC' AS cancel_time, plan_after AS subscription_plan_type,
       last_applied AS last_change_id
FROM replayed WHERE from_end = 1 AND exists_after
UNION ALL
SELECT st.subscription_id, st.start0 AT TIME ZONE 'UTC', st.cancel0 AT TIME ZONE 'UTC', st.plan0, CAST(NULL AS BIGINT)
FROM st WHERE st.subscription_id NOT IN (SELECT subscription_id FROM ch)"""

PLAN_TRANSITION_MATRIX_SQL = _REPLAY_SQL + """
SELECT plan_before AS from_plan, plan_type AS to_plan, COUNT(*) AS transitions
FROM replayed WHERE applied AND change_type = 'plan_change'
GROUP BY 1, 2"""

SNAPSHOT_VS_FEED_DIFF_SQL = f"""
WITH final AS ({APPLY_CHANGES_TO_SNAPSHOT_SQL}),
st AS ({_START_STATE_SQL})
SELECT coalesce(st.subscription_id, final.subscription_id) AS subscription_id,
       CASE WHEN st.subscription_id IS NULL THEN 'added'
            WHEN final.subscription_id IS NULL THEN 'removed'
            ELSE 'changed' END AS diff_kind
FROM st FULL JOIN final ON st.subscription_id = final.subscription_id
WHERE st.subscription_id IS NULL OR final.subscription_id IS NULL
   OR st.start0 AT TIME ZONE 'UTC' IS DISTINCT FROM final.subscription_started
   OR st.cancel0 AT TIME ZONE 'UTC' IS DISTINCT FROM final.cancel_time
   OR st.plan0 IS DISTINCT FROM final.subscription_plan_type"""

SUBSCRIPTION_HISTORY_VERSIONS_SQL = _REPLAY_SQL + """,
versions AS (
  SELECT subscription_id, row_updated_at AS valid_from, CAST(NULL AS BIGINT) AS seq,
         start0 AS subscription_started, cancel0 AS cancel_time, plan0 AS subscription_plan_type,
         FALSE AS is_deleted
  FROM st
  UNION ALL
  SELECT subscription_id, effective_at, change_id,
         CASE WHEN exists_after THEN start_after END, CASE WHEN exists_after THEN cancel_after END,
         CASE WHEN exists_after THEN plan_after END, NOT exists_after
  FROM replayed WHERE applied)
SELECT subscription_id,
       row_number() OVER w AS version,
       valid_from AT TIME ZONE 'UTC' AS valid_from,
       lead(valid_from) OVER w AT TIME ZONE 'UTC' AS valid_to,
       subscription_started AT TIME ZONE 'UTC' AS subscription_started,
       cancel_time AT TIME ZONE 'UTC' AS cancel_time,
       subscription_plan_type, is_deleted
FROM versions
WINDOW w AS (PARTITION BY subscription_id ORDER BY seq IS NOT NULL, valid_from, seq)"""

INCREMENTAL_WATERFALL_REFRESH_SQL = f"""
WITH state AS ({APPLY_CHANGES_TO_SNAPSHOT_SQL}),
v AS (
  SELECT CAST(subscription_started AS DATE) AS sd, CAST(cancel_time AS DATE) AS cd
  FROM state
  WHERE subscription_started IS NOT NULL AND subscription_started <= TIMESTAMP '2026-10-01 12:00:00'
    AND (cancel_time IS NULL OR cancel_time >= subscription_started)),
t AS (SELECT CAST(date_trunc('month', sd) AS DATE) AS cohort,
             (year(coalesce(cd, DATE '2026-10-01')) - year(sd)) * 12
               + month(coalesce(cd, DATE '2026-10-01')) - month(sd) + 1 AS tenure FROM v)
SELECT strftime(cohort, '%Y/%m') AS subscription_started, CAST(m.month AS INTEGER) AS month,
       CAST(SUM(CASE WHEN tenure >= m.month THEN 1 ELSE 0 END) AS BIGINT) AS retained
FROM t, range(1, 64) AS m(month)
GROUP BY cohort, m.month
ORDER BY 1, 2"""

RETENTION_CHANGE_EXPLAINED_SQL = f"""
WITH states AS (
  SELECT 'before' AS side, subscription_id AS id, start0 AS s, cancel0 AS c, plan0 AS plan FROM ({_START_STATE_SQL})
  UNION ALL
  SELECT 'after', subscription_id, subscription_started, cancel_time, subscription_plan_type FROM ({APPLY_CHANGES_TO_SNAPSHOT_SQL})),
flagged AS (
  SELECT side, id, CAST(date_trunc('month', s AT TIME ZONE 'UTC') AS DATE) AS cohort_month, plan,
         coalesce(s <= TIMESTAMPTZ '2026-10-01 12:00:00+00', FALSE) AND (c IS NULL OR
           (c >= s AND CAST(c AT TIME ZONE 'UTC' AS DATE) > DATE '2026-10-01')) AS retained
  FROM states),
paired AS (
  SELECT x.*, y.id IS NOT NULL AS elsewhere, coalesce(y.retained, FALSE) AS kept,
         y.cohort_month IS NOT DISTINCT FROM x.cohort_month AND y.plan IS NOT DISTINCT FROM x.plan AS same
  FROM flagged x LEFT JOIN flagged y ON x.id = y.id AND x.side <> y.side
  WHERE x.retained)
SELECT cohort_month, plan AS subscription_plan_type,
       COUNT(*) FILTER (WHERE side = 'before') AS retained_before,
       COUNT(*) FILTER (WHERE side = 'after' AND NOT elsewhere) AS added,
       COUNT(*) FILTER (WHERE side = 'after' AND elsewhere AND NOT kept) AS reactivated,
       COUNT(*) FILTER (WHERE side = 'after' AND kept AND NOT same) AS moved_in,
       COUNT(*) FILTER (WHERE side = 'before' AND NOT elsewhere) AS deleted,
       COUNT(*) FILTER (WHERE side = 'before' AND elsewhere AND NOT kept) AS lapsed,
       COUNT(*) FILTER (WHERE side = 'before' AND kept AND NOT same) AS moved_out,
       COUNT(*) FILTER (WHERE side = 'after') AS retained_after
FROM paired GROUP BY 1, 2"""
