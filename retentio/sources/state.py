"""Subscription state kept as a base table plus per-batch updates, merged when read.

Rewriting the whole state table for every batch of changes costs as much as the
state, however few subscriptions the batch touched.  This store writes

* the **start** state once, as the first base;
* the batch's new changes, as part of the **log**;
* the rows of the ids the batch touched as **updates**, deleted ids as markers,
  each with the position (effective time, change id) of the id's latest logged
  change.

A batch folds its changes in per id.  When all of an id's new changes come
after its latest logged change, they are folded onto the id's current row.
Otherwise a change arrived late, and the id is replayed from its start row
through every logged change in effective order, so the late change lands in its
place.  Readers take, per id, the update of the highest batch, else the base row.
Updates pile up, so :meth:`StateStore.compact` folds them into a new base.

Every write goes to a new folder, and only a row in the **commits** table, which
is one small file and written last, makes it part of the state.  A job may
therefore stop at any step: what it had not committed is never read, and the
next run does that step again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from retentio.operators import changes as feed_ops
from retentio.operators.joins import measured_lookup
from retentio.session import deal_out_unions

BATCH = "batch_id"
#: The batch before the first one.
START = -1
ID = feed_ops.ID
STATE_COLUMNS = ("subscription_id", "subscription_started", "cancel_time", "subscription_plan_type", "last_change_id")
#: Columns of base and update rows: the state, a deletion marker and the position
#: (effective time, change id) of the id's latest logged change.
ROW_COLUMNS = (*STATE_COLUMNS, "is_deleted", "last_effective_at", "last_logged_id")
COMMIT_COLUMNS = f"{BATCH} int, kind string, name string"


def _position(effective: str = "effective_at", change: str = "change_id") -> Column:
    return F.struct(F.col(effective).alias("e"), F.col(change).alias("c"))


class StateStore:
    """Merge-on-read subscription state under one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = deal_out_unions(spark)
        self.folder = folder
        self.commits_path = f"{folder}/commits"

    # Commits -------------------------------------------------------------------------------

    def write(self, df: DataFrame, kind: str) -> str:
        """Write ``df`` to a new folder; it counts only once :meth:`commit` names it."""
        name = f"{kind}/{uuid.uuid4().hex}"
        df.write.parquet(f"{self.folder}/{name}")
        return name

    def written(self, name: str) -> DataFrame:
        """The rows that :meth:`write` put into the folder of that name."""
        return self.spark.read.parquet(f"{self.folder}/{name}")

    def commit(self, batch_id: int, parts: dict[str, str]) -> None:
        """Make the written folders (by kind) part of the state as of ``batch_id``, all at once."""
        rows = [(batch_id, kind, name) for kind, name in parts.items()]
        self.spark.createDataFrame(rows, COMMIT_COLUMNS).coalesce(1).write.mode("append").parquet(self.commits_path)

    def committed(self, kind: str) -> dict[int, str]:
        """The committed folder of each batch for one kind of rows, in batch order."""
        try:
            commits = self.spark.read.schema(COMMIT_COLUMNS).parquet(self.commits_path)
        except AnalysisException:  # nothing committed yet
            return {}
        rows = commits.where(F.col("kind") == kind).collect()
        return {r[BATCH]: f"{self.folder}/{r['name']}" for r in sorted(rows)}

    def initialize(self, start_state: DataFrame) -> None:
        """Write the start state (id, start, cancellation, plan) unless it is already there."""
        if self.committed("base"):
            return
        start = start_state.select(
            ID,
            "subscription_started",
            "cancel_time",
            "subscription_plan_type",
            F.lit(None).cast("bigint").alias("last_change_id"),
            F.lit(False).alias("is_deleted"),
            F.lit(None).cast("timestamp").alias("last_effective_at"),
            F.lit(None).cast("bigint").alias("last_logged_id"),
        )
        self.commit(START, {"base": self.write(start, "base")})

    def next_batch_id(self) -> int:
        return max(self.committed("updates"), default=START) + 1

    def logged_ids(self) -> DataFrame | None:
        log = self.committed("log")
        return self.spark.read.parquet(*log.values()).select("change_id") if log else None

    # Reading -------------------------------------------------------------------------------

    def _merged(self, upto: int | None = None, ids: DataFrame | None = None) -> DataFrame:
        """Every known id's row as of batch ``upto``, deletion markers and positions included.

        Given ``ids``, other ids are dropped before base and updates are merged.
        """

        def rows(*paths: str) -> DataFrame:
            found = self.spark.read.parquet(*paths)
            return found if ids is None else found.join(ids, ID, "left_semi")

        bases = {b: path for b, path in self.committed("base").items() if upto is None or b <= upto or b == START}
        newest = max(bases)
        base = rows(bases[newest]).select(*ROW_COLUMNS)
        updates = [path for b, path in self.committed("updates").items() if b > newest and (upto is None or b <= upto)]
        if not updates:
            return base
        latest = rows(*updates).groupBy(ID).agg(F.max(F.struct(BATCH, *ROW_COLUMNS[1:])).alias("u"))
        latest = latest.select(ID, *[F.col(f"u.{c}").alias(c) for c in ROW_COLUMNS[1:]])
        return latest.unionByName(base.join(latest.select(ID), ID, "left_anti"))

    def read(self, upto: int | None = None) -> DataFrame:
        """The current state (through batch ``upto`` when given); deleted ids are absent."""
        return self._merged(upto).where(~F.col("is_deleted")).select(*STATE_COLUMNS)

    def rows_of(self, ids: DataFrame, upto: int | None = None) -> DataFrame:
        """The rows of the given ids as of batch ``upto``, deletion markers and positions included.

        They are materialized: small next to the state, and read more than once per batch.
        """
        return self._merged(upto, ids).checkpoint(eager=True)

    # Writing -------------------------------------------------------------------------------

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Fold one batch of deduplicated, not yet logged changes in; a batch folded in before changes nothing."""
        if batch_id in self.committed("updates"):
            return
        logged = self.log(batch)
        touched = self.written(logged).select(ID).distinct()
        self.commit(batch_id, self.prepare(logged, self.rows_of(touched, upto=batch_id - 1), batch_id))

    def log(self, changes: DataFrame) -> str:
        """Write the changes of a batch, so that everything else can read them from there, and return the folder's name."""
        return self.write(changes.select(*feed_ops.CHANGE_COLUMNS), "log")

    def prepare(self, logged: str, current: DataFrame, batch_id: int) -> dict[str, str]:
        """Write what :meth:`apply` would commit and return it by kind, for callers that commit more along with it.

        ``logged`` names the batch's changes and ``current`` has the rows of the ids they touch (:meth:`rows_of`).
        """
        new = self.written(logged).where(F.col(ID).isNotNull())
        state, changes = current.where(~F.col("is_deleted")).select(*STATE_COLUMNS), new
        earlier = self.committed("log")
        if earlier:
            late = measured_lookup(self._late_ids(current, new))
            start = self.spark.read.parquet(self.committed("base")[START]).select(*STATE_COLUMNS)
            log = self.spark.read.parquet(*earlier.values())
            state = state.join(late, ID, "left_anti").unionByName(start.join(late, ID, "left_semi"))
            changes = new.unionByName(log.join(late, ID, "left_semi"))
        rows = feed_ops.apply_changes(state, changes, changed_only=True)
        return {"log": logged, "updates": self.write(rows.select(*ROW_COLUMNS, F.lit(batch_id).alias(BATCH)), "updates")}

    @staticmethod
    def _late_ids(current: DataFrame, new: DataFrame) -> DataFrame:
        """The ids with a new change that sorts before their latest logged change."""
        first_new = new.groupBy(ID).agg(F.min(_position()).alias("first_new"))
        last_logged = _position("last_effective_at", "last_logged_id")
        logged = current.where(F.col("last_effective_at").isNotNull())
        return logged.join(first_new, ID).where(F.col("first_new") <= last_logged).select(ID)

    def compact(self) -> int:
        """Fold every update so far into a new base; returns the first batch it does not contain."""
        following = self.next_batch_id()
        if following - 1 not in self.committed("base"):
            self.commit(following - 1, {"base": self.write(self._merged(), "base")})
        return following
