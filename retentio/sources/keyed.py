"""Catalog tables that are brought up to date by key instead of being rewritten.

Both kinds here are given the rows as they should be now.  They compare them with what
they hold and write only the differences, so a rerun with the same rows writes nothing.

* An :class:`UpsertedTable` keeps the current row of every key.  Its rows are dealt into
  parts by a hash of the key.  Only the parts with a changed key are read and written
  again; readers then see all of them change at once.
* An :class:`AppendedTable` keeps every row that it ever held and never rewrites one.
  What has changed is appended under the next batch number, and readers see the latest
  row of each key.

Readers use a view with the table's name.  A write that is stopped half way is not part of
it, and the next run does it again.
"""

from __future__ import annotations

import functools
import operator
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.session import checkpoint_root
from retentio.sources.catalog import ensure_database, qualified, replace_view, table_exists

REMOVED, PART, VERSION, BATCH = "_removed", "_part", "_version", "_batch"


def differences(rows: DataFrame, held: DataFrame, key: list[str]) -> DataFrame:
    """What turns the rows ``held`` into ``rows``: new and changed rows, and the keys of removed ones.

    The result has the columns of ``rows`` and ``_removed``.  Keys are unique and not null.
    """
    columns = rows.columns
    row, old = F.struct(*[F.col(f"new.{c}") for c in columns]), F.struct(*[F.col(f"old.{c}") for c in columns])
    same_key = functools.reduce(operator.and_, [F.col(f"new.{c}") == F.col(f"old.{c}") for c in key])
    both = rows.alias("new").join(held.select(*columns).alias("old"), same_key, "full").where(~row.eqNullSafe(old))
    removed = F.col(f"new.{key[0]}").isNull()
    values = [F.when(removed, F.col(f"old.{c}")).otherwise(F.col(f"new.{c}")).alias(c) if c in key else F.col(f"new.{c}") for c in columns]
    return both.select(*values, removed.alias(REMOVED))


class UpsertedTable:
    """The current row of every key, dealt into ``parts`` parts by a hash of the key.

    Choose the number of parts once, so that a part is some hundred megabytes.
    """

    def __init__(self, spark: SparkSession, database: str, name: str, key: list[str], parts: int = 16):
        self.spark, self.database, self.name, self.key, self.parts = spark, database, name, key, parts
        self.stored, self.current = f"{name}__parts", f"{name}__current"

    def read(self) -> DataFrame:
        return self.spark.table(f"{self.database}.{self.name}")

    def _part(self) -> Column:
        return F.pmod(F.xxhash64(*self.key), F.lit(self.parts)).cast("int")

    def synchronize(self, rows: DataFrame) -> DataFrame:
        """Make the table hold exactly ``rows`` and return it."""
        if not table_exists(self.spark, self.database, self.name):
            ensure_database(self.spark, self.database)
            return self._store(rows.withColumn(PART, self._part()), {})
        return self.upsert(differences(rows, self.read(), self.key))

    def upsert(self, rows: DataFrame) -> DataFrame:
        """Insert or replace the given rows by key, or remove them where ``_removed`` is true, and return the table."""
        checkpoint_root(self.spark)
        if REMOVED not in rows.columns:
            rows = rows.withColumn(REMOVED, F.lit(False))
        changes = rows.withColumn(PART, self._part()).checkpoint()
        touched = [r[PART] for r in changes.select(PART).distinct().collect()]
        if not touched:
            return self.read()
        held = self.spark.table(f"{self.database}.{self.current}")
        versions = {r[PART]: r[VERSION] for r in held.select(PART, VERSION).distinct().collect()}
        kept = held.drop(VERSION).where(F.col(PART).isin(touched)).join(changes.select(*self.key), self.key, "left_anti")
        merged = changes.where(~F.col(REMOVED)).drop(REMOVED).unionByName(kept)
        return self._store(merged, {part: version for part, version in versions.items() if part not in touched}, touched)

    def _store(self, rows: DataFrame, others: dict[int, str], touched: list[int] | None = None) -> DataFrame:
        """Write the rows as a new version of the ``touched`` parts (of all by default), then let readers see it."""
        version = uuid.uuid4().hex
        stored = qualified(self.database, self.stored)
        balanced = rows.withColumn(VERSION, F.lit(version)).hint("rebalance", PART)
        balanced.write.mode("append").partitionBy(PART, VERSION).saveAsTable(stored)
        versions = others | {part: version for part in (range(self.parts) if touched is None else touched)}
        chosen = " OR ".join(f"({PART} = {part} AND {VERSION} = '{v}')" for part, v in sorted(versions.items()))
        replace_view(self.spark, self.database, self.current, f"SELECT * FROM {stored} WHERE {chosen}")
        if not table_exists(self.spark, self.database, self.name):
            columns = ", ".join(f"`{c}`" for c in rows.columns if c != PART)
            replace_view(self.spark, self.database, self.name, f"SELECT {columns} FROM {qualified(self.database, self.current)}")
        return self.read()


class AppendedTable:
    """Every row that a key ever had, in the order of the batches that appended them."""

    def __init__(self, spark: SparkSession, database: str, name: str, key: list[str]):
        self.spark, self.database, self.name, self.key = spark, database, name, key
        self.log = f"{name}__log"

    def read(self) -> DataFrame:
        return self.spark.table(f"{self.database}.{self.name}")

    def append(self, rows: DataFrame) -> DataFrame:
        """Append the rows that are new or differ from the latest of their key; other keys stay as they are."""
        return self._add(rows, removing=False)

    def synchronize(self, rows: DataFrame) -> DataFrame:
        """Like :meth:`append`, but keys that ``rows`` lack no longer show."""
        return self._add(rows, removing=True)

    def _add(self, rows: DataFrame, removing: bool) -> DataFrame:
        log, batch = qualified(self.database, self.log), 0
        if table_exists(self.spark, self.database, self.name):
            changes = differences(rows, self.read(), self.key)
            changes = changes if removing else changes.where(~F.col(REMOVED))
            batch = self.spark.table(log).agg(F.max(BATCH)).first()[0]
            batch = 0 if batch is None else batch + 1
        else:
            ensure_database(self.spark, self.database)
            changes = rows.withColumn(REMOVED, F.lit(False))
        changes.withColumn(BATCH, F.lit(batch)).write.mode("append").partitionBy(BATCH).saveAsTable(log)
        if not table_exists(self.spark, self.database, self.name):
            columns, key = (", ".join(f"`{c}`" for c in names) for names in (rows.columns, self.key))
            latest = f"SELECT *, max({BATCH}) OVER (PARTITION BY {key}) AS _latest FROM (SELECT * FROM {log} DISTRIBUTE BY `{self.key[0]}`)"
            replace_view(self.spark, self.database, self.name, f"SELECT {columns} FROM ({latest}) WHERE {BATCH} = _latest AND NOT {REMOVED}")
        return self.read()
