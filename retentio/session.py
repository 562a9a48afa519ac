"""Session settings, clocks and the shared work folder.

Every report in this library works in UTC: subscription dates, cohort months and
the report date are all UTC calendar values.  Spark's date functions follow the
session time zone, so each job pins it with :func:`use_utc` before it builds a
plan.  That also has Spark deal out the rows of a union before it joins or groups
them (:func:`deal_out_unions`).

Jobs that write tables (cleaned rows, quarantines, state tables) put them under a
work folder.  On a cluster that folder lives in the shared location named by
``spark.checkpoint.dir``.  A session started without that setting cannot run them,
and they say so before they do any work.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

UTC = dt.timezone.utc

#: The report date the published examples use when no other is given.
DEFAULT_AS_OF = dt.datetime(2026, 10, 1, 12, 0, 0, tzinfo=UTC)

WORK_FOLDER_SETTING = "retentio.work.dir"


def deal_out_unions(spark: SparkSession) -> SparkSession:
    """Have Spark shuffle the rows of a union by key before it joins or groups them.

    Spark 4.1 leaves that shuffle out when all inputs of the union are dealt out by the key
    already.  Adaptive execution may then merge the partitions of each input differently, so
    equal keys no longer meet: larger joins fail ("Can't zip RDDs with unequal numbers of
    partitions") or could miss rows.
    """
    spark.conf.set("spark.sql.unionOutputPartitioning", "false")
    return spark


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC, which every date rule here assumes."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return deal_out_unions(spark)


def as_utc(moment: dt.datetime | None) -> dt.datetime | None:
    """Return ``moment`` as an aware UTC datetime; naive values are taken as UTC."""
    if moment is None:
        return None
    if moment.tzinfo is None:
        return moment.replace(tzinfo=UTC)
    return moment.astimezone(UTC)


def as_of_timestamp(as_of: dt.datetime | None) -> Column:
    """The report instant as a column; ``None`` means the clock when the query runs."""
    if as_of is None:
        return F.current_timestamp()
    return F.lit(as_utc(as_of))


def as_of_date(as_of: dt.datetime | None) -> Column:
    """The UTC calendar date of the report instant; ``None`` means today."""
    if as_of is None:
        return F.current_date()
    return F.lit(as_utc(as_of).date())


class MissingCheckpointFolder(RuntimeError):
    """The session has no shared checkpoint folder to write tables and checkpoints to."""


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    It is the session's ``spark.checkpoint.dir``, or the folder given to
    ``SparkContext.setCheckpointDir``.  Without either this raises
    :class:`MissingCheckpointFolder`: a folder made up here might not be one that
    all executors share.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        raise MissingCheckpointFolder(
            "this job writes tables: start the session with spark.checkpoint.dir set to a folder every executor can reach"
        )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def work_root(spark: SparkSession) -> str:
    """Folder for the tables the jobs write, below the shared checkpoint folder.

    A caller may name its own with the ``retentio.work.dir`` setting.
    """
    folder = spark.conf.get(WORK_FOLDER_SETTING, None)
    if not folder:
        folder = f"{checkpoint_root(spark)}/retentio-{uuid.uuid4().hex[:12]}"
        spark.conf.set(WORK_FOLDER_SETTING, folder)
    return folder.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder name below the work root for one write."""
    return f"{work_root(spark)}/{purpose}/{uuid.uuid4().hex}"
