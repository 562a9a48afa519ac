"""Removing lines that many documents repeat, such as menus, notices and footers.

Which lines are common is known only after all documents have been seen, but the
documents come in batches.  So the hashes of their lines are kept in sorted runs.  A
batch counts its own lines, drops those that the runs already know to be common
(an anti-join of sorted tables), and adds the rest as a run of its own.  Once a level
holds several runs they are merged into one run of the next level, so there are never
many runs to look through.  Runs are bucketed tables: they are sorted and dealt out by
hash once, when written, and no later batch moves them again.

Batches hold the documents in falling order of their ids.  The first batch with a line
therefore holds the document that keeps it, and a line that is common already needs no
more counting, however often it follows.
"""

from __future__ import annotations

import string
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.llm.storage import read_documents, saved
from retentio.operators.joins import measured_lookup
from retentio.session import fresh_folder

#: White space that does not count at either end of a line.
LINE_SPACE = " \t\n\x0b\x0c\r"


def line_key(line: Column) -> Column:
    """What two lines have to share to count as equal: the text without outer white space, A-Z as a-z."""
    return F.translate(F.btrim(line, F.lit(LINE_SPACE)), string.ascii_uppercase, string.ascii_lowercase)


class LineRuns:
    """Levelled sorted runs of line hashes with the number of documents and the greatest id of each.

    ``enough`` documents make a line common.  ``fanout`` runs of one level are merged
    into one of the next.
    """

    def __init__(self, spark: SparkSession, enough: int, fanout: int = 2):
        self.spark, self.enough, self.fanout = spark, enough, fanout
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = []

    def add(self, lines: DataFrame) -> None:
        """Add a batch of ``line`` hashes with their ``doc_id``; no id of it may be in an earlier batch or above one."""
        new = lines.groupBy("line").agg(F.count_distinct("doc_id").alias("documents"), F.max("doc_id").alias("last"))
        for name in self._names():
            common = self.spark.table(name).where(F.col("documents") >= self.enough).select("line")
            new = new.join(common, "line", "left_anti")
        self._write(new, 0)
        level = 0
        while len(self.levels[level]) >= self.fanout:
            merged, self.levels[level] = self.levels[level], []
            self._write(self._merged(merged), level + 1)
            self._forget(merged)
            level += 1

    def common(self) -> DataFrame:
        """The common lines, each with the ``last`` document that holds it."""
        return self._merged(self._names()).where(F.col("documents") >= self.enough).select("line", "last")

    def close(self) -> None:
        """Take the runs out of the catalog."""
        self._forget(self._names())
        self.levels = []

    def _names(self) -> list[str]:
        return [name for level in self.levels for name in level]

    def _merged(self, names: list[str]) -> DataFrame:
        merged = self.spark.table(names[0])
        for name in names[1:]:
            # A join and not a union: Spark would take the union of bucketed tables for one that is still dealt out by line.
            both = merged.alias("a").join(self.spark.table(name).alias("b"), F.expr("a.line = b.line"), "full")
            documents = F.coalesce("a.documents", F.lit(0)) + F.coalesce("b.documents", F.lit(0))
            merged = both.select(F.coalesce("a.line", "b.line").alias("line"), documents.alias("documents"), F.greatest("a.last", "b.last").alias("last"))
        return merged

    def _write(self, rows: DataFrame, level: int) -> None:
        name = f"line_run_{uuid.uuid4().hex}"
        folder = fresh_folder(self.spark, "llm/line-runs")
        rows.write.bucketBy(self.buckets, "line").sortBy("line").option("path", folder).format("parquet").saveAsTable(name)
        self.levels += [[] for _ in range(level + 1 - len(self.levels))]
        self.levels[level].append(name)

    def _forget(self, names: list[str]) -> None:
        for name in names:
            self.spark.sql(f"DROP TABLE {name}")


def _line_hashes(docs: DataFrame, length: int, batches: int) -> DataFrame:
    """The long lines of all documents: ``row``, ``doc_id``, ``place`` in the text, hash of the ``line``, and ``batch``."""
    cuts = docs.agg(F.percentile_approx("doc_id", [1 - i / batches for i in range(1, batches)], 10_000)).first()[0]
    batch = sum((F.when(F.col("doc_id") > cut, 0).otherwise(1) for cut in cuts or []), F.lit(0))
    lines = docs.select(_row(), "doc_id", batch.alias("batch"), F.posexplode(F.split("text", "\n")).alias("place", "text"))
    keys = lines.withColumn("text", line_key(F.col("text"))).where(F.length("text") >= length)
    return keys.select("row", "doc_id", "place", F.unhex(F.md5("text")).alias("line"), "batch")


def _row() -> Column:
    """A hash that rows share when both their id and their text are equal."""
    return F.xxhash64("doc_id", "text").alias("row")


def lines_cut(docs: DataFrame, length: int = 40, documents: int = 5, batches: int = 4) -> DataFrame:
    """Drop the lines that at least ``documents`` documents hold, except in the one with the greatest id.

    Lines end at newlines; they are equal when they differ only in outer white space and
    the case of A-Z, and those of fewer than ``length`` characters always stay.  Returns a
    row for each row of ``docs``: the row itself as the struct ``document``, its ``text``
    without the dropped lines, ``n_lines`` before and ``n_dropped``.  A null or empty text is
    one empty line.  Rows that repeat an id count as one document.  Rows without an id do
    not make a line common, and lose the lines that are.
    """
    spark = docs.sparkSession
    lines = saved(_line_hashes(docs, length, batches), "lines", "batch")
    runs = LineRuns(spark, documents)
    for batch in range(batches):
        runs.add(lines.where(F.col("batch") == batch))
    common = measured_lookup(runs.common())
    runs.close()

    lost = lines.join(common, "line").where(~F.col("doc_id").eqNullSafe(F.col("last")))
    places = lost.groupBy("row").agg(F.array_sort(F.collect_set("place")).alias("places"))
    rows = docs.select(F.struct(*docs.columns).alias("document"), F.coalesce("text", F.lit("")).alias("text"), _row())
    split = F.split("text", "\n")
    # The lines between one dropped place and the next.
    before, after = F.concat(F.array(F.lit(-1)), "places"), F.concat("places", F.array(F.size(split)))
    left = F.flatten(F.zip_with(before, after, lambda a, b: F.slice(split, a + 2, b - a - 1)))
    return rows.join(places, "row", "left").select(
        "document",
        F.when(F.col("places").isNull(), F.col("text")).otherwise(F.array_join(left, "\n")).alias("text"),
        F.size(split).cast("long").alias("n_lines"),
        F.coalesce(F.size("places"), F.lit(0)).cast("long").alias("n_dropped"),
    )


def without_common_lines(docs: DataFrame, length: int = 40, documents: int = 5) -> DataFrame:
    """The rows of ``docs`` with the common lines cut out of ``text``; null texts become empty."""
    cut = lines_cut(docs, length, documents)
    return cut.select(*[F.col("text") if c == "text" else F.col("document")[c].alias(c) for c in docs.columns])


def common_lines_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each of the ``documents`` loses as common ones, and a digest of what is left."""
    cut = lines_cut(read_documents(spark, folder))
    return cut.select("document.doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
