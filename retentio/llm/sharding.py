"""Dealing documents into shards of equal size by a k-d tree over their metadata.

The tree splits the corpus again and again at a weighted median, each time along
the metadata dimension in which a part is widest, until every leaf is one shard of
about the target bytes.  Shards are therefore alike in size and hold documents
that are alike in length, source or age.

Equal texts are one point with their combined bytes, so copies never part.
A median is found by a few rounds of histograms, whose bins are all that reaches
the driver.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retentio.llm.storage import read_documents, saved

#: Metadata dimensions of the tree.
DIMENSIONS = ("length", "age", "origin")
BINS = 1024
ROUNDS = 4


class Part(NamedTuple):
    """A region of the tree that still holds several shards, numbered from ``first``."""

    first: int
    shards: int
    inside: Column


def _widest(points: DataFrame, parts: list[Part], spans: dict[str, float]) -> dict[int, tuple[str, float, float]]:
    """For each part the dimension in which it is widest against the whole, and its range there."""
    part = _part_of(parts)
    ranges = points.groupBy(part.alias("part")).agg(*[f(d).alias(f"{d}_{n}") for d in DIMENSIONS for n, f in (("low", F.min), ("high", F.max))])
    found = {}
    for row in ranges.where("part is not null").collect():
        widest = max(DIMENSIONS, key=lambda d: (row[f"{d}_high"] - row[f"{d}_low"]) / spans[d])
        found[row["part"]] = (widest, row[f"{widest}_low"], row[f"{widest}_high"])
    return found


def _part_of(parts: list[Part]) -> Column:
    return F.coalesce(*[F.when(p.inside, F.lit(p.first)) for p in parts])


def _medians(points: DataFrame, parts: list[Part], ranges: dict[int, tuple[str, float, float]]) -> dict[int, float]:
    """Where to cut each part so that the bytes on both sides follow the number of shards there."""
    parts = [p for p in parts if p.first in ranges]
    sought: dict[int, float] = {}
    bounds = {first: (low, high) for first, (_, low, high) in ranges.items()}
    for _ in range(ROUNDS):
        position = F.coalesce(
            *[
                F.when(p.inside, (F.col(ranges[p.first][0]) - bounds[p.first][0]) / max(bounds[p.first][1] - bounds[p.first][0], 1e-12) * BINS)
                for p in parts
            ]
        )
        place = F.greatest(F.lit(-1), F.least(F.lit(BINS), F.floor(position))).cast("int")
        bins: dict[int, list[tuple[int, int]]] = {}
        for row in points.groupBy(_part_of(parts).alias("part"), place.alias("bin")).agg(F.sum("bytes").alias("bytes")).where("part is not null").collect():
            bins.setdefault(row["part"], []).append((row["bin"], row["bytes"]))
        for p in parts:
            held = sorted(bins[p.first])
            if p.first not in sought:
                sought[p.first] = sum(b for _, b in held) * (p.shards // 2) / p.shards
            below, low, high = 0, *bounds[p.first]
            width = (high - low) / BINS
            for place_, size in held:
                if below + size >= sought[p.first]:
                    # Narrow the range to the bin in which the sought share is reached.
                    if 0 <= place_ < BINS:
                        bounds[p.first] = (low + place_ * width, low + (place_ + 1) * width)
                    break
                below += size
    return {first: high for first, (_, high) in bounds.items()}


def tree_shards(points: DataFrame, shards: int) -> Column:
    """The shard of each point, as an expression over its dimensions; ``points`` also has ``bytes``."""
    whole = points.agg(*[(F.max(d) - F.min(d)).alias(d) for d in DIMENSIONS]).first()
    spans = {d: max(whole[d] or 0.0, 1e-12) for d in DIMENSIONS}
    leaves, parts = [], [Part(0, shards, F.lit(True))]
    while parts:
        leaves += [p for p in parts if p.shards == 1]
        parts = [p for p in parts if p.shards > 1]
        if not parts:
            break
        ranges = _widest(points, parts, spans)
        cuts = _medians(points, parts, ranges) if ranges else {}
        halves = []
        for p in parts:
            if p.first in cuts:  # a part without points needs no cut
                left = p.shards // 2
                below = F.col(ranges[p.first][0]) < cuts[p.first]
                halves += [Part(p.first, left, p.inside & below), Part(p.first + left, p.shards - left, p.inside & ~below)]
        parts = halves
    return F.coalesce(*[F.when(p.inside, F.lit(p.first)) for p in leaves], F.lit(0))


def shard_documents(docs: DataFrame, shards: int | None = None, target_bytes: int = 1 << 30) -> DataFrame:
    """Deal documents into ``shards`` shards, or as many as ``target_bytes`` for each require.

    Returns one row per document: ``doc_id``, ``size`` (bytes of the text plus
    one), ``text_crc32``, ``shard`` from 0 and ``slot``, its number within the
    shard from 0 without gaps.  Equal texts share a shard; null counts as empty.
    Shards are as near to equal in bytes as whole groups of copies allow.
    Documents without an id or source are as old or as the empty source; repeated
    rows get a slot each, and an empty table gives no rows.  ``docs`` needs
    ``doc_id``, ``text`` and ``source``.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("content"),
        F.coalesce(F.crc32(F.col("source").cast("string").cast("binary")), F.lit(0)).alias("origin"),
        F.monotonically_increasing_id().alias("row"),
    )
    rows = saved(rows, "sizes")
    # A fraction of the content's hash sets points apart that are equal in a dimension.
    groups = rows.groupBy("content", "text_crc32", "size").agg(F.sum("size").alias("bytes"), F.min("doc_id").alias("age"), F.min("origin").alias("origin"))
    fraction = {d: F.pmod(F.xxhash64("content", F.lit(d)), F.lit(1 << 20)) / (1 << 20) for d in DIMENSIONS}
    points = saved(
        groups.select(
            "content",
            "text_crc32",
            "size",
            "bytes",
            (F.col("size") + fraction["length"]).alias("length"),
            (F.coalesce("age", F.lit(0)) + fraction["age"]).alias("age"),
            (F.col("origin") + fraction["origin"]).alias("origin"),
        ),
        "points",
    )
    if shards is None:
        shards = max(1, -(-(points.agg(F.sum("bytes")).first()[0] or 0) // target_bytes))
    placed = rows.join(points.select("content", "text_crc32", "size", tree_shards(points, shards).alias("shard")), ["content", "text_crc32", "size"])
    return numbered(placed, shards).select("doc_id", "size", "text_crc32", "shard", "slot")


def numbered(placed: DataFrame, shards: int) -> DataFrame:
    """Number the rows of each shard from 0 in ``slot``, by counts of evenly dealt buckets."""
    buckets = max(1, 4 * int(placed.sparkSession.conf.get("spark.sql.shuffle.partitions")) // shards)
    placed = placed.withColumn("bucket", F.pmod(F.xxhash64("row"), F.lit(buckets)))
    counts = placed.groupBy("shard", "bucket").count()
    before = counts.select("shard", "bucket", (F.sum("count").over(Window.partitionBy("shard").orderBy("bucket")) - F.col("count")).alias("before"))
    order = F.row_number().over(Window.partitionBy("shard", "bucket").orderBy("row"))
    # One row for each shard and bucket, a few for each shuffle partition.
    return placed.withColumn("nth", order).join(F.broadcast(before), ["shard", "bucket"]).withColumn("slot", F.col("before") + F.col("nth") - 1)


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes."""
    placed = shard_documents(read_documents(spark, folder), shards=16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
