"""Similarity digests of documents from their least probable byte windows.

Every window of 64 bytes has an entropy.  Counting over the whole corpus tells how
common each level is, and within a text the windows that are rarest among their
neighbours are its features: they are unlikely to be found in another text by
chance.  The features go into a chain of Bloom filters, each holding a bounded
number.  Two digests are compared by the bits their filters have in common, less
what filters as full as these share by chance.

Entropies come from counts of equal bytes at each distance up to the width of a
window, which numpy adds up for a few megabytes of text at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.llm.storage import bounded_batches, read_documents
from retentio.llm.words import Texts, prefix_hashes, slice_hashes, texts_of

WIDTH = 64
#: Entropy levels told apart.
LEVELS = 1 << 10
#: A feature is the rarest window in at least this many of the runs of 64 windows around it.
POPULARITY = 16
FILTER_BITS = 2048
FILTER_FEATURES = 128
HASHES = 5
#: Share of the possible overlap beyond chance below which two filters count as unlike.
NOISE = 0.3

_TIMES_LOG = np.rint(np.concatenate(([0.0], np.arange(1, WIDTH + 2) * np.log2(np.arange(1, WIDTH + 2)))) * 4096).astype(np.int32)
_GAIN = np.diff(_TIMES_LOG)


def entropy_levels(data: np.ndarray) -> np.ndarray:
    """The entropy level of the window that begins at each byte."""
    count = len(data) - WIDTH + 1
    if count <= 0:
        return np.empty(0, np.int16)
    before, after = np.zeros(len(data), np.uint8), np.zeros(len(data), np.uint8)
    for distance in range(1, WIDTH):
        equal = (data[distance:] == data[:-distance]).view(np.uint8)
        before[distance:] += equal
        after[:-distance] += equal
    change = _GAIN[before]
    change[WIDTH:] -= _GAIN[after[:-WIDTH]]
    concentration = np.cumsum(change, dtype=np.int64)[WIDTH - 1 :]
    return (LEVELS - 1 - concentration * (LEVELS - 1) // _TIMES_LOG[WIDTH]).astype(np.int16)


def _inside(texts: Texts, span: int) -> np.ndarray:
    """Whether the ``span`` bytes from each place lie in one text."""
    length = np.diff(texts.offsets)
    place = np.arange(len(texts.data)) - np.repeat(texts.offsets[:-1], length)
    return place + span <= np.repeat(length - 1, length)


def entropy_ranks(docs: DataFrame) -> np.ndarray:
    """Rank the entropy levels by how rare their windows are in the whole corpus, the rarest first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(LEVELS, np.int64)
        for batch in batches:
            for texts in texts_of(batch.column("text")):
                levels = entropy_levels(texts.data)
                total += np.bincount(levels[_inside(texts, WIDTH)[: len(levels)]], minlength=LEVELS)
        yield pa.record_batch({"level": pa.array(np.arange(LEVELS)), "windows": pa.array(total)})

    windows = np.zeros(LEVELS, np.int64)
    for level, found in docs.select("text").mapInArrow(count, "level long, windows long").groupBy("level").agg(F.sum("windows")).collect():
        windows[level] = found
    ranks = np.empty(LEVELS, np.int64)
    ranks[np.lexsort((np.arange(LEVELS), windows))] = np.arange(LEVELS)
    return ranks


def _filters(hashes: np.ndarray) -> np.ndarray:
    """Chained Bloom filters, one row of bytes each."""
    rows = -(-len(hashes) // FILTER_FEATURES)
    bits = np.zeros((rows, FILTER_BITS), np.uint8)
    chain = np.arange(len(hashes)) // FILTER_FEATURES
    for i in range(HASHES):
        bits[chain, (hashes >> np.uint64(12 * i)).astype(np.int64) % FILTER_BITS] = 1
    return np.packbits(bits, axis=1)


def digests(texts: Texts, ranks: np.ndarray) -> Iterator[np.ndarray]:
    """The digest of each text; an empty text has no filters, one shorter than a window is a feature itself."""
    data, count = texts.data, len(texts.data)
    levels = entropy_levels(data)
    key = np.full(count, np.int64(LEVELS) << 32)
    whole = _inside(texts, WIDTH)[: len(levels)]
    key[: len(levels)][whole] = ranks[levels[whole]] << 32
    key += np.arange(count)
    least, span = key, 1
    while span < WIDTH:
        least = np.minimum(least[:-span], least[span:]) if len(least) > span else least[:0]
        span *= 2
    full = _inside(texts, 2 * WIDTH - 1)[: len(least)]
    votes = np.bincount(least[full] & 0xFFFFFFFF, minlength=count)
    sums, down = prefix_hashes(data)
    chosen = np.flatnonzero(votes >= POPULARITY)
    hashes = slice_hashes(sums, down, chosen, chosen + WIDTH) if len(chosen) else np.empty(0, np.uint64)
    borders = np.searchsorted(chosen, texts.offsets)
    for row, (begin, end) in enumerate(zip(texts.offsets[:-1].tolist(), (texts.offsets[1:] - 1).tolist())):
        found = hashes[borders[row] : borders[row + 1]]
        if not len(found) and end > begin:  # too short for a run of windows, or without a clear favourite
            at = int(key[begin:end].min() & 0xFFFFFFFF) if end - begin >= WIDTH else begin
            found = slice_hashes(sums, down, np.array([at]), np.array([min(end, at + WIDTH)]))
        yield _filters(found)


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """How alike two digests are, from 0 to 1: the mean over the shorter one's filters of their best match."""
    if not len(one) or not len(other):
        return float(len(one) == len(other))
    if len(one) > len(other):
        one, other = other, one
    common = np.bitwise_count(one[:, None, :] & other[None, :, :]).sum(axis=2, dtype=np.int64)
    sizes = [np.bitwise_count(x).sum(axis=1, dtype=np.int64) for x in (one, other)]
    most = np.minimum(sizes[0][:, None], sizes[1][None, :])
    chance = sizes[0][:, None] * sizes[1][None, :] / FILTER_BITS
    # The best of many filters overlaps by more than the average chance, which matters for very short texts.
    spread = np.sqrt(chance * (1 - chance / np.maximum(most, 1)) * 2 * np.log(len(other)))
    floor = chance + spread + NOISE * (most - chance)
    scores = np.where(floor < most, (common - floor) / np.maximum(most - floor, 1e-9), 0)
    return float(np.clip(scores, 0, 1).max(axis=1).mean())


def edited(text: str, following: str) -> str:
    """The text with its last third replaced by as much of the beginning of another."""
    third = len(text) // 3
    return text[: len(text) - third] + following[:third]


def with_successors(docs: DataFrame) -> DataFrame:
    """Deal documents into partitions in which each is followed by the one with the next lower id.

    Rows come in runs (``run``) by descending id.  A run ends with the first row of
    the next one, marked ``lent``, and the last run with the first row of all.
    Rows without an id come last; rows that share an id follow by the hash of
    their texts.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("doc_id", F.lit(-(2**63))).alias("place"))
    cuts = sorted(set(keyed.approxQuantile("place", [i / (4 * parts) for i in range(1, 4 * parts)], 1 / (16 * parts))))
    borders = Bucketizer(splits=[-float("inf"), *(cuts or [0.0]), float("inf")], inputCol="point", outputCol="run")
    keyed = borders.transform(keyed.withColumn("point", F.col("place").cast("double"))).withColumn("run", F.col("run").cast("int"))
    firsts = keyed.groupBy("run").agg(F.max("place")).orderBy(F.desc("run")).collect()
    # The first row of each run also closes the run before it: one small row for each run.
    lenders = docs.sparkSession.createDataFrame([(place, firsts[i - 1][0]) for i, (_, place) in enumerate(firsts)], "place long, lent_to int")
    own = F.struct("run", F.lit(False).alias("lent"))
    also = F.struct(F.col("lent_to").alias("run"), F.lit(True).alias("lent"))
    turns = F.when(F.col("lent_to").isNull(), F.array(own)).otherwise(F.array(own, also))
    rows = keyed.join(F.broadcast(lenders), "place", "left").select("doc_id", "text", "place", F.explode(turns).alias("at"))
    rows = rows.select("doc_id", "text", "place", "at.run", "at.lent", F.xxhash64("text").alias("tie"))
    return rows.repartition(parts, "run").sortWithinPartitions("run", "lent", F.desc("place"), "tie")


def compared_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every document, its edited text, and compare both and the next document.

    Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint`` and
    ``edited_fingerprint`` (hexadecimal), ``near_edited`` and ``near_next``.  Null
    counts as empty; a single document is its own successor.
    """
    bounded_batches(docs.sparkSession)
    ranks = entropy_ranks(docs)

    def digests_of(texts: list[str]) -> list[np.ndarray]:
        return [d for part in texts_of(pa.array(texts, pa.large_string()), 1 << 20) for d in digests(part, ranks)]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in batches:
            for begin in range(0, batch.num_rows, 500):
                part = batch.slice(begin, 500)
                rows = list(zip(*(part.column(c).to_pylist() for c in ("doc_id", "text", "run", "lent"))))
                rows = [waiting, *rows] if waiting else rows
                waiting = rows[-1]
                own = digests_of([r[1] for r in rows])
                # A row and the next one of its run; only the first lent row closes a run.
                pairs = [i for i in range(len(rows) - 1) if not rows[i][3] and rows[i][2] == rows[i + 1][2]]
                new = [edited(rows[i][1], rows[i + 1][1]) for i in pairs]
                changed = digests_of(new)
                yield pa.record_batch(
                    {
                        "doc_id": pa.array([rows[i][0] for i in pairs], pa.int64()),
                        "n_chars": pa.array([len(rows[i][1]) for i in pairs], pa.int64()),
                        "edited_sha256": pa.array([hashlib.sha256(t.encode()).hexdigest() for t in new], pa.string()),
                        "fingerprint": pa.array([own[i].tobytes().hex() for i in pairs], pa.string()),
                        "edited_fingerprint": pa.array([c.tobytes().hex() for c in changed], pa.string()),
                        "near_edited": pa.array([likeness(own[i], c) for i, c in zip(pairs, changed)], pa.float64()),
                        "near_next": pa.array([likeness(own[i], own[i + 1]) for i in pairs], pa.float64()),
                    }
                )

    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return with_successors(docs).mapInArrow(compare, schema)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of an edited version of each."""
    return compared_with_edits(read_documents(spark, folder))
