"""Passages that several documents share, by the hashes of their word windows.

A passage of the sought length or more is a row of windows of that length which also
occur in another text.  Comparing every window of a corpus would take one row for each
word, so a first step looks only at seeds, short runs of words at content-selected
places: where a run has the least hash among its neighbours.  Every window holds such
a place, and it is the same one wherever the window occurs.

Only the windows around seeds that several texts share are then compared, each with
all others at once by its hash.  No text is paired with another, so neither a common
passage nor a shorter quotation of it hides what two texts share.  Documents with equal
texts are one text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.llm.storage import bounded_batches, read_documents, saved
from retentio.llm.words import SPACED, Words, mixed, run_hashes, texts_of, words_of

#: Words of a seed.
SEED = 20


def selected_places(words: Words, runs: np.ndarray, length: int) -> np.ndarray:
    """The places whose seeds are compared: at least one in any ``length`` words of a text."""
    window = length - SEED + 1
    place = np.arange(len(runs), dtype=np.uint64)
    key = (runs & ~np.uint64((1 << 24) - 1)) | (place & np.uint64((1 << 24) - 1))
    least, span = key, 1
    while 2 * span <= window:
        least = np.minimum(least[:-span], least[span:]) if len(least) > span else least[:0]
        span *= 2
    rest = window - span
    if rest:
        least = np.minimum(least[:-rest], least[rest:]) if len(least) > rest else least[:0]
    sizes = np.diff(words.offsets)
    left = np.repeat(words.offsets[1:], sizes) - np.arange(len(words.hashes))
    starts = np.flatnonzero(left[: len(least)] >= length)
    # The low bits name the place within the 2**24 words around the window.
    offset = (least[starts] - starts.astype(np.uint64)) & np.uint64((1 << 24) - 1)
    return np.unique(starts + offset.astype(np.int64))


def _seeds(length: int):
    """The seeds of each text: hash, text and place."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents = batch.column("content").to_numpy()
            for texts in texts_of(batch.column("text")):
                words = words_of(texts, SPACED)
                runs = run_hashes(words.hashes, SEED)
                places = selected_places(words, runs, length)
                owner = np.searchsorted(words.offsets, places, side="right") - 1
                position = pa.array(places - words.offsets[owner], pa.int32())
                yield pa.record_batch({"seed": pa.array(runs[places].view(np.int64)), "content": pa.array(contents[texts.first + owner]), "position": position})

    return find


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash every run of ``length`` words, which may be long, from the hashes of the seeds that cover it."""
    runs = run_hashes(hashes, SEED)
    count = max(0, len(hashes) - length + 1)
    total = np.zeros(count, np.uint64)
    for begin in [*range(0, length - SEED, SEED), length - SEED]:
        total = mixed(total * np.uint64(0x9E3779B97F4A7C15) + runs[begin : begin + count])
    return total


def _windows(length: int):
    """The windows of each text that hold one of the seeds at ``positions``."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents, positions = batch.column("content").to_numpy(), batch.column("positions")
            for texts in texts_of(batch.column("text")):
                words = words_of(texts, SPACED)
                hashes = window_hashes(words.hashes, length)
                for row, (low, high) in enumerate(zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist())):
                    seeds = np.array(positions[texts.first + row].as_py(), np.int64)
                    count = high - low - length + 1
                    borders = np.zeros(count + 1, np.int64)
                    np.add.at(borders, np.maximum(seeds - length + SEED, 0), 1)
                    np.add.at(borders, np.minimum(seeds + 1, count), -1)
                    starts = np.flatnonzero(np.cumsum(borders[:-1]))
                    content = pa.array(np.full(len(starts), contents[texts.first + row]))
                    yield pa.record_batch({"window": pa.array(hashes[low + starts].view(np.int64)), "content": content, "position": pa.array(starts, pa.int32())})

    return find


def _covering(length: int):
    """Windows that together cover each text; none for a text that is shorter."""

    def cover(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents = batch.column("content").to_numpy()
            for texts in texts_of(batch.column("text")):
                for row, size in enumerate(np.diff(words_of(texts, SPACED).offsets).tolist()):
                    if size >= length:
                        starts = np.append(np.arange(0, size - length, length), size - length)
                        yield pa.record_batch({"content": pa.array(np.full(len(starts), contents[texts.first + row])), "position": pa.array(starts, pa.int32())})

    return cover


def _passages(length: int):
    """Join the windows of each text that touch or overlap."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content, positions in zip(batch.column("content"), batch.column("positions")):
                starts = np.unique(positions.values.to_numpy())
                apart = np.flatnonzero(np.diff(starts) > length)
                first, last = starts[np.append(0, apart + 1)].astype(np.int64), starts[np.append(apart, len(starts) - 1)]
                yield pa.record_batch({"content": pa.array([content.as_py()] * len(first), pa.int64()), "first_word": pa.array(first), "n_words": pa.array(last + length - first)})

    return join


def _shared(rows: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` occurs in more than one text."""
    keys = rows.groupBy(key).agg(F.min("content").alias("least"), F.max("content").alias("most")).where("least != most")
    return rows.join(keys.select(key), key, "left_semi")


def repeated_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """Find the passages of at least ``length`` words that occur in more than one document.

    Returns one row per passage and document: ``doc_id``, ``first_word`` (from 0)
    and ``n_words``; passages that overlap or touch are one.  Words stand between
    white space, with A-Z read as a-z.  A text that several rows have is repeated as
    a whole, also where the rows repeat one id.  Texts with fewer words, null and
    empty ones have no row, nor have documents without repeated passages.
    """
    bounded_batches(docs.sparkSession)
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("content")).where("text is not null")
    texts = saved(rows.groupBy("content").agg(F.first("text").alias("text"), F.count("*").alias("copies")), "texts")
    seeds = saved(texts.select("content", "text").mapInArrow(_seeds(length), "seed long, content long, position int"), "seeds")
    places = _shared(seeds, "seed").groupBy("content").agg(F.collect_list("position").alias("positions"))
    near = texts.join(places, "content").select("content", "text", "positions")
    windows = saved(near.mapInArrow(_windows(length), "window long, content long, position int"), "windows")
    whole = texts.where("copies > 1").select("content", "text").mapInArrow(_covering(length), "content long, position int")
    starts = _shared(windows, "window").select("content", "position").union(whole)
    starts = starts.groupBy("content").agg(F.collect_list("position").alias("positions"))
    passages = starts.mapInArrow(_passages(length), "content long, first_word long, n_words long")
    return rows.select("doc_id", "content").join(passages, "content").select("doc_id", "first_word", "n_words")


def passages_repeated_across_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that occur in several rows of the ``documents`` table."""
    return repeated_passages(read_documents(spark, folder))
