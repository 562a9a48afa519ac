"""Toxicity scores from a linear classifier over character n-grams.

The features are the distinct character n-grams of a text, hashed into a fixed number
of slots.  Each is scaled by its naive Bayes log-count ratio, the logarithm of how
much more often it occurs in toxic than in clean training texts, and a logistic
regression is fitted on the scaled features.  Only telling n-grams take part: those
with a high ratio that occur in a fair number of training texts.  The others would
let the regression learn its texts by heart, since every text has thousands of
n-grams that hardly any other one has.

The classifier is fitted in one task on a bounded number of labelled rows; scoring
reads every text whole, in one pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.llm.storage import LABELS, bounded_batches, read_documents
from retentio.llm.words import WINDOW, Texts, prefix_hashes, slice_hashes, texts_of
from retentio.sources.tables import read_table

LENGTHS = (4, 6)
SLOT_BITS = 20
#: A telling n-gram occurs in at least this share of the training texts, and has at least this log-count ratio either way.
LEAST_SEEN, LEAST_RATIO = 0.007, 1.5
#: Most toxic and most clean rows that the classifier learns from; beyond that, those with the least hash of their id are taken.
MAX_TOXIC, MAX_CLEAN = 1200, 2400
ITERATIONS = 60
PENALTY = 0.1


class Classifier(NamedTuple):
    """The weight of each slot, zero for n-grams that don't tell, and what a text without telling n-grams scores."""

    weights: np.ndarray
    intercept: float


def _slots(data: np.ndarray, telling: np.ndarray | None) -> np.ndarray:
    """The distinct n-gram slots of one text."""
    found = []
    for begin in range(0, len(data), WINDOW):
        piece = data[begin : begin + WINDOW + 4 * max(LENGTHS)]
        sums, down = prefix_hashes(piece)
        characters = np.append(np.flatnonzero((piece & 0xC0) != 0x80), len(piece))
        for length in LENGTHS:
            starts, ends = characters[:-length], characters[length:]
            slots = (slice_hashes(sums, down, starts, ends) >> np.uint64(64 - SLOT_BITS)).astype(np.int32)
            found.append(slots if telling is None else slots[telling[slots]])
    return np.unique(np.concatenate(found)) if found else np.empty(0, np.int32)


def features(texts: Texts, telling: np.ndarray | None = None) -> Iterator[np.ndarray]:
    """The n-gram slots of each text, all or the ``telling`` ones."""
    for begin, end in zip(texts.offsets[:-1].tolist(), texts.offsets[1:].tolist()):
        yield _slots(texts.data[begin : end - 1], telling)


def fit(rows: list[np.ndarray], toxic: np.ndarray) -> Classifier:
    """Fit the scaled logistic regression; without both kinds of rows, every text gets the share of toxic ones."""
    size = 1 << SLOT_BITS
    if not 0 < toxic.sum() < len(toxic):
        share = np.clip(toxic.mean() if len(toxic) else 0.0, 0.01, 0.99)
        return Classifier(np.zeros(size, np.float32), float(np.log(share / (1 - share))))
    counts = [np.bincount(np.concatenate([r for r, t in zip(rows, toxic) if t == kind]), minlength=size) for kind in (1, 0)]
    ratio = np.log((counts[0] + 1) / (toxic.sum() + 2)) - np.log((counts[1] + 1) / ((1 - toxic).sum() + 2))
    telling = (counts[0] + counts[1] >= max(2, LEAST_SEEN * len(toxic))) & (np.abs(ratio) >= LEAST_RATIO)
    # Telling slots are numbered from 1; feature 0 is nothing, and gives every row an entry.
    number, ratio = np.cumsum(telling), np.append(0, ratio[telling])
    rows = [np.append(0, number[r[telling[r]]]) for r in rows]
    lengths = np.array([len(r) for r in rows])
    slots, begins = np.concatenate(rows), np.cumsum(lengths) - lengths
    values = ratio[slots] * np.repeat(1 / np.sqrt(lengths), lengths)
    weights, intercept = np.zeros(len(ratio)), 0.0
    mean, square = np.zeros(len(ratio)), np.zeros(len(ratio))
    for step in range(1, ITERATIONS + 1):
        score = np.add.reduceat(weights[slots] * values, begins) + intercept
        error = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - toxic) / len(toxic)
        slope = np.bincount(slots, weights=values * np.repeat(error, lengths), minlength=len(ratio)) + PENALTY * weights / len(toxic)
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        intercept -= error.sum()
    found = np.zeros(size, np.float32)
    found[telling] = (weights * ratio)[1:]
    return Classifier(found, float(intercept))


def scores(texts: Texts, classifier: Classifier) -> np.ndarray:
    """The chance of each text to be toxic."""
    telling = classifier.weights != 0
    sums = [classifier.weights[slots].sum(dtype=np.float64) / (len(slots) + 1) ** 0.5 for slots in features(texts, telling)]
    return 1 / (1 + np.exp(-np.clip(np.array(sums) + classifier.intercept, -30, 30)))


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document belongs to the fifth of all ids that no classifier learns from; false for a null id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def training_rows(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The chosen labelled texts in one partition; the documents are searched for them in parallel."""
    known = labels.where(~held_out() & F.col("doc_id").isNotNull()).select("doc_id", "toxic")
    chosen = [known.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for kind, most in ((1, MAX_TOXIC), (0, MAX_CLEAN))]
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").select("text", "toxic")
    return sample.repartition(1)


def train_classifier(docs: DataFrame, labels: DataFrame) -> Classifier:
    """Learn from the labelled documents that are not held out."""

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, toxic = [], []
        for batch in batches:
            for texts in texts_of(batch.column("text")):
                rows.extend(features(texts))
            toxic.extend(batch.column("toxic").to_pylist())
        found = fit(rows, np.array(toxic))
        yield pa.record_batch({"weights": pa.array([found.weights.tobytes()], pa.binary()), "intercept": pa.array([found.intercept])})

    weights, intercept = training_rows(docs, labels).mapInArrow(learn, "weights binary, intercept double").first()
    return Classifier(np.frombuffer(weights, np.float32), intercept)


def toxicity_scores(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """Add the column ``score`` to the documents: 0 to 1, higher for toxic texts.

    Null and empty texts have no n-grams and get the score of a text without telling ones.  All
    other columns stay as they are; an earlier column ``score`` is replaced.
    """
    bounded_batches(docs.sparkSession)
    docs = docs.drop("score")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chances = np.concatenate([np.empty(0), *(scores(texts, classifier) for texts in texts_of(batch.column("text")))])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(chances)], [*batch.schema.names, "score"])

    return docs.mapInArrow(score, ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields), "score double"]))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with a classifier learnt from the ``labels`` table."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    scored = toxicity_scores(docs, train_classifier(docs, read_table(spark, folder, LABELS)))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
