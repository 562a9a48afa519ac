"""From raw documents to packed training sequences.

Five stages, each over all that the one before has kept: toxic documents go, one
document of each near-duplicate group stays, documents with benchmark passages go,
personal data is replaced, and the rest is packed into sequences.  Every stage writes
its result, so no stage repeats the work of another, also when executors are lost.

Columns of the documents that a stage does not need pass through it unchanged, whatever
their names.  Documents without text are neither toxic, nor duplicates, nor contaminated;
they stay, and are packed as an end mark alone.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.llm.decontamination import benchmark_overlap
from retentio.llm.near_duplicates import without_near_duplicates
from retentio.llm.packing import pack
from retentio.llm.personal_data import redacted
from retentio.llm.storage import BENCHMARK, LABELS, read_documents, saved
from retentio.llm.toxicity import toxicity_scores, train_classifier
from retentio.sources.tables import read_table


def _kept(docs: DataFrame, chosen: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The documents that ``chosen`` keeps when it sees their texts only, so that its columns can't clash with theirs."""
    rows = docs.select(F.struct(*[c for c in docs.columns if c != "text"]).alias("document"), "text")
    return chosen(rows).select(*[F.col("text") if c == "text" else F.col("document")[c].alias(c) for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the classifier takes for toxic."""
    classifier = train_classifier(docs, read_table(spark, folder, LABELS))
    return _kept(docs, lambda rows: toxicity_scores(rows, classifier).where("score < 0.5"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that consist of benchmark text to a twentieth or more."""
    benchmark = read_table(spark, folder, BENCHMARK)
    return _kept(docs, lambda rows: benchmark_overlap(rows, benchmark).where("not overlap.contaminated"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind in brackets."""
    return redacted(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the token ids of all documents into training sequences."""
    return pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the packed pieces."""
    docs = read_documents(spark, folder)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
