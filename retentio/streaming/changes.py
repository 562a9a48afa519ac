"""Structured Streaming over the billing change feed.

The feed is a folder of Parquet files that grows as messages arrive.  Every job
here reads it with ``readStream``, drops redeliveries with a streaming
``dropDuplicates("change_id")`` (its state lives in the checkpoint, so a
redelivery is dropped even when it arrives after a restart; between batches RocksDB
keeps it on disk, since it holds every id ever seen) and then writes in
one of two exactly-once ways:

* **file sink** (:func:`ingest_changes`): Spark's Parquet sink records committed
  files in its own log, so a batch replayed after a failure is never visible
  twice;
* **batch-partitioned output** (counts and state): ``foreachBatch`` writes the
  batch's result into a folder named after the batch id, overwriting it, so a
  replayed batch replaces its own earlier attempt.  Readers combine the
  partitions: counts are summed per key, and the subscription state keeps the
  latest update per id.

Late changes need no watermark: a count is a sum of partial counts, so a late
change simply adds to its day; a state update replays every logged change of
the ids it touches in effective order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from retentio.operators import changes as feed_ops
from retentio.sources.state import StateStore

CHANGE_SCHEMA = (
    "change_id bigint, subscription_id string, account_id bigint, change_type string, "
    "effective_at timestamp, recorded_at timestamp, plan_type string, cancel_time timestamp, source string"
)
BATCH = "batch_id"


def change_stream(spark: SparkSession, source: str, pattern: str = "*.parquet", files_per_batch: int = 64) -> DataFrame:
    """The change feed as a stream of deduplicated changes, in file arrival order."""
    raw = (
        spark.readStream.schema(CHANGE_SCHEMA)
        .option("pathGlobFilter", pattern)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source)
    )
    return raw.dropDuplicates(["change_id"])


STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
#: Keeps the ids of all changes seen on the executors' disks instead of in their heap.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _run(spark: SparkSession, writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now, then stop; a rerun resumes from the checkpoint.

    Streams read their state store from the session when they start, so the session's own
    choice is put back afterwards.
    """
    own = spark.conf.get(STATE_STORE_SETTING)
    spark.conf.set(STATE_STORE_SETTING, STATE_STORE)
    try:
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        spark.conf.set(STATE_STORE_SETTING, own)
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def ingest_changes(stream: DataFrame, table: str, checkpoint: str) -> None:
    """Append each new change once to the Parquet table folder ``table``."""
    _run(stream.sparkSession, stream.writeStream.format("parquet").option("path", table).outputMode("append"), checkpoint)


def read_ingested(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(CHANGE_SCHEMA).parquet(table)


def _write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{folder}/{BATCH}={batch_id}")


def stream_counts(
    stream: DataFrame,
    keys: list[Column],
    counts: dict[str, Column],
    table: str,
    checkpoint: str,
) -> None:
    """Per micro-batch and key, count the new changes that meet each condition and write that as the batch's partition.

    Keys and conditions are part of the stream, since Spark does not look into the batch
    function: only the columns they need are read and shuffled to drop redeliveries.
    """
    flagged = stream.select(*keys, *[condition.alias(name) for name, condition in counts.items()])
    key_names = flagged.columns[: len(keys)]

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch.groupBy(*key_names).agg(*[F.count_if(name).alias(name) for name in counts]), table, batch_id)

    _run(stream.sparkSession, flagged.writeStream.foreachBatch(on_batch), checkpoint)


def read_counts(spark: SparkSession, table: str, key_names: list[str], count_names: list[str]) -> DataFrame:
    """Sum the per-batch partial counts into one row per key."""
    partials = spark.read.parquet(table)
    return partials.groupBy(*key_names).agg(*[F.sum(c).cast("bigint").alias(c) for c in count_names])


def daily_change_counts(stream: DataFrame, table: str, checkpoint: str) -> None:
    stream_counts(
        stream,
        [F.to_date("effective_at").alias("effective_date"), F.col("change_type")],
        {"changes": F.lit(True)},
        table,
        checkpoint,
    )


def arrivals_by_hour(stream: DataFrame, table: str, checkpoint: str) -> None:
    late = F.unix_micros("recorded_at") - F.unix_micros("effective_at") > F.lit(86_400 * 1_000_000)
    stream_counts(
        stream,
        [F.date_trunc("hour", "recorded_at").alias("hour"), F.col("source")],
        {"arrivals": F.lit(True), "late_arrivals": late},
        table,
        checkpoint,
    )


def new_subscriptions_by_plan(stream: DataFrame, table: str, checkpoint: str) -> None:
    stream_counts(
        stream.where(F.col("change_type") == feed_ops.CREATE),
        [F.to_date("effective_at").alias("effective_date"), F.col("plan_type")],
        {"creates": F.lit(True)},
        table,
        checkpoint,
    )


def account_daily_changes(stream: DataFrame, table: str, checkpoint: str) -> None:
    stream_counts(
        stream,
        [F.col("account_id"), F.to_date("effective_at").alias("effective_date")],
        {"changes": F.lit(True), "cancels": F.col("change_type") == feed_ops.CANCEL},
        table,
        checkpoint,
    )


# Subscription state ---------------------------------------------------------------------


def maintain_state(
    stream: DataFrame, start_state: DataFrame, folder: str, checkpoint: str, compact_every: int = 50
) -> None:
    """Merge each micro-batch of changes into the subscription state kept under ``folder``.

    The state is a :class:`~retentio.sources.state.StateStore`: the start state
    written once, a log of every change by batch, and per batch the recomputed
    rows of the ids it touched; every ``compact_every`` batches the updates are
    folded into a new base.  The streaming deduplication already dropped
    redeliveries, and a replayed batch that was already committed changes nothing.
    Use one ``folder`` with one ``checkpoint``: both count the same batches.
    """
    store = StateStore(stream.sparkSession, folder)
    store.initialize(start_state)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        store.apply(batch, batch_id)
        if (batch_id + 1) % compact_every == 0:
            store.compact()

    _run(stream.sparkSession, stream.writeStream.foreachBatch(on_batch), checkpoint)


def read_state(spark: SparkSession, folder: str) -> DataFrame:
    """The current state: the latest update per id over the start state; deleted ids are absent."""
    return StateStore(spark, folder).read()

