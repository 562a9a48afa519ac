"""Joining a large fact table to a derived lookup table.

A lookup side is broadcast only after its size has been measured: it is
checkpointed to the shared checkpoint folder (which also cuts its lineage, so a
lost executor does not recompute it), and one small job adds up the bytes of
its rows (string lengths plus fixed-width columns).  It is broadcast when that
total is at most ``max_broadcast_bytes``.  Above that bound the join stays a
shuffle join; adaptive execution then splits hot keys of the large side
(``spark.sql.adaptive.skewJoin.enabled``) instead of sending them to one task.
"""

from __future__ import annotations

import functools
import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    ByteType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from retentio.session import checkpoint_root

#: Largest lookup table, in bytes of row data, that is shipped to every executor.
MAX_BROADCAST_BYTES = 64 * 1024 * 1024


#: Bytes of one value of each fixed-width type; other types count as 16.
FIXED_WIDTHS = {
    BooleanType: 1,
    ByteType: 1,
    ShortType: 2,
    IntegerType: 4,
    DateType: 4,
    FloatType: 4,
    LongType: 8,
    DoubleType: 8,
    TimestampType: 8,
    TimestampNTZType: 8,
    DecimalType: 16,
}


def _row_bytes(df: DataFrame) -> Column:
    """Bytes one row takes: the length of each string or binary value, fixed sizes otherwise."""
    parts = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (StringType, BinaryType)):
            parts.append(F.coalesce(F.octet_length(F.col(field.name)), F.lit(0)))
        else:
            parts.append(F.lit(FIXED_WIDTHS.get(type(field.dataType), 16)))
    return functools.reduce(operator.add, parts, F.lit(8))


def measured_lookup(small: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Materialize a lookup table and mark it for broadcast when it is small enough."""
    checkpoint_root(small.sparkSession)
    saved = small.checkpoint(eager=True)
    size = saved.agg(F.sum(_row_bytes(saved))).first()[0] or 0
    if size <= max_broadcast_bytes:
        return F.broadcast(saved)
    return saved


def join_lookup(
    big: DataFrame,
    small: DataFrame,
    on,
    how: str = "inner",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Join ``big`` to a derived lookup table, broadcasting it only when measured small."""
    return big.join(measured_lookup(small, max_broadcast_bytes), on, how)
