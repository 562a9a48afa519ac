"""Six-month rollup of the wide waterfall.

Each block adds the waterfall's ``Month_k`` columns over a range of months, per
cohort; there is no aggregation across rows.  A block therefore counts
subscription-months, not subscribers: one subscription can add 6 to a block.

The default blocks keep the published report's boundaries, including its gap:
block nine ends at month 54 and block ten covers months 61-63, so months 55-60
belong to no block.  :data:`CONTIGUOUS_BLOCKS` closes the gap with eleven blocks.
"""

from __future__ import annotations

import functools
import operator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio.operators.waterfall import LABEL, month_column

#: The published report's blocks as (column, first month, last month).
DEFAULT_BLOCKS = (
    ("First_Six_Months", 1, 6),
    ("Second_Six_Months", 7, 12),
    ("Third_Six_Months", 13, 18),
    ("Fourth_Six_Months", 19, 24),
    ("Fifth_Six_Months", 25, 30),
    ("Sixth_Six_Months", 31, 36),
    ("Seventh_Six_Months", 37, 42),
    ("Eighth_Six_Months", 43, 48),
    ("Ninth_Six_Months", 49, 54),
    ("Tenth_Six_Months", 61, 63),
)

#: Eleven blocks that cover months 1-63 without a gap.
CONTIGUOUS_BLOCKS = DEFAULT_BLOCKS[:9] + (
    ("Tenth_Six_Months", 55, 60),
    ("Last_Three_Months", 61, 63),
)


def block_sum(first: int, last: int):
    return functools.reduce(operator.add, [F.col(month_column(k)) for k in range(first, last + 1)])


def six_month_rollup(waterfall: DataFrame, blocks=DEFAULT_BLOCKS, label: str = "cohort_start_date") -> DataFrame:
    """Sum the waterfall's month columns into blocks, one row per cohort."""
    return waterfall.select(
        F.col(LABEL).alias(label),
        *[block_sum(first, last).cast("bigint").alias(name) for name, first, last in blocks],
    )


def rollup_from_histogram(hist: DataFrame, blocks=DEFAULT_BLOCKS, label: str = "cohort_start_date") -> DataFrame:
    """The same blocks straight from a (cohort, tenure, subscriptions) histogram.

    A subscription with tenure t adds 1 to every month k <= t, so it adds
    ``max(0, min(t, last) - first + 1)`` to a block of months ``first..last``.
    """
    t, n = F.col("total_active_months"), F.col("subscriptions")

    def months_in(first: int, last: int):
        return F.greatest(F.least(t, F.lit(last)) - F.lit(first - 1), F.lit(0))

    grouped = hist.groupBy("cohort_month").agg(
        *[F.sum(n * months_in(first, last)).cast("bigint").alias(name) for name, first, last in blocks]
    )
    return grouped.select(
        F.date_format(F.col("cohort_month").cast("timestamp"), "yyyy/MM").alias(label), *[name for name, _, _ in blocks]
    )
