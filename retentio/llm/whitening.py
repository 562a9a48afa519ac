"""Whitening of embeddings: uncorrelated components of unit variance.

The covariance of the distinct vectors is summed by Spark.  What reaches the driver is
one matrix of the vectors' dimensions, whatever the number of rows.  Its pivoted
Cholesky factor is rotated column by column until all columns are orthogonal (one-sided
Jacobi).  The squared lengths of the columns are then the eigenvalues and their
directions the components.  Working on the factor and not on the covariance itself keeps
small eigenvalues as exact as large ones.

Entries are scaled and rounded down to whole numbers first, which makes equal vectors
recognisable and sums over them exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from retentio.llm.storage import EMBEDDINGS, saved
from retentio.sources.tables import read_table

#: Whole numbers stay below this, so that products with counts fit into 64 bits.
LARGEST = 2**40

PROJECTED = StructType([StructField("deviation", LongType()), StructField("whitened", ArrayType(DoubleType()))])


class Whitening(NamedTuple):
    """What turns a vector ``x`` into components: ``(x - total / count) @ directions / sqrt(variances)``."""

    count: int
    total: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    all_variance: float


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """A factor ``f`` of a positive semi-definite matrix, ``f @ f.T``, with as many columns as the rank.

    Each column takes the largest variance that is left.  An entry whose variance is used up
    but for rounding error gives no column.  In the order of the pivots the factor is triangular.
    """
    left = np.diag(matrix).astype(float)
    noise = 4 * left * len(left) * np.finfo(float).eps
    factor = np.zeros((len(left), len(left)))
    for k in range(len(left)):
        left[left <= noise] = 0
        pivot = int(np.argmax(left))
        if left[pivot] == 0:
            return factor[:, :k]
        factor[:, k] = (matrix[:, pivot] - factor[:, :k] @ factor[pivot, :k]) / np.sqrt(left[pivot])
        left = left - factor[:, k] ** 2
        left[pivot] = 0
    return factor


def _rounds(count: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every pair of ``count`` columns once, in rounds of pairs that share no column."""
    ring = list(range(count + count % 2))
    half = len(ring) // 2
    for _ in range(len(ring) - 1):
        pairs = [(a, b) for a, b in zip(ring[:half], reversed(ring[half:])) if max(a, b) < count]
        yield tuple(np.array(side, dtype=int) for side in zip(*pairs)) if pairs else (np.empty(0, int), np.empty(0, int))
        ring = [ring[0], ring[-1], *ring[1:-1]]


def rotated_columns(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """Rotate pairs of columns until all are orthogonal to working precision; the longest come first."""
    columns = factor.copy()
    for _ in range(sweeps):
        worst = 0.0
        for a, b in _rounds(columns.shape[1]):
            left, right = columns[:, a], columns[:, b]
            across, one, other = (left * right).sum(0), (left**2).sum(0), (right**2).sum(0)
            turn = np.abs(across) > 1e-16 * np.sqrt(one * other)
            if not turn.any():
                continue
            a, b, left, right, across, one, other = a[turn], b[turn], left[:, turn], right[:, turn], across[turn], one[turn], other[turn]
            worst = max(worst, float((np.abs(across) / np.sqrt(one * other)).max()))
            ratio = (other - one) / (2 * across)
            tangent = np.where(ratio < 0, -1.0, 1.0) / (np.abs(ratio) + np.hypot(1.0, ratio))
            cosine = 1 / np.hypot(1.0, tangent)
            columns[:, a], columns[:, b] = cosine * (left - tangent * right), cosine * (right + tangent * left)
        if worst < 1e-15:
            break
    return columns[:, np.argsort(-(columns**2).sum(0), kind="stable")]


def whole_numbers(vector: str, scale: int) -> Column:
    """The entries times ``scale``, rounded down; null where an entry is null or not finite, or without a vector."""
    entries = F.col(vector)
    usable = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))))
    scaled = F.transform(entries, lambda c: F.floor(F.least(F.greatest(c.cast("double") * scale, F.lit(-float(LARGEST))), F.lit(float(LARGEST)))))
    return F.when(usable, scaled)


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors of equal length as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _scatter(total: np.ndarray, count: int):
    """The products of centred entries, summed per batch, as rows of the matrix."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scatter = np.zeros((len(total), len(total)))
        for batch in batches:
            centred = _matrix(batch.column("x")) - total / count
            scatter += centred.T @ centred
        place = np.indices(scatter.shape).reshape(2, -1)
        yield pa.record_batch({"i": pa.array(place[0], pa.int32()), "j": pa.array(place[1], pa.int32()), "value": pa.array(scatter.ravel())})

    return sums


def fit_whitening(vectors: DataFrame, components: int) -> Whitening | None:
    """Fit on all distinct ``x`` of ``vectors``; None when there are none."""
    sums = vectors.select(F.posexplode("x").alias("i", "x")).groupBy("i").agg(F.count("x").alias("n"), F.sum("x").alias("s")).orderBy("i").collect()
    if not sums:
        return None
    count, total = sums[0]["n"], np.array([r["s"] for r in sums], dtype=np.int64)
    scatter = np.zeros((len(total), len(total)))
    for row in vectors.mapInArrow(_scatter(total, count), "i int, j int, value double").groupBy("i", "j").agg(F.sum("value").alias("value")).toLocalIterator():
        scatter[row["i"], row["j"]] = row["value"]
    covariance = (scatter + scatter.T) / 2 / count
    columns = rotated_columns(pivoted_cholesky(covariance))[:, :components]
    lengths = np.sqrt((columns**2).sum(0))
    return Whitening(count, total, columns / lengths, lengths**2, float(np.trace(covariance)))


def _deviation(x: np.ndarray, fit: Whitening) -> pa.Array:
    """The squared distance from the mean times the squared count; null beyond 64 bits."""
    farthest = fit.count * float(np.abs(x).max()) + float(np.abs(fit.total).max())
    if farthest**2 * x.shape[1] < 2**63:
        return pa.array(((fit.count * x - fit.total) ** 2).sum(1), pa.int64())
    exact = ((fit.count * x.astype(object) - fit.total.astype(object)) ** 2).sum(1)
    return pa.array([int(v) if v < 2**63 else None for v in exact], pa.int64())


def _projected(fit: Whitening):
    """Each vector's whitened entries and its deviation."""

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch.column("x"))
            white = (x - fit.total / fit.count) @ fit.directions / np.sqrt(fit.variances)
            offsets = pa.array(np.arange(len(x) + 1) * white.shape[1], pa.int32())
            whitened = pa.ListArray.from_arrays(offsets, pa.array(white.ravel()))
            rest = {name: batch.column(name) for name in batch.schema.names if name != "x"}
            yield pa.record_batch(rest | {"deviation": _deviation(x, fit), "whitened": whitened})

    return project


def _identity_error(vectors: DataFrame, fit: Whitening) -> float:
    """The largest entry by which the covariance of the whitened vectors differs from the identity."""
    white = vectors.mapInArrow(_projected(fit), PROJECTED)
    pairs = [(i, j) for i in range(len(fit.variances)) for j in range(i + 1)]
    found = white.agg(*[F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) for i, j in pairs]).first()
    return max((abs(value - (i == j)) for value, (i, j) in zip(found, pairs)), default=0.0)


def whitened(rows: DataFrame, vector: str = "embedding", components: int = 4, scale: int = 256) -> DataFrame:
    """Whiten the column ``vector``: one row for each row of ``rows`` and component.

    The other columns come as the struct ``row``.  ``component`` counts from 1 by falling variance,
    ``whitened`` is the vector's entry there, ``explained`` the component's share of all
    variance, ``n`` the number of distinct vectors that it was fitted on, ``deviation`` the
    squared distance from their mean, times the square of ``n`` (null beyond 64 bits), and
    ``identity_error`` what the fit's covariance is off the identity at most.

    Rows are left out whose vector is null, empty, holds null or non-finite entries, or has
    another length than most.  Repeated vectors count once in the fit; repeated rows all
    come back.  Directions without variance are no components, so equal vectors give no
    rows.  Scaled entries beyond 2**40 count as that.
    """
    spark = rows.sparkSession
    others = F.struct(*[c for c in rows.columns if c != vector]).alias("row")
    usable = rows.select(others, whole_numbers(vector, scale).alias("x")).where("size(x) > 0")
    distinct = saved(usable.select("x").distinct(), "vectors")
    lengths = distinct.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    size = lengths["length"] if lengths else 0
    distinct = distinct.where(F.size("x") == size)
    fit = fit_whitening(distinct, components)
    schema = StructType([usable.schema["row"], *PROJECTED.fields])
    if fit is None or not len(fit.variances):
        white = spark.createDataFrame([], schema)
        explained, error, count = [0.0], 0.0, 0
    else:
        white = usable.where(F.size("x") == size).mapInArrow(_projected(fit), schema)
        explained, error, count = (fit.variances / fit.all_variance).tolist(), _identity_error(distinct, fit), fit.count
    entries = white.select("row", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return entries.select(
        "row",
        (F.col("at") + 1).alias("component"),
        F.lit(count).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.array(*map(F.lit, explained))[F.col("at")].alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first four whitened components of the ``embeddings`` table."""
    rows = read_table(spark, folder, EMBEDDINGS).select("vec_id", "embedding")
    return whitened(rows).select("row.vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error")
