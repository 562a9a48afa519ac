"""Stretches of text that repeat with a short or long period: loops, stutters, tables of filler.

A run is a stretch of words in which every word equals the one a period earlier, as long
as it gets, and at least four periods long.  Periods of a few words are found directly:
the text is compared with itself, shifted by each of them.

Longer periods are found by minimizers at several scales.  At the scale ``w``, for periods
above ``w / 2`` up to ``w``, every ``w`` consecutive words are hashed, and the least hash of
each window of ``w / 2`` places marks a place.  The windows in a run are the same a period
later, so their marks are too, and in between no stretch of ``w`` words is like the marked
one.  So two successive marks with equal hashes stand exactly one period apart.  They are
the seed from which the run is extended word by word to both sides.  A run of four periods
always holds such a pair, so none is missed.

All texts of a batch are searched at once, with a separator between them that equals no
word and no other separator.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from retentio.llm.storage import bounded_batches

#: Periods up to this one are searched by direct comparison.
SHORT = 8
#: A run has at least this many periods and words.
PERIODS, WORDS = 4, 6
#: Bytes of text searched at a time; a longer text is searched alone.
PART = 1 << 21

RUNS = ArrayType(StructType([StructField(name, LongType()) for name in ("start", "length", "period")]))
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _spread(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit values to 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values; ``width`` is a power of two."""
    step = 1
    while step < width:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    return values


def _window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` consecutive words; ``width`` is a power of two."""
    hashes, step = _spread(words.astype(np.uint64) + _MULTIPLIER), 1
    while step < width:
        hashes = _spread(hashes[:-step] * _MULTIPLIER + hashes[step:])
        step *= 2
    return hashes


def _marks(hashes: np.ndarray, window: int) -> np.ndarray:
    """The places whose hash is the least in some window; ``window`` is a power of two."""
    least = ~_least(hashes, window)
    padded = np.full(len(least) + 2 * (window - 1), np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[window - 1 : window - 1 + len(least)] = least
    return np.flatnonzero(hashes == ~_least(padded, window))


def _agreeing(words: np.ndarray, place: int, lag: int, step: int) -> int:
    """How many words from ``place`` on, in the direction ``step``, equal the one ``lag`` words later."""
    count, size = 0, 64
    limit = len(words) - lag - place if step > 0 else place + 1
    while count < limit:
        size = min(2 * size, limit - count)
        begin = place + count if step > 0 else place - count - size + 1
        differ = words[begin : begin + size] != words[begin + lag : begin + lag + size]
        first = np.flatnonzero(differ if step > 0 else differ[::-1])
        if len(first):
            return count + int(first[0])
        count += size
    return count


def _seeded_runs(words: np.ndarray, scale: int) -> Iterator[tuple[int, int, int]]:
    """Runs with a period above half the scale up to the scale, as (start, end, period)."""
    if len(words) < 2 * scale:
        return
    hashes = _window_hashes(words, scale)
    marks = _marks(hashes, scale // 2)
    marks = marks[np.argsort(hashes[marks], kind="stable")]
    lags = marks[1:] - marks[:-1]
    seeds = (hashes[marks[1:]] == hashes[marks[:-1]]) & (lags > scale // 2) & (lags <= scale)
    places, lags = marks[:-1][seeds], lags[seeds]
    order = np.lexsort((places, lags))
    covered = lag_before = -1
    for place, lag in zip(places[order].tolist(), lags[order].tolist()):
        if lag == lag_before and place < covered:
            continue
        covered, lag_before = place + _agreeing(words, place, lag, 1), lag
        yield place + 1 - _agreeing(words, place, lag, -1), covered + lag, lag


def _direct_runs(words: np.ndarray, lag: int) -> Iterator[tuple[int, int, int]]:
    """Runs with the period ``lag`` or a divisor of it, as (start, end, period)."""
    equal = np.zeros(max(0, len(words) - lag) + 2, dtype=np.int8)
    equal[1:-1] = words[lag:] == words[:-lag]
    edges = np.flatnonzero(np.diff(equal))
    starts, ends = edges[0::2], edges[1::2]
    long = ends - starts >= max(WORDS, PERIODS * lag) - lag
    for start, end in zip(starts[long].tolist(), ends[long].tolist()):
        yield start, end + lag, lag


def runs_in(words: np.ndarray, longest: int) -> list[tuple[int, int, int]]:
    """All runs in a sequence of word numbers, as (start, end, period) in this order.

    No stretch without a separator is longer than ``longest``.
    """
    found: dict[tuple[int, int], int] = {}
    direct = (run for lag in range(1, min(SHORT, len(words) - 1) + 1) for run in _direct_runs(words, lag))
    scales = [SHORT << i for i in range(1, 64) if PERIODS * (SHORT << i) // 2 < longest]
    seeded = (run for scale in scales for run in _seeded_runs(words, scale))
    for source in (direct, seeded):
        for start, end, period in source:
            # A stretch also repeats with every multiple of its period.
            if end - start >= max(WORDS, PERIODS * period) and found.get((start, end), period) >= period:
                found[start, end] = period
    return sorted((start, end, period) for (start, end), period in found.items())


def _searched(texts: list[bytes]) -> Iterator[tuple[list[dict], bytes]]:
    """The runs of each text, and its words without the repeats, joined by spaces."""
    split = [text.split() for text in texts]  # bytes split at ASCII white space only
    numbers: dict[bytes, int] = {}
    starts = np.cumsum([0] + [len(words) + 1 for words in split])
    sequence = np.empty(starts[-1], dtype=np.int64)
    for i, words in enumerate(split):
        sequence[starts[i] : starts[i + 1] - 1] = [numbers.setdefault(word, len(numbers)) for word in words]
        sequence[starts[i + 1] - 1] = -i - 1
    of: list[list[tuple[int, int, int]]] = [[] for _ in split]
    found = runs_in(sequence, max(map(len, split), default=0))
    for (start, end, period), i in zip(found, np.searchsorted(starts, [run[0] for run in found], side="right") - 1):
        of[i].append((start - int(starts[i]), end - int(starts[i]), period))
    for words, runs in zip(split, of):
        if runs:
            dropped = np.zeros(len(words) + 1, dtype=np.int64)
            for start, end, period in runs:
                dropped[start + period] += 1
                dropped[end] -= 1
            words = [words[i] for i in np.flatnonzero(np.cumsum(dropped)[:-1] == 0).tolist()]
        yield [{"start": start, "length": end - start, "period": period} for start, end, period in runs], b" ".join(words)


def _parts(texts: list[bytes]) -> Iterator[list[bytes]]:
    """Successive texts of about ``PART`` bytes together."""
    part, size = [], 0
    for text in texts:
        if part and size + len(text) > PART:
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text)
    yield part


def _with_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
    for batch in batches:
        texts, first = batch.column("text").cast(pa.binary()).fill_null(b"").to_pylist(), 0
        for part in _parts(texts):
            runs, collapsed = zip(*_searched(part)) if part else ((), ())
            rows = batch.column("document").slice(first, len(part))
            text = pa.array(collapsed, pa.binary()).cast(pa.string())
            yield pa.record_batch({"document": rows, "runs": pa.array(runs, kind), "text": text})
            first += len(part)


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Find the runs of every text: each row of ``docs`` as the struct ``document`` without its text,
    its ``runs`` and its ``text`` without the repeats.

    Words stand between ASCII white space and are numbered from 0; they are equal only if
    all their characters are.  A run has its smallest period and at least four of them and
    six words; runs come by start, then period, and may overlap.  The text keeps the first
    period of each run, with all words joined by one space.  Texts that are null, empty or
    blank have no words and no runs, and become empty.
    """
    bounded_batches(docs.sparkSession)
    others = F.struct(*[c for c in docs.columns if c != "text"]).alias("document")
    rows = docs.select(others, "text")
    return rows.mapInArrow(_with_runs, StructType([rows.schema["document"], StructField("runs", RUNS), StructField("text", StringType())]))


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the longest one, and digests of all runs and of the text without repeats.

    Of runs of equal length the first counts, then the one with the smaller period.  The
    ``exponent_milli`` is the number of periods in it, in thousandths.
    """
    found = periodic_runs(docs.select("doc_id", "text"))
    order = F.transform("runs", lambda r: F.struct(-r["length"], r["start"], r["period"]))
    longest = F.array_min(order)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    runs = found.select("document.doc_id", "runs", "text", longest.alias("longest"), F.array_join(lines, "").alias("lines"))
    length, start, period = -F.col("longest")["col1"], F.col("longest.start"), F.col("longest.period")
    return runs.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        start.alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(length * 1000 / period).alias("exponent_milli"),
        F.sha2("lines", 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
