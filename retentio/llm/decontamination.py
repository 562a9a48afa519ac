"""Benchmark passages in training documents, found through an FM-index of each shard.

A shard of the corpus (a few megabytes of a batch) is indexed once and then
searched for every test phrase.  Only words that occur in the benchmark can be
part of a match, so the index holds the runs of such words that are long enough
for the shortest phrase; nothing that could match is left out.

The index is the Burrows-Wheeler transform of those runs with wavelet ranks.
All phrases are searched backwards at the same time, one word per step.  Where a
phrase occurs follows from sampled suffix positions, and the words under any
occurrence are merged into the spans to remove.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.llm.storage import BENCHMARK, bounded_batches, read_documents
from retentio.llm.words import ALPHANUMERIC, Texts, texts_of, words_of
from retentio.sources.tables import read_table

#: Largest benchmark, in bytes of text, that is sent to every executor.
MAX_BENCHMARK_BYTES = 64 << 20
#: Bytes of text in one indexed shard.
SHARD_BYTES = 1 << 23


class Phrases(NamedTuple):
    """Test phrases: distinct word sequences padded on the left with -1, and the items that hold each."""

    vocabulary: np.ndarray
    codes: np.ndarray
    items: list[list[str]]
    shortest: int


def test_phrases(items: list[tuple[object, str]], length: int) -> Phrases:
    """Every run of ``length`` words of each item; an item with fewer words, but not none, is one phrase."""
    words = words_of(next(texts_of(pa.array([t for _, t in items], pa.large_string()), 1 << 62)), ALPHANUMERIC) if items else None
    vocabulary = np.unique(words.hashes) if items else np.empty(0, np.uint64)
    held: dict[tuple[int, ...], set[str]] = {}
    for row, (item, _) in enumerate(items):
        codes = np.searchsorted(vocabulary, words.hashes[words.offsets[row] : words.offsets[row + 1]]).tolist()
        for begin in range(max(1, len(codes) - length + 1) if codes else 0):
            held.setdefault(tuple(codes[begin : begin + length]), set()).add(str(item))
    table = np.full((len(held), length), -1, dtype=np.int64)
    for row, phrase in enumerate(held):
        table[row, length - len(phrase) :] = phrase
    return Phrases(vocabulary, table, [sorted(x) for x in held.values()], min(map(len, held), default=length))


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Sort all suffixes by doubling the length that ranks take into account."""
    ranks = np.unique(symbols, return_inverse=True)[1].astype(np.int64)
    size = len(ranks)
    step = 1
    while True:
        following = np.zeros(size, np.int64)
        following[:-step] = ranks[step:] + 1
        keys = ranks * (size + 1) + following
        order = np.argsort(keys, kind="stable")
        changes = np.concatenate(([0], np.cumsum(keys[order][1:] != keys[order][:-1])))
        ranks = np.empty(size, np.int64)
        ranks[order] = changes
        if changes[-1] == size - 1:
            return order
        step *= 2


class FMIndex:
    """Backward search over a sequence of symbols from 1 up to ``top``; 0 is kept for its end."""

    def __init__(self, symbols: np.ndarray, top: int, sample: int = 8):
        text = np.append(symbols, 0)
        order = suffix_order(text)
        self.last = text[order - 1]
        self.begins = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=top + 1))))
        self.sampled = order % sample == 0
        self.sample_rank = np.cumsum(self.sampled) - 1
        self.positions = order[self.sampled]
        self.levels = []
        rest = self.last
        for bit in reversed(range(top.bit_length())):
            ones = (rest >> bit) & 1
            self.levels.append((bit, np.concatenate(([0], np.cumsum(ones))), len(ones) - int(ones.sum())))
            rest = np.concatenate((rest[ones == 0], rest[ones == 1]))

    def _rank(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """How often each symbol stands before each row in the last column, by wavelet levels."""
        low, high = np.zeros_like(rows), rows
        for bit, ones, zeros in self.levels:
            one = (symbols >> bit) & 1 == 1
            low = np.where(one, zeros + ones[low], low - ones[low])
            high = np.where(one, zeros + ones[high], high - ones[high])
        return high - low

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rows at which each phrase begins, as ranges; -1 on the left of a phrase is padding."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.last))
        for column in reversed(range(phrases.shape[1])):
            symbols = phrases[:, column]
            active = (symbols >= 0) & (high > low)
            s = symbols[active]
            low[active] = self.begins[s] + self._rank(s, low[active])
            high[active] = self.begins[s] + self._rank(s, high[active])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Where in the sequence each row's suffix begins: step back until a sampled one."""
        found, steps, rows = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64), rows.copy()
        open_ = np.arange(len(rows))
        while len(open_):
            done = self.sampled[rows[open_]]
            found[open_[done]] = self.positions[self.sample_rank[rows[open_[done]]]] + steps[open_[done]]
            open_ = open_[~done]
            symbols = self.last[rows[open_]]
            rows[open_] = self.begins[symbols] + self._rank(symbols, rows[open_])
            steps[open_] += 1
        return found


class Matches(NamedTuple):
    """For each text: its words, the words under a match, the item ids and the matched byte spans."""

    n_words: np.ndarray
    n_hit: np.ndarray
    items: list[list[str]]
    spans: list[list[dict[str, int]]]


def find_phrases(texts: Texts, phrases: Phrases) -> Matches:
    """Search one shard for all phrases."""
    words = words_of(texts, ALPHANUMERIC)
    count = len(texts.offsets) - 1
    n_words = np.diff(words.offsets)
    nothing = Matches(n_words, np.zeros(count, np.int64), [[] for _ in range(count)], [[] for _ in range(count)])
    if not len(words.hashes) or not len(phrases.codes):
        return nothing
    codes = np.minimum(np.searchsorted(phrases.vocabulary, words.hashes), len(phrases.vocabulary) - 1)
    known = phrases.vocabulary[codes] == words.hashes
    owner = np.repeat(np.arange(count), n_words)
    # Runs of benchmark words within one text; the shortest phrase bounds the runs that matter.
    begins = np.flatnonzero(known & ~(np.concatenate(([False], known[:-1])) & (owner == np.concatenate(([-1], owner[:-1])))))
    ends = np.flatnonzero(known & ~(np.concatenate((known[1:], [False])) & (owner == np.concatenate((owner[1:], [-1]))))) + 1
    long_enough = ends - begins >= phrases.shortest
    begins, lengths = begins[long_enough], (ends - begins)[long_enough]
    if not len(begins):
        return nothing
    # Each run is followed by one separator, symbol 1; benchmark words are the symbols from 2 up.
    places = np.concatenate(([0], np.cumsum(lengths + 1)))
    origin = np.repeat(begins - places[:-1], lengths + 1) + np.arange(places[-1])
    symbols = np.ones(places[-1], np.int64)
    inside = np.ones(places[-1], bool)
    inside[places[1:] - 1] = False
    symbols[inside] = codes[origin[inside]] + 2
    index = FMIndex(symbols, len(phrases.vocabulary) + 1)
    low, high = index.search(np.where(phrases.codes >= 0, phrases.codes + 2, -1))
    sizes = high - low
    if not sizes.sum():
        return nothing
    which = np.repeat(np.arange(len(sizes)), sizes)
    rows = np.repeat(low - np.concatenate(([0], np.cumsum(sizes)[:-1])), sizes) + np.arange(sizes.sum())
    first = origin[index.locate(rows)]
    width = (phrases.codes >= 0).sum(axis=1)[which]
    edges = np.zeros(len(words.hashes) + 1, np.int64)
    np.add.at(edges, first, 1)
    np.add.at(edges, first + width, -1)
    hit = np.cumsum(edges[:-1]) > 0
    n_hit = np.bincount(owner[hit], minlength=count)
    items: list[set[str]] = [set() for _ in range(count)]
    for text, phrase in np.unique(np.stack([owner[first], which], axis=1), axis=0).tolist():
        items[text].update(phrases.items[phrase])
    spans: list[list[dict[str, int]]] = [[] for _ in range(count)]
    turns = np.diff(np.concatenate(([0], hit.astype(np.int8), [0])))
    for a, b in zip(np.flatnonzero(turns == 1).tolist(), np.flatnonzero(turns == -1).tolist()):
        while a < b:  # a span ends with its text
            text = int(owner[a])
            stop = min(b, int(words.offsets[text + 1]))
            base = int(texts.offsets[text])
            spans[text].append({"start": int(words.starts[a]) - base, "end": int(words.ends[stop - 1]) - base})
            a = stop
    return Matches(n_words, n_hit, [sorted(x) for x in items], spans)


def _collected_phrases(benchmark: DataFrame, length: int) -> Phrases:
    size = benchmark.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    if size > MAX_BENCHMARK_BYTES:
        raise ValueError(f"the benchmark has {size} bytes of text; search it in parts of at most {MAX_BENCHMARK_BYTES}")
    return test_phrases([tuple(r) for r in benchmark.where("item_id is not null").select("item_id", "text").collect()], length)


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, length: int = 13, share: int = 20) -> DataFrame:
    """Add to each document what it has in common with the benchmark.

    Words are runs of ASCII letters and digits and of any characters beyond
    ASCII, with A-Z read as a-z.  The columns of ``docs`` stay as they are,
    followed by the struct ``overlap``: ``n_words``, ``n_hit`` (words under any
    occurrence of a phrase), ``items`` (ids of the items found, sorted as
    strings), ``spans`` (merged byte ranges of the UTF-8 text to remove) and
    ``contaminated`` (at least one word in ``share`` is hit).  A null or empty
    text has no words and is clean; benchmark rows without an id or words are
    not searched; repeated rows are judged alike.
    """
    bounded_batches(docs.sparkSession)
    phrases = _collected_phrases(benchmark, length)
    docs = docs.drop("overlap")
    kind = "struct<n_words:long,n_hit:long,items:array<string>,spans:array<struct<start:long,end:long>>,contaminated:boolean>"
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in texts_of(batch.column("text"), SHARD_BYTES):
                found = find_phrases(texts, phrases)
                part = batch.slice(texts.first, len(found.n_words))
                dirty = (found.n_hit > 0) & (share * found.n_hit >= found.n_words)
                columns = [pa.array(found.n_words, pa.int64()), pa.array(found.n_hit, pa.int64()), pa.array(found.items, pa.list_(pa.string())), pa.array(found.spans, span), pa.array(dirty)]
                overlap = pa.StructArray.from_arrays(columns, ["n_words", "n_hit", "items", "spans", "contaminated"])
                yield pa.RecordBatch.from_arrays([*part.columns, overlap], [*part.schema.names, "overlap"])

    return docs.mapInArrow(search, ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields), f"overlap {kind}"]))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is benchmark text, on phrases of 13 words."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    found = benchmark_overlap(docs, read_table(spark, folder, BENCHMARK))
    return found.select(
        "doc_id",
        "overlap.n_words",
        "overlap.n_hit",
        F.size("overlap.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("overlap.items", ",").cast("binary"), 256).alias("items_sha256"),
        "overlap.contaminated",
    )
