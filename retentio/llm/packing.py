"""Packing documents into training sequences with a steady mixture of sources.

Each source is a queue of documents.  A mixture window takes from every queue its
target share of the window, as deficit round-robin does: what a source falls short of
or exceeds by rounding is carried into the next window.  When a queue is used up, the
others go on in their own proportions.  The token at which a source stands when a
window begins therefore follows from the targets and the totals of the queues alone,
and no window has to wait for the one before.

Every queue is dealt into blocks of a bounded number of tokens, whose places in the
queue are running totals.  A block's documents thus know the windows they belong to,
wherever the other blocks are processed: one schedule, with its deficits, holds for
all partitions.  The windows follow each other without a gap, and sequences are cut
every 2048 tokens of the result, so that only the very last one needs padding.
"""

from __future__ import annotations

import functools
import os
import uuid
from collections.abc import Iterator
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retentio.llm.storage import bounded_batches, read_documents, saved
from retentio.llm.words import SPACED, texts_of, words_of

SEQUENCE = 2048
#: Tokens of one mixture window.
MIXTURE_WINDOW = 64 * SEQUENCE
#: Tokens of one block, about.
BLOCK = 1 << 23
#: Least share of a source that has a queue of its own; smaller ones share a queue, so there are at most 1001.
LEAST_SHARE = 1 / 1000
#: Word pieces remembered by each Python worker during a job.
REMEMBERED = 1_500_000
#: Bytes of text whose pieces are looked up at a time.
TOKENIZED = 1 << 22
#: Word pieces that are encoded as one text.
JOINED = 128


_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True
_MARK = np.zeros(256, bool)
_MARK[[*range(33, 39), *range(40, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = True


def _before_marks(data: np.ndarray) -> np.ndarray:
    """Places where a punctuation mark other than an apostrophe follows an ASCII or Latin-1 letter."""
    letter = _LETTER[data]
    letter[1:] |= (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
    return np.flatnonzero(letter[:-1] & _MARK[data[1:]]) + 1


class WordTokenizer:
    """Token ids of whole texts for a vocabulary that drops white space.

    Such a tokenizer treats the pieces between white space one by one, and words
    apart from the marks that follow them, so each distinct piece is encoded once
    and looked up afterwards.  New pieces are encoded many at a time, as the words of
    one text.  Texts that hold a special token are encoded whole.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the tasks of an executor already use all of its cores
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        self.encode = tokenizer.encode_batch
        self.special = [token.content.encode() for token in tokenizer.get_added_tokens_decoder().values()]
        self.known = np.empty(0, np.uint64)
        self.begins, self.lengths, self.ids = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint32)

    def _encoded(self, pieces: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The number of ids of each piece, and the ids, for some pieces at a time."""
        for begin in range(0, len(pieces), 64 * JOINED):
            groups = [pieces[i : i + JOINED] for i in range(begin, min(len(pieces), begin + 64 * JOINED), JOINED)]
            for group, encoded in zip(groups, self.encode([" ".join(group) for group in groups], add_special_tokens=False)):
                ends = np.cumsum(np.fromiter(map(len, group), np.int64, len(group)) + 1)
                begins = np.fromiter(map(itemgetter(0), encoded.offsets), np.int64, len(encoded))
                yield np.bincount(np.searchsorted(ends, begins, side="right"), minlength=len(group)), np.array(encoded.ids, np.uint32)

    def _learn(self, hashes: np.ndarray, pieces: list[str]) -> None:
        lengths, ids = (np.concatenate(x) for x in zip(*self._encoded(pieces)))
        begins = len(self.ids) + np.cumsum(lengths) - lengths
        self.ids = np.concatenate([self.ids, ids])
        place = np.searchsorted(self.known, hashes)
        self.known, self.begins, self.lengths = np.insert(self.known, place, hashes), np.insert(self.begins, place, begins), np.insert(self.lengths, place, lengths)

    def _with_special_tokens(self, data: bytes, offsets: list[int]) -> dict[int, np.ndarray]:
        """The ids of those texts that hold special tokens, by their number."""
        if not any(token in data for token in self.special):
            return {}
        texts = {i: data[a : b - 1] for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:]))}
        texts = {i: text.decode() for i, text in texts.items() if any(token in text for token in self.special)}
        return {i: np.array(self.encode([text], add_special_tokens=False)[0].ids, np.uint32) for i, text in texts.items()}

    def tokenize(self, column: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text; null counts as empty."""
        for texts in texts_of(column, TOKENIZED):
            data = texts.data.tobytes()
            whole = self._with_special_tokens(data, texts.offsets.tolist())
            words = words_of(texts, SPACED, _before_marks)
            distinct, first, inverse = np.unique(words.hashes, return_index=True, return_inverse=True)
            place = np.searchsorted(self.known, distinct)
            new = np.ones(len(distinct), bool)
            new[place < len(self.known)] = self.known[place[place < len(self.known)]] != distinct[place < len(self.known)]
            if len(self.known) + new.sum() > REMEMBERED:
                self.known, new = self.known[:0], np.ones(len(distinct), bool)
                self.begins, self.lengths, self.ids = self.begins[:0], self.lengths[:0], self.ids[:0]
            if new.any():
                spans = zip(words.starts[first[new]].tolist(), words.ends[first[new]].tolist())
                self._learn(distinct[new], [data[a:b].decode("utf-8", "replace") for a, b in spans])
            place = np.searchsorted(self.known, distinct)[inverse]
            lengths = self.lengths[place]
            ends = np.cumsum(lengths)
            total = int(ends[-1]) if len(ends) else 0
            ids = self.ids[np.repeat(self.begins[place] - ends + lengths, lengths) + np.arange(total)]
            borders = np.concatenate(([0], ends))[words.offsets]
            for i, (a, b) in enumerate(zip(borders[:-1].tolist(), borders[1:].tolist())):
                yield whole[i] if i in whole else ids[a:b]


@functools.lru_cache(maxsize=1)
def word_tokenizer(path: str, job: str) -> WordTokenizer:
    """The tokenizer of this process for one job: later tasks of a Python worker know the pieces that earlier ones have met.

    Another job reads the vocabulary file anew, as it may have changed.
    """
    return WordTokenizer(path)


def tokenized(docs: DataFrame, tokenizer: str | None, end_id: int) -> DataFrame:
    """Each document's token ids with ``end_id`` after them, as little-endian bytes: two or four for each id."""
    job = uuid.uuid4().hex

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokenizer(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), job)
        for batch in batches:
            for begin in range(0, batch.num_rows, 1000):
                part = batch.slice(begin, 1000)
                counts, ids = [], []
                for found in words.tokenize(part.column("text")):
                    found = np.append(found, np.uint32(end_id))
                    counts.append(len(found))
                    ids.append(found.astype("<u2" if found.max() < 1 << 16 else "<u4").tobytes())
                yield pa.record_batch({"doc_id": part.column("doc_id"), "source": part.column("source"), "tokens": pa.array(counts, pa.int64()), "ids": pa.array(ids, pa.binary())})

    return docs.mapInArrow(encode, "doc_id long, source string, tokens long, ids binary")


class Schedule(NamedTuple):
    """How far every queue has been read at any place of the packed tokens.

    Between the places ``filled``, at which queues are used up, all queues are read
    at steady rates; ``read`` has a row of tokens for each queue.
    """

    window: int
    filled: np.ndarray
    read: np.ndarray

    def at_window(self, queue: int, windows: np.ndarray) -> np.ndarray:
        """The tokens taken from a queue before each of these windows begins."""
        return np.rint(np.interp(windows * float(self.window), self.filled, self.read[queue])).astype(np.int64)


def schedule(totals: np.ndarray, shares: np.ndarray, window: int) -> Schedule:
    """Read queues of ``totals`` tokens in proportion to ``shares``, each until it is used up."""
    used_up = np.append(0, np.unique(totals / shares))
    read = np.minimum(shares[:, None] * used_up, totals[:, None])
    return Schedule(window, read.sum(axis=0), read)


def mixed_layout(plan: Schedule, queue: int, begin: int, tokens: np.ndarray, sequence: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lay out documents that follow each other in a queue, from its token ``begin`` on.

    Returns, for each piece, its document, its start in the document, its length and
    its place among all packed tokens.  Pieces are cut where a window takes up the
    next queue and at every ``sequence`` places.
    """
    ends = begin + np.cumsum(tokens)
    starts = ends - tokens
    first, last = np.interp([begin, ends[-1] - 1], plan.read[queue], plan.filled) // plan.window
    windows = np.arange(max(0, int(first) - 1), int(last) + 3)
    # Each window's section of this queue: where it begins in the queue, and its place in the result.
    sections = plan.at_window(queue, windows)
    places = sum(plan.at_window(other, windows + (other < queue)) for other in range(len(plan.read)))
    cuts = np.unique(np.concatenate([starts, sections[(sections > begin) & (sections < ends[-1])]]))
    lengths = np.diff(np.append(cuts, ends[-1]))
    # The last section that begins at a cut is the one with tokens; empty sections share its start.
    section = np.searchsorted(sections, cuts, side="right") - 1
    place = places[section] + cuts - sections[section]
    # Cut again at the borders of sequences.
    more = (place + lengths - 1) // sequence - place // sequence
    repeat = np.repeat(np.arange(len(cuts)), more + 1)
    nth = np.arange(len(repeat)) - np.repeat(np.cumsum(more + 1) - more - 1, more + 1)
    from_place = np.maximum(place[repeat], (place[repeat] // sequence + nth) * sequence)
    to_place = np.minimum(place[repeat] + lengths[repeat], (from_place // sequence + 1) * sequence)
    at = cuts[repeat] + from_place - place[repeat]
    document = np.searchsorted(ends, at, side="right")
    return document, at - starts[document], to_place - from_place, from_place


def _block_layout(plan: Schedule, sequence: int):
    piece = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("place", pa.int64())])

    def layout(table: pa.Table) -> pa.Table:
        table = table.sort_by("row")
        document, *found = mixed_layout(plan, table.column("queue")[0].as_py(), table.column("begin")[0].as_py(), table.column("tokens").to_numpy(), sequence)
        borders = np.searchsorted(document, np.arange(table.num_rows + 1))
        pieces = pa.StructArray.from_arrays([pa.array(x) for x in found], fields=list(piece))
        return pa.table({"row": table.column("row"), "pieces": pa.ListArray.from_arrays(pa.array(borders, pa.int32()), pieces)})

    return layout


def _queues(ids: DataFrame, targets: dict[str, float] | None) -> tuple[dict[str, int], np.ndarray, np.ndarray]:
    """The number of each source's queue, and the total and target share of every queue; the last is for all other sources."""
    total = ids.agg(F.sum("tokens")).first()[0] or 0
    sums = ids.groupBy("source").agg(F.sum("tokens").alias("tokens"))
    own = sums.where(F.col("source").isin(list(targets)) if targets else F.col("tokens") >= total * LEAST_SHARE).orderBy("source").collect()
    totals = np.array([r.tokens for r in own] + [total - sum(r.tokens for r in own)], np.float64)
    shares = np.array([targets[r.source] for r in own] + [1 - sum(targets.values())]) if targets else totals / max(1, total)
    return {r.source: i for i, r in enumerate(own)}, totals, np.maximum(shares, LEAST_SHARE)


def pack(docs: DataFrame, tokenizer: str | None = None, end_id: int = 1, source: str = "source", sequence: int = SEQUENCE, window: int = MIXTURE_WINDOW, targets: dict[str, float] | None = None) -> DataFrame:
    """Pack the tokens of all documents into sequences of ``sequence`` tokens.

    Returns one row per piece of a document: ``doc_id``, ``start`` and ``length``
    in the document's tokens, ``ids`` (little-endian unsigned 32-bit integers),
    ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.  Every
    document ends with ``end_id``, so null and empty texts are one token long.
    ``targets`` gives sources their share of every window, at least a thousandth each;
    all others share what is left.  By default each source has its share of the corpus.
    No token is left out: the last windows hold what is left when queues are used up.

    Rows without a source count as those of a source named ``""``, repeated rows are packed as
    often as they occur, and an empty table gives no rows.  ``tokenizer`` is the
    path of a vocabulary file; by default the one in ``TOKENIZER_DIR`` is used.
    """
    bounded_batches(docs.sparkSession)
    queued = docs.select("doc_id", "text", F.coalesce(F.col(source).cast("string"), F.lit("")).alias("source"))
    ids = saved(tokenized(queued, tokenizer, end_id).withColumn("row", F.monotonically_increasing_id()), "tokens")
    numbers, totals, shares = _queues(ids, targets)
    number = F.lit(len(numbers))
    if numbers:
        number = F.coalesce(F.create_map(*[F.lit(x) for item in numbers.items() for x in item])[F.col("source")], number)
    blocks = F.array(*[F.lit(max(1, -(-int(t) // BLOCK))) for t in totals])
    rows = ids.select("row", number.alias("queue"), "tokens").withColumn("block", F.pmod(F.xxhash64("row"), blocks[F.col("queue")]))
    sizes = rows.groupBy("queue", "block").agg(F.sum("tokens").alias("size"))
    begins = sizes.select("queue", "block", (F.sum("size").over(Window.partitionBy("queue").orderBy("block")) - F.col("size")).alias("begin"))
    plan = schedule(totals, shares, window)
    layout = rows.join(begins, ["queue", "block"]).groupBy("queue", "block").applyInArrow(_block_layout(plan, sequence), "row long, pieces array<struct<start:long,length:long,place:long>>")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, 500):
                part = batch.slice(begin, 500)
                pieces = part.column("pieces")
                owner, flat = np.repeat(np.arange(part.num_rows), pieces.value_lengths().to_numpy()), pieces.flatten()
                start, length, place = (flat.field(i).to_numpy() for i in range(3))
                tokens = part.column("tokens").to_numpy()
                raw = [np.frombuffer(x, "<u2" if len(x) == 2 * n else "<u4").astype("<u4") for x, n in zip(part.column("ids").to_pylist(), tokens.tolist())]
                yield pa.record_batch(
                    {
                        "doc_id": part.column("doc_id").take(pa.array(owner)),
                        "start": pa.array(start),
                        "length": pa.array(length),
                        "ids": pa.array([raw[i][a : a + n].tobytes() for i, a, n in zip(owner.tolist(), start.tolist(), length.tolist())], pa.binary()),
                        "doc_tokens": pa.array(tokens[owner]),
                        "sequence_id": pa.array(place // sequence),
                        "offset": pa.array(place % sequence),
                    }
                )

    joined = ids.select("row", "doc_id", "tokens", "ids").join(layout, "row").select("doc_id", "tokens", "ids", "pieces")
    return joined.mapInArrow(cut, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its ids."""
    pieces = pack(read_documents(spark, folder))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
