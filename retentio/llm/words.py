"""Hashing the words of whole text columns on their Arrow buffers.

The corpus operators compare texts word by word.  Splitting a column into Python
strings costs far more than the comparison itself, so the functions here work on
the UTF-8 bytes of a batch: a byte table says which bytes belong to words, the
edges of its runs are the words, and a polynomial prefix hash gives every word a
64-bit value.  All of it is numpy over a few megabytes at a time; a single long
text is cut at a word edge, so memory does not follow the longest text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text hashed at a time.
WINDOW = 1 << 19

_RANDOM = np.random.default_rng(20240229)
_BYTE_VALUES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]  # A-Z hash as a-z
_ORDER = _RANDOM.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)


def _byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    inside = np.ones(256, dtype=bool)
    for low, high in ranges:
        inside[low : high + 1] = False
    return inside


#: Words are what stands between white space (space, tab to carriage return).
SPACED = _byte_set((0x20, 0x20), (0x09, 0x0D))
#: Words are runs of letters and digits; every character beyond ASCII counts as a letter.
ALPHANUMERIC = _byte_set((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))


class Texts(NamedTuple):
    """Some rows of a text column: their bytes, each text followed by a newline, and where each begins."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """The words of some texts; those of text ``i`` are ``offsets[i]`` up to ``offsets[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def texts_of(column: pa.Array, size: int = WINDOW) -> Iterator[Texts]:
    """Cut a text column into runs of rows of about ``size`` bytes; null counts as empty."""
    ended = pc.binary_join_element_wise(pc.fill_null(column.cast(pa.large_string()), ""), pa.scalar("", pa.large_string()), pa.scalar("\n", pa.large_string()))
    if len(ended) == 0:
        return
    offsets = np.frombuffer(ended.buffers()[1], dtype=np.int64)[ended.offset : ended.offset + len(ended) + 1]
    data = np.frombuffer(ended.buffers()[2], dtype=np.uint8)
    row = 0
    while row < len(ended):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1)
        yield Texts(row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


def powers(base: int, count: int) -> np.ndarray:
    """``base`` to the powers 0 up to ``count - 1``, modulo 2**64."""
    factors = np.full(count, base & (2**64 - 1), dtype=np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    size = 1 << max(16, int(size).bit_length())
    if size not in _powers:
        _powers.clear()
        _powers[size] = powers(_BASE, size), powers(_BASE_INVERSE, size)
    return _powers[size]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, in place."""
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(29)
    return values


def prefix_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running sums from which the hash of any slice of ``data`` follows, and the factors that align them."""
    up, down = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[: len(data)], out=sums[1:])
    return sums, down


def slice_hashes(sums: np.ndarray, down: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the slices from ``starts`` up to ``ends``; equal bytes have equal hashes anywhere."""
    return mixed((sums[ends] - sums[starts]) * down[starts])


def words_of(texts: Texts, kind: np.ndarray, cuts: Callable[[np.ndarray], np.ndarray] | None = None) -> Words:
    """Find and hash the words of some texts, with A-Z read as a-z.

    ``cuts`` may name places within words at which they are to be divided further.
    """
    data, parts, begin = texts.data, [], 0
    while begin < len(data):
        end = min(len(data), begin + WINDOW)
        while end < len(data) and kind[data[end - 1]]:  # go on to the end of the word
            more = np.flatnonzero(~kind[data[end : end + WINDOW]])
            end = end + int(more[0]) + 1 if len(more) else min(len(data), end + WINDOW)
        piece = data[begin:end]
        inside = kind[piece]
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        if inside[0]:
            edges = np.concatenate(([0], edges))
        if len(edges) % 2:
            edges = np.append(edges, len(piece))
        starts, ends = edges[0::2], edges[1::2]
        if cuts is not None:
            within = cuts(piece)
            starts, ends = np.sort(np.concatenate([starts, within])), np.sort(np.concatenate([ends, within]))
        sums, down = prefix_hashes(piece)
        parts.append((slice_hashes(sums, down, starts, ends), starts + begin, ends + begin))
        begin = end
    hashes, starts, ends = (np.concatenate(x) for x in zip(*parts)) if parts else (np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64))
    return Words(hashes, starts, ends, np.searchsorted(starts, texts.offsets))


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash every run of ``length`` consecutive words; entry ``i`` stands for the run that begins at word ``i``."""
    count = max(0, len(hashes) - length + 1)
    total = np.zeros(count, dtype=np.uint64)
    for i in range(length):
        total += hashes[i : i + count] * _ORDER[i]
    return mixed(total)


def shingle_sets(words: Words, length: int) -> Iterator[np.ndarray]:
    """The distinct ``length``-word shingles of each text, sorted.

    A text with fewer words, but not none, has its whole sequence as its one
    shingle; a text without words has none.
    """
    runs = run_hashes(words.hashes, length)
    for begin, end in zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist()):
        if end - begin >= length:
            yield np.unique(runs[begin : end - length + 1])
        elif end > begin:
            yield run_hashes(words.hashes[begin:end], end - begin) ^ np.uint64(end - begin)
        else:
            yield runs[:0]
