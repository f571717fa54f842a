"""Vectorised text primitives for Arrow batches.

Texts are handled as one UTF-8 byte array per slice of documents, so that
words, lines and windows of thousands of documents are found and hashed with a
few array operations. Equal spans have equal 64-bit hashes; unequal spans of
ordinary text collide with a chance near 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; a longer document is a slice of its own.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64)
_inverse = np.ones(1, np.uint64)
_BYTE_VALUES = np.random.default_rng(20240601).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A lookup table that is true for the bytes of the given inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


#: Bytes of words that are separated by blanks (space, tab and line breaks).
NOT_BLANK = ~byte_set((0x20, 0x20), (0x09, 0x0D))
#: Bytes of normalised words: digits, lower-case letters, everything not ASCII.
NORMALISED = byte_set((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


@dataclass
class Slice:
    """Consecutive rows of a batch: their text bytes and where each text starts."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """Byte spans of all words of a slice; bounds[d]:bounds[d + 1] are those of text d."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def text(self) -> np.ndarray:
        """The text index of each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cuts a string column into slices of about `limit` bytes; null counts as empty."""
    column = column.fill_null("") if column.null_count else column
    wide = pa.types.is_large_string(column.type)
    _, offset_buffer, data_buffer = column.buffers()
    if not len(column):
        return
    offsets = np.frombuffer(offset_buffer, np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        end = min(end, row + 30_000, len(column))
        yield Slice(row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row])
        row = end


def lower(data: np.ndarray) -> np.ndarray:
    """Lower-cases A-Z only."""
    return _LOWER[data]


def find_words(part: Slice, word_bytes: np.ndarray, data: np.ndarray | None = None) -> Words:
    """Maximal runs of `word_bytes` that do not cross texts."""
    inside = word_bytes[part.data if data is None else data]
    if not len(inside):
        none = np.zeros(0, np.int64)
        return Words(none, none, np.zeros(len(part.offsets), np.int64))
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    heads = part.offsets[:-1][part.offsets[:-1] < len(inside)]
    tails = part.offsets[1:][part.offsets[1:] > 0] - 1
    first[heads], last[tails] = inside[heads], inside[tails]
    starts = np.flatnonzero(first)
    return Words(starts, np.flatnonzero(last) + 1, np.searchsorted(starts, part.offsets))


def _grow(n: int) -> None:
    global _powers, _inverse
    if len(_powers) <= n:
        size = max(n + 1, SLICE_BYTES + (1 << 16))
        with np.errstate(over="ignore"):
            steps = np.full(size, _BASE, np.uint64)
            steps[0] = 1
            _powers = np.cumprod(steps)
            steps[1:] = pow(_BASE, -1, 1 << 64)
            _inverse = np.cumprod(steps)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit values evenly (one-to-one)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Sums:
    """Hashes of arbitrary spans of a sequence, after one pass over it."""

    def __init__(self, values: np.ndarray):
        _grow(len(values))
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _powers[:len(values)], out=self.sums[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * _inverse[starts])

    def windows(self, length: int) -> np.ndarray:
        """Hashes of all runs of `length` items, by start."""
        n = max(0, len(self.sums) - length)
        return mix((self.sums[length:] - self.sums[:n]) * _inverse[:n])


def byte_sums(data: np.ndarray) -> Sums:
    return Sums(_BYTE_VALUES[data])


def word_hashes(words: Words, data: np.ndarray) -> np.ndarray:
    """One 64-bit hash for each word."""
    return byte_sums(data).spans(words.starts, words.ends)


def window_starts(bounds: np.ndarray, length: int) -> np.ndarray:
    """Items at which a run of `length` items of one text starts."""
    counts = np.maximum(0, np.diff(bounds) - length + 1)
    shift = np.repeat(bounds[:-1] - np.concatenate(([0], np.cumsum(counts)[:-1])), counts)
    return np.arange(counts.sum()) + shift


def covered(n: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of n items lie in any of the spans."""
    change = np.bincount(starts, minlength=n + 1)[:n + 1] - np.bincount(ends, minlength=n + 1)[:n + 1]
    return np.cumsum(change)[:n] > 0


def runs(flags: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true items, cut where a text ends."""
    first, last = flags.copy(), flags.copy()
    first[1:] &= ~flags[:-1]
    last[:-1] &= ~flags[1:]
    heads = bounds[:-1][bounds[:-1] < len(flags)]
    tails = bounds[1:][bounds[1:] > 0] - 1
    first[heads], last[tails] = flags[heads], flags[tails]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of item values for each text."""
    sums = np.concatenate(([0], np.cumsum(values)))
    return sums[bounds[1:]] - sums[bounds[:-1]]
