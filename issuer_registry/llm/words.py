"""Vectorised word and word-sequence fingerprints of Arrow text columns.

Tasks that compare texts word by word work on 64-bit fingerprints instead of
Python strings.  A batch of texts is read straight from its Arrow buffers, the
words are found with a 256-entry byte table, and each word's fingerprint is a
polynomial over its bytes, taken from running sums.  Sequences of consecutive
words get fingerprints in the same way from those of their words.  Memory per
block is bounded, so a very long text costs time, not memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_BLOCK = 1 << 19
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_STEP = np.uint64(0xD6E8FEB86659FD93 | 1)


def byte_class(delimiters: bytes) -> np.ndarray:
    """A table that is true for every byte that belongs to a word."""
    table = np.ones(256, dtype=bool)
    table[np.frombuffer(delimiters, dtype=np.uint8)] = False
    return table


#: Words between white space: every byte but the space and the control characters tab to carriage return.
SPACED = byte_class(bytes([0x20, *range(0x09, 0x0E)]))
#: Words of digits, letters and all characters beyond ASCII.
ALPHANUMERIC = byte_class(bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]))

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit value over all of its bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class _Powers:
    """Powers of an odd number and of its inverse modulo 2**64."""

    def __init__(self, base: np.uint64):
        self.base, self.inverse = base, np.uint64(pow(int(base), -1, 1 << 64))
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def __reduce__(self):
        return _Powers, (self.base,)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 1024)
            grow = lambda b: np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, b, np.uint64)]), dtype=np.uint64)
            self.up, self.down = grow(self.base), grow(self.inverse)
        return self.up[:n], self.down[:n]


_BYTE_POWERS, _WORD_POWERS = _Powers(_BASE), _Powers(_STEP)


def _sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, powers: _Powers) -> np.ndarray:
    """Polynomials over ``values[start:end]`` that do not depend on the start."""
    up, down = powers.upto(len(values))
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up, dtype=np.uint64, out=total[1:])
    return (total[ends] - total[starts]) * down[starts]


def _span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    out = np.empty(len(starts), dtype=np.uint64)
    at = 0
    while at < len(starts):
        base = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, base + _BLOCK, side="right")))
        s, e = starts[at:to] - base, ends[at:to] - base
        out[at:to] = mix(_sums(data[base:ends[to - 1]] + np.uint64(1), s, e, _BYTE_POWERS) + (e - s).astype(np.uint64))
        at = to
    return out


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Fingerprints of every run of ``length`` consecutive words; run ``i`` starts at word ``i``."""
    n = len(words) - length + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    out = np.empty(n, dtype=np.uint64)
    for at in range(0, n, _BLOCK):
        size = min(_BLOCK, n - at)
        starts = np.arange(size)
        out[at:at + size] = mix(_sums(words[at:at + size + length - 1], starts, starts + length, _WORD_POWERS))
    return out


@dataclass
class Words:
    """The words of consecutive texts: row ``r`` has the words ``first[r]`` to ``first[r + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    data: np.ndarray

    def rows(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def sequences(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Start word and fingerprint of every run of ``length`` words within one text."""
        runs = sequence_hashes(self.hashes, length)
        last = np.repeat(self.first[1:], np.diff(self.first))[:len(runs)]
        inside = np.flatnonzero(np.arange(len(runs)) + length <= last)
        return inside, runs[inside]


def _buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and row offsets of a string or binary column; a null has no bytes."""
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    n = len(texts)
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + n + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def find_words(texts: pa.Array, table: np.ndarray, lower: bool) -> Words:
    """Find and fingerprint the words of every text; ``lower`` lower-cases A to Z first."""
    data, offsets = _buffers(texts)
    if lower:
        data = _LOWER[data]
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = table[data]
    edges = inside[1:] != inside[:-1]
    # A text ends a word even where the next one starts with a word byte.
    cuts = offsets[1:-1]
    cuts = np.unique(cuts[(cuts > 0) & (cuts < len(data))])
    cuts = cuts[inside[cuts] & inside[cuts + 1]]
    at = np.flatnonzero(edges)
    starts, ends = at[::2], at[1::2]
    if len(cuts):
        starts, ends = np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))
    return Words(_span_hashes(data, starts, ends), starts, ends, np.searchsorted(starts, offsets), data)


def slices(batch: pa.RecordBatch, column: str, most_bytes: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the texts of each part take about ``most_bytes`` (or are one text)."""
    sizes = np.diff(_buffers(batch.column(column))[1])
    at, total = 0, 0
    for i, size in enumerate(sizes):
        if i > at and total + size > most_bytes:
            yield batch.slice(at, i - at)
            at, total = i, 0
        total += int(size)
    if at < batch.num_rows:
        yield batch.slice(at)
