"""Whole Arrow batches of text as arrays of word hashes.

Python tasks that compare words work on one 64-bit hash per word, computed for a block of
texts at once from their UTF-8 bytes. Blocks are bounded in bytes; a longer text is a block
of its own. NULL texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20

_rng = np.random.default_rng(20240229)
_BYTE = _rng.integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15 | 5
_INVERSE = pow(_BASE, -1, 2**64)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}

#: Bytes that belong to words when words are runs without ASCII white space.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

#: Bytes that belong to words when words are runs of digits, ASCII letters and non-ASCII characters.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

#: Each byte, with A-Z in lower case.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0 ... base ** (n - 1), modulo 2 ** 64."""
    if len(_powers[base]) < n:
        steps = np.full(max(n, 1 << 16), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """The hashes with every bit depending on every other."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


@dataclass
class Words:
    """The words of consecutive texts: text t has words first[t] to first[t + 1]."""

    hashes: np.ndarray
    first: np.ndarray
    #: Each word's bytes in ``data``.
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray

    def doc(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def starts(self, n: int) -> np.ndarray:
        """The positions where the n-word windows inside one text start."""
        last = np.repeat(self.first[1:], np.diff(self.first))
        return np.flatnonzero(np.arange(len(self.hashes)) + n <= last)

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all n-word windows inside one text, and the positions where they start."""
        starts = self.starts(n)
        if not len(starts):
            return np.zeros(0, np.uint64), starts
        size = len(self.hashes) - n + 1
        out = np.zeros(size, np.uint64)
        for i in range(n):
            out *= np.uint64(_BASE)
            out += self.hashes[i : i + size]
        return mixed(out[starts]), starts


def words_of(data: np.ndarray, bounds: np.ndarray, in_word: np.ndarray = NOT_SPACE, lower: bool = False) -> Words:
    """The words of texts stored end to end: text t is data[bounds[t]:bounds[t + 1]]."""
    inside = in_word[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    texts = bounds[:-1][bounds[:-1] < bounds[1:]]
    begins[texts] = inside[texts]
    start = np.flatnonzero(begins)
    first = np.searchsorted(start, bounds)
    if not len(start):
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), first, none, none, data)
    # A word's last byte is followed by one that belongs to no word or begins another.
    last = inside.copy()
    last[:-1] &= ~inside[1:] | begins[1:]
    end = np.flatnonzero(last) + 1
    values = np.where(in_word, _BYTE[LOWER] if lower else _BYTE, np.uint64(0))[data]
    values *= powers(_BASE, len(data))
    hashes = np.add.reduceat(values, start) * powers(_INVERSE, len(data))[start]
    return Words(mixed(hashes), first, start, end, data)


def blocks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """A string column in blocks: the first row, the UTF-8 bytes and each text's bounds in them."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(bounds, bounds[row] + BLOCK_BYTES, side="right")) - 1)
        yield row, whole[bounds[row] : bounds[stop]], bounds[row : stop + 1] - bounds[row]
        row = stop


def flat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """starts[0], starts[0] + 1, ... for lengths[0] steps, then the same for the others."""
    total = int(lengths.sum())
    if not total:
        return np.zeros(0, np.int64)
    shift = np.repeat(starts - np.append(0, np.cumsum(lengths)[:-1]), lengths)
    return shift + np.arange(total)
