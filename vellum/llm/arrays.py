"""Whole Arrow columns of text as numpy arrays: words, their hashes, their documents.

Texts are handled as one long buffer of UTF-8 bytes with document offsets, a
few megabytes at a time, so the per-word work runs in numpy rather than in a
Python loop.  A word is identified by a 64-bit hash of its bytes; two different
words of one corpus share a hash with a probability of about n**2 / 2**65.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (a bijection)."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_powers = {base: np.ones(1, np.uint64) for base in (_BASE, _INVERSE)}


def powers(base: int, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        steps = np.full(max(n, 2 * CHUNK_BYTES), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:n]


class RollingHash:
    """Hashes of any slices of one sequence of 64-bit values."""

    def __init__(self, values: np.ndarray):
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers(_BASE, len(values)), out=self.sums[1:])
        self.inverse = powers(_INVERSE, len(values) + 1)

    def raw(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self.sums[ends] - self.sums[starts]) * self.inverse[starts]

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix(self.raw(starts, ends))


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts back to back and where each begins; a null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def text_chunks(column: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about ``size`` bytes: first row, end row, bytes, offsets."""
    data, offsets = text_buffer(column)
    row = 0
    while row < len(offsets) - 1:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


class WordRule:
    """Which bytes belong to words, and the value each adds to a word's hash.

    The ASCII letters A-Z count as a-z.  Bytes of multi-byte characters are all
    128 or more, so a rule over ASCII separators also holds for UTF-8 text.
    """

    def __init__(self, separators: bytes):
        self.inside = np.ones(256, bool)
        self.inside[list(separators)] = False
        folded = np.arange(256, dtype=np.uint64)
        folded[65:91] += np.uint64(32)
        self.values = mix(folded + np.uint64(0x1234567))


SPACED_WORDS = WordRule(b" \t\n\v\f\r")
ALPHANUMERIC_WORDS = WordRule(bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))
LETTER_WORDS = WordRule(bytes([*range(0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))


class Words:
    """The words of a chunk: byte ``starts`` and ``ends``, ``hashes``, and ``first``,
    the index of each document's first word (one entry more than documents)."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, rule: WordRule):
        inside = rule.inside[data]
        before = np.zeros(len(data) + 1, bool)
        before[1:] = inside
        after = np.zeros(len(data) + 1, bool)
        after[:-1] = inside
        opens = np.zeros(len(data) + 1, bool)
        opens[offsets] = True
        self.starts = np.flatnonzero(after & (~before | opens))
        self.ends = np.flatnonzero(before & (~after | opens))
        self.hashes = RollingHash(rule.values[data]).of(self.starts, self.ends)
        self.first = np.searchsorted(self.starts, offsets)


def sequence_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash for every run of ``width`` consecutive values."""
    n = max(0, len(hashes) - width + 1)
    out = np.zeros(n, np.uint64)
    for k in range(width):
        out = mix(out + hashes[k : k + n] + np.uint64(k + 1))
    return out


class Numbering:
    """Numbers 0, 1, 2... for 64-bit hashes in the order they were added.

    An open-addressing table, looked up for whole arrays at once.
    """

    def __init__(self, bits: int = 16):
        self.size = 0
        self._allot(bits)

    def _allot(self, bits: int) -> None:
        self.bits = bits
        self.keys = np.zeros(1 << bits, np.uint64)
        self.numbers = np.full(1 << bits, -1, np.int32)

    def _homes(self, keys: np.ndarray) -> np.ndarray:
        return (keys >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, -1 for those not added yet."""
        out = np.full(len(keys), -1, np.int64)
        left, at = np.arange(len(keys)), self._homes(keys)
        while len(left):
            numbers = self.numbers[at]
            same = (numbers >= 0) & (self.keys[at] == keys[left])
            out[left[same]] = numbers[same]
            on = (numbers >= 0) & ~same
            left, at = left[on], (at[on] + 1) & (len(self.keys) - 1)
        return out

    def add(self, keys: np.ndarray) -> None:
        """Number distinct keys that are not in the table."""
        if 2 * (self.size + len(keys)) > len(self.keys):
            old = self.keys[self.numbers >= 0], self.numbers[self.numbers >= 0]
            self._allot((2 * (self.size + len(keys))).bit_length())
            self._place(*old)
        self._place(keys, np.arange(self.size, self.size + len(keys), dtype=np.int32))
        self.size += len(keys)

    def _place(self, keys: np.ndarray, numbers: np.ndarray) -> None:
        at = self._homes(keys)
        while len(keys):
            free = self.numbers[at] < 0
            self.numbers[at[free]] = numbers[free]
            won = self.numbers[at] == numbers
            self.keys[at[won]] = keys[won]
            keys, numbers, at = keys[~won], numbers[~won], (at[~won] + 1) & (len(self.keys) - 1)


def distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct hashes, where each first stands, and the place of every hash among them."""
    inverse, values = pd.factorize(hashes)
    first = np.zeros(len(values), np.int64)
    first[inverse[::-1]] = np.arange(len(inverse))[::-1]
    return values, first, inverse


@lru_cache(maxsize=4)
def multipliers(n: int, seed: int = 1) -> np.ndarray:
    """``n`` odd 32-bit multipliers, the same in every process."""
    return (mix(np.arange(n, dtype=np.uint64) + np.uint64(seed << 20)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
