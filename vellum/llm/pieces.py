"""Splitting text into byte-level BPE pre-tokens, and remembering their token ids.

The published split pattern of the byte-level vocabularies is

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

``split`` finds the same pieces from runs of character classes, for many texts
at once.  Words repeat, so each worker keeps the ids of the pieces it has seen.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache
from itertools import chain

import numpy as np
import regex

from vellum.llm.arrays import Numbering, RollingHash, distinct, mix

_SPACE, _LETTER, _NUMBER, _OTHER = range(4)


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray]:
    kinds = np.full(0x110000, _OTHER, np.uint8)
    for first, last in ((0, 0xD800), (0xE000, 0x110000)):
        text = "".join(map(chr, range(first, last)))
        for kind, pattern in ((_SPACE, r"\s+"), (_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+")):
            for run in regex.finditer(pattern, text):
                kinds[first + run.start() : first + run.end()] = kind
    return kinds, mix(np.arange(0x110000, dtype=np.uint64) + np.uint64(77))


def split(codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where pieces begin in ``codes``, the code points of texts that begin at ``offsets``."""
    n = len(codes)
    kinds = _tables()[0][codes]
    opens = np.zeros(n + 1, bool)
    opens[offsets] = True
    begins = opens[:n].copy()
    begins[1:] |= kinds[1:] != kinds[:-1]
    # The last white space before other characters stands alone, or joins them if it is a blank.
    after = 1 + np.flatnonzero((kinds[1:] != _SPACE) & (kinds[:-1] == _SPACE) & ~opens[1:n])
    begins[after - 1] = True
    begins[after] = codes[after - 1] != 32
    # Contractions: an apostrophe that begins a piece takes the letters of its ending along.
    room = np.concatenate([codes, np.zeros(2, codes.dtype)])
    marks = np.flatnonzero((codes == 39) & begins)
    marks = marks[~opens[marks + 1]]
    one, two = room[marks + 1], room[marks + 2]
    short = np.isin(one, [ord(c) for c in "stmd"])
    long = (((one == 114) | (one == 118)) & (two == 101)) | ((one == 108) & (two == 108))
    long &= ~opens[np.minimum(marks + 2, n)]
    for found, length in ((marks[short], 2), (marks[long & ~short], 3)):
        begins[found + 1] = False
        ends = found + length
        begins[ends[ends < n]] = True
    return np.flatnonzero(begins)


class PieceIds:
    """Token ids of whole texts, each distinct piece encoded once per worker.

    ``encode`` maps a list of pieces to a list of id lists.  Past ``limit``
    pieces the memory starts afresh, which bounds it and changes no result.
    """

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], limit: int = 800_000):
        self.encode, self.limit = encode, limit
        self._forget()

    def _forget(self) -> None:
        self.known = Numbering()
        self.ids = np.zeros(1 << 16, np.int32)
        self.begin = np.zeros(1 << 16, np.int64)
        self.used = 0

    def _learn(self, hashes: np.ndarray, pieces: list[str]) -> None:
        found = self.encode(pieces)
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        flat = np.fromiter(chain.from_iterable(found), np.int32, int(lengths.sum()))
        n = self.known.size
        while len(self.ids) < self.used + len(flat):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        while len(self.begin) < n + len(found) + 1:
            self.begin = np.concatenate([self.begin, np.zeros_like(self.begin)])
        self.ids[self.used : self.used + len(flat)] = flat
        self.begin[n + 1 : n + 1 + len(found)] = self.used + np.cumsum(lengths)
        self.used += len(flat)
        self.known.add(hashes)

    def of(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in ``data`` (UTF-8) back to back, and where each text's begin."""
        text = data.tobytes().decode()
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        if not len(codes):
            return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
        leads = np.zeros(len(data) + 1, np.int64)
        np.cumsum((data & 0xC0) != 0x80, out=leads[1:])
        begins = split(codes, leads[offsets])
        ends = np.append(begins[1:], len(codes))
        hashes, first, inverse = distinct(RollingHash(_tables()[1][codes]).of(begins, ends))
        if self.known.size + len(hashes) > self.limit:
            self._forget()
        new = np.flatnonzero(self.known.find(hashes) < 0)
        if len(new):
            at = first[new]
            self._learn(hashes[new], [text[a:b] for a, b in zip(begins[at].tolist(), ends[at].tolist(), strict=True)])
        slots = self.known.find(hashes)[inverse]
        lengths = self.begin[slots + 1] - self.begin[slots]
        total = np.zeros(len(slots) + 1, np.int64)
        np.cumsum(lengths, out=total[1:])
        places = np.repeat(self.begin[slots] - total[:-1], lengths) + np.arange(total[-1])
        return self.ids[places], total[np.searchsorted(begins, leads[offsets])]
