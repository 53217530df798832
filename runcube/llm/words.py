"""Hashed words of many texts at once.

Words are runs of characters other than space and the control characters tab
to carriage return; ASCII letters compare without case. The functions work on
the UTF-8 buffer of a whole Arrow column, so no Python string is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 2 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_MARKS = _SPACE.copy()
_MARKS[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = True
_LETTER = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LETTER[65:91] = _LETTER[97:123]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (an invertible finaliser of shifts and products)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def ranges(begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers begin .. begin + size - 1 of each range, one after another."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(begins - (ends - sizes), sizes)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


@dataclass
class Words:
    """Words of consecutive rows: hashes, byte ranges in ``data``, and each row's first word."""

    first_row: int
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    data: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.bounds) - 1

    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.rows), np.diff(self.bounds))


def hashed_words(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES, punctuation: bool = True) -> Iterator[Words]:
    """Hash every word of every text, some rows at a time; null texts have no words.

    Without ``punctuation``, ASCII marks separate words as white space does.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, dtype=np.uint8) if buffer is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + chunk_bytes, side="right")) - 1)
        last = min(last, len(texts))
        yield _hash_rows(data[offsets[row]:offsets[last]], offsets[row:last + 1] - offsets[row], row,
                         _SPACE if punctuation else _MARKS)
        row = last


def _hash_rows(data: np.ndarray, offsets: np.ndarray, first_row: int, breaks: np.ndarray) -> Words:
    inside = np.zeros(len(data) + 1, dtype=bool)
    np.logical_not(breaks[data], out=inside[:-1])
    starts_here = inside.copy()
    starts_here[1:] &= ~inside[:-1]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    starts_here[edges] = inside[edges]
    ends_here = np.zeros(len(data) + 1, dtype=bool)
    ends_here[1:] = inside[:-1] & ~inside[1:]
    ends_here[edges] |= inside[edges - 1]
    starts, ends = np.flatnonzero(starts_here), np.flatnonzero(ends_here)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    if len(data):
        np.cumsum(_LETTER[data] * _powers(_BASE, len(data)), out=sums[1:])
        hashes = mix((sums[ends] - sums[starts]) * _powers(_INVERSE, len(data))[starts])
    else:
        hashes = np.zeros(0, dtype=np.uint64)
    return Words(first_row, hashes, starts, ends, np.searchsorted(starts, offsets), data)


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of ``n`` words; one entry per start, runs may cross rows."""
    if len(words) < n:
        return np.zeros(0, dtype=np.uint64)
    factors = _powers(0xD6E8FEB86659FD93, n + 1)[1:]
    total = np.zeros(len(words) - n + 1, dtype=np.uint64)
    for k in range(n):
        total += words[k:len(words) - n + 1 + k] * factors[k]
    return mix(total)


def shingle_rows(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of each shingle of ``n`` words; a shorter text is one shingle, an empty one has none."""
    counts = np.diff(words.bounds)
    rows, starts = words.row_of_word(), np.arange(len(words.hashes))
    grams = ngram_hashes(words.hashes, n)
    whole = starts[:len(grams)] + n <= words.bounds[1:][rows[:len(grams)]]
    found_rows, found = rows[:len(grams)][whole], grams[whole]
    short = np.flatnonzero((counts > 0) & (counts < n))
    if len(short):
        own = np.array([mix(np.array([_fold(words.hashes[words.bounds[r]:words.bounds[r + 1]])],
                                     dtype=np.uint64))[0] for r in short], dtype=np.uint64)
        found_rows, found = np.concatenate([found_rows, short]), np.concatenate([found, own])
    return found_rows, found


def _fold(hashes: np.ndarray) -> int:
    value = len(hashes)
    for h in hashes.tolist():
        value = (value * 0x100000001B3 ^ h) & 0xFFFFFFFFFFFFFFFF
    return value
