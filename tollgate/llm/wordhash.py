"""Vectorised words and word hashes over the UTF-8 bytes of a column of texts.

The text operators work on Arrow batches.  A batch's texts lie behind one
another in one byte buffer, so finding words, hashing them and hashing runs of
words are a few numpy passes over that buffer instead of a Python loop over
words.  :func:`slices` cuts a batch so that these passes need little memory.

A word's hash is a polynomial over its bytes modulo 2**64, read off running
sums; :func:`mix` then spreads it over all bits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are hashed in slices of so many bytes, which bounds what that needs besides the hashes.
SLICE_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD6E8FEB86659FD93)
_WORD = 1 << 64

#: Byte tables: True where a byte belongs to a word.
NOT_SPACE = np.array([b != 0x20 and not 0x09 <= b <= 0x0D for b in range(256)])
LETTERS = np.array([chr(b).isalpha() if b < 0x80 else True for b in range(256)])
#: Maps A-Z to a-z and leaves every other byte as it is.
ASCII_LOWER = np.array([b + 32 if 0x41 <= b <= 0x5A else b for b in range(256)], np.uint8)


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) for runs of whole texts of about ``most`` bytes; null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, ends, data = texts.buffers()
    if len(texts) == 0:
        return
    offsets = np.frombuffer(ends, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def spans(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and where each text's words begin among them."""
    if not len(data):
        return np.empty(0, np.int64), np.empty(0, np.int64), np.zeros(len(offsets), np.int64)
    inside = in_word[data]
    start, end = inside.copy(), inside.copy()
    start[1:] &= ~inside[:-1]
    end[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    start[edges] = inside[edges]
    end[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(start), np.flatnonzero(end) + 1
    return starts, ends, np.searchsorted(starts, offsets)


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""

    def table(base: int) -> np.ndarray:
        out = np.ones(size, np.uint64)
        done = 1
        while done < size:
            more = min(done, size - done)
            np.multiply(out[:more], np.uint64(pow(base, done, _WORD)), out=out[done : done + more])
            done += more
        return out

    return table(_BASE), table(pow(_BASE, -1, _WORD))


class Hashes:
    """Hashes of any byte range of a buffer, each in constant time."""

    def __init__(self, data: np.ndarray):
        size = max(SLICE_BYTES, 1 << int(len(data)).bit_length())
        power, self._inverse = _powers(size)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[: len(data)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._inverse[starts]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a fixed bijection)."""
    x = x ^ (x >> np.uint64(32))
    x = x * _STEP
    x ^= x >> np.uint64(29)
    x *= _STEP
    return x ^ (x >> np.uint64(32))


def runs(words: np.ndarray, length: int) -> np.ndarray:
    """The hash of every run of ``length`` neighbouring word hashes."""
    count = len(words) - length + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(count, np.uint64)
    for k in range(length):
        out = out * _STEP + words[k : k + count]
    return mix(out)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, length: int) -> list[np.ndarray]:
    """Each text's distinct word shingles as sorted hashes.

    Words are separated by white space and A-Z counts as a-z.  A text with
    fewer than ``length`` words is one shingle, a text without words none.
    """
    data = ASCII_LOWER[data]
    starts, ends, first = spans(data, offsets, NOT_SPACE)
    words = mix(Hashes(data).of(starts, ends))
    every = runs(words, length)
    out = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        found = every[a : b - length + 1] if b - a >= length else runs(words[a:b], b - a) if b > a else every[:0]
        found = np.sort(found)
        out.append(found[np.flatnonzero(np.r_[True, found[1:] != found[:-1]])] if len(found) > 1 else found)
    return out


class Memo:
    """Results by word hash, kept by a worker while it reads a partition.

    Texts repeat few words very often, so costly work is done once per word.
    The memory is bounded: a full memo starts again.
    """

    def __init__(self, most: int = 400_000):
        self._known: dict[int, bytes] = {}
        self._most = most

    def get(self, hashes: np.ndarray, compute: Callable[[np.ndarray], list[bytes]]) -> list[bytes]:
        """A value per distinct hash; ``compute`` gets the places of those not yet known."""
        keys = hashes.tolist()
        found = list(map(self._known.get, keys))
        missing = [i for i, value in enumerate(found) if value is None]
        if missing:
            if len(self._known) + len(missing) > self._most:
                self._known.clear()
            for i, value in zip(missing, compute(np.array(missing)), strict=True):
                found[i] = self._known[keys[i]] = value
        return found


def gather(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of many ranges, one range behind the other."""
    ends = np.cumsum(lengths)
    if not len(ends):
        return np.empty(0, np.int64)
    return np.arange(ends[-1]) + np.repeat(starts - ends + lengths, lengths)
