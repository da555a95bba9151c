"""Elias-Fano coding of non-decreasing sequences.

A value's low bits are stored as they are.  Its high bits become the position
of a one in a bit string: the i-th one stands at ``high + i``.  That takes about
``2 + log2(largest / count)`` bits a value.  The position of every 256th one is
kept as well, so :meth:`EliasFano.select` finds any value without decoding the
others.
"""

from __future__ import annotations

import struct

import numpy as np

SAMPLE = 256
_HEAD = struct.Struct("<QBQQ")


class EliasFano:
    def __init__(self, count: int, low_bits: int, low: np.ndarray, high: np.ndarray, samples: np.ndarray):
        self.count, self._low_bits, self._low, self._high, self._samples = count, low_bits, low, high, samples

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        """Encode non-negative values that never decrease."""
        values = np.asarray(values, np.int64)
        count = len(values)
        if count and (values[0] < 0 or np.any(values[1:] < values[:-1])):
            raise ValueError("values must be non-negative and never decrease")
        low_bits = max(0, (int(values[-1]) // count).bit_length() - 1) if count else 0
        low = np.packbits(((values[:, None] >> np.arange(low_bits)) & 1).astype(np.uint8).ravel(), bitorder="little")
        ones = (values >> low_bits) + np.arange(count)
        bits = np.zeros(int(ones[-1]) + 1 if count else 0, np.uint8)
        bits[ones] = 1
        return cls(count, low_bits, low, np.packbits(bits, bitorder="little"), ones[::SAMPLE].astype("<u4"))

    def to_bytes(self) -> bytes:
        head = _HEAD.pack(self.count, self._low_bits, len(self._low), len(self._high))
        return head + self._low.tobytes() + self._high.tobytes() + self._samples.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        count, low_bits, low, high = _HEAD.unpack_from(data)
        rest = np.frombuffer(data, np.uint8, offset=_HEAD.size)
        samples = rest[low + high : low + high + 4 * -(-count // SAMPLE)].view("<u4")
        return cls(count, low_bits, rest[:low], rest[low : low + high], samples)

    def decode(self) -> np.ndarray:
        """All values."""
        ones = np.flatnonzero(np.unpackbits(self._high, bitorder="little"))
        bits = np.unpackbits(self._low, count=self.count * self._low_bits, bitorder="little")
        low = bits.reshape(self.count, self._low_bits).astype(np.int64) << np.arange(self._low_bits)
        return ((ones - np.arange(self.count)) << self._low_bits) + low.sum(1)

    def select(self, i: int) -> int:
        """The i-th value, from the nearest sampled one on."""
        if not 0 <= i < self.count:
            raise IndexError(i)
        at, missing = int(self._samples[i // SAMPLE]), i % SAMPLE
        byte, skip = at // 8, at % 8
        missing += int(np.unpackbits(self._high[byte : byte + 1], bitorder="little")[:skip].sum())
        while True:
            bits = np.flatnonzero(np.unpackbits(self._high[byte : byte + SAMPLE // 4], bitorder="little"))
            if missing < len(bits):
                one = byte * 8 + int(bits[missing])
                break
            missing -= len(bits)
            byte += SAMPLE // 4
        first = i * self._low_bits
        bits = np.unpackbits(self._low[first // 8 : (first + self._low_bits + 7) // 8], bitorder="little")
        low = bits[first % 8 : first % 8 + self._low_bits]
        return ((one - i) << self._low_bits) + int((low.astype(np.int64) << np.arange(self._low_bits)).sum())
