"""Exact counts of hashes over a whole corpus, which no machine holds whole.

Documents are dealt to chunks and hashes to ranges.  A chunk sends its sorted
distinct hashes with their counts to the ranges, each range adds up the counts
of all chunks, and every chunk gets the sums of its own hashes back.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

#: Hashes of so many bits take less room when sent than longer ones.
HASH_BITS = 56
COUNTS = "chunk int, range int, hashes binary, counts binary"
SUMS = "chunk int, range int, counts binary"
_COUNTS = pa.schema({"chunk": pa.int32(), "range": pa.int32(), "hashes": pa.binary(), "counts": pa.binary()})
_SUMS = pa.schema({"chunk": pa.int32(), "range": pa.int32(), "counts": pa.binary()})


def shorten(hashes: np.ndarray) -> np.ndarray:
    return hashes >> np.uint64(64 - HASH_BITS)


def _pack(numbers: np.ndarray) -> bytes:
    """Whole numbers in as few bytes each as the largest needs, which goes ahead.

    All first bytes stand before all second bytes, which compresses well.
    """
    width = max(1, -(-int(numbers.max(initial=0)).bit_length() // 8))
    return bytes([width]) + numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T[:width].tobytes()


def _unpack(data: pa.BinaryScalar) -> np.ndarray:
    """The numbers, of 32 bits if all fit."""
    data = np.frombuffer(data.as_buffer(), np.uint8)
    width = int(data[0])
    room = 4 if width <= 4 else 8
    numbers = np.zeros(((len(data) - 1) // width, room), np.uint8)
    numbers[:, :width] = data[1:].reshape(width, -1).T
    return numbers.view(f"<u{room}")[:, 0]


def edges(hashes: np.ndarray, ranges: int) -> list[int]:
    """Where each of ``ranges`` equal ranges begins among sorted hashes, and the end."""
    begins = np.array([(i << HASH_BITS) // ranges for i in range(ranges)], np.uint64)
    return [*np.searchsorted(hashes, begins).tolist(), len(hashes)]


def send(chunk: int, hashes: np.ndarray, counts: np.ndarray, ranges: int) -> pa.Table:
    """A chunk's sorted distinct hashes and their counts (a row per kind of count), a row per range."""
    at = edges(hashes, ranges)
    filled = [(i, a, b) for i, (a, b) in enumerate(zip(at[:-1], at[1:], strict=True)) if a < b]
    return pa.table([
        [chunk] * len(filled), [i for i, _, _ in filled],
        [_pack(np.diff(hashes[a:b], prepend=np.uint64(0))) for _, a, b in filled],
        [_pack(counts[:, a:b].ravel()) for _, a, b in filled],
    ], schema=_COUNTS)


def add_up(found: pa.Table) -> pa.Table:
    """For each chunk the counts that its hashes of one range have in all chunks."""
    hashes = [np.cumsum(_unpack(x), dtype=np.uint64) for x in found["hashes"]]
    _, at = np.unique(np.concatenate(hashes), return_inverse=True)
    parts = [_unpack(x).reshape(-1, len(h)) for x, h in zip(found["counts"], hashes, strict=True)]
    ends = np.cumsum([len(x) for x in hashes])
    del hashes
    sums = [np.bincount(at, x).astype(np.uint64) for x in np.hstack(parts)]
    packed = [_pack(np.concatenate([x[of] for x in sums])) for of in np.split(at, ends[:-1])]
    return pa.table([found["chunk"], found["range"], pa.array(packed, pa.binary())], schema=_SUMS)


def received(sums: pa.Table, kinds: int = 1) -> np.ndarray:
    """The sums of all hashes of a chunk, in their order, a row per kind of count."""
    parts = [_unpack(x).reshape(kinds, -1) for x in sums.sort_by("range")["counts"]]
    return np.hstack(parts) if parts else np.empty((kinds, 0), np.uint64)
