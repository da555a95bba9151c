"""Unigram models over the pieces of a fixed public vocabulary.

:class:`Pieces` is the vocabulary.  :func:`prefix_trie` arranges distinct words
so that words with a common beginning share trie nodes; the forward passes of
:mod:`~tollgate.llm.language` and :mod:`~tollgate.llm.tokencounts` then compute
each node once, for all words below it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tollgate.llm.wordhash import Hashes

WORD_MARK = "▁"


def read_pieces(model_file: str) -> list[str]:
    """The text pieces of a SentencePiece model, in the order of its ids."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    kept = (i for i in range(len(model)) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)))
    return [model.id_to_piece(i) for i in kept]


class Pieces:
    """Finds pieces by hash.  Every single byte is a piece too, so any word can be cut."""

    def __init__(self, pieces: list[bytes]):
        known = dict.fromkeys(p for p in pieces if p)
        self.known = len(known)
        self.texts = [*known, *(b for b in (bytes([i]) for i in range(256)) if b not in known)]
        #: The lengths that pieces have, in bytes.
        self.sizes = sorted({len(p) for p in self.texts})
        data, starts, ends = joined(self.texts)
        hashes = Hashes(data).of(starts, ends)
        self._row = np.argsort(hashes)
        self._hash = hashes[self._row]

    def __len__(self) -> int:
        return len(self.texts)

    def rows(self, hashes: np.ndarray) -> np.ndarray:
        """The number of the piece with each hash; ``len(self)`` where there is none."""
        at = np.minimum(np.searchsorted(self._hash, hashes), len(self._hash) - 1)
        return np.where(self._hash[at] == hashes, self._row[at], len(self._row))


def joined(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words behind one another in one buffer, with their starts and ends."""
    ends = np.cumsum([len(w) for w in words], dtype=np.int64)
    return np.frombuffer(b"".join(words), np.uint8), np.r_[np.int64(0), ends[:-1]], ends


def prefix_trie(words: list[bytes]) -> tuple[Hashes, np.ndarray, Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]]:
    """The trie of sorted distinct words, level by level.

    Returns the words' hashes and starts, and an iterator over the levels:
    depth, the words that reach it, the node of each of those, and for each
    node one word that passes through it.
    """
    data, starts, ends = joined(words)
    lengths = ends - starts
    width = int(lengths.max(initial=0))
    letters = np.zeros((len(words), width + 1), np.uint8)
    letters[:, :width][np.arange(width) < lengths[:, None]] = data
    differ = letters[1:] != letters[:-1]
    shared = np.r_[-1, np.where(differ.any(1), differ.argmax(1), width)]

    def levels() -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        for depth in range(1, width + 1):
            reach = np.flatnonzero(lengths >= depth)
            new = shared[reach] < depth
            yield depth, reach, np.cumsum(new) - 1, reach[new]

    return Hashes(data), starts, levels()


def forward(words: list[bytes], pieces: Pieces, start: np.ndarray, extend, merge) -> np.ndarray:
    """Fold over all segmentations of sorted distinct words, once per trie node.

    ``start`` is the value of the empty prefix.  ``extend(values, piece rows)``
    appends a piece to prefixes and ``merge(a, b)`` joins two ways to reach the
    same prefix.  Returns the value at the end of every word.
    """
    hashes, begin, levels = prefix_trie(words)
    lengths = np.array([len(w) for w in words])
    node = [np.zeros(len(words), np.int64)]
    values = [start[None, :]]
    out = np.repeat(start[None, :], len(words), 0)
    for depth, reach, nodes, passing in levels:
        value = None
        for size in (s for s in pieces.sizes if s <= depth):
            cut = begin[passing] + depth - size
            row = pieces.rows(hashes.of(cut, cut + size))
            if value is None:  # single bytes, which are all pieces
                value = extend(values[depth - size][node[depth - size][passing]], row)
            elif len(hit := np.flatnonzero(row < len(pieces))):
                way = extend(values[depth - size][node[depth - size][passing[hit]]], row[hit])
                value[hit] = merge(value[hit], way)
        place = np.zeros(len(words), np.int64)
        place[reach] = nodes
        node.append(place)
        values.append(value)
        ended = reach[lengths[reach] == depth]
        out[ended] = value[place[ended]]
    return out
