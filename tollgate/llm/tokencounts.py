"""Token counts of whole texts under a unigram tokenizer, without tokenizing each text.

A text's pre-tokens are its white-space separated words, each with a word mark
before it.  The distinct pre-tokens of a batch go into a trie.  A forward pass
finds the likeliest segmentation of every prefix once, however many pre-tokens
share it, and stores the number of tokens where a pre-token ends.  Long
pre-tokens share little; each gets a pass of its own that remembers only as many
bytes as the longest piece has.  A text's count is the sum over its words.

Piece probabilities follow the vocabulary's own order by Zipf's law: the n-th
piece has probability proportional to 1 / (n + 1).  Characters outside the
vocabulary count one token per byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tollgate.llm.pieces import WORD_MARK, Pieces, forward, read_pieces
from tollgate.llm.wordhash import NOT_SPACE, Hashes, Memo, slices, spans


#: Pre-tokens of up to so many bytes share a trie with others of the same step.
TRIE_BYTES = (32, 256)
BLOCK_BYTES = 1 << 16


class TokenCounter:
    """Counts the tokens of distinct pre-tokens."""

    def __init__(self, pieces: list[str]):
        self._pieces = Pieces([p.encode() for p in pieces])
        rank = np.arange(len(self._pieces)) + 2.0
        rank[self._pieces.known :] = len(self._pieces) * 50.0  # bytes that are no pieces of their own
        self._loss = np.r_[np.log(rank) + np.log(np.log(len(rank))), np.inf]

    def _extend(self, values: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return values + np.stack([self._loss[rows], np.ones(len(rows))], 1)

    @staticmethod
    def _likelier(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.where((b[:, :1] < a[:, :1]) | ((b[:, :1] == a[:, :1]) & (b[:, 1:] < a[:, 1:])), b, a)

    def count(self, words: list[bytes]) -> np.ndarray:
        """Tokens of each word; words are distinct and in byte order."""
        lengths, out = np.array([len(w) for w in words]), np.empty(len(words), np.int64)
        step = np.searchsorted(TRIE_BYTES, lengths)
        for i in range(len(TRIE_BYTES)):
            at = np.flatnonzero(step == i)
            if len(at):
                out[at] = forward([words[j] for j in at], self._pieces, np.zeros(2), self._extend, self._likelier)[:, 1]
        for j in np.flatnonzero(step == len(TRIE_BYTES)):
            out[j] = self._count_long(words[j])
        return out

    def _count_long(self, word: bytes) -> int:
        """Tokens of one word of any length."""
        longest = self._pieces.sizes[-1]
        best = [(0.0, 0)]  # loss and tokens of the prefixes that a piece can still follow
        for first in range(1, len(word) + 1, BLOCK_BYTES):
            last = min(first + BLOCK_BYTES, len(word) + 1)
            begin = max(0, first - longest)
            hashes, found = Hashes(np.frombuffer(word[begin : last - 1], np.uint8)), []
            for size in self._pieces.sizes:
                stops = np.arange(max(first, size), last)
                rows = self._pieces.rows(hashes.of(stops - size - begin, stops - begin))
                hit = np.flatnonzero(rows < len(self._pieces))
                found.append((stops[hit], np.full(len(hit), size), self._loss[rows[hit]]))
            stops, sizes, losses = (np.concatenate(x) for x in zip(*found, strict=True))
            order = np.argsort(stops, kind="stable")
            start = first - len(best)  # the prefix length that best begins with
            for stop, size, loss in zip(stops[order].tolist(), sizes[order].tolist(), losses[order].tolist(), strict=True):
                before, tokens = best[stop - size - start]
                way = (before + loss, tokens + 1)
                if stop - start == len(best):
                    best.append(way)
                elif way < best[-1]:
                    best[-1] = way
            best = best[-longest:]
        return best[-1][1]


def count_tokens(docs: DataFrame, model_file: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key``, ``n_pretokens`` and ``n_tokens`` (longs) for every row of ``docs``.

    Null and empty texts have 0 of both.  Repeated rows stay repeated, other
    columns are left out.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(read_pieces(model_file))
    mark = WORD_MARK.encode()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter, memo = TokenCounter(shipped.value), Memo()
        for batch in batches:
            totals, sizes = [], []
            for _, data, offsets in slices(batch.column(1)):
                starts, ends, first = spans(data, offsets, NOT_SPACE)
                hashes, at, word = np.unique(Hashes(data).of(starts, ends), return_index=True, return_inverse=True)

                def compute(missing, data=data, begin=starts[at], end=ends[at]) -> list[bytes]:
                    words = [mark + data[a:b].tobytes() for a, b in zip(begin[missing], end[missing], strict=True)]
                    order = sorted(range(len(words)), key=words.__getitem__)
                    counts = np.empty(len(words), np.int64)
                    counts[order] = counter.count([words[i] for i in order])
                    return [n.tobytes() for n in counts]

                tokens = np.frombuffer(b"".join(memo.get(hashes, compute)), np.int64)
                running = np.r_[0, np.cumsum(tokens[word])]
                totals.append(running[first[1:]] - running[first[:-1]])
                sizes.append(np.diff(first))
            if totals:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(np.concatenate(sizes)), pa.array(np.concatenate(totals))],
                    names=["key", "n_pretokens", "n_tokens"],
                )

    narrow = docs.select(docs[key].alias("key"), docs[text].cast("string").alias("text"))
    kind = narrow.schema["key"].dataType.simpleString()
    return narrow.mapInArrow(count, f"key {kind}, n_pretokens long, n_tokens long").withColumnRenamed("key", key)
