"""Language identification with segmentation-marginalised unigrams.

Each language has a probability for every piece of one fixed public
vocabulary.  A word's probability in a language is the sum over all ways to cut
it into pieces, found by a forward pass; a text's is the product over its
words.  Words are runs of letters of any length, such as whole sentences in
scripts without spaces; none is cut.  Piece probabilities are learnt by
expectation maximisation from a bounded sample of labelled texts, each language
in a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgate.llm.pieces import WORD_MARK, Pieces, forward, joined, read_pieces
from tollgate.llm.wordhash import LETTERS, Hashes, Memo, slices, spans
from tollgate.llm.work import share

UNKNOWN = "und"
#: Words of up to so many bytes are scored together; those of up to the first number need no logarithms.
TRIE_BYTES = (32, 256)
#: Longer words are scored, but nothing is learnt from them.
LEARNT_BYTES = 1024
#: Bytes of the words that are learnt from at once.
GROUP_BYTES = 1 << 21
BLOCK_BYTES = 1 << 16


def _vocabulary(model_file: str) -> list[bytes]:
    """The vocabulary's lower-case pieces of letters, without word marks."""
    plain = (p.removeprefix(WORD_MARK) for p in read_pieces(model_file))
    return [p.encode() for p in dict.fromkeys(plain) if p.isalpha() and p == p.lower()]


def _words(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of letters of lower-cased texts: first row, bytes, starts, ends and first word of each text."""
    for row, data, offsets in slices(pc.utf8_lower(texts)):
        yield row, data, *spans(data, offsets, LETTERS)


class _Group:
    """Some words of similar length and the pieces found in them."""

    def __init__(self, words: list[bytes], counts: np.ndarray, pieces: Pieces):
        data, begin, end = joined(words)
        hashes, self._lengths, self._counts = Hashes(data), end - begin, counts
        self._found = {}  # word and piece by end and size, for the words that reach that far
        for stop in range(1, int(self._lengths.max()) + 1):
            reach = np.flatnonzero(self._lengths >= stop)
            for size in (s for s in pieces.sizes if s <= stop):
                row = pieces.rows(hashes.of(begin[reach] + stop - size, begin[reach] + stop))
                known = row < len(pieces)
                if known.any():
                    self._found[stop, size] = reach[known], row[known]

    def used(self, loss: np.ndarray) -> np.ndarray:
        """How often each piece is expected in the words, over all ways to cut them."""
        width, many = int(self._lengths.max()), len(self._lengths)
        ahead, back = np.full((width + 1, many), -np.inf), np.full((width + 1, many), -np.inf)
        ahead[0] = 0
        back[self._lengths, np.arange(many)] = 0
        for (stop, size), (word, row) in self._found.items():
            ahead[stop, word] = np.logaddexp(ahead[stop, word], ahead[stop - size, word] - loss[row])
        for (stop, size), (word, row) in reversed(self._found.items()):
            back[stop - size, word] = np.logaddexp(back[stop - size, word], back[stop, word] - loss[row])
        out = np.zeros(len(loss))
        for (stop, size), (word, row) in self._found.items():
            chance = np.exp(ahead[stop - size, word] - loss[row] + back[stop, word] - back[0, word])
            out += np.bincount(row, self._counts[word] * chance, len(loss))
        return out


def fit_pieces(words: list[bytes], counts: np.ndarray, pieces: Pieces, rounds: int = 3) -> np.ndarray:
    """Piece probabilities of one language by expectation maximisation over its words."""
    lengths = np.array([len(w) for w in words], np.int64)
    order = np.argsort(lengths, kind="stable")
    order = order[lengths[order] <= LEARNT_BYTES]
    # Padded to the longest of its group, no group takes much more room than its words.
    step = np.searchsorted(2 ** np.arange(11), lengths[order]) * (1 << 32) + np.cumsum(lengths[order]) // GROUP_BYTES
    parts = np.split(order, np.flatnonzero(np.diff(step)) + 1) if len(order) else []
    groups = [_Group([words[i] for i in part], counts[part], pieces) for part in parts]
    p = np.full(len(pieces), 1.0 / len(pieces))
    for _ in range(rounds):
        used = sum((group.used(-np.log(p)) for group in groups), np.zeros(len(pieces)))
        p = (used + 0.01) / (used.sum() + 0.01 * len(pieces))
    return p


class WordScores:
    """Log-probabilities of whole words of any length, summed over all ways to cut them, in every language."""

    def __init__(self, pieces: Pieces, table: np.ndarray):
        self._pieces, self._table = pieces, table  # a row per piece and a last one of zeros, a column per language
        with np.errstate(divide="ignore"):
            self._log = np.log(table)

    def of(self, words: list[bytes]) -> np.ndarray:
        """A row for each of the sorted distinct words."""
        languages = self._table.shape[1]
        out, step = np.empty((len(words), languages)), np.searchsorted(TRIE_BYTES, [len(w) for w in words])
        if len(at := np.flatnonzero(step == 0)):
            p = forward([words[i] for i in at], self._pieces, np.ones(languages), lambda v, r: v * self._table[r], np.add)
            out[at] = np.log(np.maximum(p, 1e-300))
        if len(at := np.flatnonzero(step == 1)):
            out[at] = forward([words[i] for i in at], self._pieces, np.zeros(languages), lambda v, r: v + self._log[r], np.logaddexp)
        for i in np.flatnonzero(step == 2):
            out[i] = self._of_long(words[i])
        return out

    def _of_long(self, word: bytes) -> np.ndarray:
        """One word by itself, remembering only prefixes that a piece can still follow."""
        longest = self._pieces.sizes[-1]
        scale, recent = np.zeros(self._table.shape[1]), np.zeros((longest + BLOCK_BYTES, self._table.shape[1]))
        recent[longest - 1] = 1
        for first in range(1, len(word) + 1, BLOCK_BYTES):
            last = min(first + BLOCK_BYTES, len(word) + 1)
            begin = max(0, first - longest)
            hashes, found = Hashes(np.frombuffer(word[begin : last - 1], np.uint8)), []
            for size in self._pieces.sizes:
                stops = np.arange(max(first, size), last)
                rows = self._pieces.rows(hashes.of(stops - size - begin, stops - begin))
                hit = np.flatnonzero(rows < len(self._pieces))
                found.append((stops[hit] - first + longest, np.full(len(hit), size), rows[hit]))
            stops, sizes, rows = (np.concatenate(x) for x in zip(*found, strict=True))
            order = np.argsort(stops, kind="stable")
            stops, sizes, p = stops[order], sizes[order], self._table[rows[order]]
            edges = np.flatnonzero(np.diff(stops, prepend=-1))
            for a, b in zip(edges.tolist(), [*edges[1:].tolist(), len(stops)], strict=True):
                stop = stops[a]
                recent[stop] = (recent[stop - sizes[a:b]] * p[a:b]).sum(0)
                if stop % 8 == 0:  # before numbers get too small
                    most = recent[stop - longest + 1 : stop + 1].max(0)
                    recent[stop - longest + 1 : stop + 1] /= most
                    scale += np.log(most)
            filled = last - first
            recent[:longest] = recent[filled : filled + longest].copy()
        return scale + np.log(np.maximum(recent[longest - 1], 1e-300))


def fit_languages(labelled: DataFrame, model_file: str, texts_per_language: int = 1000) -> dict[str, tuple[float, np.ndarray]]:
    """Learn a model per ``lang`` from the ``doc_id``, ``text`` and ``lang`` of labelled rows.

    About ``texts_per_language`` whole texts of each language are used, chosen
    by a hash of ``doc_id``.  Rows without language or text are left out.
    Returns each language's share of the rows and its piece probabilities.
    """
    rows = labelled.select("doc_id", "text", "lang").where("lang IS NOT NULL AND text IS NOT NULL")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return {}
    chosen = F.create_map(*[x for lang, n in sizes.items() for x in (F.lit(lang), F.lit(texts_per_language / n))])
    sample = rows.where(share(F.col("doc_id")) < F.element_at(chosen, F.col("lang")))
    vocabulary = _vocabulary(model_file)

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        seen: dict[bytes, int] = {}
        for _, data, starts, ends, _ in _words(pa.array(group["text"])):
            _, at, times = np.unique(Hashes(data).of(starts, ends), return_index=True, return_counts=True)
            for a, b, n in zip(starts[at], ends[at], times, strict=True):
                word = data[a:b].tobytes()
                seen[word] = seen.get(word, 0) + int(n)
        p = fit_pieces([*seen], np.array([*seen.values()], float), Pieces(vocabulary))
        return pd.DataFrame({"lang": group["lang"].iloc[:1], "p": [p.tobytes()]})

    total = sum(sizes.values())
    learnt = sample.groupBy("lang").applyInPandas(fit, "lang string, p binary").collect()
    return {r["lang"]: (sizes[r["lang"]] / total, np.frombuffer(bytes(r["p"]))) for r in sorted(learnt, key=lambda r: r["lang"])}


def identify_languages(docs: DataFrame, languages: dict[str, tuple[float, np.ndarray]], model_file: str) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (the language's posterior probability) for every row.

    Only the text is looked at.  Null texts and texts without a letter give
    ``und`` with score 0, and so does every text if no language was learnt.
    Repeated rows stay repeated.
    """
    names = [*languages]
    prior = np.log([languages[n][0] for n in names])
    table = np.vstack([np.stack([languages[n][1] for n in names], 1), np.zeros(len(names))]) if names else None
    shipped = docs.sparkSession.sparkContext.broadcast((_vocabulary(model_file), table))

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, table = shipped.value
        scores, memo = WordScores(Pieces(vocabulary), table), Memo()
        for batch in batches:
            best, score = np.full(len(batch), -1), np.zeros(len(batch))
            for row, data, starts, ends, first in _words(batch.column(1)):
                hashes, at, word = np.unique(Hashes(data).of(starts, ends), return_index=True, return_inverse=True)

                def compute(missing, data=data, begin=starts[at], end=ends[at]) -> list[bytes]:
                    words = [data[a:b].tobytes() for a, b in zip(begin[missing], end[missing], strict=True)]
                    order = sorted(range(len(words)), key=words.__getitem__)
                    p = np.empty((len(words), len(names)))
                    p[order] = scores.of([words[i] for i in order])
                    return [x.tobytes() for x in p]

                each = np.frombuffer(b"".join(memo.get(hashes, compute))).reshape(-1, len(names))
                running = np.vstack([np.zeros(len(names)), np.cumsum(each[word], 0)])
                fit = running[first[1:]] - running[first[:-1]] + prior
                top = fit.argmax(1)
                best[row : row + len(top)] = top
                score[row : row + len(top)] = 1 / np.exp(fit - fit.max(1, keepdims=True)).sum(1)
            known = batch.column(2).to_numpy(zero_copy_only=False)
            predicted = [names[k] if ok else UNKNOWN for k, ok in zip(best, known, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(predicted, pa.string()), pa.array(np.where(known, score, 0.0))],
                names=["doc_id", "lang_pred", "score"],
            )

    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    if not names:
        return docs.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", has_letter).mapInArrow(identify, f"doc_id {kind}, lang_pred string, score double")
