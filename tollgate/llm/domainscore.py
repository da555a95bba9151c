"""Scoring documents by cross-entropy difference between two language models.

One bigram model is learnt from target documents, one from all documents.  Both
share one vocabulary, the distinct words of all documents, and the same
smoothing.  A document's score is the mean over its words of the loss under the
target model minus the loss under the background model: the lower, the more it
reads like the target documents rather than like the corpus at large.

Counts cover every word of every document.  A word that is scored is left out of
the counts that score it, so documents gain nothing from having been counted.

Every distinct word and word pair has counts of its own, so the models grow with
the corpus and no machine holds them whole (:mod:`tollgate.llm.exchange`).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgate.llm.exchange import COUNTS, SUMS, add_up, edges, received, send, shorten
from tollgate.llm.wordhash import ASCII_LOWER, NOT_SPACE, Hashes, mix, slices, spans
from tollgate.llm.work import small

#: Bytes of text in a chunk, and the least number of chunks.
CHUNK_BYTES, LEAST_CHUNKS = 1 << 23, 64
#: How many words the single-word model counts for in a pair's probability.
SMOOTHING = 4.0
_PAIR = np.uint64(0x9E3779B97F4A7C15)
_BEGIN = np.uint64(0x2545F4914F6CDD)


def _words(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of texts, the number of words of each and the hashes of all."""
    for _, data, offsets in slices(texts):
        data = ASCII_LOWER[data]
        starts, ends, first = spans(data, offsets, NOT_SPACE)
        yield np.diff(first), shorten(mix(Hashes(data).of(starts, ends)))


class Chunk:
    """The words of some documents as places in ``hashes``, their sorted distinct n-grams."""

    def __init__(self, docs: pa.Table):
        found = [*_words(docs["text"].cast(pa.large_string()).combine_chunks())]
        self.sizes, word = (np.concatenate(x) for x in zip(*found, strict=True))
        del found
        first = np.cumsum(self.sizes) - self.sizes
        opening = first[self.sizes > 0]
        before = np.r_[_BEGIN, word][:-1]
        before[opening] = _BEGIN
        before *= _PAIR
        before += word
        grams = np.r_[_BEGIN, word, shorten(mix(before))]
        words = len(word)
        del word, before
        order = np.argsort(grams)
        grams = grams[order]
        new = np.r_[True, grams[1:] != grams[:-1]]
        self.hashes = grams[new]
        del grams
        at = np.empty(len(order), np.int32)
        at[order] = np.cumsum(new, dtype=np.int32) - 1
        del order, new
        self.word, self.before, self.pair = at[1 : words + 1], at[:words].copy(), at[words + 1 :]
        self.before[opening] = at[0]
        self.text = np.repeat(np.arange(len(self.sizes), dtype=np.int32), self.sizes)
        self.in_target = docs["target"].to_numpy()[self.text]

    def counts(self) -> np.ndarray:
        """How often each n-gram occurs and has a word after it, in all documents and in the target."""
        every, most = np.ones(len(self.text), bool), len(self.hashes)
        return np.stack([
            np.bincount(at, minlength=most).astype(np.uint32)
            for of in (every, self.in_target) for at in (np.r_[self.word[of], self.pair[of]], self.before[of])
        ])

    def loss(self, counts: np.ndarray, own: np.ndarray, total: int, vocabulary: int) -> np.ndarray:
        """The mean loss of each document's words; ``own`` is 1 where the model has counted the word."""
        seen, contexts = counts
        alone = (seen[self.word] - own + 0.5) / (total - own + 0.5 * vocabulary)
        loss = -np.log((seen[self.pair] - own + SMOOTHING * alone) / (contexts[self.before] - own + SMOOTHING))
        return np.bincount(self.text, loss, len(self.sizes)) / np.maximum(self.sizes, 1)


def corpus_size(docs: DataFrame, ranges: int) -> tuple[int, int, int]:
    """Distinct words, words, and words in the target, of all ``docs`` (text, target)."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        distinct, total, in_target = [np.empty(0, np.uint64)], 0, 0
        for batch in batches:
            sizes = [np.empty(0, np.int64)]
            for counted, word in _words(batch.column(0)):
                sizes.append(counted)
                distinct.append(np.unique(word))
            sizes = np.concatenate(sizes)
            total += int(sizes.sum())
            in_target += int(sizes[batch.column(1).to_numpy(zero_copy_only=False)].sum())
        words = np.unique(np.concatenate(distinct))
        at = edges(words, ranges)
        for i in range(ranges if total else 0):
            part = words[at[i] : at[i + 1]]
            yield pa.RecordBatch.from_pylist(
                [{"range": i, "words": part.tobytes(), "total": total * (i == 0), "in_target": in_target * (i == 0)}], _SIZES
            )

    def unite(found: pa.Table) -> pa.Table:
        words = np.unique(np.frombuffer(b"".join(found["words"].to_pylist()), np.uint64))
        sums = {name: [sum(found[name].to_pylist())] for name in ("total", "in_target")}
        return pa.table({"distinct": [len(words)]} | sums)

    parts = docs.select("text", "target").mapInArrow(find, "range int, words binary, total long, in_target long")
    sizes = parts.groupBy("range").applyInArrow(unite, "distinct long, total long, in_target long")
    return tuple(n or 0 for n in sizes.agg(F.sum("distinct"), F.sum("total"), F.sum("in_target")).first())


_SIZES = pa.schema({"range": pa.int32(), "words": pa.binary(), "total": pa.int64(), "in_target": pa.int64()})


def count_chunk(docs: pa.Table, ranges: int) -> pa.Table:
    """A chunk's distinct n-grams and their counts in it."""
    chunk = Chunk(docs)
    return send(docs["chunk"][0].as_py(), chunk.hashes, chunk.counts(), ranges)


def score_domain(docs: DataFrame, target: DataFrame) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text) against the documents whose doc_id is in ``target``.

    Returns ``doc_id``, ``n_words``, ``target_loss``, ``background_loss`` (mean
    per word, in nats) and ``score``, their difference.  Null and empty texts
    have no words, null losses and a null score.  Repeated rows stay and count
    as often as they occur.
    """
    chosen = small(target.select("doc_id").where("doc_id IS NOT NULL").distinct().withColumn("target", F.lit(True)))
    marked = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(chosen, "doc_id", "left")
    marked = marked.select("doc_id", "text", F.coalesce("target", F.lit(False)).alias("target"))
    size = docs.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0
    chunks = max(LEAST_CHUNKS, -(-size // CHUNK_BYTES))
    vocabulary, total, target_total = corpus_size(marked, chunks)

    def score(docs: pa.Table, sums: pa.Table) -> pa.Table:
        chunk = Chunk(docs)
        counts = received(sums, 4)
        mean = (
            chunk.loss(counts[2:], chunk.in_target.astype(float), target_total, vocabulary),
            chunk.loss(counts[:2], np.ones(len(chunk.text)), total, vocabulary),
        )
        columns = [pa.array(x, mask=chunk.sizes == 0) for x in (*mean, mean[0] - mean[1])]
        return pa.table([docs["doc_id"], pa.array(chunk.sizes), *columns], ["doc_id", "n_words", "target_loss", "background_loss", "score"])

    placed = marked.withColumn("chunk", F.pmod(F.xxhash64("doc_id", "text"), F.lit(chunks)).cast("int")).groupBy("chunk")
    counts = placed.applyInArrow(lambda docs: count_chunk(docs, chunks), COUNTS)
    sums = counts.groupBy("range").applyInArrow(add_up, SUMS)
    kind = docs.schema["doc_id"].dataType.simpleString()
    scores = f"doc_id {kind}, n_words long, target_loss double, background_loss double, score double"
    return placed.cogroup(sums.groupBy("chunk")).applyInArrow(score, scores)
