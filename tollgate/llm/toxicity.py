"""A toxicity classifier: a factorization machine over hashed terms.

A text's terms are its distinct words and the beginnings of its words, as
inflected and compounded forms of a word share their beginning.  Each term has a
weight, and a short vector whose inner products with the vectors of the text's
other terms are the weights of pairs.  So two words that are harmless alone can
count together, as an insult and the group it is aimed at, which a sum of
weights misses.  All pairs are summed in time linear in the terms.

A term's value in a text is its *evidence*: how much more often toxic texts of the
sample have it than others do, as a smoothed log ratio.  So the many terms that
say nothing do not drown the few that do, however long the text is.  Weights and
vectors are learnt text by text, with steps that shrink for terms seen often.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tollgate.llm.wordhash import ASCII_LOWER, Hashes, mix, slices, spans
from tollgate.llm.work import share

TERMS = 1 << 18
FACTORS = 4
#: Counts as so many more texts with each term, toxic as often as all texts are.
SMOOTH = 10
#: Bytes of a word's beginning.
STEM = 4

_ALNUM = np.array([chr(b).isalnum() if b < 0x80 else True for b in range(256)])
_BEGINNING = np.uint64(0x94D049BB133111EB)


def terms(texts: pa.Array) -> Iterator[np.ndarray]:
    """The numbers of each text's distinct terms, in rising order."""
    for _, data, offsets in slices(texts):
        data = ASCII_LOWER[data]
        starts, ends, first = spans(data, offsets, _ALNUM)
        hashes = Hashes(data)
        whole, stem = mix(hashes.of(starts, ends)), mix(hashes.of(starts, np.minimum(ends, starts + STEM)) ^ _BEGINNING)
        both = (np.stack([whole, stem], 1) >> np.uint64(46)).astype(np.int64)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
            found = np.sort(both[a:b], None)
            yield found[np.flatnonzero(np.r_[True, found[1:] != found[:-1]])] if len(found) else found


def evidence(texts: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """The log ratio of each term's share in texts labelled 1 and 0; 0 for terms that no text has."""
    counts = np.zeros((2, TERMS))
    for at, label in zip(texts, labels, strict=True):
        counts[label, at] += 1
    usual = SMOOTH * np.maximum(np.bincount(labels, minlength=2), 1)[:, None] / max(1, len(labels))
    share_of = np.log((counts + usual) / usual)
    return share_of[1] - share_of[0]


class FactorizationMachine:
    """Log-odds from terms and pairs of terms.

    ``weights`` has a row per term, and a last one for the bias.  Its first
    column is for single terms, the others are the vectors for pairs.
    """

    def __init__(self, evidence: np.ndarray, weights: np.ndarray | None = None, rate: float = 3.0, pair_rate: float = 0.3):
        if weights is None:
            weights = np.random.default_rng(0).normal(0, 0.1, (TERMS + 1, 1 + FACTORS))
            weights[:, 0] = weights[-1] = 0
        self.evidence, self.weights = evidence, weights
        self._rate = np.array([rate] + [pair_rate] * FACTORS)
        self._seen = np.ones(weights.shape)

    def _values(self, at: np.ndarray) -> np.ndarray:
        value = self.evidence[at]
        return value[:, None] / np.sqrt(1 + value @ value)

    def _margin(self, w: np.ndarray) -> float:
        pairs = (w[:, 1:].sum(0) ** 2 - (w[:, 1:] ** 2).sum(0)).sum() / 2
        return float(self.weights[-1, 0] + w[:, 0].sum() + pairs)

    def score(self, at: np.ndarray) -> float:
        """The chance that a text with these terms has label 1."""
        return chance(self._margin(self.weights[at] * self._values(at)))

    def learn(self, at: np.ndarray, label: int) -> None:
        value = self._values(at)
        w = self.weights[at] * value
        error = chance(self._margin(w)) - label
        slope = np.hstack([value, (w[:, 1:].sum(0) - w[:, 1:]) * value]) * error
        self._seen[at] += slope**2
        self.weights[at] -= self._rate / np.sqrt(self._seen[at]) * slope
        self._seen[-1, 0] += error**2
        self.weights[-1, 0] -= self._rate[0] / np.sqrt(self._seen[-1, 0]) * error


def chance(log_odds: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(log_odds, -35, 35))))


def fit_toxicity(docs: DataFrame, labels: DataFrame, texts: int = 8000, passes: int = 2) -> tuple[np.ndarray, np.ndarray]:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic 0 or 1).

    About ``texts`` labelled documents are used, chosen by a hash of doc_id, each
    with its whole text.  Other labels are left out.  Returns each term's evidence
    and weights; without any label these are 0, which scores 0.5.
    """
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("toxic IN (0, 1)")
    chosen = known.where(share(F.col("doc_id"), 2) < texts / max(1, known.count()))
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([at.astype(np.int32).tobytes() for at in terms(batch.column(1))], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), found, batch.column(2)], names=["doc_id", "at", "toxic"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in batch.to_pylist()]
        if not rows:
            return
        found, marks = [np.frombuffer(row["at"], np.int32) for row in rows], np.array([row["toxic"] for row in rows])
        model = FactorizationMachine(evidence(found, marks))
        for _ in range(passes):
            for at, mark in zip(found, marks, strict=True):
                model.learn(at, mark)
        parts = (model.evidence.astype(np.float32), model.weights.astype(np.float32))
        yield pa.RecordBatch.from_arrays([pa.array([part.tobytes()]) for part in parts], names=["evidence", "weights"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    prepared = sample.select("doc_id", "text", "toxic").mapInArrow(prepare, f"doc_id {kind}, at binary, toxic int")
    ordered = prepared.repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "doc_id", "at", "toxic").select("at", "toxic")
    learnt = ordered.mapInArrow(learn, "evidence binary, weights binary").first()
    if learnt is None:
        return np.zeros(TERMS, np.float32), np.zeros((TERMS + 1, 1 + FACTORS), np.float32)
    return np.frombuffer(bytes(learnt["evidence"]), np.float32), np.frombuffer(bytes(learnt["weights"]), np.float32).reshape(TERMS + 1, -1)


def score_toxicity(docs: DataFrame, model: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher is more toxic) added from the whole text alone.

    Null and empty texts get the score of a text without terms.  A column named
    ``score`` is replaced; other columns and repeated rows stay.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("score")
    place = docs.columns.index("text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = FactorizationMachine(*shipped.value)
        for batch in batches:
            scores = pa.array([machine.score(at) for at in terms(batch.column(place))], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], names=[*batch.schema.names, "score"])

    return docs.mapInArrow(score, StructType([*docs.schema.fields, StructField("score", DoubleType())]))
