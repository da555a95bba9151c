"""A quality classifier: logistic regression on hashed word n-grams.

Features are single tokens and pairs of neighbours, hashed into a fixed number
of weights.  Tokens are runs of letters and digits or runs of punctuation; a
token equal to one of the two before it counts as "repeated".  A text's feature
values are the square roots of its feature frequencies.  The weights are
learnt by follow-the-regularised-leader updates (FTRL-proximal), text by text,
from a bounded sample of labelled texts; scoring is a sparse dot product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tollgate.llm.wordhash import NOT_SPACE, Hashes, mix, slices, spans
from tollgate.llm.work import share

WEIGHTS = 1 << 18
#: Counts as so many more features, so that a few words alone say little.
SMOOTH = 4

_ALNUM = np.array([chr(b).isalnum() if b < 0x80 else True for b in range(256)])
_MARKS = NOT_SPACE & ~_ALNUM
_REPEATED = np.uint64(0x5851F42D4C957F2D)
_PAIR = np.uint64(0x9E3779B97F4A7C15)


def features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Weight numbers and values of each text; both empty for texts without tokens."""
    for _, data, offsets in slices(texts):
        kinds = [spans(data, offsets, table) for table in (_ALNUM, _MARKS)]
        starts, ends = (np.concatenate([k[i] for k in kinds]) for i in (0, 1))
        order = np.argsort(starts, kind="stable")
        starts, ends = starts[order], ends[order]
        first = kinds[0][2] + kinds[1][2]
        token = mix(Hashes(data).of(starts, ends))
        same = np.zeros(len(token), bool)
        same[1:] = token[1:] == token[:-1]
        same[2:] |= token[2:] == token[:-2]
        token[same] = _REPEATED
        pair = mix(token[:-1] * _PAIR + token[1:]) if len(token) else token
        single, pair = ((x >> np.uint64(46)).astype(np.int64) for x in (token, pair))
        for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
            number, times = np.unique(np.concatenate([single[a:b], pair[a : max(a, b - 1)]]), return_counts=True)
            value = np.sqrt(times)
            yield number, value / np.sqrt(times.sum() + SMOOTH)


class Ftrl:
    """FTRL-proximal logistic regression, one text at a time."""

    def __init__(self, alpha: float = 3.0, beta: float = 1.0, l1: float = 0.05, l2: float = 0.05):
        self._alpha, self._beta, self._l1, self._l2 = alpha, beta, l1, l2
        self._z, self._n = np.zeros(WEIGHTS + 1), np.zeros(WEIGHTS + 1)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self._z[at], self._n[at]
        w = (np.sign(z) * self._l1 - z) / ((self._beta + np.sqrt(n)) / self._alpha + self._l2)
        return np.where(np.abs(z) <= self._l1, 0.0, w)

    def learn(self, at: np.ndarray, value: np.ndarray, label: int) -> None:
        at, value = np.append(at, WEIGHTS), np.append(value, 1.0)  # the last weight is the bias
        w = self.weights(at)
        g = (1 / (1 + np.exp(-np.clip(w @ value, -35, 35))) - label) * value
        n = self._n[at]
        self._z[at] += g - (np.sqrt(n + g * g) - np.sqrt(n)) / self._alpha * w
        self._n[at] = n + g * g


def fit_quality(docs: DataFrame, labels: DataFrame, texts: int = 8000, passes: int = 3) -> np.ndarray:
    """Learn weights from ``docs`` (doc_id, text) and ``labels`` (doc_id, quality 0 or 1).

    About ``texts`` labelled documents are used, chosen by a hash of doc_id,
    each with its whole text.  Null labels are left out.  Without any label all
    weights are 0, which scores 0.5.
    """
    known = labels.select("doc_id", F.col("quality").cast("int").alias("quality")).where("quality IN (0, 1)")
    chosen = known.where(share(F.col("doc_id"), 1) < texts / max(1, known.count()))
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(a.astype(np.int32).tobytes(), v.astype(np.float32).tobytes()) for a, v in features(batch.column(1))]
            columns = [pa.array([x[i] for x in found], pa.binary()) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns, batch.column(2)], names=["doc_id", "at", "value", "quality"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in batch.to_pylist()]
        model = Ftrl()
        for _ in range(passes):
            for row in rows:
                model.learn(np.frombuffer(row["at"], np.int32), np.frombuffer(row["value"], np.float32), row["quality"])
        yield pa.RecordBatch.from_pydict({"weights": pa.array([model.weights().astype(np.float32).tobytes()])})

    kind = docs.schema["doc_id"].dataType.simpleString()
    prepared = sample.select("doc_id", "text", "quality").mapInArrow(prepare, f"doc_id {kind}, at binary, value binary, quality int")
    ordered = prepared.repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "doc_id", "at").select("at", "value", "quality")
    learnt = ordered.mapInArrow(learn, "weights binary").first()
    return np.frombuffer(bytes(learnt["weights"]), np.float32) if learnt else np.zeros(WEIGHTS + 1, np.float32)


def score_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher is better) added from the text alone.

    Null and empty texts get the score of a text without features.  A column
    named ``score`` is replaced; other columns and repeated rows stay.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(weights)
    docs = docs.drop("score")
    place = docs.columns.index("text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight = shipped.value.astype(np.float64)
        for batch in batches:
            found = [weight[at] @ value for at, value in features(batch.column(place))]
            scores = 1 / (1 + np.exp(-np.clip(np.array(found, np.float64) + weight[-1], -35, 35)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], names=[*batch.schema.names, "score"])

    return docs.mapInArrow(score, StructType([*docs.schema.fields, StructField("score", DoubleType())]))
