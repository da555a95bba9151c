"""Whitening embeddings with exact covariances from bit planes.

Components are rounded down to 1/256, so that all sums are whole numbers.  For
the covariance, a task shifts each dimension to start at 0 and cuts it into bit
planes: plane b holds bit b of every row, 64 rows to a word.  The rows where two
planes are both set are counted by AND and popcount, and the counts times
2 ** (a + b) add up to the exact product of two dimensions.  Spark adds up the
tasks' products; the driver sees one number per pair of dimensions, centres them
as whole numbers and only then finds the eigenvectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgate.llm.work import stored

STEPS = 256  # to a unit
#: Products are sent in parts of so many bits, so that their sums fit into longs.
PART_BITS, PARTS = 40, 5
BLOCK_ROWS = 1 << 13
_SMALL = 1 << 24  # products of a block's values below this fit into 64 bits


def bit_planes(values: np.ndarray) -> np.ndarray:
    """(bits, dimensions, words): bit b of every row of unsigned ``values``, 64 rows to a word."""
    rows, dimensions = values.shape
    padded = np.zeros((dimensions, -(-rows // 64) * 64), np.uint64)
    padded[:, :rows] = values.T
    bits = max(1, int(values.max(initial=0)).bit_length())
    planes = [np.packbits((padded >> np.uint64(b) & np.uint64(1)).astype(np.uint8), 1) for b in range(bits)]
    return np.stack(planes).view(np.uint64)


def products(matrix: np.ndarray) -> np.ndarray:
    """The exact sum over rows of the product of every two columns of a matrix of longs."""
    low = matrix.min(0)
    shifted = matrix.astype(np.uint64) - low.astype(np.uint64)
    planes = bit_planes(shifted)
    exact = np.int64 if np.abs(matrix.astype(np.float64)).max() < _SMALL and len(matrix) <= BLOCK_ROWS else object
    weight = np.array([1 << b for b in range(len(planes))], exact)
    out = np.zeros((matrix.shape[1],) * 2, exact)
    for a, plane in enumerate(planes):
        for i, words in enumerate(plane):
            if words.any():
                both = np.bitwise_count(planes & words).sum(2, dtype=np.int64)
                out[i] += weight[a] * (weight @ both.astype(exact))
    total = weight @ np.bitwise_count(planes).sum(2, dtype=np.int64).astype(exact)
    low = low.astype(exact)
    return out + np.outer(low, total) + np.outer(total, low) + len(matrix) * np.outer(low, low)


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _scatter(vectors: DataFrame, size: int) -> np.ndarray:
    """Sums of products of all dimensions and a last one that is 1 everywhere, as Python numbers."""
    first, second = np.triu_indices(size + 1)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = np.zeros((PARTS, len(first)), np.int64)
        for batch in batches:
            matrix = _matrix(batch.column(0), size)
            for at in range(0, len(matrix), BLOCK_ROWS):
                block = matrix[at : at + BLOCK_ROWS]
                rest = products(np.hstack([block, np.ones((len(block), 1), np.int64)]))[first, second]
                for part in parts[:-1]:
                    part += (rest & ((1 << PART_BITS) - 1)).astype(np.int64)
                    rest = rest >> PART_BITS
                parts[-1] += rest.astype(np.int64)
        if parts.any():
            yield pa.RecordBatch.from_arrays([pa.array(first), pa.array(second), *map(pa.array, parts)], names=["i", "j", *names])

    names = [f"part{k}" for k in range(PARTS)]
    tasks = vectors.select("x").mapInArrow(add_up, "i long, j long, " + ", ".join(f"{n} long" for n in names))
    out = np.zeros((size + 1,) * 2, object)
    for row in tasks.groupBy("i", "j").agg(*[F.sum(n).alias(n) for n in names]).collect():
        out[row.i, row.j] = out[row.j, row.i] = sum(row[n] << PART_BITS * k for k, n in enumerate(names))
    return out


class Whitening(NamedTuple):
    """What turns whole-number vectors into whitened ones."""

    n: int  # distinct vectors
    sums: list[int]  # of each dimension over those
    axes: np.ndarray  # a column per component, over its standard deviation; null where there is no variance
    explained: list[float | None]  # each component's share of all variance


def fit_whitening(vectors: DataFrame, size: int, components: int) -> Whitening:
    """Fit on ``x`` (``size`` longs) of every row of ``vectors``, which are distinct."""
    scatter = _scatter(vectors, size)
    n, sums = scatter[-1, -1], scatter[-1, :-1]
    centred = scatter[:-1, :-1] * n - np.outer(sums, sums)
    covariance = (centred / (n * n)).astype(np.float64)
    value, vector = np.linalg.eigh(covariance)
    value, vector = value[::-1][:components], vector[:, ::-1][:, :components]
    trace = float(np.trace(covariance))
    value = np.where(value > 1e-12 * trace, value, np.nan)
    return Whitening(n, sums.tolist(), vector / np.sqrt(value), [None if np.isnan(v) else float(v / trace) for v in value])


def _deviations(matrix: np.ndarray, n: int, sums: list[int]) -> list[int | None]:
    """Each row's squared distance from the mean, times n * n; null where that is too large for a long."""
    most = n * max(map(abs, (int(matrix.min(initial=0)), int(matrix.max(initial=0))))) + max(map(abs, sums))
    exact = np.int64 if most**2 * len(sums) < 1 << 63 else object
    found = ((matrix.astype(exact) * n - np.array(sums, exact)) ** 2).sum(1).tolist()
    return [d if d < 1 << 63 else None for d in found]


def _project(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``vectors`` (vec_id, x) as vec_id, deviation and the array ``z`` of whitened components."""
    shipped = vectors.sparkSession.sparkContext.broadcast(model)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums, axes, _ = shipped.value
        mean = np.array([s / n for s in sums])
        for batch in batches:
            matrix = _matrix(batch.column(1), len(sums))
            z = (matrix - mean) @ axes
            ends = np.arange(0, z.size + 1, z.shape[1], dtype=np.int32)
            z = pa.ListArray.from_arrays(ends, pa.array(z.ravel(), from_pandas=True))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(_deviations(matrix, n, sums), pa.int64()), z], names=["vec_id", "deviation", "z"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.select("vec_id", "x").mapInArrow(project, f"vec_id {kind}, deviation long, z array<double>")


def _identity_error(whitened: DataFrame, components: list[int]) -> float | None:
    """How far the covariance of the whitened components is from the identity."""
    pairs = [(i, j) for i in components for j in components if i <= j]
    if not pairs:
        return None
    found = whitened.agg(*[F.covar_pop(F.col("z")[i], F.col("z")[j]) for i, j in pairs]).first()
    return max(abs(value - (i == j)) for (i, j), value in zip(pairs, found, strict=True))


def whiten(vectors: DataFrame, components: int = 4) -> DataFrame:
    """The first whitened components of every row of ``vectors`` (vec_id, embedding).

    Rows whose vector is null, empty or holds null or non-finite components are
    left out; repeated rows stay.  The mean and covariance are those of the
    distinct rounded vectors.  Vectors of different lengths are whitened apart.

    Returns a row per vector and component (from 1, by falling variance): ``n``
    distinct vectors, ``deviation`` (n * n times the squared distance from the
    mean, null beyond a long), ``whitened`` (null where the vectors do not vary),
    the component's share of variance ``explained``, and ``identity_error``, the
    largest deviation of the whitened covariance from the identity.
    """
    bad = F.exists("embedding", lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    x = F.transform("embedding", lambda c: F.floor(c.cast("double") * STEPS).cast("long")).alias("x")
    rows = vectors.where(~bad & (F.size("embedding") > 0)).select("vec_id", x)
    distinct = stored(rows.select("x").distinct(), "distinct-vectors")

    def of_size(size: int) -> DataFrame:
        fit = distinct.where(F.size("x") == size)
        model = fit_whitening(fit, size, components)
        varying = [i for i, share in enumerate(model.explained) if share is not None]
        error = _identity_error(_project(fit.withColumn("vec_id", F.lit(0)), model), varying)
        found = _project(rows.where(F.size("x") == size), model).select("vec_id", "deviation", F.posexplode("z").alias("place", "whitened"))
        explained = F.array(*[F.lit(share).cast("double") for share in model.explained])
        return found.select(
            "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
            explained[F.col("place")].alias("explained"), F.lit(error).cast("double").alias("identity_error"),
        )

    sizes = sorted(row[0] for row in distinct.select(F.size("x")).distinct().collect())
    kind = rows.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    return reduce(DataFrame.union, map(of_size, sizes)) if sizes else vectors.sparkSession.createDataFrame([], schema)
