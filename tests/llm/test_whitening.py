"""Whitening against whole-number sums and numpy's eigenvectors."""

import math

import numpy as np
import pytest

from tollgate.llm.whitening import products, whiten


@pytest.mark.parametrize("size", [1, 300, 2**40, 2**62])
def test_products_are_exact(size):
    matrix = np.random.default_rng(size).integers(-size, size, (150, 5), endpoint=True)
    want = matrix.T.astype(object) @ matrix.astype(object)
    assert (products(matrix) == want).all()


def test_whitened_vectors(spark):
    rng = np.random.default_rng(4)
    points = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(300, 6)) @ np.diag([5, 3, 2, 1, 0.5, 0.2]))]
    odd = [(400, None), (401, []), (402, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (403, [math.nan] * 6), (404, [math.inf] * 6)]
    frame = spark.createDataFrame([*points, (300, points[0][1]), points[1], *odd], "vec_id long, embedding array<double>")
    got = whiten(frame.selectExpr("*", "1 AS x", "2 AS z", "3 AS n")).toPandas()
    assert len(got) == 302 * 4 and set(got.vec_id) == {*range(301)}

    x = np.array([[math.floor(256 * c) for c in v] for _, v in points])
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    value, vector = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert set(got.n) == {n} and got.identity_error.max() < 1e-9 and got.identity_error.nunique() == 1
    for k in range(1, 5):
        rows = got[got.component == k].drop_duplicates("vec_id").set_index("vec_id").loc[range(300)]
        want = (x - sums / n) @ vector[:, -k] / np.sqrt(value[-k])
        np.testing.assert_allclose(rows.whitened * np.sign(rows.whitened[0] * want[0]), want, atol=1e-8)
        np.testing.assert_allclose(rows.explained, value[-k] / value.sum())
        assert rows.deviation.tolist() == ((n * x - sums) ** 2).sum(1).tolist()


def test_vectors_without_variance_and_of_several_lengths(spark):
    rows = [(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, [1.0, 0.0, 1.0]), (4, [2.0, 0.0, 1.0]), (None, [1e300, 0.0, 0.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {(r.vec_id, r.component): r for r in whiten(frame).collect()}
    assert len(got) == 2 * 2 + 3 * 3
    assert got[1, 1].n == 1 and got[1, 1].deviation == 0 and got[1, 1].whitened is None and got[1, 1].identity_error is None
    assert got[None, 1].n == 3 and got[None, 1].deviation is None and abs(abs(got[None, 1].whitened) - 2**0.5) < 1e-6
    assert whiten(frame.limit(0)).count() == 0
