"""Whitened vectors against a full decomposition of their covariance."""

import numpy as np
import pytest

from gaugeworks.llm.whitening import whiten

VECTORS = "vec_id long, embedding array<float>"


def expected(x, k=4):
    """n, deviations, coordinates (up to sign) and shares for whole-number vectors."""
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    centred = fit - sums / n
    e, v = np.linalg.eigh(centred.T @ centred / n)
    e, v = e[::-1], v[:, ::-1]
    return n, ((n * x - sums) ** 2).sum(axis=1), (x - sums / n) @ v[:, :k] / np.sqrt(e[:k]), e[:k] / e.sum()


def whitened(spark, x, extra=()):
    rows = [(i, [float(c) for c in row]) for i, row in enumerate(x)]
    return whiten(spark.createDataFrame(rows + list(extra), VECTORS).repartition(3)).orderBy("vec_id", "component").toPandas()


@pytest.mark.parametrize("width", [5, 30])
def test_coordinates(spark, width):
    rng = np.random.default_rng(width)
    x = (rng.normal(size=(400, width)) * np.geomspace(1, 0.05, width)).astype(np.float32)
    x[100:200] = x[0]  # one very common vector
    odd = [(1000, None), (1001, []), (1002, [float("nan")] * width), (1003, [None] * width), (1004, [1.0]), (1005, [float("inf")] * width)]
    got = whitened(spark, x, odd)
    n, deviation, coordinates, share = expected(np.floor(256 * x.astype(np.float64)).astype(np.int64))
    found = got.whitened.to_numpy().reshape(-1, 4)
    assert set(got.n) == {n} and (got.deviation.to_numpy().reshape(-1, 4) == deviation[:, None]).all()
    assert np.allclose(found * np.sign((found * coordinates).sum(axis=0)), coordinates, atol=1e-9)
    assert np.allclose(got.explained[:4], share, rtol=1e-9) and got.identity_error.max() < 1e-9


def test_directions_of_equal_variance(spark):
    x = np.concatenate([np.eye(12), -np.eye(12)]) * np.array([3, 3, 3, 2] + [1] * 8)
    got = whitened(spark, x)
    assert np.allclose(got.explained[:4] * 39, [9, 9, 9, 4]) and got.identity_error.max() < 1e-9


def test_tables_with_little_variance(spark):
    assert whiten(spark.createDataFrame([], VECTORS)).count() == 0
    assert len(whitened(spark, np.ones((3, 4)))) == 0
    line = whitened(spark, np.outer(np.arange(5), [1, 2, 0]))
    assert list(line.component) == [1] * 5 and np.allclose(line.explained, 1)


def test_deviations_beyond_64_bits_are_null(spark):
    got = whitened(spark, np.array([[0, 1], [1e7, 2], [3e6, 0]]))
    assert set(got[got.deviation.isna()].vec_id) == {1} and got.whitened.notna().all()
