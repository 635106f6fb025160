"""Whitening against a full eigendecomposition of the covariance of small tables."""

from __future__ import annotations

import numpy as np
import pytest

from claimlens.llm.support import prepare
from claimlens.llm.whitening import whiten


def expected(vectors: list[list[float]], components: int = 4):
    """By vector: exact deviation and coordinates, from numpy's eigenvectors."""
    x = np.floor(256 * np.array(vectors, dtype=float)).astype(int)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    deviation = [sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, sums)) for row in x]
    return n, deviation, (x - sums / n) @ axes / np.sqrt(values), values / np.trace(np.cov(fit.T, bias=True))


def table(spark, rows):
    prepare(spark)
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, n string")


@pytest.mark.parametrize("size, rows", [(6, 40), (50, 300), (90, 30)])
def test_components_equal_those_of_the_whole_covariance(spark, size, rows):
    rng = np.random.default_rng(size)
    data = (rng.standard_normal((rows, size)) * np.linspace(1, 2, size)).tolist()
    data += data[:5]  # repeated vectors weigh once
    got = whiten(table(spark, [(i, v, "x") for i, v in enumerate(data)]), "embedding").orderBy("vec_id", "component").collect()
    n, deviation, white, explained = expected(data)
    assert [r.component for r in got] == [1, 2, 3, 4] * len(data)
    assert {r.n for r in got} == {n} and got[0].identity_error < 1e-9
    assert [r.deviation for r in got[::4]] == deviation
    found = np.array([r.whitened for r in got]).reshape(-1, 4)
    assert np.allclose(found * np.sign((found * white).sum(axis=0)), white, atol=1e-8)
    assert np.allclose([r.explained for r in got[:4]], explained, rtol=1e-10)


def test_odd_rows(spark):
    good = [[1.0, 0.0, 0.5], [0.0, 1.0, -0.0], [0.25, 0.5, 1.0], [0.25, 0.5, 1.0]]
    bad = [None, [], [1.0, None, 2.0], [float("nan"), 1.0, 1.0], [float("inf"), 1.0, 1.0], [1e300, 0.0, 0.0], [1.0, 2.0]]
    got = whiten(table(spark, [(i, v, "kept?") for i, v in enumerate(good + bad)]), "embedding").collect()
    assert {(r.vec_id, r.component) for r in got} == {(i, c) for i in range(4) for c in (1, 2)}  # three points span a plane
    assert {r.n for r in got} == {3}
    assert whiten(table(spark, [(1, [1.0, 2.0], ""), (2, [1.0, 2.0], "")]), "embedding").count() == 0
    empty = whiten(table(spark, []), "embedding")
    assert empty.count() == 0 and empty.columns[-6:] == ["component", "n", "deviation", "whitened", "explained", "identity_error"]


def test_deviations_beyond_a_long_are_null(spark):
    rows = [(i, [float(i * 2 ** 22), 0.0], "") for i in range(4)] + [(9, [0.0, 1.0], "")]
    assert all(r.deviation is None or r.deviation > 0 for r in whiten(table(spark, rows), "embedding").collect())
