"""Whitening against the library's eigenvectors, and vectors that can't be whitened."""

from __future__ import annotations

import numpy as np
import pytest

from fleetcast.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n string, component string"


@pytest.mark.parametrize("matrix", [
    np.cov(np.random.default_rng(1).standard_normal((500, 40)).T * np.linspace(1, 9, 40)[:, None]),
    np.cov(np.random.default_rng(2).standard_normal((7, 30)).T),
    np.diag([3.0, 1, 1, 2, 2, 2]), np.eye(4), np.zeros((3, 3)), np.array([[2.0]])])
def test_spectral_components(matrix):
    values, vectors = whitening.spectral_components(matrix)
    size = max(np.abs(matrix).max(), 1.0)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1], atol=1e-13 * size)
    assert np.allclose(vectors.T @ vectors, np.eye(len(matrix)), atol=1e-13)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-13 * size)


def test_whitened_vectors(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.standard_normal((90, 20)) @ rng.standard_normal((20, 20))).astype(np.float32).tolist()
    vectors += [vectors[3]] * 40
    odd = [None, [], [1.0] * 19, [1.0] * 19 + [None], [float("nan")] * 20, [float("inf")] + [0.0] * 19, [1e30] * 20]
    rows = [(i, v, "x", None) for i, v in enumerate(vectors + odd)] + [(0, vectors[0], "x", None)]
    got = whitening.whiten(spark.createDataFrame(rows, SCHEMA)).collect()
    x = np.floor(np.array(vectors, float) * 64).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    values, axes = np.linalg.eigh((fit - sums / n).T @ (fit - sums / n) / n)
    wanted = np.abs((x - sums / n) @ axes[:, ::-1] / np.sqrt(values[::-1]))
    assert len(got) == 16 * (len(vectors) + 1) and {r.vec_id for r in got} == set(range(len(vectors)))
    for r in got:
        assert r.n == n and r.identity_error < 1e-9
        assert abs(r.whitened) == pytest.approx(wanted[r.vec_id, r.component - 1], abs=1e-7)
        assert r.deviation == ((n * x[r.vec_id] - sums)**2).sum()
        assert r.explained == pytest.approx(values[-r.component] / values.sum())


def test_few_or_no_directions(spark):
    def run(vectors):
        return whitening.whiten(spark.createDataFrame([(i, v, "", "") for i, v in enumerate(vectors)], SCHEMA)).collect()
    assert run([]) == [] and run([None]) == [] and run([[1.0, 2.0]] * 3) == []
    line = run([[0.0, 0.0], [1.0, 1.0], [3.0, 3.0]])
    assert [r.component for r in line] == [1, 1, 1] and line[0].explained == pytest.approx(1)
    # Far from the others, the exact distance no longer fits a long.
    assert {r.deviation is None for r in run([[0.0], [1.0], [8e12]])} == {True}
