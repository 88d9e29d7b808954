"""Whitened embeddings against eigenvectors of the whole covariance matrix."""

import numpy as np
import pytest

from ridgeline.llm.tables import scan
from ridgeline.llm.whitening import whiten, whitened_embeddings
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_embeddings_equal_a_direct_decomposition(spark, folder):
    rows = scan(spark, data_dir(folder), "embeddings").collect()
    x = {r.vec_id: np.floor(np.array(r.embedding, float) * 64).astype(int) + 10**6 for r in rows if r.embedding}
    fit = np.unique(np.array(list(x.values())), axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov((fit - 10**6).T, bias=True))
    found = whitened_embeddings(spark, data_dir(folder)).collect()
    assert len(found) == 16 * len(x)
    whitened = {i: np.zeros(16) for i in x}
    for r in found:
        whitened[r.vec_id][r.component - 1] = r.whitened
        assert (r.n, r.deviation) == (n, int(((n * x[r.vec_id] - sums) ** 2).sum()))
        assert np.isclose(r.explained, values[-r.component] / values.sum(), rtol=1e-9)
        assert 0 <= r.identity_error < 1e-9
    expected = np.array([(x[i] - sums / n) @ vectors[:, :-17:-1] / np.sqrt(values[:-17:-1]) for i in whitened])
    actual = np.array(list(whitened.values()))
    assert np.allclose(np.abs(actual), np.abs(expected), atol=1e-7)
    assert np.allclose(actual * np.sign(actual[0]), expected * np.sign(expected[0]), atol=1e-7)


def test_uneven_flat_and_single_vectors(spark):
    draw = np.random.default_rng(5).normal(size=(300, 3)) * [1e7, 1e3, 10]
    uneven = [[int(a), int(b), int(c), int(a) + int(b)] for a, b, c in draw]
    rows = [(i, v) for i, v in enumerate([*uneven, uneven[0], [5, 5], [5, 5], [7] * 5, None, []])]
    frame = spark.createDataFrame(rows, "id int, vector array<long>").selectExpr("*", "'x' as n", "id as numbers")
    found = {r.id: r for r in whiten(frame, "vector", 16).collect()}
    assert sorted(found) == list(range(304))
    assert all(r.numbers == i for i, r in found.items())
    white = np.array([found[i].whitened for i in range(300)])
    assert white.shape == (300, 3) and found[300].whitened == found[0].whitened
    assert np.allclose(np.cov(white.T, bias=True), np.eye(3), atol=1e-6) and found[0].n == 300
    assert [(found[i].whitened, found[i].n, found[i].identity_error) for i in (301, 302, 303)] == [([], 1, 0.0)] * 3
    assert whiten(frame.limit(0), "vector", 2).collect() == []
