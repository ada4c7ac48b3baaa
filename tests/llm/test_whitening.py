"""Whitening against numpy's own eigenvectors."""

import numpy as np
import pytest

from rankforge.llm.whitening import leading_eigenvectors, whiten, whitened_embeddings


def spread(values, seed=0):
    """A symmetric matrix with these eigenvalues."""
    turn, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))
    matrix = turn @ np.diag(values) @ turn.T
    return (matrix + matrix.T) / 2


@pytest.mark.parametrize("matrix", [
    np.array([[4.0]]), np.array([[1.0, 2.0], [2.0, 1.0]]), np.eye(9) * 3, np.diag([0.0, 2, 1, 2, 0, 2]),
    np.ones((64, 64)) * 1e6, np.zeros((5, 5)), spread(np.arange(80.0)), spread([7, 7, 7 - 1e-12, 7 - 1e-9, 1, 0]),
])
def test_leading_eigenvectors(matrix):
    most = min(4, len(matrix))
    values, vectors = leading_eigenvectors(matrix, most)
    size = np.abs(matrix).max() or 1
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:most], atol=1e-12 * size, rtol=0)
    assert np.allclose(matrix @ vectors.T, vectors.T * values, atol=1e-11 * size, rtol=0)
    assert np.allclose(vectors @ vectors.T, np.eye(most), atol=1e-11)


def test_embeddings_match_a_dense_solution(spark, small_store):
    rows = spark.read.parquet(f"{small_store}/embeddings.parquet").collect()
    steps = np.floor(256 * np.array([r.embedding for r in rows], float)).astype(int)
    distinct = np.unique(steps, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(distinct.T, bias=True))
    expected = (steps - sums / n) @ vectors[:, :-5:-1] / np.sqrt(values[:-5:-1])
    at = {r.vec_id: i for i, r in enumerate(rows)}
    found = whitened_embeddings(spark, small_store).collect()
    assert len(found) == 4 * len(rows)
    for r in found:
        i, k = at[r.vec_id], r.component - 1
        assert abs(r.whitened) == pytest.approx(abs(expected[i, k]), abs=1e-9)
        assert (r.n, r.deviation) == (n, ((n * steps[i] - sums) ** 2).sum())
        assert r.explained == pytest.approx(values[-1 - k] / values.sum())
        assert r.identity_error < 1e-9


def test_odd_vectors(spark):
    """Made-up vectors: unusable, short, huge and repeated ones beside a clashing column."""
    nan, inf = float("nan"), float("inf")
    good = [[1.0, 2.0], [1.0, 2.0], [3.0, -1.0], [0.5], [], [1e300, 0.0]]
    bad = [None, [None, 1.0], [nan, 1.0], [1.0, -inf]]
    schema = "id int, embedding array<double>, whitened string"
    rows = spark.createDataFrame([(i, v, "x") for i, v in enumerate(good + bad)], schema)
    white, model = whiten(rows)
    found = {r.id: r for r in white.collect()}
    assert found.keys() == set(range(len(good)))
    assert model.n == 5 and found[0].whitened == found[1].whitened
    assert found[3].embedding == [0.5] and found[5].deviation is None
    for same in (rows.limit(0), rows.where("id < 2"), rows.where("id > 5"), rows.where("id = 4")):
        white, model = whiten(same)
        assert model is None and all(r.whitened == [] for r in white.collect())
