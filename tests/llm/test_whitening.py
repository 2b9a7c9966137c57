"""Whitened embeddings against plain linear algebra, and exact roots against known ones."""

from __future__ import annotations

import numpy as np
import pytest

from marketlake.llm import exact_roots, whitening

VECTORS = "vec_id bigint, embedding array<float>, deviation string"


def by_numpy(rows, components):
    """Count, deviations, whitened vectors and explained shares of clean rows."""
    x = np.floor(np.array(rows, np.float32).astype(float) * 64)
    n, centred = len(x), x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    order = np.argsort(-values)[:components]
    exact = [sum((n * int(v) - int(s)) ** 2 for v, s in zip(row, x.sum(axis=0))) for row in x]
    return exact, centred @ axes[:, order] / np.sqrt(values[order]), values[order] / values.sum()


def test_whitening(spark):
    rng = np.random.default_rng(3)
    rows = (rng.normal(size=(300, 12)) @ rng.normal(size=(12, 12))).tolist()
    odd = [None, [], [1.0] * 5, [None] + [1.0] * 11, [float("nan")] * 12, [float("inf")] + [0.0] * 11]
    vectors = spark.createDataFrame([(i, v, "x") for i, v in enumerate(rows + odd)], VECTORS)
    model = whitening.fit(vectors, components=5)
    found = whitening.whiten(vectors, model)
    exact, whitened, explained = by_numpy(rows, 5)
    got = sorted(found.collect())
    assert [(r.vec_id, int(r.deviation)) for r in got] == list(enumerate(exact))
    mine = np.array([r.whitened for r in got])
    assert np.allclose(mine * np.sign((mine * whitened).sum(axis=0)), whitened, atol=1e-9)
    assert np.allclose(model.explained, explained, rtol=1e-12)
    assert whitening.identity_error(found, 5, model.count) < 1e-10


def test_vectors_that_differ_in_few_directions(spark):
    rows = [(i % 3, [float(i % 2), 2.0, float(i % 2), 1e9], "") for i in range(10)]
    vectors = spark.createDataFrame(rows, VECTORS)
    model = whitening.fit(vectors)
    assert model.explained.tolist() == [1.0]
    assert {abs(round(r.whitened[0], 12)) for r in whitening.whiten(vectors, model).collect()} == {1.0}
    same = spark.createDataFrame([(None, [1.0, 2.0], "")] * 3, VECTORS)
    assert [r.whitened for r in whitening.whiten(same, whitening.fit(same)).collect()] == [[]] * 3
    empty = vectors.where("false")
    assert whitening.fit(empty) is None and whitening.whiten(empty, None).collect() == []


@pytest.mark.parametrize("roots", [[5, 5, 5, 3, 1, 0, 0], [0, 0], [9], [10 ** 30, 10 ** 30 - 1, 7, 1]])
def test_roots_of_known_matrices(roots):
    """A diagonal matrix, turned by steps that keep its eigenvalues and its symmetry."""
    matrix = np.diag(np.array(roots, object))[::-1, ::-1]
    primes = exact_roots.primes_below(1 << 31, exact_roots.polynomial_bits(sum(roots), len(roots)))
    polynomial = exact_roots.combined(primes, np.array([exact_roots.polynomial_modulo(matrix, p) for p in primes]))
    found, bits = exact_roots.largest_roots(polynomial, 10)
    assert [round(r / 2 ** bits) if r < 2 ** 60 else r >> bits for r, m in found for _ in range(m)] == [r for r in roots if r]
    for root, times in found:
        own = exact_roots.null_vectors(matrix, root, bits, times)
        value = root / 2 ** bits
        assert np.allclose(own @ own.T, np.eye(times)) and np.allclose(own @ matrix.astype(float) / value, own)
