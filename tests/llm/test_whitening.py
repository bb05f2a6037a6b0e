"""Whitening: the same directions and coordinates as a direct eigen-decomposition gives."""

from __future__ import annotations

import numpy as np
import pytest

from canasta.llm import whitening


@pytest.mark.parametrize("size", [1, 2, 5, 40])
def test_spectrum_of_matrices_with_a_wide_range(size):
    random = np.random.default_rng(size)
    q, _ = np.linalg.qr(random.standard_normal((size, size)))
    matrix = (q * 10.0 ** random.uniform(-4, 4, size)) @ q.T
    matrix = (matrix + matrix.T) / 2
    values, vectors = whitening.spectrum(matrix)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1], atol=1e-13 * values[0])
    assert np.abs(vectors.T @ vectors - np.eye(size)).max() < 1e-13
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-13 * values[0]


@pytest.mark.parametrize("matrix", [np.zeros((3, 3)), np.eye(4), np.diag([2.0, 2, 1, 1]), np.ones((5, 5))])
def test_spectrum_with_equal_values(matrix):
    values, vectors = whitening.spectrum(matrix)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1]) and np.allclose(matrix @ vectors, vectors * values)


def test_coordinates_far_from_zero(spark):
    random = np.random.default_rng(0)
    x = np.floor(random.standard_normal((700, 6)) @ random.standard_normal((6, 6)) * 50).astype(np.int64) + 10**9
    x[5] = x[4]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(x)]
    rows += [(1000, None, "x"), (1001, [1, None, 3, 4, 5, 6], "x"), (1002, [], "x"), (1003, [7, 8], "x"), (None, x[0].tolist(), "x")]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>, component string").repartition(5)
    found = whitening.whiten(table, components=4).toPandas()
    x = np.concatenate([x, x[:1]])
    assert len(found) == 4 * len(x) and set(found.n) == {len(x)} and found.identity_error.max() < 1e-9
    centre = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centre.T @ centre / len(x))
    expected = (centre @ vectors / np.sqrt(values))[:-1, ::-1][:, :4]
    found = found[found.vec_id.notna()].sort_values(["vec_id", "component"])
    got = found.whitened.to_numpy().reshape(-1, 4)
    assert np.allclose(got * np.sign((got * expected).sum(axis=0)), expected, atol=1e-6)
    assert np.allclose(found.explained[:4], values[::-1][:4] / values.sum())
    exact = [sum((len(x) * int(a) - int(s)) ** 2 for a, s in zip(v, x.sum(axis=0))) for v in x[:-1]]
    assert found.deviation.to_numpy().reshape(-1, 4)[:, 0].astype(np.int64).tolist() == exact


def test_vectors_without_variance_and_empty_tables(spark):
    table = spark.createDataFrame([(i, [5, i % 2, 9], 1) for i in range(8)], "vec_id long, vector array<int>, n int")
    found = whitening.whiten(table).collect()
    assert len(found) == 8 and {round(abs(r.whitened), 9) for r in found} == {1.0} and {r.component for r in found} == {1}
    assert whitening.whiten(table.where("vec_id = 1")).count() == whitening.whiten(table.where("false")).count() == 0


def test_only_finite_vectors_are_usable(spark):
    rows = [(1, [1.0, 2.0]), (2, [float("nan"), 1.0]), (3, [float("-inf"), 1.0]), (4, [None, 1.0]), (5, None), (6, [])]
    usable = whitening.finite_vectors(spark.createDataFrame(rows, "vec_id long, v array<float>"), "v")
    assert sorted(r.vec_id for r in usable.collect()) == [1, 6]
