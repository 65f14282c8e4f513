"""Exact polynomials, their roots, and whitened vectors against floating point."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pytest

from tidewater.llm.whitening import characteristic_polynomial, exact_sums, largest_roots, whiten

SCHEMA = "vec_id long, vector array<long>, component string, n string"


def rows(vectors, first=0):
    return [(first + i, None if v is None else [None if x is None else int(x) for x in v], "c", "n") for i, v in enumerate(vectors)]


def test_sums_are_exact_for_entries_of_any_size(spark):
    draw = np.random.default_rng(2)
    x = draw.integers(-1 << 60, 1 << 60, (300, 3)).astype(object)
    n, sums, products = exact_sums(spark.createDataFrame(rows(x), SCHEMA).select("vector").repartition(4))
    assert n == 300 and list(sums) == list(x.sum(0)) and (products == x.T @ x).all()


def test_polynomial_and_roots_of_a_known_matrix(spark):
    # Rotations of 3-4-5 triangles keep this matrix whole; its eigenvalues are 0, 625 * 7 twice, and 625 * 90.
    turn = np.array([[3, -4, 0, 0], [4, 3, 0, 0], [0, 0, 3, -4], [0, 0, 4, 3]], object)
    mix = np.array([[3, 0, -4, 0], [0, 3, 0, -4], [4, 0, 3, 0], [0, 4, 0, 3]], object)
    whole = turn @ mix
    matrix = whole @ np.diag(np.array([7, 0, 90, 7], object)) @ whole.T
    found = characteristic_polynomial(spark, matrix)
    a, b = 625 * 7, 625 * 90
    assert found == [0, -a * a * b, a * a + 2 * a * b, -2 * a - b, 1]
    assert [round(float(r), 6) for r in largest_roots(found, 4)] == [b, a, a, 0]
    assert all(r - Fraction(1, 1 << 90) <= t <= r for r, t in zip(largest_roots(found, 3), (b, a, a)))


def test_whitened_vectors(spark):
    draw = np.random.default_rng(4)
    x = np.floor(draw.standard_normal((400, 6)) @ draw.standard_normal((6, 6)) * 1000).astype(np.int64) + 100_000
    odd = rows([None, [], [1, None, 3, 4, 5, 6], [1, 2], [(1 << 63) - 1] * 6], 1000)
    found = whiten(spark.createDataFrame([*rows(x), *odd], SCHEMA).repartition(5), "vector", 4).toPandas().sort_values(["vec_id", "component"])
    away = x - x.mean(0)
    values, vectors = np.linalg.eigh(away.T @ away / len(x))
    expected = away @ vectors[:, :-5:-1] / np.sqrt(values[:-5:-1])
    got = found.whitened.to_numpy().reshape(400, 4)
    assert np.allclose(got * np.sign((got * expected).sum(0)), expected, atol=1e-9)
    assert np.allclose(found.explained[:4], values[:-5:-1] / values.sum()) and found.identity_error.max() < 1e-9 and (found.n == 400).all()
    assert (found.deviation.to_numpy()[::4] == ((len(x) * x - x.sum(0)) ** 2).sum(1)).all()


def test_equal_eigenvalues_and_vectors_without_spread(spark):
    cross = [np.eye(3, dtype=int)[i] * s for i in range(3) for s in (5, -5)]
    found = whiten(spark.createDataFrame(rows([*cross, cross[0], -cross[0]]), SCHEMA), "vector").toPandas()
    assert sorted(found.component.unique()) == [1, 2, 3] and found.identity_error.max() < 1e-12
    flat = whiten(spark.createDataFrame(rows([[1, 2], [3, 4]]), SCHEMA), "vector").toPandas()
    assert len(flat) == 2 and np.allclose(flat.whitened.abs(), 1)
    same = spark.createDataFrame(rows([[1, 2]] * 3), SCHEMA)
    assert whiten(same, "vector").count() == 0 and whiten(same.where("false"), "vector").count() == 0


@pytest.mark.parametrize("scale", [1 << 40])
def test_deviation_beyond_a_long_is_null(spark, scale):
    found = whiten(spark.createDataFrame(rows([[scale], [-scale], [0]]), SCHEMA), "vector").toPandas().sort_values("vec_id")
    assert found.deviation.isna().tolist() == [True, True, False] and found.deviation.iloc[2] == 0
