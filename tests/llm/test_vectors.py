"""Vector searches against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from tidewater.llm.ball_tree import largest_products
from tidewater.llm.hashing import near_products


@pytest.fixture(scope="module")
def vectors(spark):
    rows = np.random.default_rng(2).standard_normal((1500, 16))
    rows[300:600] = rows[300]  # one common vector: ties
    odd = [(5000, None), (5001, [1.0] * 15 + [None]), (5002, [float("nan")] * 16), (5003, [1.0]), (5004, [0.0] * 16)]
    table = spark.createDataFrame([*[(i, r.tolist()) for i, r in enumerate(rows)], (7, rows[7].tolist()), *odd], "vec_id long, v array<double>")
    return table, rows


def brute(rows, query, k):
    scores = rows @ rows[query]
    scores[query] = -np.inf
    return [(i, scores[i]) for i in np.lexsort((np.arange(len(rows)), -scores))[:k].tolist()]


def test_ball_trees_are_exact(vectors):
    table, rows = vectors
    found = largest_products(table, table.where("vec_id % 100 = 0 and vec_id < 5000"), "v").collect()
    whole = np.floor(rows * 1024)
    got = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in found}
    assert got == {(q, n + 1): hit for q in range(0, 1500, 100) for n, hit in enumerate(brute(whole, q, 10))}
    assert largest_products(table.where("false"), table.where("false"), "v").count() == 0


@pytest.mark.parametrize("size, k", [(1e5, 10), (1e6, 10), (1e9, 3)])
def test_products_of_large_vectors_are_exact(spark, size, k):
    rows = (np.random.default_rng(3).standard_normal((700, 16)) * size / 4).round(3)
    rows[100:130] = rows[100]  # ties
    table = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)], "vec_id long, v array<double>")
    whole = [[int(x) for x in np.floor(r * 1024)] for r in rows]
    want, most = {}, 2 ** 63 - 1
    for q in range(0, 700, 100):
        scores = [(-max(-most, min(most, sum(a * b for a, b in zip(whole[q], r)))), i) for i, r in enumerate(whole) if i != q]
        want |= {(q, n + 1): (i, -score) for n, (score, i) in enumerate(sorted(scores)[:k])}
    found = largest_products(table, table.where("vec_id % 100 = 0"), "v", k).collect()
    assert {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in found} == want


def test_hashing_finds_most_neighbours(vectors):
    table, rows = vectors
    found = near_products(table, table.where("vec_id % 20 = 1 and vec_id < 5000"), "v").collect()
    queries = [q for q in range(1, 1500, 20) if not 300 <= q < 600]
    near = {(r["query_id"], r["vec_id"]) for r in found}
    hits = [(q, i) in near for q in queries for i, score in brute(rows, q, 20)]
    assert np.mean(hits) > 0.9 and len(found) == 20 * 75
    assert all(np.isclose(r["score"], rows[r["query_id"]] @ rows[r["vec_id"]], rtol=1e-12) for r in found)
    assert near_products(table.where("false"), table.where("false"), "v").count() == 0
