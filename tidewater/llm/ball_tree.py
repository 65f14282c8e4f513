"""Exact search for the largest inner products with ball trees."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.vectors import best, nearest, usable

LEAF = 256
FIRST = 4096
LONGEST = 2 ** 63 - 1


def whole_products(query: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, exact as far as a long goes; greater ones
    become the greatest long, smaller ones its negative."""
    about = rows @ query
    # Sums of longs are right modulo 2 ** 64, whatever they pass on the way.
    exact = (rows.astype(np.int64) * query.astype(np.int64)).sum(1)
    near = np.abs(about) > 2.0 ** 62
    if near.any():
        sums = [sum(int(a) * int(b) for a, b in zip(row, query)) for row in rows[near]]
        exact[near] = [max(-LONGEST, min(LONGEST, x)) for x in sums]
    return exact


@dataclass
class Ball:
    """All rows of a node lie within ``radius`` of ``centre``."""
    centre: np.ndarray
    radius: float
    rows: np.ndarray
    parts: tuple["Ball", ...] = ()


def grow(vectors: np.ndarray, rows: np.ndarray) -> Ball:
    """Halve the rows along the line between two far ones until few are left."""
    own = vectors[rows]
    centre = own.mean(0)
    away = np.linalg.norm(own - centre, axis=1)
    # A little more than the largest distance makes up for rounding.
    ball = Ball(centre, float(away.max()) * (1 + 1e-9) + 1e-9, rows)
    if len(rows) > LEAF:
        one = own[away.argmax()]
        other = own[np.linalg.norm(own - one, axis=1).argmax()]
        order = np.argpartition(own @ (other - one), len(rows) // 2)
        ball.parts = tuple(grow(vectors, np.sort(rows[half])) for half in np.split(order, [len(rows) // 2]))
    return ball


def search_tree(k: int):
    """A search for ``nearest``: branch and bound over a ball tree of the shard.

    No row in a ball has a larger product with a query than the centre's plus the
    query's length times the radius. Queries go down the tree together; each
    leaves a ball that can't reach its k-th score so far. Products of doubles
    choose the rows, with room for their rounding; whole numbers rank them.
    """
    def search(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, floor: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        length = np.linalg.norm(queries, axis=1)
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)
        room = length * np.linalg.norm(vectors, axis=1).max() * vectors.shape[1] * 2.0 ** -50

        def bound(ball: Ball, some: np.ndarray) -> np.ndarray:
            return queries[some] @ ball.centre + length[some] * ball.radius + room[some]

        def visit(ball: Ball, some: np.ndarray) -> None:
            if ball.parts:
                bounds = [(bound(p, some), p) for p in ball.parts]
                for _, part in sorted(bounds, key=lambda x: -x[0].mean()):
                    active = some[bound(part, some) >= (floor - room)[some]]
                    if len(active):
                        visit(part, active)
                return
            scores = queries[some] @ vectors[ball.rows].T
            scores[query_ids[some][:, None] == ids[ball.rows]] = -np.inf
            able = (scores >= (floor - room)[some, None]) & (scores > -np.inf)
            for i, row in zip(some[able.any(1)], able[able.any(1)]):
                hit = ball.rows[row]
                new_ids, new = np.r_[found[i][0], ids[hit]], np.r_[found[i][1], whole_products(queries[i], vectors[hit])]
                top = best(new_ids, new, k)
                found[i] = new_ids[top], new[top]
                if len(top) == k:
                    floor[i] = max(floor[i], new[top[-1]])

        visit(grow(vectors, np.arange(len(ids))), np.arange(len(queries)))
        yield from found

    return search


def largest_products(vectors: DataFrame, queries: DataFrame, column: str, k: int = 10, scale: int = 1024) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query, the k rows with the largest
    inner product of vectors rounded down to multiples of 1/scale, as integers.

    ``vectors`` and ``queries`` have vec_id and ``column``. A query's own row isn't
    a candidate; ties go to smaller ids. The k-th scores among 4,096 rows, found
    first, let all shards leave out most that can't compete. Scores are exact; those
    beyond a long's range end there. Vectors that are null, hold nulls or non-finite
    numbers, or have another length than most take no part; repeated ids count once.
    """
    whole = F.transform("vector", lambda x: F.floor(x * scale).cast("double"))
    ready = [usable(x, column).withColumn("vector", whole) for x in (vectors, queries)]
    return nearest(*ready, k, search_tree(k), "long", FIRST)
