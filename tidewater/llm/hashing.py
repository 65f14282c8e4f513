"""Approximate search for the largest inner products by multiprobe hashing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.vectors import best, nearest, usable

TABLES = 12
FUNCTIONS = 4
WIDTH = 1.0     # of a slot, in standard deviations of the projections
PROBED = 0.1    # share of a shard's rows that each table offers at least
LEAST = 100     # rows that it offers at least


def search_hashes(k: int, longest: float, tables: int = TABLES, functions: int = FUNCTIONS, probed: float = PROBED, seed: int = 11):
    """A search for ``nearest``: p-stable hash tables over the shard.

    One more component brings all rows to the length of the longest, so that the
    nearest row has the largest product. Each function projects on a normal
    vector and cuts the line into slots; a table's bucket is a tuple of slots. A
    query visits buckets by the squared distances from its projections to their
    slots, smallest first: the smaller the sum, the likelier they hold its
    neighbours. What the tables offer is merged and compared exactly.
    """
    def search(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, floor: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        rng = np.random.default_rng(seed)
        rest = np.sqrt(np.maximum(longest ** 2 - (vectors ** 2).sum(1), 0))
        even = np.c_[vectors, rest] / longest
        asked = np.c_[queries / np.linalg.norm(queries, axis=1, keepdims=True), np.zeros(len(queries))]
        width, least = WIDTH / np.sqrt(even.shape[1]), max(LEAST, probed * len(ids))
        offered = np.zeros((len(queries), len(ids)), bool)
        for _ in range(tables):
            lines, shift = rng.standard_normal((even.shape[1], functions)), rng.random(functions) * width
            lines /= np.linalg.norm(lines, axis=0)
            slots = np.floor((even @ lines + shift) / width).astype(np.int64)
            buckets, bucket, sizes = np.unique(slots, axis=0, return_inverse=True, return_counts=True)
            at = asked @ lines + shift
            off = sum(np.maximum(np.abs((buckets[:, f] + 0.5) * width - at[:, f, None]) - width / 2, 0) ** 2 for f in range(functions))
            turn = np.argsort(off, axis=1, kind="stable")
            before = np.cumsum(sizes[turn], axis=1) - sizes[turn]
            visited = np.zeros(off.shape, bool)
            np.put_along_axis(visited, turn, before < least, axis=1)
            offered |= visited[:, bucket.ravel()]
        for i in range(len(queries)):
            some = np.flatnonzero(offered[i] & (ids != query_ids[i]))
            scores = (vectors[some] * queries[i]).sum(1)
            top = best(ids[some], scores, k)
            yield ids[some[top]], scores[top]

    return search


def near_products(vectors: DataFrame, queries: DataFrame, column: str, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query, k rows with the largest
    inner products that hashing finds, in double precision.

    ``vectors`` and ``queries`` have vec_id and ``column``. A query's own row isn't
    a candidate; ties go to smaller ids. Every row is indexed. Vectors that are
    null or zero, hold nulls or non-finite numbers, or have another length than most
    take no part; repeated ids count once.
    """
    ready = usable(vectors, column, nonzero=True)
    longest = ready.agg(F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))).first()[0]
    return nearest(ready, usable(queries, column, nonzero=True), k, search_hashes(k, float(longest or 1) ** 0.5))
