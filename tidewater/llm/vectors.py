"""Searching all vectors for the neighbours of a set of queries, in blocks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.common import stored

SHARD = 16_384
QUERIES = 4096

# A shard's ids and vectors, the queries' ids and vectors and the scores that
# they must reach -> for each query (ids, scores) of its best rows.
Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray], Iterator[tuple[np.ndarray, np.ndarray]]]


def usable(vectors: DataFrame, column: str, nonzero: bool = False) -> DataFrame:
    """(vec_id, vector of doubles) of the rows whose vector is complete and finite
    and has as many components as most."""
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & (F.size(column) > 0) & finite)
    if nonzero:
        rows = rows.where(F.exists(column, lambda x: x != 0))
    size = rows.agg(F.mode(F.size(column))).first()[0]
    return rows.where(F.size(column) == F.lit(size)).select(F.col("vec_id").cast("long"), F.col(column).cast("array<double>").alias("vector"))


def arrays(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    """Ids in ascending order and their vectors. An id counts once; of several
    vectors the smallest stands for it."""
    ids, rows = [], []
    for batch in batches:
        if len(batch):
            ids.append(batch["vec_id"].to_numpy())
            rows.append(batch["vector"].flatten().to_numpy().reshape(len(batch), -1))
    if not ids:
        return np.zeros(0, np.int64), np.zeros((0, 0))
    ids, rows = np.concatenate(ids), np.concatenate(rows)
    order = np.argsort(ids, kind="stable")
    if (np.diff(ids[order]) == 0).any():
        order = np.lexsort((*rows.T[::-1], ids))
        order = order[np.r_[True, np.diff(ids[order]) > 0]]
    return ids[order], rows[order]


def best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, highest first, ties to smaller ids."""
    if len(scores) > 4 * k:
        some = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    else:
        some = np.arange(len(scores))
    return some[np.lexsort((ids[some], -scores[some]))[:k]]


def nearest(vectors: DataFrame, queries: DataFrame, k: int, search: Search, score_type: str = "double", first: int = 0) -> DataFrame:
    """(query_id, rank, vec_id, score) of the k best rows for each query.

    ``vectors`` and ``queries`` come from ``usable``. Vectors are dealt into shards
    of about 16,384; queries are sent to them in blocks of about 4,096, and the
    shards' results merged. With ``first``, that many vectors are searched before
    all others, and the k-th scores found there are what the rest must reach.
    """
    spark = vectors.sparkSession
    rows, asked = vectors.count(), queries.count()
    blocks = max(1, -(-asked // QUERIES))
    dealt = vectors.repartition(max(1, -(-rows // SHARD)), "vec_id")
    schema = f"query_id long, vec_id long, score {score_type}"
    found = None
    for block in range(blocks):
        part = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow()
        query_ids, query_rows = arrays(part.to_batches())
        floor = np.full(len(query_ids), -np.inf)
        if first and rows and len(query_ids):
            ids, some = arrays(vectors.orderBy(F.xxhash64("vec_id"), "vec_id", "vector").limit(first).toArrow().to_batches())
            for i, (_, scores) in enumerate(search(ids, some, query_ids, query_rows, floor.copy())):
                if len(scores) == k:
                    floor[i] = scores[-1]
        sent = spark.sparkContext.broadcast((query_ids, query_rows, floor))

        def shard(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            ids, own = arrays(batches)
            query_ids, query_rows, floor = sent.value
            if len(ids) and len(query_ids):
                got = list(search(ids, own, query_ids, query_rows, floor.copy()))
                many = [len(x) for x, _ in got]
                scores = pa.array(np.concatenate([s for _, s in got])).cast(pa.int64() if score_type == "long" else pa.float64())
                yield pa.record_batch([pa.array(np.repeat(query_ids, many)), pa.array(np.concatenate([x for x, _ in got])), scores], ["query_id", "vec_id", "score"])

        here = dealt.mapInArrow(shard, schema)
        rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
        here = here.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
        if blocks > 1:
            here = stored(here, "neighbours")
        found = here if found is None else found.unionByName(here)
    return found
