"""Helpers shared by the corpus operators."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from tidewater.operators.relational import join_counted
from tidewater.session import work_dir

BUCKET_BITS = 12
LARGE_GROUP = 65_536
CHUNK = 4096


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer's definition in ``folder`` (TOKENIZER_DIR if unset).

    Read once and sent to the workers, so that they need no copy of the file.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to a new folder under the shared checkpoint folder and read
    back, so that later steps share one evaluation and a lost executor costs none."""
    spark: SparkSession = df.sparkSession
    path = work_dir(spark, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def running_totals(df: DataFrame, group: str, order: list[str | Column], totals: dict[str, Column | str]) -> DataFrame:
    """For each row, sums over the rows before it in its group.

    Rows of a group stand in the order of a hash of ``order`` (then of those
    columns), which falls into 4,096 ranges: each range is summed on its own and
    starts where the ranges before it end, so a group that holds most rows is
    still spread over many tasks. ``totals`` maps new columns to what they sum.
    Null groups count as one group. Equal rows get different places.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    keyed = df.withColumn("_hash", F.xxhash64(*cols)).withColumn("_range", F.shiftrightunsigned("_hash", 64 - BUCKET_BITS))
    keyed = keyed.withColumns({f"_add_{k}": F.expr(v) if isinstance(v, str) else v for k, v in totals.items()})
    ranges = keyed.groupBy(F.col(group).alias("_group"), F.col("_range").alias("_at")).agg(*[F.sum(f"_add_{k}").alias(f"_sum_{k}") for k in totals])
    before = Window.partitionBy("_group").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("_group", "_at", *[F.coalesce(F.sum(f"_sum_{k}").over(before), F.lit(0)).alias(f"_base_{k}") for k in totals])
    inside = Window.partitionBy(group, "_range").orderBy("_hash", *cols).rowsBetween(Window.unboundedPreceding, -1)
    joined = keyed.join(ranges, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_range") == F.col("_at")))
    return joined.withColumns({k: F.col(f"_base_{k}") + F.coalesce(F.sum(f"_add_{k}").over(inside), F.lit(0)) for k in totals}).drop(
        "_hash", "_range", "_group", "_at", *[f"_{what}_{k}" for k in totals for what in ("add", "base")])


def tied(pairs: DataFrame, most: int | None = None) -> DataFrame:
    """Pairs (a, b) with ``least``, the smallest b of their a.

    ``most`` is how many partners a node can have, if that is known. Where a node may
    have very many, it stays spread over the tasks that read them, which takes joins;
    otherwise the partners of each node are sorted together.
    """
    if most is not None and most <= LARGE_GROUP:
        return pairs.withColumn("least", F.min("b").over(Window.partitionBy("a")))
    least = pairs.groupBy("a").agg(F.min("b").alias("least"), F.count("*").alias("partners"))
    return join_counted(pairs, least, "a", "partners").drop("partners")


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b): root is the smallest node
    that links reach.

    Alternates two steps until nothing changes: every node's larger neighbours,
    then every node and its smaller neighbours, are tied to the smallest of them.
    Each round is written to the shared checkpoint folder.
    """
    def pairs(rows: DataFrame, *two: tuple[str, str]) -> DataFrame:
        return rows.select(F.inline(F.array(*[F.struct(F.col(a).alias("a"), F.col(b).alias("b")) for a, b in two])))

    def state() -> Row:
        return links.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("a", "b"))).first()

    links = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before, now = None, state()
    while now != before:
        # No node has more partners than there are links.
        large = tied(pairs(links, ("a", "b"), ("b", "a")), now["n"]).where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
        small = pairs(tied(large, now["n"]), ("a", "least"), ("b", "least")).where("a != b").distinct()
        links = stored(small, "links")
        before, now = now, state()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def in_order(df: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``df`` with the rows of each group side by side, in the order of columns.

    A group lies in one partition, unless it has more than 65,536 rows: then it may
    go on in the next partitions, so that none gets more than its share. Null
    groups count as one group; nulls come first.
    """
    large = df.groupBy(F.col(group).alias("_group")).count().where(F.col("count") > LARGE_GROUP).select("_group", F.lit(True).alias("_large"))
    marked = df.join(F.broadcast(large), F.col(group).eqNullSafe(F.col("_group")), "left")
    return marked.repartitionByRange(group, F.when(F.col("_large"), F.struct(*order))).sortWithinPartitions(group, *order).select(df.columns)


def numbered(df: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``df`` with ``position``, the number of rows before each in its group (a
    column of longs) by the order of columns. Equal rows get different positions."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, last, done = TaskContext.get().partitionId(), None, 0
        for batch in batches:
            if not len(batch):
                continue
            keys = np.stack([batch[group].fill_null(0).to_numpy(), batch[group].is_null().to_numpy(zero_copy_only=False)])
            starts = np.flatnonzero(np.r_[True, (keys[:, 1:] != keys[:, :-1]).any(0)])
            at = np.arange(len(batch)) - np.repeat(starts, np.diff(np.r_[starts, len(batch)]))
            if last is not None and (keys[:, 0] == last).all():
                at[:starts[1] if len(starts) > 1 else len(at)] += done
            last, done = keys[:, -1], int(at[-1]) + 1
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(len(batch), part, np.int32)), pa.array(at)], names=schema.names)

    schema = StructType([*df.schema.fields, StructField("_part", IntegerType()), StructField("position", LongType())])
    found = stored(in_order(df, group, order).mapInArrow(count, schema), "numbered")
    before = Window.partitionBy("_group").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    parts = found.groupBy(F.col(group).alias("_group"), F.col("_part").alias("_at")).agg(F.count("*").alias("_n")).withColumn("_base", F.sum("_n").over(before))
    # At most one group of each partition began in an earlier one.
    parts = F.broadcast(parts.where(F.col("_base") > 0).drop("_n"))
    joined = found.join(parts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_at")), "left")
    return joined.withColumn("position", F.col("position") + F.coalesce("_base", F.lit(0))).drop("_part", "_group", "_at", "_base")


def earlier(df: DataFrame, group: str, position: str, names: dict[str, str], fold: Callable[[str], Column], join: Callable[[Column, Column], Column]) -> DataFrame:
    """``df`` with columns folded over the rows of the group at smaller positions.

    ``names`` maps new columns to what they fold, ``fold`` is an aggregate function
    such as a sum, and ``join`` puts two of its results together. Positions count up
    without gaps; 4,096 of them at a time are folded on their own, so that a long
    group is spread over many tasks.
    """
    chunk = F.expr(f"`{position}` div {CHUNK}")
    ahead = lambda *by: Window.partitionBy(*by).orderBy(position).rowsBetween(Window.unboundedPreceding, -1)
    inside = df.withColumn("_chunk", chunk)
    inside = inside.withColumns({new: F.coalesce(fold(old).over(ahead(group, "_chunk")), F.lit(0)) for new, old in names.items()})
    chunks = df.groupBy(F.col(group).alias("_group"), chunk.alias(position)).agg(*[fold(old).alias(f"_of_{new}") for new, old in names.items()])
    chunks = chunks.select("_group", F.col(position).alias("_at"), *[fold(f"_of_{new}").over(ahead("_group")).alias(f"_base_{new}") for new in names])
    # A group has such a row for every 4,096 positions that it holds.
    chunks = F.broadcast(chunks.where("_at > 0"))
    joined = inside.join(chunks, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_chunk") == F.col("_at")), "left")
    return joined.withColumns({new: join(F.col(new), F.coalesce(f"_base_{new}", F.lit(0))) for new in names}).drop("_chunk", "_group", "_at", *[f"_base_{new}" for new in names])


def digests(rows: DataFrame, key: list[str], order: list[str], data: str, sums: list[str] | None = None, separator: bytes = b"") -> DataFrame:
    """``sha256`` (lowercase hex) of each group's ``data``, joined in order, and the
    ``sums`` of other columns (longs). Data goes through the hash piece by piece, so
    that a group of any size takes little memory; null data adds nothing."""
    sums = sums or []
    placed = rows.select(*dict.fromkeys([*key, *order, data, *sums])).repartition(*key).sortWithinPartitions(*key, *order)
    schema = StructType([*[rows.schema[k] for k in key], StructField("sha256", StringType()), *[StructField(s, LongType()) for s in sums]])

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, digest, some, totals, out = None, None, False, [], []
        for batch in batches:
            for row in zip(zip(*[batch[k].to_pylist() for k in key]), batch[data].to_pylist(), *[pc.fill_null(batch[s], 0).to_pylist() for s in sums]):
                if digest is None or row[0] != last:
                    if digest is not None:
                        out.append((*last, digest.hexdigest(), *totals))
                    last, digest, some, totals = row[0], hashlib.sha256(), False, [0] * len(sums)
                if row[1] is not None:
                    digest.update(separator * some + row[1])
                    some = True
                totals = [a + b for a, b in zip(totals, row[2:])]
            if len(out) > 10_000:
                yield rows_to_arrow(out, types)
                out = []
        if digest is not None:
            out.append((*last, digest.hexdigest(), *totals))
        if out:
            yield rows_to_arrow(out, types)

    types = arrow_schema(schema)
    return placed.mapInArrow(each, schema)


def arrow_schema(schema: StructType) -> pa.Schema:
    """Arrow's form of a schema of plain columns."""
    from pyspark.sql.pandas.types import to_arrow_schema
    return to_arrow_schema(schema)


def rows_to_arrow(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
