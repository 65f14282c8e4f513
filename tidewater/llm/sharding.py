"""Spread records over weighted shards by rendezvous hashing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.common import running_totals


def shard_of(keys: list[str], weights: list[float]) -> Column:
    """The number of the shard in which a record belongs.

    Each shard draws a number from the record's key and its own number,
    exponentially distributed at the rate of its weight, and the smallest wins.
    A shard's draw depends on no other shard: adding one takes records only
    into it, and removing one moves only the records it held. Keys are compared
    as text; null is a key like any other.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a weight above zero")
    key = F.xxhash64(*[F.col(c).cast("string") for c in keys], *[F.col(c).isNull() for c in keys])
    shards = F.array(*[F.struct(F.lit(i).alias("shard"), F.lit(float(w)).alias("weight")) for i, w in enumerate(weights)])

    def draw(x: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, x["shard"]), 11) + 0.5) / float(1 << 53)
        return F.struct((-F.log(uniform) / x["weight"]).alias("draw"), x["shard"].alias("shard"))

    return F.array_min(F.transform(shards, draw))["shard"]


def assign_shards(records: DataFrame, keys: list[str], weights: list[float], grown: list[float] | None = None) -> DataFrame:
    """Every record with its ``shard`` and ``slot``, its place there from 0.

    ``grown`` may name the weights of a later, larger set of shards;
    ``grown_shard`` then says where the record will go. Columns of these names in
    the input are replaced. An empty table gives an empty result.
    """
    kept = records.drop("shard", "slot", "grown_shard")
    placed = kept.withColumn("shard", shard_of(keys, weights))
    if grown:
        placed = placed.withColumn("grown_shard", shard_of(keys, grown))
    return running_totals(placed, "shard", [F.col(c) for c in keys], {"slot": F.lit(1).cast("long")})
