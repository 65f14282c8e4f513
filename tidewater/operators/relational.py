"""Projections, filters, counts and orderings over any table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def project_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep only ``columns``, in the given order. Pruning reaches the scan."""
    return df.select(*columns)


def project_field(df: DataFrame, field: str | int) -> DataFrame:
    """One field chosen by name or by 0-based position, duplicates kept."""
    name = df.columns[field] if isinstance(field, int) else field
    return df.select(name)


def filter_equals(df: DataFrame, column: str, value, keep: Sequence[str]) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly (case- and space-sensitive;
    null never matches), projected to ``keep``. The predicate is pushed into
    the scan."""
    return df.where(F.col(column) == F.lit(value)).select(*keep)


def count_matching(df: DataFrame, column: str, values: Mapping[str, object]) -> DataFrame:
    """One row: for every ``alias -> value``, the number of rows whose ``column``
    equals the value. All counts come from one scan; a value with no rows
    counts 0."""
    return df.agg(*[F.count_if(F.col(column) == F.lit(v)).alias(alias)
                    for alias, v in values.items()])


def select_where(df: DataFrame, condition, columns: Sequence[str]) -> DataFrame:
    """``df.where(condition).select(*columns)``, evaluated in one projection.

    When the condition and the columns share an expensive expression (a
    parser), a plain filter is pushed below the projection with that
    expression substituted, and the expression runs twice per row. Emitting
    each row as a zero- or one-element array keeps the test next to the
    columns, so shared work is done once.
    """
    row = F.struct(*[F.col(c) for c in columns])
    return df.select(F.inline(F.filter(F.array(F.when(condition, row)), lambda r: r.isNotNull())))


def fare_order(df: DataFrame, fare: str = "Fare", tie: str = "PassengerId") -> DataFrame:
    """All rows, highest ``fare`` first, nulls last, ties by ``tie`` ascending."""
    return df.orderBy(F.col(fare).desc_nulls_last(), F.col(tie).asc_nulls_last())


def top_rows(ordered: DataFrame, n: int = 1000) -> DataFrame:
    """The first ``n`` rows of an ordered DataFrame. After a sort Spark plans
    this as a top-k (each task keeps its best ``n``), not a full sort."""
    return ordered.limit(n)


def sorted_values(df: DataFrame, column: str) -> DataFrame:
    """Non-null values of ``column`` in ascending code-point order, duplicates kept."""
    return df.select(column).where(F.col(column).isNotNull()).orderBy(column)


def one_row_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key, for tables whose rows with equal keys are identical copies.

    Because such rows are full copies, dropping whole-row duplicates gives
    one row per key. Spark plans that as a hash aggregate on all columns,
    partially applied before the shuffle, where keeping the first row per
    key would need a sort-based aggregate for string columns.
    """
    missing = set(keys) - set(df.columns)
    if missing:
        raise ValueError(f"key columns {sorted(missing)} are not in {df.columns}")
    return df.distinct()


def join_counted(rows: DataFrame, counted: DataFrame, key: str, count: str = "count",
                 often: int = 65_536) -> DataFrame:
    """``rows`` joined with ``counted``, an aggregate of them with one row per ``key``
    and the number of rows that hold it as ``count``.

    Adaptive execution does not split a join with an aggregate on the same key, so a
    frequent key would gather its rows in one task. A key of more than ``often`` rows is
    therefore dealt into parts of about an eighth of that. All tasks are told these
    keys; there is at most one for that many rows.
    """
    parts = F.when(F.col(count) > often, F.ceil(F.col(count) * 8 / often)).otherwise(F.lit(1))
    frequent = F.broadcast(counted.where(F.col(count) > often).select(key, parts.alias("_parts")))
    part = F.pmod(F.xxhash64(*rows.columns), F.coalesce("_parts", F.lit(1)))
    dealt = rows.join(frequent, key, "left").withColumn("_part", part).drop("_parts")
    each = counted.withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
    return dealt.join(each, [key, "_part"]).drop("_part")


def top_k(df: DataFrame, k: int, order: Sequence, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with their 1-based rank.

    The limit runs as a distributed top-k; only ``k`` rows are ranked.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, group: Sequence[str], k: int, order: Sequence,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group by ``order``, with their rank.

    Spark plans the ``rank <= k`` filter as a partial window-group limit
    before the shuffle, so a group holding most rows sends at most ``k`` rows
    per task across the network.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
              .where(F.col(rank_col) <= k)
              .withColumn(rank_col, F.col(rank_col).cast("int")))
