"""Ordered sequences: runs of equal values and gaps between positions.

A sequence is the rows sharing the ``seq`` columns, ordered by ``order``
(unique and non-null within a sequence). A global window over a sequence
would put the whole sequence into one task, and one sequence may hold a
large share of all rows. Instead rows are cut into order-preserving buckets
(``order div width``, or a bucket column the caller supplies, such as the
file split a line was read from) and everything is computed in one sorted
pass per bucket, in parallel:

* a window per bucket marks local run starts and gives every row its
  bucket's first and last value;
* hash aggregates on the already partitioned rows fold rows into local runs
  and local runs into one summary row per bucket;
* only that small per-bucket table is ordered per sequence, to link each
  bucket to the previous non-empty one: the first local run of a bucket
  continues the previous bucket's last run when their values are equal.

Rows are keyed by two non-nullable surrogate columns, ``_seq`` (a struct of
the sequence columns, so a null sequence value is a sequence of its own) and
``_b`` (the bucket); later steps keyed the same way reuse the partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_WIDTH = 1 << 16
ROWS_PER_TASK = 1 << 18
KEYS = ["_seq", "_b"]


def _unique(cols):
    out = []
    for c in cols:
        if c not in out:
            out.append(c)
    return out


def _keyed(df: DataFrame, seq: Sequence[str], order: str, columns: Sequence[str],
           bucket: str | None, width: int) -> DataFrame:
    """Needed columns plus the surrogate keys ``_seq`` and ``_b``."""
    cols = _unique([order] + list(columns) + ([bucket] if bucket else []))
    b = F.col(bucket) if bucket else F.floor(F.col(order) / F.lit(width))
    return df.select(*cols,
                     F.struct(*[F.col(c) for c in seq]).alias("_seq"),
                     F.coalesce(b.cast("bigint"), F.lit(-1).cast("bigint")).alias("_b"))


def _distinct_in_buckets(keyed: DataFrame) -> DataFrame:
    """Distinct keyed rows, each bucket within one partition.

    The rows are counted first, for a partition per ``ROWS_PER_TASK`` of them: a
    task holds its rows in memory to compare and sort them, and adaptive execution
    would merge partitions by their compressed size until there is one per core.
    """
    parts = max(keyed.sparkSession.sparkContext.defaultParallelism, keyed.count() // ROWS_PER_TASK + 1)
    return keyed.repartition(parts, *KEYS).distinct()


def _seq_columns(seq: Sequence[str]):
    return [F.col("_seq")[c].alias(c) for c in seq]


def _marked(df, seq, order, value, bucket, width, distinct_rows: bool,
            bucket_ends: bool = True, keep_prev: bool = False) -> DataFrame:
    """Keyed rows with ``_start`` (a local run start: first row of its bucket or a
    value different from the previous row's, null-safely) and, with
    ``bucket_ends``, ``_bfirst`` and ``_blast`` (first and last value of the
    bucket); with ``keep_prev``, ``_first`` (first row of its bucket) and
    ``_prev`` (the previous row's value in the bucket)."""
    keyed = _keyed(df, seq, order, [value], bucket, width)
    if distinct_rows:
        keyed = _distinct_in_buckets(keyed)
    w = Window.partitionBy(*KEYS).orderBy(order)
    v = F.col(value)
    first = F.row_number().over(w) == 1
    cols = [(first | ~F.lag(v).over(w).eqNullSafe(v)).alias("_start")]
    if keep_prev:
        cols += [first.alias("_first"), F.lag(v).over(w).alias("_prev")]
    if bucket_ends:
        whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        cols += [F.first(v).over(whole).alias("_bfirst"), F.last(v).over(whole).alias("_blast")]
    return keyed.select("*", *cols)


def _link_buckets(per_bucket: DataFrame) -> DataFrame:
    """On one row per bucket (``_bfirst``, ``_blast``, ``n_local``, ``last_start``):
    ``_cont`` (the bucket's first local run continues the previous bucket's
    last run) and ``_carried`` (start of the run open at the end of the
    previous bucket)."""
    wb = Window.partitionBy("_seq").orderBy("_b")
    before = wb.rowsBetween(Window.unboundedPreceding, -1)
    cont = F.lag(F.lit(True)).over(wb).isNotNull() & F.lag("_blast").over(wb).eqNullSafe(F.col("_bfirst"))
    linked = per_bucket.withColumn("_cont", cont)
    if "last_start" in per_bucket.columns:
        own = F.when(F.col("_cont") & (F.col("n_local") == 1), F.lit(None)).otherwise(F.col("last_start"))
        linked = (linked.withColumn("_own", own)
                        .withColumn("_carried", F.last("_own", ignorenulls=True).over(before))
                        .drop("_own"))
    return linked


def count_runs(df: DataFrame, seq: Sequence[str], order: str, value: str,
               per_sequence: bool = False, bucket: str | None = None,
               width: int = DEFAULT_BUCKET_WIDTH, distinct_rows: bool = False) -> DataFrame:
    """Number of maximal runs of equal consecutive values (null is a value).

    Runs never span sequences. With ``per_sequence`` one row per sequence,
    else one row with the total (0 for no rows). ``distinct_rows`` first
    drops rows that repeat (sequence, order, value), inside the bucket shuffle.
    The count is the local run starts of every bucket minus the buckets whose
    first run continues the previous bucket's last run.
    """
    marked = _marked(df, seq, order, value, bucket, width, distinct_rows, bucket_ends=False)
    linked = _link_buckets(_bucket_ends(marked, order, value))
    n = (F.sum("n_local") - F.count_if("_cont")).alias("run_count")
    if per_sequence:
        return linked.groupBy("_seq").agg(n).select(*_seq_columns(seq), "run_count")
    return linked.agg(F.coalesce(n, F.lit(0).cast("bigint")).alias("run_count"))


def _bucket_ends(marked: DataFrame, order: str, value: str) -> DataFrame:
    """One row per bucket: local starts and first and last value. The window
    leaves rows sorted by bucket and order, so this aggregate streams over
    them without another sort or shuffle."""
    return (marked.groupBy(*KEYS)
                  .agg(F.count_if("_start").alias("n_local"),
                       F.min_by(value, order).alias("_bfirst"),
                       F.max_by(value, order).alias("_blast")))


def transitions(df: DataFrame, seq: Sequence[str], order: str, value: str,
                bucket: str | None = None, width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """How often a run of ``from_value`` is directly followed by a run of
    ``to_value`` (null is a value), over all sequences.

    A transition sits at every run start that has a previous row. Inside a
    bucket the previous row comes from the window; at a bucket's first row it
    is the previous bucket's last value, from the per-bucket table.
    """
    marked = _marked(df, seq, order, value, bucket, width, False, bucket_ends=False,
                     keep_prev=True)
    inside = (marked.where(F.col("_start") & ~F.col("_first"))
                    .groupBy(F.col("_prev").alias("from_value"), F.col(value).alias("to_value"))
                    .agg(F.count("*").alias("n")))
    wb = Window.partitionBy("_seq").orderBy("_b")
    ends = _bucket_ends(marked, order, value)
    across = (ends.withColumn("_has_prev", F.lag(F.lit(True)).over(wb).isNotNull())
                  .withColumn("from_value", F.lag("_blast").over(wb))
                  .where(F.col("_has_prev") & ~F.col("from_value").eqNullSafe(F.col("_bfirst")))
                  .groupBy("from_value", F.col("_bfirst").alias("to_value"))
                  .agg(F.count("*").alias("n")))
    return (inside.unionByName(across).groupBy("from_value", "to_value")
                  .agg(F.sum("n").alias("n_transitions")))


def run_segments(df: DataFrame, seq: Sequence[str], order: str, value: str,
                 bucket: str | None = None, width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Run-length encoding: one row per run with ``start``, ``end`` (orders of its
    first and last row), ``value`` and ``run_length``.

    Rows fold into runs local to a bucket, in the bucket's partition. A run
    that crosses buckets continues in the first local run of later buckets;
    its start is carried forward over the per-bucket table (taken from the
    sorted window output by a streaming aggregate) and the pieces are merged
    by run start. The rows are shuffled once.
    """
    marked = _marked(df, seq, order, value, bucket, width, False, bucket_ends=False)
    o = F.col(order)
    per_bucket = (marked.groupBy(*KEYS)
                        .agg(F.count_if("_start").alias("n_local"),
                             F.max(F.when(F.col("_start"), o)).alias("last_start"),
                             F.min_by(value, order).alias("_bfirst"),
                             F.max_by(value, order).alias("_blast")))
    linked = _link_buckets(per_bucket).select(*KEYS, "_cont", "_carried")
    w = Window.partitionBy(*KEYS).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    local = (marked.withColumn("_idx", F.sum(F.col("_start").cast("int")).over(w))
                   .groupBy(*KEYS, "_idx", value)
                   .agg(F.min(order).alias("start"), F.max(order).alias("end"),
                        F.count("*").alias("run_length")))
    located = (local.join(linked, on=KEYS, how="left")
                    .withColumn("_run", F.when((F.col("_idx") == 1) & F.col("_cont"),
                                               F.col("_carried")).otherwise(F.col("start"))))
    runs = (located.groupBy("_seq", "_run", value)
                   .agg(F.min("start").alias("start"), F.max("end").alias("end"),
                        F.sum("run_length").alias("run_length")))
    return runs.select(*_seq_columns(seq), "start", "end", value, "run_length")


def running_max_before(df: DataFrame, seq: Sequence[str], order: str, col: str,
                       width: int = DEFAULT_BUCKET_WIDTH, distinct_rows: bool = False) -> DataFrame:
    """Rows with ``max_before``: the largest ``col`` among earlier rows of the
    same sequence (null for the first row).

    Within a bucket a running window gives the maximum so far; the maximum of
    all earlier buckets comes from a prefix over the per-bucket maxima (one
    row per bucket, computed by a hash aggregate).
    """
    keyed = _keyed(df, seq, order, [col], None, width)
    if distinct_rows:
        keyed = _distinct_in_buckets(keyed)
    w = Window.partitionBy(*KEYS).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    rows = keyed.withColumn("_inside", F.max(col).over(w))
    wb = Window.partitionBy("_seq").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (keyed.groupBy(*KEYS).agg(F.max(col).alias("_bmax"))
                    .select(*KEYS, F.max("_bmax").over(wb).alias("_earlier")))
    out = rows.join(earlier, on=KEYS, how="left")
    return out.select(*_seq_columns(seq), order, col,
                      F.greatest("_inside", "_earlier").alias("max_before"))


def gaps(df: DataFrame, seq: Sequence[str], order: str,
         width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Missing ranges between consecutive distinct integer ``order`` values:
    ``gap_start``, ``gap_end`` and ``n_missing`` per pair a < b with b > a + 1.

    Pairs inside a bucket come from a window per bucket; pairs across buckets
    from the (small) table of each bucket's lowest and highest value.
    """
    keyed = _distinct_in_buckets(_keyed(df, seq, order, [], None, width))
    w = Window.partitionBy(*KEYS).orderBy(order)
    o = F.col(order)
    inside = (keyed.withColumn("_prev", F.lag(o).over(w))
                   .where(o > F.col("_prev") + 1)
                   .select("_seq", F.col("_prev").alias("a"), o.alias("b")))
    wb = Window.partitionBy("_seq").orderBy("_b")
    across = (keyed.groupBy(*KEYS).agg(F.min(order).alias("_lo"), F.max(order).alias("_hi"))
                   .withColumn("_prev_hi", F.lag("_hi").over(wb))
                   .where(F.col("_lo") > F.col("_prev_hi") + 1)
                   .select("_seq", F.col("_prev_hi").alias("a"), F.col("_lo").alias("b")))
    pairs = inside.unionByName(across)
    return pairs.select(*_seq_columns(seq), (F.col("a") + 1).alias("gap_start"),
                        (F.col("b") - 1).alias("gap_end"), (F.col("b") - F.col("a") - 1).alias("n_missing"))


def positions(df: DataFrame, seq: Sequence[str], order: str, columns: Sequence[str],
              width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Distinct rows with ``position``, how many rows of their sequence come before them.

    Rows are numbered within buckets; each bucket starts where the earlier ones end.
    """
    keyed = _distinct_in_buckets(_keyed(df, seq, order, columns, None, width))
    rows = keyed.withColumn("_at", F.row_number().over(Window.partitionBy(*KEYS).orderBy(order)) - 1)
    wb = Window.partitionBy("_seq").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (keyed.groupBy(*KEYS).agg(F.count("*").alias("_n"))
                    .select(*KEYS, F.coalesce(F.sum("_n").over(wb), F.lit(0)).alias("_base")))
    return rows.join(earlier, on=KEYS).select(*_seq_columns(seq), order, *columns,
                                              (F.col("_base") + F.col("_at")).alias("position"))
