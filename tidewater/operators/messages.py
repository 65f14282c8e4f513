"""Consumed topic records: redeliveries, offsets, keys and latencies.

A record is identified by (topic, partition, offset); a redelivered copy is
identical to the first delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.payloads import DEFAULT_PREFIX, epoch_millis, payload_number
from tidewater.operators.relational import one_row_per_key
from tidewater.operators.sequences import count_runs, gaps, running_max_before

RECORD_KEY = ["topic", "partition", "offset"]
CLOCK_TOPICS = ["ingest.clock-a", "ingest.clock-b"]


def message_dedup(df: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset), all columns unchanged
    (redelivered copies are identical rows)."""
    return one_row_per_key(df, RECORD_KEY)


def offset_gaps(df: DataFrame) -> DataFrame:
    """Missing offset ranges per topic partition (below the smallest present
    offset is not a gap)."""
    return gaps(df, ["topic", "partition"], "offset")


def topic_partition_summary(df: DataFrame) -> DataFrame:
    """Per topic partition: rows, distinct records, redeliveries, offset and time
    range, tombstones. Copies are folded first so every count is a plain,
    partially aggregated sum."""
    records = (df.groupBy(*RECORD_KEY)
                 .agg(F.count("*").alias("_copies"),
                      F.max(F.col("value").isNull().cast("int")).alias("_tomb"),
                      F.min("ts").alias("_min_ts"), F.max("ts").alias("_max_ts")))
    out = (records.groupBy("topic", "partition")
                  .agg(F.sum("_copies").alias("n_rows"),
                       F.count("*").alias("n_records"),
                       F.min("offset").alias("min_offset"),
                       F.max("offset").alias("max_offset"),
                       F.sum("_tomb").alias("n_tombstones"),
                       F.min("_min_ts").alias("min_ts"),
                       F.max("_max_ts").alias("max_ts")))
    return out.select("topic", "partition", "n_rows", "n_records",
                      (F.col("n_rows") - F.col("n_records")).alias("n_redelivered"),
                      "min_offset", "max_offset", F.col("n_tombstones").cast("bigint"),
                      "min_ts", "max_ts")


def key_heavy_hitters(df: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Producer keys holding at least ``min_share`` of all distinct records.

    Counts are exact: records are deduplicated and counted per key (null key
    included) with partial aggregation, which handles a key holding a large
    share of rows. The total is the sum of those per-key counts, entered as a
    scalar subquery over the same aggregate, so Spark reuses its shuffle
    instead of deduplicating twice.
    """
    records = message_dedup(df.select(*RECORD_KEY, "key"))
    # The null-key flag is an aggregate output, so the filter on it stays
    # above the aggregate and both uses of ``per_key`` share one plan.
    per_key = records.groupBy("key").agg(F.count("*").alias("n_records"),
                                         F.max(F.col("key").isNull()).alias("_null_key"))
    total = per_key.agg(F.sum("n_records").alias("n"))
    share = F.col("n_records") / total.scalar()
    return (per_key.withColumn("share_est", share.cast("double"))
                   .where(~F.col("_null_key") & (F.col("share_est") >= min_share))
                   .select("key", F.col("n_records").cast("double").alias("n_records_est"),
                           "share_est"))


def approx_distinct_keys_per_topic(df: DataFrame, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog estimate of distinct non-null keys per topic."""
    return (df.groupBy("topic")
              .agg(F.approx_count_distinct("key", rsd).cast("double").alias("n_keys_est")))


def publish_latency_quantiles(df: DataFrame, topics=tuple(CLOCK_TOPICS),
                              accuracy: int = 100000) -> DataFrame:
    """Delay from send (epoch ms carried in the payload) to record timestamp,
    per clock topic: exact count and approximate 50/95/99th percentiles."""
    records = message_dedup(df.where(F.col("topic").isin(list(topics)))
                              .select(*RECORD_KEY, "value", "ts"))
    sent = payload_number("value")
    lat = records.where(sent.isNotNull()).withColumn(
        "latency_ms", (epoch_millis("ts") - sent).cast("double"))
    q = F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], accuracy)
    out = lat.groupBy("topic").agg(F.count("*").alias("n_records"), q.alias("_q"))
    return out.select("topic", "n_records", F.col("_q")[0].alias("p50"),
                      F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99"))


def producer_losses(df: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Per partition, what is missing among the running numbers that producers put into
    payloads, from 0 up: ``last_number``, ``n_numbers``, ``n_missing`` and ``n_repeated``
    (carried by several records).

    Rows are grouped by number first, so that a busy partition spreads over all tasks.
    Redelivered copies share their offset and don't make a number repeated.
    """
    pattern = "^\\Q" + prefix + r"\E(0|[1-9][0-9]*)\z"
    number = F.when(F.col("value").rlike(pattern), F.substring("value", len(prefix) + 1, 1 << 30).try_cast("long"))
    numbers = df.select("partition", "offset", number.alias("number")).where(F.col("number").isNotNull())
    numbers = numbers.groupBy("partition", "number").agg((F.min("offset") != F.max("offset")).alias("repeated"))
    found = numbers.groupBy("partition").agg(F.max("number").alias("last_number"), F.count("*").alias("n_numbers"), F.count_if("repeated").alias("n_repeated"))
    return found.select("partition", "last_number", "n_numbers", (F.col("last_number") + 1 - F.col("n_numbers")).alias("n_missing"), "n_repeated")


def key_runs(df: DataFrame) -> DataFrame:
    """Runs of consecutive records with the same key (null-safe) per topic
    partition, in offset order, redeliveries counted once."""
    return count_runs(df, ["topic", "partition"], "offset", "key", per_sequence=True,
                      distinct_rows=True)


def late_records(df: DataFrame, bound_ms: int = 300000) -> DataFrame:
    """Late records per topic partition.

    A record's lateness is how far its timestamp trails the latest timestamp
    of any record with a smaller offset in the same partition, in whole
    milliseconds (0 if it does not trail). It is late when the lateness exceeds ``bound_ms``. Per topic
    partition: distinct records, late records and the largest lateness of a late
    record in milliseconds (null if none is late). Redeliveries count once.
    """
    rows = running_max_before(df.select(*RECORD_KEY, "ts"), ["topic", "partition"], "offset",
                              "ts", distinct_rows=True)
    trail_us = F.unix_micros("max_before") - F.unix_micros("ts")
    lateness = F.greatest(F.lit(0).cast("bigint"),
                          F.coalesce(F.floor(trail_us / F.lit(1000)).cast("bigint"),
                                     F.lit(0).cast("bigint")))
    return (rows.withColumn("_late_ms", lateness).withColumn("_late_us", trail_us)
                .groupBy("topic", "partition")
                .agg(F.count("*").alias("n_records"),
                     F.count_if(F.col("_late_us") > bound_ms * 1000).alias("n_late"),
                     F.max(F.when(F.col("_late_us") > bound_ms * 1000, F.col("_late_ms"))).alias("max_lateness_ms")))
