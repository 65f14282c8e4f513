"""Streaming jobs over consumed topic records.

Every job keeps its progress in a checkpoint folder and writes with
exactly-once effect, so it can be stopped and restarted any number of times
without losing or repeating output:

* file sinks (text, Parquet) commit each batch through their own log;
* ``foreachBatch`` sinks write each batch to a folder named after its batch
  id with overwrite, so a batch replayed after a failure replaces its output.

``trigger`` defaults to a 2-second processing-time trigger; pass
``{"availableNow": True}`` to process what has arrived and stop.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.operators.manifest import MANIFEST_NAMES, judged_lines
from tidewater.operators.messages import RECORD_KEY
from tidewater.sources.text import number_lines

TWO_SECONDS = {"processingTime": "2 seconds"}
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB on executor disks instead of the JVM
    heap, for state that grows with the number of distinct records."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


def _start(writer, checkpoint: str, trigger: dict | None, path: str | None = None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint).trigger(**(trigger or TWO_SECONDS))
    return writer.start(path) if path else writer.start()


def batch_writer(out: str, fmt: str = "parquet") -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch to ``out/batch_id=<id>``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").format(fmt).save(f"{out}/batch_id={batch_id}")
    return write


def read_batches(spark: SparkSession, out: str, fmt: str = "parquet") -> DataFrame:
    """Everything written by :func:`batch_writer`, with its ``batch_id``."""
    return spark.read.format(fmt).load(out)


def latest_per_key(updates: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """From update-mode batch outputs, the row of the latest batch per key."""
    latest = F.max_by(F.struct(*values), F.col("batch_id"))
    return (updates.groupBy(*keys).agg(latest.alias("_v"))
                   .select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values]))


def start_append(rows: DataFrame, out: str, checkpoint: str, trigger: dict | None = None,
                 partition_by: list[str] | None = None) -> StreamingQuery:
    """Append a stream to a Parquet table through the file sink's commit log."""
    writer = rows.writeStream.format("parquet").outputMode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return _start(writer, checkpoint, trigger, out)


def start_micro_batch(records: DataFrame, out: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Append every record (topic, partition, offset, value) to a Parquet table."""
    return start_append(records.select("topic", "partition", "offset", "value"), out,
                        checkpoint, trigger)


def start_value_sink(records: DataFrame, out: str, checkpoint: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Write the value of every record as a text line; tombstones write nothing."""
    values = records.where(F.col("value").isNotNull()).select("value")
    return _start(values.writeStream.format("text").outputMode("append"), checkpoint, trigger, out)


def batch_stats(batch: DataFrame, batch_id: int) -> DataFrame | None:
    """One row (batch_id, n_partitions, n_records) for a non-empty batch."""
    n = batch.count()
    if n == 0:
        return None
    parts = batch.rdd.getNumPartitions()
    return batch.sparkSession.createDataFrame(
        [(batch_id, max(parts, 1), n)], "batch_id bigint, n_partitions int, n_records bigint")


def start_batch_stats(records: DataFrame, out: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Write per-batch statistics keyed by batch id under ``out``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        stats = batch_stats(batch, batch_id)
        if stats is not None:
            stats.drop("batch_id").write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
    return _start(records.writeStream.foreachBatch(write), checkpoint, trigger)


def start_consumer(records: DataFrame, values_out: str, stats_out: str, checkpoint: str,
                   trigger: dict | None = None) -> StreamingQuery:
    """Consume records: per-batch statistics and every non-null value as text.

    One query does both; the batch is cached for the two writes, and both
    writes overwrite the batch's own folders, so a replay repeats nothing.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            stats = batch_stats(batch, batch_id)
            if stats is None:
                return
            (batch.where(F.col("value").isNotNull()).select("value")
                  .write.mode("overwrite").text(f"{values_out}/batch_id={batch_id}"))
            stats.drop("batch_id").write.mode("overwrite").parquet(f"{stats_out}/batch_id={batch_id}")
        finally:
            batch.unpersist()
    return _start(records.writeStream.foreachBatch(write), checkpoint, trigger)


def start_dedup(records: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Emit each record once, dropping redeliveries, appending to Parquet.

    The keys of all records seen are kept, so a copy is known however late it
    comes and a record is kept however late it first comes. Use RocksDB state
    (:func:`use_rocksdb_state`) for large streams.
    """
    unique = records.dropDuplicates(RECORD_KEY)
    return _start(unique.writeStream.format("parquet").outputMode("append"), checkpoint, trigger, out)


def start_key_counts(records: DataFrame, out: str, checkpoint: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Running count of distinct records per (topic, key); each batch writes
    the counts it changed (update mode). Read the state with
    :func:`read_key_counts`."""
    counts = (records.dropDuplicates(RECORD_KEY).groupBy("topic", "key")
                     .agg(F.count("*").alias("n_records")))
    return _start(counts.writeStream.outputMode("update").foreachBatch(batch_writer(out)),
                  checkpoint, trigger)


def read_key_counts(spark: SparkSession, out: str) -> DataFrame:
    return latest_per_key(read_batches(spark, out), ["topic", "key"], ["n_records"])


def start_archive(records: DataFrame, out: str, checkpoint: str,
                  trigger: dict | None = None) -> StreamingQuery:
    """Append every stored record to a table partitioned by topic and UTC day."""
    return start_append(records.withColumn("day", utc_day("ts")), out, checkpoint, trigger,
                        partition_by=["topic", "day"])


def utc_day(ts) -> "F.Column":
    """UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86400000000)).cast("int"))


def start_manifest_ingest(lines: DataFrame, valid_out: str, bad_out: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Validate arriving manifest files; append valid rows and quarantine bad
    lines. A file is read whole within one batch, so its header is known."""
    def write(batch: DataFrame, batch_id: int) -> None:
        judged = judged_lines(batch).persist()
        try:
            (judged.where(F.col("reason").isNull())
                   .select("file_name", "line_no", "received_at", *MANIFEST_NAMES)
                   .write.mode("overwrite").parquet(f"{valid_out}/batch_id={batch_id}"))
            (judged.where(F.col("reason").isNotNull())
                   .select("file_name", "line_no", "line", "reason")
                   .write.mode("overwrite").parquet(f"{bad_out}/batch_id={batch_id}"))
        finally:
            judged.unpersist()
    return _start(lines.writeStream.foreachBatch(write), checkpoint, trigger)


def start_line_ingest(lines: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Write every line of arriving text files with its file name and its number,
    counted from 1. ``lines`` comes from ``sources.read_line_stream``.

    A file arrives whole in one batch, though many tasks may read it: the lines of its
    parts are counted before they are numbered. Read them with :func:`read_batches`.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        placed = batch.select(F.col("file_name").alias("file_path"), "block", F.monotonically_increasing_id().alias("pos"), "value")
        number_lines(placed).write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
    return _start(lines.writeStream.foreachBatch(write), checkpoint, trigger)


def run_to_end(query: StreamingQuery, timeout_s: int | None = None) -> None:
    """Wait for a bounded (``availableNow``) run to finish and surface errors.
    With ``timeout_s``, stop it after that many seconds."""
    finished = query.awaitTermination(timeout_s) if timeout_s else query.awaitTermination() is None
    if not finished:
        query.stop()
        raise TimeoutError(f"stream {query.name or query.id} did not finish in {timeout_s}s")
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def run_until_idle(query: StreamingQuery) -> None:
    """Let a running stream process all that has arrived, then stop it."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
