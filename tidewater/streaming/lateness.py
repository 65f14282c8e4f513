"""How far records trail the timestamps of smaller offsets, kept on a stream.

Records arrive in any order, and one that arrives late may make others late that
came before it. The state therefore keeps every record's offset and timestamp, per
range of offsets, so that a busy partition spreads over many tasks and a batch only
touches the ranges it adds to. Each range reports what is late within it, and the
timestamps that a later time before the range would make late;
:func:`read_late_records` links the ranges.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from tidewater.streaming.jobs import TWO_SECONDS
from tidewater.streaming.keyed_tables import MERGE_ROWS, add_changes, create_table, read_table

# The state function runs in Python workers; ship this module's code with it
# so workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RANGE_OFFSETS = 16_384
LATE_MICROS = 300_000_000
RANGE_KEY = ["topic", "partition", "range"]
OUTPUT_SCHEMA = ("topic string, partition int, range bigint, n_records bigint, latest bigint, earliest bigint, "
                 "n_late bigint, most_late bigint, in_time array<bigint>")


def range_figures(offsets: np.ndarray, times: np.ndarray, late: int) -> tuple[int, int, np.ndarray]:
    """For records in offset order: how many trail the latest time before them by more
    than ``late``, the most that any does, and the times of the others, ascending."""
    trail = np.maximum.accumulate(times)[:-1] - times[1:]
    is_late = np.r_[False, trail > late]
    return int(is_late.sum()), int(trail.max(initial=0)), np.sort(times[~is_late])


def lateness_by_range(late: int):
    """The state function: folds a batch's records into those of their range."""
    def update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        parts = [np.frombuffer(state.get[0], np.int64).reshape(2, -1)] if state.exists else []
        parts += [b[["offset", "micros"]].to_numpy(np.int64).T for b in batches]
        offsets, first = np.unique(np.concatenate([p[0] for p in parts]), return_index=True)
        times = np.concatenate([p[1] for p in parts])[first]
        state.update((np.stack([offsets, times]).tobytes(),))
        n_late, most, in_time = range_figures(offsets, times, late)
        yield pd.DataFrame({"topic": [key[0]], "partition": [int(key[1])], "range": [int(key[2])], "n_records": [len(offsets)],
                            "latest": [int(times.max())], "earliest": [int(times.min())], "n_late": [n_late], "most_late": [most], "in_time": [in_time]})
    return update


def start_late_records(records: DataFrame, out: str, checkpoint: str, trigger: dict | None = None, late_micros: int = LATE_MICROS,
                       range_offsets: int = RANGE_OFFSETS, merge_rows: int = MERGE_ROWS) -> StreamingQuery:
    """Keep the lateness of every topic partition in the table ``out``.

    A record is late if its timestamp trails the latest one of any smaller offset by
    more than ``late_micros``. Redeliveries count once. A checkpoint keeps its
    ``range_offsets`` and ``late_micros``. Read the figures with :func:`read_late_records`.
    """
    ranges = (records.select("topic", "partition", "offset", F.unix_micros("ts").alias("micros"), F.expr(f"`offset` div {range_offsets}").alias("range"))
              .groupBy(*RANGE_KEY).applyInPandasWithState(lateness_by_range(late_micros), OUTPUT_SCHEMA, "records binary", "update", GroupStateTimeout.NoTimeout))
    create_table(records.sparkSession, out, StructType.fromDDL(OUTPUT_SCHEMA + ", version bigint"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("version", F.lit(batch_id).cast("long")).persist()
        try:
            add_changes(batch, out, batch_id, RANGE_KEY, "version", merge_rows)
            changed = batch.select("topic", "partition").distinct()
            figures = late_figures(read_table(batch.sparkSession, out, RANGE_KEY, "version").join(changed, ["topic", "partition"], "left_semi"), late_micros)
            figures.write.mode("overwrite").parquet(f"{out}/reports/batch_id={batch_id}")
        finally:
            batch.unpersist()

    return ranges.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint).trigger(**(trigger or TWO_SECONDS)).start()


def late_figures(ranges: DataFrame, late_micros: int = LATE_MICROS) -> DataFrame:
    """(topic, partition, n_records, n_late, max_lateness_ms) from the figures of all
    ranges of the partitions: records that are in time within their range may still
    trail the ranges before it."""
    before = Window.partitionBy("topic", "partition").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    linked = ranges.withColumn("before", F.max("latest").over(before))
    more = F.size(F.filter("in_time", lambda t: F.col("before") - t > late_micros))
    most = F.greatest("most_late", F.col("before") - F.col("earliest"))
    linked = linked.withColumns({"n_late": F.col("n_late") + F.when(F.col("before").isNull(), 0).otherwise(more), "most": most})
    found = linked.groupBy("topic", "partition").agg(F.sum("n_records").alias("n_records"), F.sum("n_late").alias("n_late"), F.max("most").alias("most"))
    return found.select("topic", "partition", "n_records", "n_late", F.when(F.col("n_late") > 0, F.expr("most div 1000")).alias("max_lateness_ms"))


def read_late_records(spark: SparkSession, out: str, late_micros: int = LATE_MICROS) -> DataFrame:
    """The figures of every topic partition as of the last finished batch. The folder
    ``reports`` under ``out`` has those that each batch changed."""
    return late_figures(read_table(spark, out, RANGE_KEY, "version"), late_micros)
