"""Runs of equal producer keys per topic partition, counted on a stream.

Records arrive in any order, with redeliveries. A topic partition's offsets are
cut into ranges, each with a state of its own, so that a busy partition spreads
over many tasks; :func:`read_key_runs` links the ranges. The state of a range
holds the offsets seen so far as maximal contiguous segments, each
summarised by (first offset, last offset, first key, last key, runs inside).
A new batch adds its records as one-record segments, drops offsets already
covered, and merges segments that touch. The run count of the range is
the sum of the segments' runs, minus one wherever consecutive segments meet
with equal keys: records on either side of a missing offset are still
consecutive records. State therefore grows with the number of offset holes,
not with the number of records, and the answer never depends on how the
stream was split into batches.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidewater.operators.messages import RECORD_KEY
from tidewater.streaming.jobs import TWO_SECONDS, batch_writer, latest_per_key, read_batches

# The state function runs in Python workers; ship this module's code with it
# so workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RANGE_OFFSETS = 65_536
OUTPUT_SCHEMA = "topic string, partition int, range bigint, run_count bigint, first_key string, last_key string"
STATE_SCHEMA = "segments string"
_NULL = {"n": 1}


def _enc(k):
    return _NULL if k is None or (isinstance(k, float) and np.isnan(k)) else k


def _dec(k):
    return None if k == _NULL else k


def merge_segments(segments: pd.DataFrame) -> pd.DataFrame:
    """Merge touching segments (next start == previous end + 1).

    ``segments`` columns: start, end, first, last, runs (keys encoded so that
    null compares equal to null). Returns sorted, non-touching segments.
    """
    s = segments.sort_values("start", kind="mergesort").reset_index(drop=True)
    if len(s) == 0:
        return s
    prev_end = s["end"].shift(1)
    new_group = (s["start"] != prev_end + 1) | prev_end.isna()
    gid = new_group.cumsum()
    prev_last = s["last"].shift(1)
    joins = (~new_group) & pd.Series([a == b for a, b in zip(prev_last, s["first"])])
    s["_join"] = joins.astype("int64")
    out = s.groupby(gid, sort=True).agg(start=("start", "min"), end=("end", "max"),
                                          first=("first", "first"), last=("last", "last"),
                                          runs=("runs", "sum"), _join=("_join", "sum"))
    out["runs"] = out["runs"] - out["_join"]
    return out.drop(columns="_join").reset_index(drop=True)


def run_count(segments: pd.DataFrame) -> int:
    """Runs over all segments, adjacent segments counted as consecutive."""
    if len(segments) == 0:
        return 0
    meets = sum(a == b for a, b in zip(segments["last"].iloc[:-1], segments["first"].iloc[1:]))
    return int(segments["runs"].sum() - meets)


def _load(state: GroupState) -> pd.DataFrame:
    if not state.exists:
        return pd.DataFrame({"start": [], "end": [], "first": [], "last": [], "runs": []})
    rows = json.loads(state.get[0])
    return pd.DataFrame(rows, columns=["start", "end", "first", "last", "runs"])


def _covered(offsets: np.ndarray, segments: pd.DataFrame) -> np.ndarray:
    """Mask of offsets already inside a stored segment."""
    if len(segments) == 0:
        return np.zeros(len(offsets), dtype=bool)
    starts = segments["start"].to_numpy(dtype="int64")
    ends = segments["end"].to_numpy(dtype="int64")
    idx = np.searchsorted(starts, offsets, side="right") - 1
    ok = idx >= 0
    inside = np.zeros(len(offsets), dtype=bool)
    inside[ok] = offsets[ok] <= ends[idx[ok]]
    return inside


def update_range(key: tuple, batches: Iterator[pd.DataFrame],
                 state: GroupState) -> Iterator[pd.DataFrame]:
    """Fold one batch of an offset range's records into its segments."""
    segments = _load(state)
    new = pd.concat(list(batches), ignore_index=True).drop_duplicates("offset")
    offs = new["offset"].to_numpy(dtype="int64")
    new = new[~_covered(offs, segments)]
    keys = [_enc(k) for k in new["key"].tolist()]
    fresh = pd.DataFrame({"start": new["offset"].astype("int64").to_numpy(),
                          "end": new["offset"].astype("int64").to_numpy(),
                          "first": keys, "last": keys, "runs": 1})
    merged = merge_segments(pd.concat([segments, fresh], ignore_index=True))
    rows = [[int(a), int(b), c, d, int(e)] for a, b, c, d, e in merged.itertuples(index=False)]
    state.update((json.dumps(rows),))
    topic, partition, number = key
    yield pd.DataFrame({"topic": [topic], "partition": [int(partition)], "range": [int(number)],
                        "run_count": [run_count(merged)], "first_key": [_dec(merged["first"].iloc[0])],
                        "last_key": [_dec(merged["last"].iloc[-1])]})


def key_runs_stream(records: DataFrame, range_offsets: int = RANGE_OFFSETS) -> DataFrame:
    """Streaming DataFrame of the offset ranges that changed: their runs, and the
    keys of their first and last record."""
    return (records.select(*RECORD_KEY, "key", F.expr(f"`offset` div {range_offsets}").alias("range"))
            .groupBy("topic", "partition", "range")
            .applyInPandasWithState(update_range, OUTPUT_SCHEMA, STATE_SCHEMA,
                                    "update", GroupStateTimeout.NoTimeout))


def start_key_runs(records: DataFrame, out: str, checkpoint: str, trigger: dict | None = None,
                   range_offsets: int = RANGE_OFFSETS):
    """Maintain run counts per offset range; each batch writes the rows it changed.
    Read them with :func:`read_key_runs`. A checkpoint keeps its ``range_offsets``."""
    q = (key_runs_stream(records, range_offsets).writeStream.outputMode("update")
         .foreachBatch(batch_writer(out)).option("checkpointLocation", checkpoint)
         .trigger(**(trigger or TWO_SECONDS)))
    return q.start()


def read_key_runs(spark: SparkSession, out: str) -> DataFrame:
    """(topic, partition, run_count) from what :func:`start_key_runs` wrote. A run
    that goes on from one offset range into the next counts once."""
    ranges = latest_per_key(read_batches(spark, out), ["topic", "partition", "range"], ["run_count", "first_key", "last_key"])
    order = Window.partitionBy("topic", "partition").orderBy("range")
    goes_on = F.lag("run_count").over(order).isNotNull() & F.lag("last_key").over(order).eqNullSafe(F.col("first_key"))
    return (ranges.withColumn("run_count", F.col("run_count") - goes_on.cast("bigint"))
                  .groupBy("topic", "partition").agg(F.sum("run_count").alias("run_count")))
