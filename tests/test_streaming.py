"""Streaming jobs on small invented record files, with stops and restarts."""

from __future__ import annotations

import datetime
import itertools
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tidewater.sources.topics import RECORD_SCHEMA
from tidewater.streaming import jobs as J
from tidewater.streaming.key_runs import merge_segments, read_key_runs, run_count, start_key_runs
from tidewater.streaming.sources import read_record_stream

NOW = {"availableNow": True}
T0 = datetime.datetime(2026, 2, 15, 23, 59, 0, tzinfo=datetime.timezone.utc)


def _records(n=60, seed=3):
    """Made-up consumed records: two topics, repeats, late stamps, null keys and values."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        topic = "a" if i % 3 else "b"
        key = None if i % 11 == 0 else f"unit-{rnd.randint(0, 2)}"
        value = None if i % 17 == 0 else f"value-{i}"
        ts = T0 + datetime.timedelta(seconds=30 * i - (7200 if i % 13 == 0 else 0))
        rows.append((topic, i % 2, i // 2, key, value, ts))
    rows += [rows[i] for i in (5, 20, 33) if i < n]
    return rows


def _drop(spark, rows, folder):
    spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).write.mode("overwrite").parquet(folder)


def _three_runs(spark, base, rows, start):
    half = len(rows) // 2
    _drop(spark, rows[:half], f"{base}/in/0")
    J.run_to_end(start())
    _drop(spark, rows[half:], f"{base}/in/1")
    J.run_to_end(start())
    J.run_to_end(start())


def test_dedup_counts_and_archive_survive_restarts(spark, tmp_dir):
    rows = _records()
    stream = lambda: read_record_stream(spark, f"{tmp_dir}/in/*", max_files_per_trigger=1)
    starts = [
        lambda: J.start_dedup(stream(), f"{tmp_dir}/dedup", f"{tmp_dir}/c1", NOW),
        lambda: J.start_key_counts(stream(), f"{tmp_dir}/counts", f"{tmp_dir}/c2", NOW),
        lambda: J.start_archive(stream(), f"{tmp_dir}/arch", f"{tmp_dir}/c3", NOW),
        lambda: J.start_value_sink(stream(), f"{tmp_dir}/text", f"{tmp_dir}/c4", NOW),
    ]
    half = len(rows) // 2
    _drop(spark, rows[:half], f"{tmp_dir}/in/0")
    for s in starts:
        J.run_to_end(s())
    _drop(spark, rows[half:], f"{tmp_dir}/in/1")
    for _ in range(2):
        for s in starts:
            J.run_to_end(s())

    unique = {r[:3]: r for r in rows}
    got = spark.read.parquet(f"{tmp_dir}/dedup").collect()
    assert len(got) == len(unique)
    assert {tuple(r)[:3] for r in got} == set(unique)

    counts = {(r.topic, r.key): r.n_records for r in J.read_key_counts(spark, f"{tmp_dir}/counts").collect()}
    want = {}
    for r in unique.values():
        want[(r[0], r[3])] = want.get((r[0], r[3]), 0) + 1
    assert counts == want

    arch = spark.read.parquet(f"{tmp_dir}/arch")
    assert arch.count() == len(rows)
    days = {r.day for r in arch.select("day").distinct().collect()}
    assert days == {datetime.date(2026, 2, 15), datetime.date(2026, 2, 16)}
    assert arch.where((F.col("topic") == "a") & (F.col("day") == "2026-02-16")).count() == \
        sum(1 for r in rows if r[0] == "a" and r[5].date() == datetime.date(2026, 2, 16))

    text = spark.read.text(f"{tmp_dir}/text").collect()
    assert sorted(r.value for r in text) == sorted(r[4] for r in rows if r[4] is not None)


def test_batch_stats_and_consumer(spark, tmp_dir):
    rows = _records()
    stream = lambda: read_record_stream(spark, f"{tmp_dir}/in/*", ["a"], max_files_per_trigger=1)
    _three_runs(spark, tmp_dir, rows, lambda: J.start_consumer(
        stream(), f"{tmp_dir}/values", f"{tmp_dir}/stats", f"{tmp_dir}/ck", NOW))
    stats = J.read_batches(spark, f"{tmp_dir}/stats").collect()
    assert sum(r.n_records for r in stats) == sum(1 for r in rows if r[0] == "a")
    assert len({r.batch_id for r in stats}) == len(stats)
    assert all(r.n_partitions >= 1 for r in stats)
    values = spark.read.text(f"{tmp_dir}/values").collect()
    assert sorted(r.value for r in values) == sorted(r[4] for r in rows if r[0] == "a" and r[4])


def _brute_key_runs(rows):
    recs = {}
    for r in rows:
        recs[r[:3]] = r[3]
    out = {}
    for (t, p) in {k[:2] for k in recs}:
        keys = [recs[k] for k in sorted(k for k in recs if k[:2] == (t, p))]
        out[(t, p)] = len(list(itertools.groupby(keys)))
    return out


@pytest.mark.parametrize("range_offsets", [7, 65_536])
def test_key_runs_any_arrival_order(spark, tmp_dir, range_offsets):
    rows = _records(80, seed=9)
    rnd = random.Random(1)
    rnd.shuffle(rows)
    stream = lambda: read_record_stream(spark, f"{tmp_dir}/in/*", max_files_per_trigger=1)
    _three_runs(spark, tmp_dir, rows, lambda: start_key_runs(
        stream(), f"{tmp_dir}/runs", f"{tmp_dir}/ck", NOW, range_offsets))
    got = read_key_runs(spark, f"{tmp_dir}/runs").collect()
    assert {(r.topic, r.partition): r.run_count for r in got} == _brute_key_runs(rows)


def test_segment_merge_matches_brute_force():
    rnd = random.Random(5)
    for _ in range(50):
        offsets = sorted(rnd.sample(range(40), 25))
        keys = {o: rnd.choice(["x", "y", None]) for o in offsets}
        order = offsets[:]
        rnd.shuffle(order)
        seg = pd.DataFrame({"start": [], "end": [], "first": [], "last": [], "runs": []})
        for chunk in (order[:8], order[8:16], order[16:]):
            enc = [{"n": 1} if keys[o] is None else keys[o] for o in chunk]
            fresh = pd.DataFrame({"start": chunk, "end": chunk, "first": enc, "last": enc, "runs": 1})
            seg = merge_segments(pd.concat([seg, fresh], ignore_index=True))
        assert run_count(seg) == len(list(itertools.groupby(keys[o] for o in offsets)))


def test_default_two_second_trigger_processes_arrivals(spark, tmp_dir):
    rows = _records(20)
    assert len(rows) == 21
    _drop(spark, rows, f"{tmp_dir}/in/0")
    stream = read_record_stream(spark, f"{tmp_dir}/in/*")
    q = J.start_micro_batch(stream, f"{tmp_dir}/out", f"{tmp_dir}/ck")
    try:
        q.processAllAvailable()
        _drop(spark, rows[:5], f"{tmp_dir}/in/1")
        q.processAllAvailable()
    finally:
        q.stop()
    assert q.lastProgress is not None
    assert spark.read.parquet(f"{tmp_dir}/out").count() == 26


def test_dedup_keeps_a_late_first_delivery(spark, tmp_dir):
    # Made-up records: the second is days older than what came before it.
    import datetime
    rows = _records()
    late = (*rows[0][:2], 10_000, *rows[0][3:5], datetime.datetime(2001, 1, 1))
    for k, part in enumerate((rows, [late], [late])):
        _drop(spark, part, f"{tmp_dir}/in/{k}")
        J.run_to_end(J.start_dedup(read_record_stream(spark, f"{tmp_dir}/in/*"), f"{tmp_dir}/out", f"{tmp_dir}/ck", NOW))
    got = spark.read.parquet(f"{tmp_dir}/out").collect()
    assert sorted(tuple(r)[:3] for r in got) == sorted({r[:3] for r in [*rows, late]})


def test_many_new_files_are_looked_up_in_few_tasks(spark, tmp_dir):
    from tidewater.streaming.sources import listing_in_few_tasks, read_file_stream
    name = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(name)
    rows = spark.range(0, 200, 1, 100)
    rows.write.parquet(f"{tmp_dir}/in")
    with listing_in_few_tasks(spark):
        query = J.start_append(read_file_stream(spark, f"{tmp_dir}/in", rows.schema), f"{tmp_dir}/out", f"{tmp_dir}/ck", NOW)
        J.run_to_end(query)
    assert spark.conf.get(name) == before
    assert spark.read.parquet(f"{tmp_dir}/out").count() == 200
    tracker = spark.sparkContext.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup(str(query.runId)) for s in tracker.getJobInfo(job).stageIds]
    tasks = [tracker.getStageInfo(s).numTasks for s in stages]
    assert len(tasks) > 1 and max(tasks) <= 4 * spark.sparkContext.defaultParallelism
