"""Runs and gaps on ordered sequences, whatever the bucket width."""

from __future__ import annotations

import itertools

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tidewater.operators.sequences import (count_runs, gaps, run_segments, running_max_before,
                                          transitions)

SCHEMA = "f string, pos bigint, v string"


def brute_runs(values):
    return [(k, len(list(g))) for k, g in itertools.groupby(values)]


def _df(spark, seqs):
    rows = [(f, i + 1, v) for f, vals in seqs.items() for i, v in enumerate(vals)]
    return spark.createDataFrame(rows, SCHEMA)


def test_documented_examples(spark):
    ex = list("AAABAACCCCGBAA")
    seqs = {"a": ex, "b": ex + list("BBCCCC"), "c": [None, None, "A"], "d": ["X"] * 50}
    for width in (1, 3, 7, 1000):
        got = {r.f: r.run_count for r in count_runs(_df(spark, seqs), ["f"], "pos", "v",
                                                     per_sequence=True, width=width).collect()}
        assert got == {"a": 7, "b": 9, "c": 2, "d": 1}


def test_empty_input_gives_zero(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert count_runs(df, ["f"], "pos", "v").first().run_count == 0


@settings(max_examples=20, deadline=None)
@given(st.dictionaries(st.sampled_from(["f1", "f2", "f3"]),
                       st.lists(st.sampled_from(["A", "a", " A", None, "ü"]), min_size=1,
                                max_size=40), min_size=1),
       st.integers(1, 9))
def test_segments_equal_brute_force(spark, seqs, width):
    df = _df(spark, seqs)
    got = sorted((r.f, r.start, r.end, r.v, r.run_length)
                 for r in run_segments(df, ["f"], "pos", "v", width=width).collect())
    want = []
    for f, vals in seqs.items():
        pos = 1
        for v, n in brute_runs(vals):
            want.append((f, pos, pos + n - 1, v, n))
            pos += n
    assert got == sorted(want)
    total = count_runs(df, ["f"], "pos", "v", width=width).first().run_count
    assert total == len(want)


@settings(max_examples=15, deadline=None)
@given(st.dictionaries(st.sampled_from(["f1", "f2"]),
                       st.lists(st.sampled_from(["A", "B", None]), min_size=1, max_size=30),
                       min_size=1),
       st.integers(1, 7))
def test_transitions_equal_brute_force(spark, seqs, width):
    want = {}
    for vals in seqs.values():
        runs = [k for k, _ in itertools.groupby(vals)]
        for a, b in zip(runs, runs[1:]):
            want[(a, b)] = want.get((a, b), 0) + 1
    got = {(r.from_value, r.to_value): r.n_transitions
           for r in transitions(_df(spark, seqs), ["f"], "pos", "v", width=width).collect()}
    assert got == want


def test_gaps_between_distinct_offsets(spark):
    df = spark.createDataFrame([("t", 0, o) for o in [5, 6, 6, 9, 10, 14, 3]],
                               "topic string, partition int, offset bigint")
    got = sorted(tuple(r) for r in gaps(df, ["topic", "partition"], "offset", width=4).collect())
    assert got == [("t", 0, 4, 4, 1), ("t", 0, 7, 8, 2), ("t", 0, 11, 13, 3)]


@settings(max_examples=15, deadline=None)
@given(st.dictionaries(st.sampled_from(["p", "q"]),
                       st.lists(st.integers(0, 50), min_size=1, max_size=30), min_size=1),
       st.integers(1, 6))
def test_running_max_before_equals_brute_force(spark, seqs, width):
    rows = [(f, i * 3, x) for f, xs in seqs.items() for i, x in enumerate(xs)]
    df = spark.createDataFrame(rows, "f string, pos bigint, x bigint")
    got = {(r.f, r.pos): r.max_before
           for r in running_max_before(df, ["f"], "pos", "x", width=width).collect()}
    want = {}
    for f, xs in seqs.items():
        for i in range(len(xs)):
            want[(f, i * 3)] = max(xs[:i]) if i else None
    assert got == want


SPREAD = {
    "count_runs": lambda S, rows: S.count_runs(rows, ["s"], "o", "v", distinct_rows=True),
    "positions": lambda S, rows: S.positions(rows, ["s"], "o", ["v"]),
    "running_max_before": lambda S, rows: S.running_max_before(rows, ["s"], "o", "v", distinct_rows=True),
    "gaps": lambda S, rows: S.gaps(rows, ["s"], "o"),
}


@pytest.mark.parametrize("name", SPREAD)
def test_more_rows_get_more_tasks(spark, monkeypatch, name):
    from tidewater.operators import sequences
    monkeypatch.setattr(sequences, "ROWS_PER_TASK", 100)
    rows = spark.range(5000).selectExpr("'s' AS s", "id AS o", "id % 3 AS v")
    plan = SPREAD[name](sequences, rows)._jdf.queryExecution().executedPlan().toString()
    assert ", 51), REPARTITION_BY_NUM" in plan
