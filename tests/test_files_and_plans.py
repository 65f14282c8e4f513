"""File listings on a real folder tree, and the shape of physical plans."""

from __future__ import annotations

import os


def _touch(root, rel, size):
    full = os.path.join(root, rel)
    os.makedirs(os.path.dirname(full), exist_ok=True)
    with open(full, "wb") as f:
        f.write(b"x" * size)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scan(spark, sf001):
    from tidewater.plans import passenger_reports as PR
    plan = _plan(PR.filter_equals(spark, sf001))
    assert "PushedFilters: [IsNotNull(Sex), EqualTo(Sex,male)]" in plan
    assert "ReadSchema: struct<PassengerId:bigint,Name:string,Sex:string>" in plan


def test_top_k_per_port_limits_before_the_shuffle(spark, sf001):
    from tidewater.plans import passenger_reports as PR
    df = PR.top_fares_per_port(spark, sf001)
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan


def test_run_windows_are_partitioned_by_bucket(spark, sf001):
    from tidewater.plans import sequence_reports as SR
    plan = _plan(SR.run_count(spark, sf001))
    windows = [line for line in plan.splitlines() if "Window [" in line and "row_number" in line]
    assert windows and all("_b#" in line for line in windows)
    assert plan.count("Exchange hashpartitioning") == 2


def test_deduplicating_reports_read_only_needed_columns(spark, sf001):
    from tidewater.plans import passenger_reports as PR
    plan = _plan(PR.top_fares_per_port(spark, sf001))
    assert "ReadSchema: struct<PassengerId:bigint,Name:string,Fare:double,Embarked:string>" in plan
    plan = _plan(PR.fare_stats_by_class(spark, sf001))
    assert "ReadSchema: struct<PassengerId:bigint,Pclass:int,Fare:double>" in plan
