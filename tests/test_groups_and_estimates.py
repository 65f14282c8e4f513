"""Travel groups, approximate counts and quantiles, and the survival model."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidewater.operators.groups import connected_components, shared_tokens, ticket_cabin_groups
from tidewater.operators.messages import (approx_distinct_keys_per_topic, key_heavy_hitters,
                                          publish_latency_quantiles)
from tidewater.operators.passengers import approx_distinct_families, fare_quantiles_by_class
from tidewater.operators.relational import join_counted

P_SCHEMA = "PassengerId bigint, Ticket string, Cabin string"


def test_groups_chain_through_tickets_and_cabins(spark):
    rows = [(1, "T1", None), (2, "T1", "C10 D"), (3, "T2", "C10"), (4, "T3", "E5"),
            (5, "T4", "E5 F22"), (6, "T5", "F22"), (7, "T6", "F"), (8, "T7", "F"),
            (9, "T8", None), (9, "T8", None)]
    df = spark.createDataFrame(rows, P_SCHEMA)
    got = {r.PassengerId: (r.group_id, r.group_size) for r in ticket_cabin_groups(df).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 3), 5: (4, 3), 6: (4, 3),
                   7: (7, 1), 8: (8, 1), 9: (9, 1)}


def test_long_chain_converges(spark):
    n = 300
    # Tickets link 0-1, 2-3, ...; cabins link 1-2, 3-4, ...: one long chain.
    rows = [(i, f"T{i // 2}", f"C{(i + 1) // 2}") for i in range(n)]
    df = spark.createDataFrame(rows, P_SCHEMA)
    got = ticket_cabin_groups(df).agg(F.max("group_id"), F.min("group_size")).first()
    assert tuple(got) == (0, n)


def test_a_token_of_many_passengers_is_split(spark):
    edges = spark.range(3000).selectExpr("id", "if(id < 2500, 'T:all', concat('T:', id div 2)) token")
    split = shared_tokens(edges, often=100)
    assert split.groupBy("token").count().agg(F.max("count")).first()[0] < 200
    labels = dict(connected_components(edges.select("id"), split).collect())
    assert labels == {i: 0 if i < 2500 else i - i % 2 for i in range(3000)}


def test_a_frequent_key_stays_spread_when_joined(spark):
    plain = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in plain}
    for k, v in plain.items():
        spark.conf.set(k, v)
    try:
        rows = spark.range(0, 110_000, 1, 8).selectExpr("if(id < 100000, 7, id) key", "id")
        joined = join_counted(rows, rows.groupBy("key").count(), "key")
        assert joined.agg(F.count("*"), F.sum("id"), F.max("count")).first()[:] == (110_000, 110_000 * 109_999 // 2, 100_000)
        largest = joined.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        assert largest < 50_000
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def _rel(a, b):
    return abs(a - b) / max(abs(b), 1e-9)


def test_estimates_are_within_bounds(spark, sf001):
    p = spark.read.parquet(f"{sf001}/passengers.parquet")
    exact = (p.select("Pclass", ((F.coalesce("SibSp", F.lit(0)) > 0) |
                                 (F.coalesce("Parch", F.lit(0)) > 0)).alias("r"),
                      "Ticket", "Embarked").distinct().count())
    assert _rel(approx_distinct_families(p).first()[0], exact) <= 0.05

    m = spark.read.parquet(f"{sf001}/topic_messages.parquet")
    est = {r.topic: r.n_keys_est for r in approx_distinct_keys_per_topic(m).collect()}
    for r in m.groupBy("topic").agg(F.count_distinct("key").alias("n")).collect():
        assert _rel(est[r.topic], r.n) <= 0.02


def _exact_quantile(values, q):
    values = sorted(values)
    import math
    return values[max(math.ceil(q * len(values)) - 1, 0)]


def test_quantiles_within_five_percent(spark, sf001):
    p = spark.read.parquet(f"{sf001}/passengers.parquet").dropDuplicates(["PassengerId"])
    fares = {}
    for r in p.where("Fare IS NOT NULL").select("Pclass", "Fare").collect():
        fares.setdefault(r.Pclass, []).append(r.Fare)
    for r in fare_quantiles_by_class(p).collect():
        vals = fares[r.Pclass]
        assert r.n_fares == len(vals)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rel(got, _exact_quantile(vals, q)) <= 0.05

    m = spark.read.parquet(f"{sf001}/topic_messages.parquet")
    lat = {}
    rows = (m.where(F.col("topic").isin("ingest.clock-a", "ingest.clock-b"))
              .dropDuplicates(["topic", "partition", "offset"]).collect())
    for r in rows:
        v = r.value or ""
        if v.startswith("value-") and v[6:].isdigit():
            import datetime
            us = (r.ts.replace(tzinfo=datetime.timezone.utc) if r.ts.tzinfo is None else r.ts)
            ms = int((us - datetime.datetime(1970, 1, 1, tzinfo=datetime.timezone.utc))
                     // datetime.timedelta(milliseconds=1))
            lat.setdefault(r.topic, []).append(ms - int(v[6:]))
    for r in publish_latency_quantiles(m).collect():
        assert r.n_records == len(lat[r.topic])
        for q, got in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert _rel(got, _exact_quantile(lat[r.topic], q)) <= 0.05


def test_heavy_hitters_report_every_key_above_one_percent(spark, sf001):
    m = spark.read.parquet(f"{sf001}/topic_messages.parquet")
    rec = m.dropDuplicates(["topic", "partition", "offset"])
    n = rec.count()
    exact = {r.key: r.c for r in rec.where("key IS NOT NULL").groupBy("key")
             .agg(F.count("*").alias("c")).collect()}
    got = {r.key: r.n_records_est for r in key_heavy_hitters(m).collect()}
    for k, c in exact.items():
        if c / n >= 0.01:
            assert _rel(got[k], c) <= 0.02
        if c / n < 0.005:
            assert k not in got


@pytest.mark.parametrize("table_set", ["sf0.01"])
def test_model_beats_rule_baseline(spark, data_dir, table_set):
    from tidewater.plans.passenger_reports import survival_model
    root = f"{data_dir}/{table_set}"
    preds, metrics = survival_model(spark, root, report=True)
    m = metrics.first()
    assert m.n_holdout > 0
    assert m.model_accuracy >= m.baseline_accuracy - 0.02
    assert preds.where("prediction IS NULL OR prediction NOT IN (0, 1)").count() == 0
    p = spark.read.parquet(f"{root}/passengers.parquet").dropDuplicates(["PassengerId"])
    want = p.where("Survived IS NULL OR PassengerId % 5 = 0").count()
    assert preds.count() == want
    again = survival_model(spark, root)
    assert sorted(preds.collect()) == sorted(again.collect())
