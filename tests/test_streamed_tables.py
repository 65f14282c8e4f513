"""Tables that streams keep, on made-up records in any order, with restarts."""

from __future__ import annotations

import datetime
import json
import os
import random
from collections import defaultdict

import pytest

from tidewater.sources.topics import RECORD_SCHEMA
from tidewater.streaming import jobs as J
from tidewater.streaming import lateness as L
from tidewater.streaming import telemetry as T
from tidewater.streaming.sources import read_line_stream, read_record_stream

NOW = {"availableNow": True}
T0 = datetime.datetime(2026, 2, 15, 21, 40, tzinfo=datetime.timezone.utc)


def shuffled_rounds(spark, folder, rows, start, seed=4, rounds=2):
    """Deliver the rows out of order and some again, a round at a time, each to a
    stream that is started anew; the last start finds nothing new."""
    draw = random.Random(seed)
    rows = [*rows, *draw.sample(rows, len(rows) // 5)]
    draw.shuffle(rows)
    for k in range(rounds):
        spark.createDataFrame(rows[k::rounds], RECORD_SCHEMA).coalesce(1).write.parquet(f"{folder}/in/{k}")
        J.run_to_end(start(read_record_stream(spark, f"{folder}/in/*")))
    J.run_to_end(start(read_record_stream(spark, f"{folder}/in/*")))


def test_hourly_readings_and_their_quarantine(spark, tmp_dir):
    draw = random.Random(2)
    good = ['{"temp":%s,"ok":%s,"unit":"u"}', '{"ok":false,"ok":%s,"temp":%s}', '{"note":{"temp":"x"},"temp":%s,"ok":%s}']
    bad = ['{"temp":"17","ok":true}', '{"temp":3,"ok":"true"}', "not json", "", '{"temp":1}', '[{"temp":1,"ok":true}]', '{"temp":1,"ok":true} x', '{"temp":null,"ok":true}']
    rows, hours = [], defaultdict(list)
    for i in range(120):
        ts = T0 + datetime.timedelta(minutes=draw.randint(0, 400) - (3000 if i % 20 == 0 else 0))
        if i % 4 == 3:
            value = bad[i // 4 % len(bad)]
        elif i % 30 == 0:
            value = None
        else:
            temp, ok = draw.choice([17.5, -3, 1e3]), draw.random() < 0.7
            form = good[i % 3]
            value = form % ((json.dumps(ok), temp) if form.startswith('{"ok"') else (temp, json.dumps(ok)))
            hours[ts.replace(minute=0, second=0)].append((temp, ok))
        rows.append(("telemetry.json", i % 3, i, None, value, ts))

    def start(records):
        J.run_to_end(T.start_unreadable(records, f"{tmp_dir}/bad", f"{tmp_dir}/ck2", NOW))
        return T.start_hourly_readings(read_record_stream(spark, f"{tmp_dir}/in/*"), f"{tmp_dir}/out", f"{tmp_dir}/ck", NOW, 1)

    shuffled_rounds(spark, tmp_dir, rows, start)
    found = {r["hour"].astimezone(datetime.timezone.utc): tuple(r)[1:] for r in T.read_hourly_readings(spark, f"{tmp_dir}/out").collect()}
    assert found.keys() == hours.keys()
    for hour, seen in hours.items():
        temps = [t for t, _ in seen]
        assert found[hour][:4] == (len(seen), sum(not ok for _, ok in seen), min(temps), max(temps))
        assert found[hour][4] == pytest.approx(sum(temps) / len(temps), rel=1e-12)
    assert sorted(r["value"] for r in spark.read.parquet(f"{tmp_dir}/bad").collect()) == sorted(r[4] for i, r in enumerate(rows) if i % 4 == 3)


def test_late_records_for_any_arrival_order(spark, tmp_dir):
    draw = random.Random(3)
    rows = [("t", p, i * 3, None, "x", T0 + datetime.timedelta(seconds=i, microseconds=p) - datetime.timedelta(seconds=draw.choice([0] * 9 + [290, 301, 4000]) * (p < 2)))
            for i in range(60) for p in range(3)]
    rows += [("edge", 0, 0, None, None, T0), ("edge", 0, 1, None, None, T0 - datetime.timedelta(minutes=5)),
             ("edge", 0, 2, None, None, T0 - datetime.timedelta(minutes=5, microseconds=1))]
    shuffled_rounds(spark, tmp_dir, rows, lambda r: L.start_late_records(r, f"{tmp_dir}/out", f"{tmp_dir}/ck", NOW, range_offsets=8))
    expected = set()
    for part in {r[:2] for r in rows}:
        latest, late, own = None, [], sorted(r for r in rows if r[:2] == part)
        for r in own:
            if latest and latest - r[5] > datetime.timedelta(minutes=5):
                late.append((latest - r[5]) // datetime.timedelta(milliseconds=1))
            latest = max(latest or r[5], r[5])
        expected.add((*part, len(own), len(late), max(late, default=None)))
    assert {tuple(r) for r in L.read_late_records(spark, f"{tmp_dir}/out").collect()} == expected
    reports = spark.read.parquet(f"{tmp_dir}/out/reports")
    assert reports.select("batch_id").distinct().count() == 2 and reports.count() >= len(expected)


def test_lines_of_arriving_files_keep_their_numbers(spark, tmp_dir):
    draw, files = random.Random(5), {}
    for name in ["a b.csv", "100%.csv", "deep/x{1}/é+ü.csv", "%20.csv", "q?#[z].csv"]:
        files[name] = [draw.choice(["", " ", "a,b\r", "x\ty ", "é" * draw.randint(1, 30)]) for _ in range(draw.randint(1, 3000))]
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")  # many parts in each file
    try:
        for k, (name, lines) in enumerate(files.items()):
            os.makedirs(os.path.dirname(f"{tmp_dir}/in/{name}"), exist_ok=True)
            with open(f"{tmp_dir}/in/{name}", "w", encoding="utf-8", newline="") as f:
                f.writelines(line + "\n" for line in lines)
            if k != 1:
                J.run_to_end(J.start_line_ingest(read_line_stream(spark, f"{tmp_dir}/in"), f"{tmp_dir}/out", f"{tmp_dir}/ck", NOW))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    found = J.read_batches(spark, f"{tmp_dir}/out").drop("batch_id").collect()
    assert sorted(map(tuple, found)) == sorted((name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines))
