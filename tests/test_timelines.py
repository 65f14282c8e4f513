"""Spans, last rows before events, new offsets and sessions on made-up records."""

from __future__ import annotations

import datetime
import random
from tidewater.operators.sequences import positions

UTC = datetime.timezone.utc
T0 = datetime.datetime(2026, 3, 1, 23, 59, 50, tzinfo=UTC)
MICRO = datetime.timedelta(microseconds=1)


def utc(t):
    return None if t is None else t.astimezone(UTC)


def test_positions_have_no_gaps(spark):
    draw = random.Random(3)
    rows = [(t, o, draw.choice(["x", None])) for t in ("a", "b", None) for o in draw.sample(range(500), 90)]
    found = positions(spark.createDataFrame([*rows, *rows[:50]], "topic string, offset long, value string"), ["topic"], "offset", ["value"], width=16).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(str((*r, sum(q[0] == r[0] and q[1] < r[1] for q in rows))) for r in rows)
