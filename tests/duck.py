"""Run check SQL in DuckDB over the Parquet tables and compare with Spark."""

from __future__ import annotations

import datetime
import glob
import math
import os

import duckdb


def connect(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(f)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{f}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def rows(seq) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in seq), key=_key)


def assert_same_rows(df, con, sql: str) -> None:
    got = rows(df.collect())
    want = rows(con.sql(sql).fetchall())
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    if got != want:
        g, w = set(got), set(want)
        raise AssertionError(f"only ours: {list(g - w)[:3]}; only expected: {list(w - g)[:3]}")
