"""Column functions: the JVM family hash, ports, payloads and time."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from tidewater.functions.passengers import family_id, has_relatives, java_string_hash, lower_key
from tidewater.functions.payloads import epoch_millis, payload_number, timestamp_payload


def jvm_string_hash(s):
    """String.hashCode() of the JVM, written out in Python for comparison."""
    if s is None:
        return 0
    h = 0
    data = s.encode("utf-16-be")
    for i in range(0, len(data), 2):
        h = (31 * h + int.from_bytes(data[i:i + 2], "big")) & 0xFFFFFFFF
    return h - (1 << 32) if h >= (1 << 31) else h


def jvm_family_hash(pclass, sibsp, parch, ticket, port):
    flag = 1231 if (sibsp or 0) > 0 or (parch or 0) > 0 else 1237
    h = 1
    for part in ((pclass or 0), flag, jvm_string_hash(ticket), jvm_string_hash(port)):
        h = (31 * h + part) & 0xFFFFFFFF
    return h - (1 << 32) if h >= (1 << 31) else h


SCHEMA = "Pclass int, SibSp int, Parch int, Ticket string, Embarked string"


def test_family_hash_known_values(spark):
    rows = [(3, 0, 0, "330911", "Q", -473588389),
            (1, 0, 0, "Aa", "S", 2207624),
            (1, 0, 0, "BB", "S", 2207624),
            (None, 1, None, None, None, 2106512),
            (2, 0, 0, "", "é😀", 4168672),
            (3, 0, 0, "KV.85790", "S", 969274136),
            (1, 1, 0, "B/4 1234", "C", 1145409911)]
    df = spark.createDataFrame([r[:5] for r in rows], SCHEMA)
    got = [r[0] for r in df.select(family_id()).collect()]
    assert got == [r[5] for r in rows]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(-5, 5)),
                          st.one_of(st.none(), st.integers(0, 3)),
                          st.one_of(st.none(), st.integers(0, 3)),
                          st.one_of(st.none(), st.text(max_size=12)),
                          st.one_of(st.none(), st.text(max_size=3))), min_size=1, max_size=8))
def test_family_hash_matches_jvm_rule(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    got = [r[0] for r in df.select(family_id()).collect()]
    assert got == [jvm_family_hash(*r) for r in rows]


def test_string_hash_and_lower(spark):
    words = ["", "a", "KV.85790", "Ωmega", "😀x", None]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    got = df.select(java_string_hash("w"), lower_key("w")).collect()
    assert [r[0] for r in got] == [jvm_string_hash(w) for w in words]
    assert [r[1] for r in got] == [None if w is None else w.lower() for w in words]


def test_has_relatives_treats_null_as_zero(spark):
    df = spark.createDataFrame([(None, 0), (None, 2), (1, None), (None, None)], "SibSp int, Parch int")
    assert [r[0] for r in df.select(has_relatives()).collect()] == [False, True, True, False]


def test_epoch_millis_ignores_session_time_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for tz in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            df = spark.sql("SELECT TIMESTAMP'2024-01-01 00:00:07.179575Z' AS ts")
            row = df.select(epoch_millis("ts"), timestamp_payload("ts")).first()
            assert row[0] == 1704067207179
            assert row[1] == "value-1704067207179"
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_payload_number_accepts_only_prefix_and_digits(spark):
    df = spark.createDataFrame([("value-12",), ("value-",), ("value-1a",), ("x-1",), (None,)], "v string")
    got = [r[0] for r in df.select(payload_number("v")).collect()]
    assert got[0] == 12 and got[1:] == [None, None, None, None]


def test_registered_functions_from_sql_and_columns(spark, sf001):
    from tidewater.plans.passenger_reports import udf_register
    a = sorted(udf_register(spark, sf001).collect())
    b = sorted(udf_register(spark, sf001, from_sql=True).collect())
    assert a == b and len(a) > 0
    c = sorted(r[0] for r in spark.read.parquet(f"{sf001}/passengers.parquet")
               .select(family_id()).collect())
    assert sorted(r.family_id for r in a) == c


def test_check_sql_hash_agrees_beyond_the_basic_plane(spark):
    import duckdb
    from tidewater.plans.passenger_reports import _FAMILY_ID
    rows = [(3, 0, 0, "T😀1", "S"), (1, 1, None, "Aa", "é😀"), (None, None, 2, "", "Q")]
    con = duckdb.connect()
    con.execute("CREATE TABLE passengers (Pclass INT, SibSp INT, Parch INT, Ticket VARCHAR, Embarked VARCHAR)")
    con.executemany("INSERT INTO passengers VALUES (?, ?, ?, ?, ?)", rows)
    want = [r[0] for r in con.sql(f"SELECT {_FAMILY_ID} FROM passengers").fetchall()]
    got = [r[0] for r in spark.createDataFrame(rows, SCHEMA).select(family_id()).collect()]
    assert got == want == [jvm_family_hash(*r) for r in rows]
