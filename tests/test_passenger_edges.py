"""Passenger operators on small invented rows with the awkward cases."""

from __future__ import annotations

from tidewater.operators import passengers as P
from tidewater.operators import relational as R

SCHEMA = ("PassengerId bigint, Survived int, Pclass int, Name string, Sex string, Age double, "
          "SibSp int, Parch int, Ticket string, Fare double, Cabin string, Embarked string")


def _row(pid, name="N", sex="male", fare=1.0, port="S", pclass=3, ticket="T", sibsp=0, parch=0):
    return (pid, None, pclass, name, sex, None, sibsp, parch, ticket, fare, None, port)


def test_count_matching_is_exact_and_zero_when_absent(spark):
    rows = [_row(1, sex="male"), _row(2, sex="Male"), _row(3, sex=None), _row(4, sex="Sex")]
    df = spark.createDataFrame(rows, SCHEMA)
    got = R.count_matching(df, "Sex", {"male": "male", "female": "female"}).first()
    assert (got.male, got.female) == (1, 0)


def test_ports_fold_case_and_keep_null_as_a_group(spark):
    rows = [_row(1, port="S"), _row(2, port="s"), _row(3, port=None), _row(None, port="S")]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.port: r.pass_count for r in P.count_by_port(df).collect()}
    assert got == {"s": 2, None: 1}


def test_family_label_versus_family_size(spark):
    rows = [_row(1, name="A, Mr. X", ticket="T1", port="S", pclass=1),
            _row(2, name="A, Mrs. Y", ticket="T1", port="S", pclass=1)]
    df = spark.createDataFrame(rows, SCHEMA)
    members = [(r.Name, r.family_count) for r in P.family_members(df).collect()]
    assert sorted(members) == [("A, Mr. X", 1), ("A, Mrs. Y", 1)]
    sizes = [r.family_size for r in P.family_sizes(df).collect()]
    assert sizes == [2]


def test_fare_ties_zero_and_null(spark):
    rows = [_row(5, fare=10.0), _row(3, fare=10.0), _row(4, fare=0.0), _row(1, fare=None),
            _row(2, fare=20.0)]
    df = spark.createDataFrame(rows, SCHEMA)
    assert [r.PassengerId for r in R.fare_order(df).collect()] == [2, 3, 5, 4, 1]
