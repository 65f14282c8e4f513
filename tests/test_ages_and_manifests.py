"""Age estimates, dated passenger versions and delivery reports on made-up rows."""

from __future__ import annotations

import datetime
import statistics
from tidewater.operators.ages import age_errors, age_estimates
from tidewater.operators.messages import producer_losses

PASSENGER = "PassengerId long, Pclass int, Name string, Sex string, Age double, SibSp int, Parch int, Ticket string, Fare double, Cabin string, Embarked string"
HEADER = ",".join(c.split()[0] for c in PASSENGER.split(", "))
DAY = [datetime.datetime(2026, 1, d, tzinfo=datetime.timezone.utc) for d in range(1, 9)]


def person(i, title, age, parch=0, pclass=3):
    return (i, pclass, f"Doe, {title}. Ann", "x", age, 0, parch, "t", 1.0, None, None)


def test_estimates_are_medians_of_like_passengers(spark):
    known = [person(i, "Master", float(i % 9)) for i in range(100)] + [person(i, "Mr", 30.0 + i % 7) for i in range(100, 300)] + [person(i, "Sir", 70.0) for i in range(300, 303)]
    unknown = [person(901, "Master", None), person(902, " MR", None, None, None), person(903, "Sir", None), (904, None, "no title", None, None, None, None, "t", None, None, None)]
    df = spark.createDataFrame([*known, known[3], *unknown], PASSENGER)
    rows = {r["PassengerId"]: r for r in age_estimates(df).collect()}
    assert {i for i, r in rows.items() if r["holdout"]} == {r[0] for r in known if r[0] % 5 == 0} and len(rows) == 61 + 4
    train = [r[4] for r in known if r[0] % 5]
    middle = int(statistics.median_low(train)) + 0.5
    assert [rows[i]["estimated_age"] for i in (901, 902, 903, 904)] == [4.5, 33.5, middle, middle]
    changed = df.selectExpr("PassengerId", *[c.split()[0] for c in PASSENGER.split(", ")[1:4]], "if(PassengerId % 5 = 0, 500.0, Age) AS Age", "SibSp", "Parch", "Ticket", "Fare", "Cabin", "Embarked")
    assert {r["PassengerId"]: r["estimated_age"] for r in age_estimates(changed).collect()} == {i: r["estimated_age"] for i, r in rows.items()}
    errors = age_errors(age_estimates(df)).first()
    assert errors["error"] < 0.5 * errors["median_error"] and errors["n_holdout"] == 61
    assert age_estimates(df.where("Age IS NULL")).where("estimated_age IS NULL").count() == 0


def test_numbers_that_producers_skipped(spark):
    values = ["value-0", "value-3", "value-3", "value-03", "value-4\n", "xvalue-1", None, "value-99999999999999999999", "value-5"]
    rows = [(0, i, v) for i, v in enumerate(values)] + [(0, 8, "value-5"), (1, 0, "none")]
    found = producer_losses(spark.createDataFrame(rows, "partition int, offset long, value string")).collect()
    assert [tuple(r) for r in found] == [(0, 5, 3, 3, 1)]
