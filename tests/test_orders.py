"""Reports whose row order is part of the result."""

from __future__ import annotations

from tidewater.plans import passenger_reports as PR
from tidewater.plans import staff_jobs as SJ


def _code_points(s):
    return [ord(c) for c in s]


def test_family_members_highest_id_first_then_name(spark, odd):
    rows = PR.family_members(spark, odd).collect()
    keys = [(-r.family_id, r.Name is None, _code_points(r.Name or "")) for r in rows]
    assert keys == sorted(keys)


def test_fare_order_and_top_rows(spark, odd):
    rows = PR.fare_order(spark, odd).collect()
    keys = [(r.Fare is None, -(r.Fare or 0.0), r.PassengerId) for r in rows]
    assert keys == sorted(keys)
    top = PR.top_rows(spark, odd).collect()
    assert top == rows[:1000]


def test_names_in_code_point_order(spark, odd):
    names = [r.Name for r in PR.sorted_names(spark, odd).collect()]
    assert [_code_points(n) for n in names] == sorted(_code_points(n) for n in names)
    staff = [r.name for r in SJ.staff_names_job(spark, odd).collect()]
    assert [_code_points(n) for n in staff] == sorted(_code_points(n) for n in staff)
