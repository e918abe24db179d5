"""Waits for the next order, worked out by hand."""

from __future__ import annotations

import datetime as dt

from tillroll.operators.customers import reorder_survival_curve


def test_open_and_ended_waits(spark):
    """Six customers wait 5, 5, 10 days and, still open on the last day, 5, 8 and 20 days."""
    end = dt.date(2010, 3, 31)
    before = lambda n: end - dt.timedelta(days=n)
    rows = [
        ("a", before(30)), ("a", before(30)), ("a", before(25)), ("a", before(1)),
        ("b", before(9)), ("b", before(4)),
        ("c", before(20)), ("c", before(10)),
        ("d", before(5)), ("e", before(8)), ("f", before(20)), ("f", None),
        ("f", end + dt.timedelta(days=3)), ("g", end + dt.timedelta(days=1)),
    ]
    found = [tuple(r) for r in reorder_survival_curve(spark.createDataFrame(rows, "customer_id string, invoice_date date"), end).orderBy("days").collect()]
    # After 5 days all six were at risk and two reordered; after 10 days only c and f were left.
    assert [r[:3] for r in found] == [(5, 6, 2), (10, 2, 1)]
    assert [round(r[3], 9) for r in found] == [round(4 / 6, 9), round(4 / 6 / 2, 9)]
    assert reorder_survival_curve(spark.createDataFrame([], "customer_id string, invoice_date date")).collect() == []
