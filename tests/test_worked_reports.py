"""Report results worked out by hand from nine order lines and five feed deliveries (made up for the test)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tillroll.operators import baskets, customers, feed, products, staging, star, trends
from tillroll.schemas import LINE_EVENT_SCHEMA, RAW_SCHEMA

DAY = dt.date
TIME = dt.datetime


def _line(invoice, code, quantity, at, price, customer, country):
    return (invoice, code, f"ITEM {code}", quantity, at, Decimal(price), customer, country)


LINES = [
    _line("1001", "A1", 2, TIME(2011, 1, 5, 10, 15), "1.00", "c1", "France"),
    _line("1001", "A1", 2, TIME(2011, 1, 5, 10, 15), "1.00", "c1", "France"),
    _line("1001", "B1", 1, TIME(2011, 1, 5, 10, 15), "5.00", "c1", "France"),
    _line("1002", "A1", 1, TIME(2011, 1, 20, 23, 30), "1.00", "c2", "Spain"),
    _line("1003", "A1", 3, TIME(2011, 2, 10, 9, 0), "1.00", "c1", "France"),
    _line("1004", "B1", 2, TIME(2011, 2, 11, 10, 0), "5.00", "c3", "Spain"),
    _line("1005", "A1", 1, TIME(2011, 3, 1, 9, 30), "2.00", "c1", "France"),
    _line("C1006", "A1", -1, TIME(2011, 3, 2, 9, 0), "1.00", "c1", "France"),
    _line("C1007", "B1", -2, TIME(2011, 3, 2, 9, 0), "5.00", "c4", "Spain"),
]
JAN, FEB, MAR = DAY(2011, 1, 1), DAY(2011, 2, 1), DAY(2011, 3, 1)

OF_PURCHASES = {
    "order gaps": (customers.customer_order_gaps, [("c1", 3, 27.5, 36, 55)]),
    "new and returning": (
        customers.new_vs_returning_monthly,
        [(JAN, 2, 0, 10, 0), (FEB, 1, 1, 10, 3), (MAR, 0, 1, 0, 2)],
    ),
    "cohorts": (
        customers.customer_cohort_retention,
        [(JAN, 0, 2, 2, 10, 100), (JAN, 1, 2, 1, 3, 50), (JAN, 2, 2, 1, 2, 50), (FEB, 0, 1, 1, 10, 100)],
    ),
    "first orders": (customers.first_purchase_products, [("A1", 2, 5, 5), ("B1", 2, 3, 15)]),
    "bought again": (products.repeat_purchase_rate_by_product, [("A1", 2, 1, 50), ("B1", 2, 0, 0)]),
    "selling life": (
        products.product_lifecycle,
        [("A1", DAY(2011, 1, 5), DAY(2011, 3, 1), 3, JAN, 5), ("B1", DAY(2011, 1, 5), DAY(2011, 2, 11), 2, FEB, 10)],
    ),
    "best sellers": (
        products.top_products_by_country,
        [("France", 1, "A1", 9, 8), ("France", 2, "B1", 5, 1), ("Spain", 1, "B1", 10, 2), ("Spain", 2, "A1", 1, 1)],
    ),
    "basket sizes": (
        baskets.basket_size_monthly,
        [(JAN, 2, 2.0, 3.0, 5.0, 9), (FEB, 2, 1.0, 2.5, 6.5, 10), (MAR, 1, 1.0, 1.0, 2.0, 2)],
    ),
    "pairs": (lambda p: baskets.basket_pair_counts(p, min_invoices=1), [("A1", "B1", 1)]),
    # A1 is in four of five baskets, B1 in two; A1 -> B1 has a confidence of only 0.25.
    "rules": (lambda p: baskets.association_rules(p, min_invoices=1), [("B1", "A1", 1, 0.2, 0.5, 0.625)]),
    "weekdays": (
        trends.weekday_hour_revenue,
        [(3, 10, 3, 1, 9, 36), (4, 23, 1, 1, 1, 4), (4, 9, 1, 1, 3, 12), (5, 10, 1, 1, 10, 40), (2, 9, 1, 1, 2, 8)],
    ),
}


@pytest.fixture(scope="module")
def stg(spark):
    return staging.stg_transactions(spark.createDataFrame(LINES, RAW_SCHEMA))


@pytest.mark.parametrize("name", sorted(OF_PURCHASES))
def test_purchase_reports(stg, name):
    report, expected = OF_PURCHASES[name]
    assert sorted(tuple(r) for r in report(staging.stg_purchases(stg)).collect()) == sorted(expected)


def test_returns_are_netted_per_customer(stg):
    expected = [("c1", 14, -1, 13, 1), ("c2", 1, 0, 1, 0), ("c3", 10, 0, 10, 0), ("c4", 0, -10, -10, 1)]
    assert sorted(tuple(r) for r in customers.net_revenue_by_customer(stg).collect()) == expected


def test_return_rates(stg):
    expected = [("A1", 9, 1, 1, Decimal("11.1")), ("B1", 3, 2, 1, Decimal("66.7"))]
    assert sorted(tuple(r) for r in products.return_rate_by_product(stg).collect()) == expected


@pytest.fixture(params=["UTC", "America/New_York"])
def zone(spark, request):
    """Session time zones without and with a clock change on 2011-03-13."""
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", before)


def _event(number, arrived, ordered):
    return (number, arrived, *_line("1001", "A1", 1, ordered, "1.00", "c1", "France"))


def test_feed_reports(spark, zone):
    noon = TIME(2011, 3, 12, 12, 0)
    deliveries = [
        _event(1, TIME(2011, 3, 13, 12, 30), noon),
        _event(1, TIME(2011, 3, 14, 8, 0), noon),
        _event(1, TIME(2011, 3, 14, 8, 0), noon),
        _event(2, TIME(2011, 3, 13, 12, 0), noon),
        _event(3, TIME(2011, 3, 14, 9, 0), None),
    ]
    events = spark.createDataFrame(deliveries, LINE_EVENT_SCHEMA)
    late = [tuple(r) for r in feed.late_event_report(events).collect()]
    assert late == [(1, "1001", noon, TIME(2011, 3, 13, 12, 30), 24.5)]
    days = sorted(tuple(r) for r in feed.event_redelivery_report(events).collect())
    assert days == [(DAY(2011, 3, 13), 2, 2, 0), (DAY(2011, 3, 14), 3, 2, 2)]


def test_calendar_attributes(spark):
    row = star.dim_date(spark).filter("date_key = DATE'2010-01-03'").first().asDict()
    assert (row["day_name"], row["day_of_week"], row["week_of_year"], row["year"], row["is_weekend"]) == ("Sun", 0, 53, 2010, True)
