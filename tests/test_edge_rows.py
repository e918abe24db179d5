"""Hand-worked results on twenty edge-case order lines (made up for the test)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tillroll.operators import profiling, rfm, staging, star
from tillroll.schemas import RAW_SCHEMA

D = dt.datetime
DEFAULT = dict(
    stockcode="A1",
    description="RED MUG",
    quantity=1,
    invoicedate=D(2011, 6, 1, 10, 0),
    price=Decimal("1.00"),
    customer_id="c1",
    country="France",
)


def _row(invoice, **over):
    values = {**DEFAULT, **over}
    return (
        invoice,
        values["stockcode"],
        values["description"],
        values["quantity"],
        values["invoicedate"],
        values["price"],
        values["customer_id"],
        values["country"],
    )


ROWS = [
    _row("1001", description=" RED MUG ", quantity=2, invoicedate=D(2011, 12, 4, 9, 30)),
    _row("1001", description=" RED MUG ", quantity=2, invoicedate=D(2011, 12, 4, 9, 30)),
    _row("1002", description="TEA MUG", invoicedate=D(2011, 12, 9, 12, 0), price=Decimal("1.01"), country="Spain"),
    _row("1003", invoicedate=D(2010, 1, 3, 10, 0), price=Decimal("1.01"), customer_id="c2", country="EIRE"),
    _row("C1004", quantity=-1),
    _row("C1005"),
    _row("1006", quantity=-3, customer_id="c9"),
    _row("1007", quantity=0),
    _row("1008", quantity=None),
    _row("1009", customer_id=None),
    _row("1010", customer_id=""),
    _row("1011", customer_id=" "),
    _row("1012", description=None, price=Decimal("0.00")),
    _row("1013", price=Decimal("-5.00")),
    _row("1014", price=None),
    _row("1015", description=" "),
    _row("1016", stockcode="POST"),
    _row("1017", stockcode=None),
    _row("c1018", stockcode="m", quantity=4, price=Decimal("2.50"), customer_id="c3"),
    _row(None, stockcode="B2", invoicedate=None, price=Decimal("5.00"), customer_id="c4", country=None),
]


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame(ROWS, RAW_SCHEMA)


def test_quality_profile(raw):
    row = profiling.raw_quality_profile(raw).first()
    assert tuple(row) == (20, 2, 2, 2, 1)


def test_layer_counts(raw):
    stg = staging.stg_transactions(raw)
    assert raw.count() == 20
    assert stg.count() == 11
    assert staging.stg_purchases(stg).count() == 6
    assert staging.stg_returns(stg).count() == 3


def test_staging_values(raw):
    stg = staging.stg_transactions(raw)
    first = stg.filter("invoice_id = '1001'").first()
    assert first.product_description == "RED MUG"
    assert first.invoice_dayofweek == 0  # 2011-12-04 is a Sunday
    assert first.is_guest_checkout is False
    nulls = stg.filter("invoice_id IS NULL").first()
    assert nulls.is_cancellation is False and nulls.invoice_date is None
    lower = stg.filter("invoice_id = 'c1018'").first()
    assert lower.is_cancellation is False and lower.stock_code == "m"


def test_purchase_summary(raw):
    row = staging.purchase_summary(staging.stg_purchases(staging.stg_transactions(raw))).first()
    assert tuple(row) == (4, 4, Decimal("21.02"), dt.date(2010, 1, 3), dt.date(2011, 12, 9))


def test_product_a1(raw):
    purchases = staging.stg_purchases(staging.stg_transactions(raw))
    row = star.dim_product(purchases).filter("stock_code = 'A1'").first()
    assert tuple(row)[1:] == ("TEA MUG", 3, 6, Decimal("6.02"), Decimal("1.01"))


def test_customer_dimension(raw):
    purchases = staging.stg_purchases(staging.stg_transactions(raw))
    dim = {r.customer_id: r for r in rfm.dim_customer(purchases).collect()}
    assert set(dim) == {"c1", "c2", "c3", "c4"}
    expect = {
        "c1": ("Spain", 2, 5, "5.01", "1.67", 0, 5, "443", "Potential Loyalists"),
        "c2": ("EIRE", 1, 1, "1.01", "1.01", 705, 0, "221", "Lost"),
        "c3": ("France", 1, 4, "10.00", "10.00", 191, 0, "334", "Potential Loyalists"),
        "c4": (None, 0, 1, "5.00", "5.00", None, None, "112", "Lost"),
    }
    for cid, (country, orders, units, revenue, mean, recency, tenure, code, segment) in expect.items():
        r = dim[cid]
        got = (
            r.primary_country,
            r.total_orders,
            r.total_units,
            str(r.total_revenue),
            str(r.avg_line_value),
            r.recency_days,
            r.tenure_days,
            r.rfm_code,
            r.segment_label,
        )
        assert got == (country, orders, units, revenue, mean, recency, tenure, code, segment)


def test_empty_input(spark):
    empty = spark.createDataFrame([], RAW_SCHEMA)
    row = profiling.raw_quality_profile(empty).first()
    assert row.total == 0 and row.missing_customer_id is None
    assert rfm.customer_aggregates(staging.stg_purchases(staging.stg_transactions(empty))).count() == 0
