"""Segments at the time of sale: whatever is bought later has no part in them."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from tillroll.operators import customers, history, rfm, staging, star
from tillroll.schemas import RAW_SCHEMA

DATES = customers.month_end_dates(dt.date(2010, 1, 31), dt.date(2010, 4, 30))


def _lines(seed, n, first, last, big=0):
    """Made-up order lines between two days; ``big`` lines of one large account among them."""
    rnd = random.Random(seed)
    days = (last - first).days
    rows = []
    for i in range(n):
        who = "big" if i < big else f"c{rnd.randrange(12)}"
        when = dt.datetime.combine(first + dt.timedelta(days=rnd.randint(0, days)), dt.time(10, 30)) if rnd.random() > 0.03 else None
        rows.append((f"i{seed}-{rnd.randrange(n)}", f"p{i % 5}", "MUG", rnd.randint(1, 9), when, Decimal(rnd.randint(1, 900)) / 100, who, "France"))
    return rows


def _sales(spark, rows, dates=DATES):
    purchases = staging.stg_purchases(staging.stg_transactions(spark.createDataFrame(rows, RAW_SCHEMA), []))
    periods = history.segment_periods(rfm.snapshot_dim_customers(purchases, dates), rfm.dim_customer(purchases), dates)
    return star.fact_sales(purchases), periods, history.sales_with_segment_at_sale(star.fact_sales(purchases), periods, dates)


def test_later_purchases_change_no_past_segment(spark):
    early = _lines(1, 200, dt.date(2010, 1, 1), dt.date(2010, 3, 10), big=60)
    late = _lines(2, 150, dt.date(2010, 3, 11), dt.date(2010, 5, 20), big=60)
    fact, _, before = _sales(spark, early)
    _, _, after = _sales(spark, early + late)
    row = lambda r: (r.invoice_id, r.customer_id, r.stock_code, str(r.date_key), r.quantity, r.line_revenue, str(r.snapshot_date), str(r.segment_at_sale))
    known = sorted(row(r) for r in before.collect())
    assert known == sorted(row(r) for r in after.collect() if r.invoice_id.startswith("i1-"))
    assert len(known) == fact.count() == 200
    assert sum(r[5] for r in known) == sum(r.line_revenue for r in fact.collect())


def test_sales_on_and_around_a_snapshot(spark):
    """A snapshot holds from the day after it; a customer new to it has no segment yet."""
    at = lambda day: dt.datetime(2010, *day, 9, 0)
    rows = [(f"i{n}", "p", "MUG", 1, at(day), Decimal("2.00"), who, None) for n, (who, day) in enumerate([("a", (1, 31)), ("a", (2, 1)), ("a", (2, 28)), ("b", (2, 28)), ("b", (3, 1)), ("b", (6, 1))])]
    rows.append(("i6", "p", "MUG", 1, None, Decimal("2.00"), "a", None))
    _, periods, sales = _sales(spark, rows)
    found = {r.invoice_id: (r.snapshot_date, r.segment_at_sale is not None) for r in sales.collect()}
    jan, feb, apr = (dt.date(2010, *day) for day in ((1, 31), (2, 28), (4, 30)))
    assert found == {"i0": (None, False), "i1": (jan, True), "i2": (jan, True), "i3": (jan, False), "i4": (feb, True), "i5": (apr, True), "i6": (None, False)}
    spans = [(r.valid_from, r.valid_to) for r in periods.filter("customer_id = 'a'").orderBy("snapshot_date").collect()]
    assert spans[0] == (None, jan) and spans[1] == (dt.date(2010, 2, 1), feb) and spans[-1] == (dt.date(2010, 5, 1), None)


def test_a_large_account_is_spread_over_the_snapshots(spark):
    _, periods, sales = _sales(spark, _lines(3, 400, dt.date(2010, 1, 1), dt.date(2010, 5, 20), big=300))
    keys = sales.filter("customer_id = 'big'").groupBy("snapshot_date").count().collect()
    assert len(keys) == len(DATES) + 1 and max(r["count"] for r in keys) < 150
    assert "sold_in" in sales._jdf.queryExecution().optimizedPlan().toString()
