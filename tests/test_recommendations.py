"""Recommendations on made-up baskets with a known co-purchase pattern."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tillroll.operators import baskets

SCHEMA = "customer_id string, invoice_id string, stock_code string, invoice_date date"


def test_partner_products_are_recommended_before_popular_ones(spark):
    # Products p<i> and q<i> sell together; eight others are in most baskets of other customers.
    day = dt.date(2011, 1, 1)
    rows = []
    for pair in range(6):
        for n in range(30):
            rows += [(f"c{pair}-{n}", f"i{pair}-{n}", code, day) for code in (f"p{pair}", f"q{pair}")]
    for n in range(60):
        rows += [(f"d{n}", f"j{n}", f"top{t}", day) for t in range(8)]
    newcomers = [(f"new{pair}", f"k{pair}", f"p{pair}", day) for pair in range(6)]
    purchases = spark.createDataFrame(rows + newcomers, SCHEMA)
    recs = baskets.next_basket_recommendation(purchases, k=3).filter(F.col("customer_id").startswith("new"))
    found = {(r.customer_id, r.stock_code) for r in recs.collect()}
    # The three most popular products are never the partner, so a popularity list finds none of the six.
    assert {(f"new{pair}", f"q{pair}") for pair in range(6)} <= found
