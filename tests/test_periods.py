"""Distinct customers from daily summaries against exact counts."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from tillroll import jobs
from tillroll.operators import periods

START = dt.date(2009, 12, 1)


def _exact(bought, first, last):
    length = (last - first).days + 1
    between = lambda a, b: {c for day, customers in bought.items() if a <= day <= b for c in customers}
    now, before = between(first, last), between(first - dt.timedelta(days=length), first - dt.timedelta(days=1))
    return len(now), len(now & before), len(now | before)


def _check(found, bought):
    for r in found:
        customers, returning, together = _exact(bought, r.first_date, r.last_date)
        assert abs(r.customers_est - customers) <= max(1, 0.05 * customers), r
        assert abs(r.returning_est - returning) <= max(1, 0.05 * together), r


def test_random_periods_of_many_customers(spark):
    """Far more customers than a summary keeps; periods between any two days, also long before 1970."""
    for start in (START, dt.date(1969, 11, 1)):
        lines = spark.range(400_000).select(
            F.pmod(F.xxhash64("id"), F.lit(90_000)).cast("string").alias("customer_id"),
            F.date_add(F.lit(start), F.pmod(F.xxhash64("id", F.lit(1)), F.lit(200)).cast("int")).alias("invoice_date"),
        )
        lines = lines.unionByName(spark.createDataFrame([("x", None)], lines.schema))
        bought = {r.invoice_date: set(r.who) for r in lines.filter("invoice_date IS NOT NULL").groupBy("invoice_date").agg(F.collect_set("customer_id").alias("who")).collect()}
        rnd = random.Random(1)
        asked = []
        for _ in range(20):
            a, b = sorted((rnd.randrange(-30, 240), rnd.randrange(-30, 240)))
            asked.append((start + dt.timedelta(days=a), start + dt.timedelta(days=b)))
        days = periods.daily_buyers(lines)
        assert days.agg(F.max(F.length("buyers"))).first()[0] < 140_000
        found = periods.distinct_customers(days, spark.createDataFrame(asked, "first_date date, last_date date")).collect()
        assert len(found) == len(set(asked))
        _check(found, bought)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_weekly_periods_of_the_shop(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    found = jobs.distinct_customers_any_period(spark, data_dir)
    assert "order_lines" not in found._jdf.queryExecution().executedPlan().toString()
    purchases = jobs.stg_purchases(spark, data_dir).filter("invoice_date IS NOT NULL")
    bought = {r.invoice_date: set(r.who) for r in purchases.groupBy("invoice_date").agg(F.collect_set("customer_id").alias("who")).collect()}
    rows = found.collect()
    assert len(rows) == 105 * 4 == len({(r.first_date, r.last_date) for r in rows})
    _check(rows, bought)
