"""Tables are dealt to as many tasks as their rows need."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

from pyspark.sql import functions as F

from tillroll.operators.baskets import association_rules, basket_pair_counts
from tillroll.operators.history import sales_with_segment_at_sale
from tillroll.operators.partitions import dealt
from tillroll.operators.quality import duplicate_line_report
from tillroll.schemas import RAW_COLUMNS

MANY = 9_500_000  # needs ten parts, baskets 38; the session's usual number is eight


def _plan(df):
    with contextlib.redirect_stdout(io.StringIO()) as said:
        df.explain()
    return said.getvalue()


def test_more_rows_get_more_parts(spark):
    rows = spark.range(10)
    assert dealt(rows, "id", rows_per_task=1).rdd.getNumPartitions() == 10
    assert sorted(r.id for r in dealt(rows, "id", rows_per_task=1).collect()) == list(range(10))
    assert ", 8)" in _plan(dealt(rows, "id"))


def test_copies_are_counted_in_enough_parts(spark):
    raw = spark.range(MANY).select(*[F.col("id").cast("string").alias(c) for c in RAW_COLUMNS])
    assert ", 10)" in _plan(duplicate_line_report(raw))


def test_baskets_are_dealt_to_enough_parts(spark):
    lines = spark.range(MANY).select(F.col("id").cast("string").alias("invoice_id"), F.lit("mug").alias("stock_code"))
    assert ", 38)" in _plan(basket_pair_counts(lines))
    assert ", 38)" in _plan(association_rules(lines))


def test_sales_are_joined_with_segments_in_enough_parts(spark):
    text = [F.col("id").cast("string").alias(c) for c in ("invoice_id", "customer_id", "stock_code")]
    day = F.date_add(F.lit(dt.date(2011, 1, 1)), F.col("id").cast("int") % 300)
    sold = spark.range(MANY).select(*text, day.alias("date_key"), F.col("id").alias("quantity"), F.col("id").alias("line_revenue"))
    periods = spark.createDataFrame([], "customer_id string, snapshot_date date, segment_label string, segment_now string")
    plan = _plan(sales_with_segment_at_sale(sold, periods, [dt.date(2011, 4, 30)]))
    # The join keeps these parts.
    assert plan.count(", 10)") == plan.count("Exchange hashpartitioning") == 2
