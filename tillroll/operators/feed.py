"""Batch reports on the order-line feed: late arrivals, what they add to past months, and redeliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import month_start
from tillroll.functions.exact import pct
from tillroll.plans.merge import distinct_events

_MICROS_PER_HOUR = 3_600_000_000


def late_event_report(events: DataFrame, threshold_hours: int = 24) -> DataFrame:
    """Events first delivered more than ``threshold_hours`` after their order time, with the delay."""
    firsts = distinct_events(events)
    delay_us = F.timestamp_diff("MICROSECOND", F.col("invoicedate"), F.col("first_arrived_at"))
    return firsts.filter(
        F.col("invoicedate").isNotNull() & (delay_us > F.lit(threshold_hours * _MICROS_PER_HOUR))
    ).select(
        "event_id",
        "invoice",
        "invoicedate",
        "first_arrived_at",
        (delay_us.cast("double") / F.lit(float(_MICROS_PER_HOUR))).alias("delay_hours"),
    )


def event_redelivery_report(events: DataFrame) -> DataFrame:
    """Per arrival day: deliveries, distinct events, and deliveries that repeat an earlier one.

    An event delivered k times has k - 1 repeats: all but one delivery with its
    smallest arrival time. Deliveries are counted per (event, day) first, so
    the event-level join carries one row per event and day.
    """
    per_day = events.groupBy("event_id", F.to_date("arrived_at").alias("arrival_date")).agg(
        F.count(F.lit(1)).alias("n")
    )
    first_day = events.groupBy("event_id").agg(F.to_date(F.min("arrived_at")).alias("first_day"))
    joined = per_day.join(first_day, "event_id")
    repeats = F.col("n") - F.when(F.col("arrival_date") == F.col("first_day"), F.lit(1)).otherwise(F.lit(0))
    return joined.groupBy("arrival_date").agg(
        F.sum("n").cast("bigint").alias("deliveries"),
        F.count(F.lit(1)).alias("events"),
        F.sum(repeats).cast("bigint").alias("repeat_deliveries"),
    )


def late_revenue_by_month(purchases: DataFrame) -> DataFrame:
    """How each order month's revenue became known: per months between order and arrival, and in total up to then.

    ``purchases`` are feed purchases, one row per event with its first arrival.
    """
    month_no = lambda c: F.year(c) * 12 + F.month(c)
    parts = (
        purchases.filter(F.col("invoicedate").isNotNull())
        .groupBy(month_start(F.col("invoicedate")).alias("order_month"), (month_no("first_arrived_at") - month_no("invoicedate")).cast("int").alias("months_later"))
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("revenue").cast("decimal(28,2)").alias("revenue"))
    )
    month = Window.partitionBy("order_month")
    so_far = month.orderBy("months_later").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = F.sum("revenue").over(so_far).cast("decimal(28,2)")
    sums = parts.withColumn("known_revenue", known).withColumn("total", F.sum("revenue").over(month).cast("decimal(28,2)"))
    return sums.withColumn("known_pct", pct(F.col("known_revenue"), F.col("total"), places=2, part_scale=2, whole_scale=2)).drop("total")
