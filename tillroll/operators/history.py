"""Customers' segments over time: what held when, and how it changed.

A snapshot's segments hold from the day after it up to and including the day of the next
snapshot. A sale's day therefore names one snapshot, and (customer, snapshot) is an ordinary
join key. It also spreads a very large account over as many keys as there are snapshots.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import date_lit
from tillroll.functions.exact import pct
from tillroll.operators.partitions import dealt

SCORES = ("r", "f", "m")


def latest_before(day: Column, dates: Sequence[dt.date]) -> Column:
    """The latest of ``dates`` before ``day``; NULL if there is none."""
    none = F.lit(None).cast("date")
    return F.greatest(none, none, *[F.when(day > date_lit(d), date_lit(d)) for d in dates])


def segment_periods(snapshots: DataFrame, dim_customer: DataFrame, dates: Sequence[dt.date]) -> DataFrame:
    """The segment dimension with validity: one row per customer and snapshot, and one before all snapshots.

    ``valid_from`` and ``valid_to`` are the first and last day on which the row holds (NULL:
    open). ``segment_label`` is NULL while a customer is in no snapshot; ``segment_now`` is
    the label in ``dim_customer``.
    """
    known = snapshots.groupBy("customer_id").agg(F.map_from_entries(F.collect_list(F.struct("snapshot_date", "segment_label"))).alias("labels"))
    ordered = sorted(set(dates))
    periods = [
        F.struct(
            F.lit(start).cast("date").alias("snapshot_date"),
            F.date_add(F.lit(start).cast("date"), 1).alias("valid_from"),
            F.lit(end).cast("date").alias("valid_to"),
        )
        for start, end in zip([None, *ordered], [*ordered, None])
    ]
    current = dim_customer.select("customer_id", F.col("segment_label").alias("segment_now"))
    return current.join(known, "customer_id", "left").select("customer_id", "segment_now", "labels", F.inline(F.array(*periods))).select(
        "customer_id", "snapshot_date", "valid_from", "valid_to", F.try_element_at("labels", F.col("snapshot_date")).alias("segment_label"), "segment_now"
    )


def sales_with_segment_at_sale(fact: DataFrame, periods: DataFrame, dates: Sequence[dt.date]) -> DataFrame:
    """Every sold line with the segment its customer held on that day, and the current one.

    A line's segment comes from the latest snapshot before its day, so that no purchase of that
    day or later has a part in it. It is NULL for undated lines and on first purchases.
    """
    before_all = F.lit("0001-01-01").cast("date")  # as a key, for the time before the first snapshot
    sold = fact.withColumn("sold_in", latest_before(F.col("date_key"), dates)).withColumn("period", F.coalesce("sold_in", before_all))
    held = periods.select(F.col("customer_id").alias("holder"), F.coalesce("snapshot_date", before_all).alias("held_in"), F.col("segment_label").alias("segment_at_sale"), "segment_now")
    same = (F.col("customer_id") == F.col("holder")) & (F.col("period") == F.col("held_in"))
    # The join may sort the lines of a task, so each gets a bounded number.
    return dealt(sold, "customer_id", "period").join(held, same, "left").select(
        "invoice_id",
        "customer_id",
        "stock_code",
        "date_key",
        "quantity",
        "line_revenue",
        F.col("sold_in").alias("snapshot_date"),
        "segment_at_sale",
        "segment_now",
    )


def customer_rfm_drift(snapshots: DataFrame, dates: Sequence[dt.date]) -> DataFrame:
    """Score and segment changes of customers from one snapshot to the next, where a score changed."""
    ordered = Window.partitionBy("customer_id").orderBy("snapshot_date")
    before = F.lag(F.struct("snapshot_date", "segment_label", *[f"{s}_score" for s in SCORES])).over(ordered)
    compared = snapshots.withColumn("before", before).filter(
        (F.col("before.snapshot_date") == latest_before(F.col("snapshot_date"), dates))
    )
    changes = {s: F.col(f"{s}_score") - F.col(f"before.{s}_score") for s in SCORES}
    changed = (changes["r"] != 0) | (changes["f"] != 0) | (changes["m"] != 0)
    return compared.filter(changed).select(
        "snapshot_date",
        "customer_id",
        *[f"{s}_score" for s in SCORES],
        *[changes[s].cast("int").alias(f"{s}_change") for s in SCORES],
        "segment_label",
        F.col("before.segment_label").alias("prev_segment_label"),
    )


def segment_backtest(snapshots: DataFrame, purchases: DataFrame, dates: Sequence[dt.date], days: int = 91) -> DataFrame:
    """What the customers of each snapshot's segments bought in the ``days`` after it.

    Purchases are first summed per customer and snapshot; a day counts for each of the few
    snapshots that it follows.
    """
    day = F.col("invoice_date")
    followed = F.filter(F.array(*[date_lit(d) for d in sorted(set(dates))]), lambda d: (day > d) & (day <= F.date_add(d, days)))
    daily = purchases.filter(day.isNotNull()).groupBy("customer_id", "invoice_date").agg(F.sum("line_revenue").alias("revenue"))
    later = daily.select("customer_id", F.explode(followed).alias("snapshot_date"), "revenue").groupBy("customer_id", "snapshot_date").agg(F.sum("revenue").alias("next_revenue"))
    held = snapshots.select("snapshot_date", "customer_id", "segment_label").join(later, ["customer_id", "snapshot_date"], "left")
    return (
        held.groupBy("snapshot_date", "segment_label")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.count("next_revenue").alias("returning_customers"),
            F.coalesce(F.sum("next_revenue"), F.lit(0)).cast("decimal(28,2)").alias("next_revenue"),
        )
        .select("snapshot_date", "segment_label", "customers", "returning_customers", pct(F.col("returning_customers"), F.col("customers")).alias("returning_pct"), "next_revenue")
    )
