"""Result computations of the live-feed views, as plain DataFrame functions.

Each takes de-duplicated feed rows (one per event id) and returns result rows
with a ``part`` column: the partition of the result table the row lives in.
The streaming runner recomputes only partitions a micro-batch touched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import clock_seconds, hour_start
from tillroll.operators import staging
from tillroll.operators.ranking import top_k_per_group

CUSTOMER_BUCKETS = 64


def feed_purchases(events: DataFrame, codes: list[str]) -> DataFrame:
    """Feed rows that pass the cleaning rules and are ordinary sales, with their revenue."""
    ok = events.filter(staging.validity_rule(codes))
    ok = ok.filter(~F.coalesce(F.col("invoice").startswith("C"), F.lit(False)) & F.coalesce(F.col("quantity") > 0, F.lit(False)))
    return ok.withColumn(
        "revenue", F.round(F.col("quantity").cast("decimal(20,0)") * F.col("price"), 2).cast("decimal(18,2)")
    )


def customer_bucket(col: Column) -> Column:
    """Stable bucket of a customer id, used to partition per-customer state."""
    return F.pmod(F.xxhash64(col), F.lit(CUSTOMER_BUCKETS)).cast("int")


def hourly_revenue(purchases: DataFrame) -> DataFrame:
    """Lines, orders, customers and revenue per order hour; partitioned by order date."""
    dated = purchases.filter(F.col("invoicedate").isNotNull())
    start = hour_start(F.col("invoicedate"))
    agg = dated.groupBy(start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("invoice").alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
    )
    return agg.select(
        "window_start",
        (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
        "lines",
        "orders",
        "customers",
        "revenue",
        F.to_date("window_start").alias("part"),
    )


def sliding_revenue(purchases: DataFrame, hours: int = 24) -> DataFrame:
    """Lines and revenue of every window [s, s + ``hours``) for whole hours s; partitioned by window date.

    Purchases are summed per hour first; each hour then feeds the ``hours``
    windows that contain it (a bounded explode, no join).
    """
    hourly = (
        purchases.filter(F.col("invoicedate").isNotNull())
        .groupBy(hour_start(F.col("invoicedate")).alias("h"))
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("revenue").alias("revenue"))
    )
    offsets = F.sequence(F.lit(0), F.lit(hours - 1))
    spread = hourly.select(
        F.explode(F.transform(offsets, lambda k: F.col("h") - F.make_dt_interval(hours=k))).alias("window_start"),
        "lines",
        "revenue",
    ).withColumn("window_start", F.col("window_start").cast("timestamp_ntz"))
    agg = spread.groupBy("window_start").agg(
        F.sum("lines").cast("bigint").alias("lines"), F.sum("revenue").cast("decimal(28,2)").alias("revenue")
    )
    return agg.select(
        "window_start",
        (F.col("window_start") + F.make_dt_interval(hours=F.lit(hours))).cast("timestamp_ntz").alias("window_end"),
        "lines",
        "revenue",
        F.to_date("window_start").alias("part"),
    )


def customer_sessions(purchases: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Shopping sessions per customer: a gap over ``gap_minutes`` starts a new one.

    Purchases are first summed per (customer, slot of ``gap_minutes``); two purchases in
    one slot are always in one session, so the ordered window runs over slots,
    which are bounded by the calendar, not by how much a customer buys.
    """
    dated = purchases.filter(F.col("invoicedate").isNotNull())
    slotted = dated.withColumn("slot", F.floor(clock_seconds(F.col("invoicedate")) / F.lit(gap_minutes * 60)))
    slots = slotted.groupBy("customer_id", "slot").agg(
        F.min("invoicedate").alias("first_ts"),
        F.max("invoicedate").alias("last_ts"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("revenue").alias("revenue"),
    )
    w = Window.partitionBy("customer_id").orderBy("slot")
    gap = F.col("first_ts") - F.lag("last_ts").over(w)
    starts = slots.withColumn("new", F.when(gap <= F.make_dt_interval(mins=F.lit(gap_minutes)), F.lit(0)).otherwise(F.lit(1)))
    numbered = starts.withColumn("session", F.sum("new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    sessions = numbered.groupBy("customer_id", "session").agg(
        F.min("first_ts").alias("session_start"),
        F.max("last_ts").alias("session_end"),
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
    )
    slot_map = numbered.select("customer_id", "slot", "session")
    orders = (
        slotted.filter(F.col("invoice").isNotNull())
        .select("customer_id", "slot", "invoice")
        .distinct()
        .join(slot_map, ["customer_id", "slot"])
        .groupBy("customer_id", "session")
        .agg(F.count_distinct("invoice").alias("orders"))
    )
    return sessions.join(orders, ["customer_id", "session"], "left").select(
        "customer_id",
        "session_start",
        "session_end",
        "lines",
        F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders"),
        "revenue",
        customer_bucket(F.col("customer_id")).alias("part"),
    )


def running_customer_totals(purchases: DataFrame) -> DataFrame:
    """Per customer: lines, orders, units, revenue, last order time and last arrival; partitioned by bucket."""
    agg = purchases.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("invoice").alias("orders"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
        F.max("invoicedate").alias("last_purchase_ts"),
        F.max("first_arrived_at").alias("last_arrived_at"),
    )
    return agg.withColumn("part", customer_bucket(F.col("customer_id")))


def top_products_daily(purchases: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` products with most revenue per order day; partitioned by that day."""
    per = (
        purchases.filter(F.col("invoicedate").isNotNull())
        .groupBy(F.to_date("invoicedate").alias("order_date"), "stockcode")
        .agg(F.sum("revenue").cast("decimal(28,2)").alias("revenue"), F.sum("quantity").cast("bigint").alias("units"))
    )
    top = top_k_per_group(per, ["order_date"], [F.col("revenue").desc(), F.col("stockcode").asc()], k, "product_rank")
    return top.select("order_date", "product_rank", "stockcode", "revenue", "units", F.col("order_date").alias("part"))


def quality_monitor(events: DataFrame, codes: list[str]) -> DataFrame:
    """Per arrival hour: events and the events failing each cleaning rule; partitioned by arrival date."""
    blank_customer = F.coalesce(F.trim(F.col("customer_id")) == "", F.lit(True))
    bad_price = F.coalesce(F.col("price") <= 0, F.lit(True))
    missing_description = F.coalesce(F.trim(F.col("description")) == "", F.lit(True))
    excluded = F.col("stockcode").isNull() | F.col("stockcode").isin(*codes)
    cancellation = F.coalesce(F.col("invoice").startswith("C"), F.lit(False))

    def n(cond):
        return F.count(F.when(cond, F.lit(1)))

    agg = events.groupBy(hour_start(F.col("first_arrived_at")).alias("arrival_hour")).agg(
        F.count(F.lit(1)).alias("events"),
        n(blank_customer).alias("missing_customer"),
        n(bad_price).alias("bad_price"),
        n(missing_description).alias("missing_description"),
        n(excluded).alias("excluded_code"),
        n(cancellation).alias("cancellations"),
    )
    return agg.withColumn("part", F.to_date("arrival_hour"))
