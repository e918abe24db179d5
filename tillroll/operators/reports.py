"""Reports over the customer dimension and the sales fact.

Reports keyed by segment or country aggregate to a handful of rows before any
window; windows without a partition only ever see those few rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.exact import pct, round_ratio


def segment_breakdown(dim_customer: DataFrame) -> DataFrame:
    """Customers and revenue per segment, largest revenue first."""
    agg = dim_customer.groupBy("segment_label").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("total_revenue").alias("revenue"),
    )
    return agg.select(
        "segment_label",
        "customers",
        F.round(F.col("revenue"), 0).cast("decimal(28,0)").alias("segment_revenue"),
        round_ratio(F.col("revenue"), F.col("customers"), 0).alias("avg_customer_value"),
    ).orderBy(F.desc("segment_revenue"), F.asc("segment_label"))


def export_customers(dim_customer: DataFrame) -> DataFrame:
    """All customer columns, largest revenue first (ties by customer id)."""
    return dim_customer.orderBy(F.desc("total_revenue"), F.asc("customer_id"))


def export_segment_summary(dim_customer: DataFrame) -> DataFrame:
    """Segment summary for the Pareto chart: counts, revenue and rounded means."""
    agg = dim_customer.groupBy("segment_label").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.sum("total_revenue").alias("revenue"),
        F.sum("total_orders").alias("orders"),
        F.sum("recency_days").alias("recency_sum"),
        F.count("recency_days").alias("recency_count"),
    )
    return agg.select(
        "segment_label",
        "customer_count",
        F.round(F.col("revenue"), 0).cast("decimal(28,0)").alias("total_revenue"),
        round_ratio(F.col("revenue"), F.col("customer_count"), 0).alias("avg_customer_value"),
        round_ratio(F.col("orders"), F.col("customer_count"), 1, precision=20, num_scale=0).alias(
            "avg_orders_per_customer"
        ),
        round_ratio(F.col("recency_sum"), F.col("recency_count"), 0, precision=20, num_scale=0).alias(
            "avg_recency_days"
        ),
    ).orderBy(F.desc("total_revenue"), F.asc("segment_label"))


def export_sales(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Every sale with its customer's current segment and scores (left join on customer id).

    Customers grow with the data, so the join is left to the planner: a
    sort-merge join whose skewed partitions (one very large account) adaptive
    execution splits, or a broadcast when the runtime size is small.
    """
    seg = dim_customer.select("customer_id", "segment_label", "r_score", "f_score", "m_score")
    return fact.join(seg, "customer_id", "left").select(
        "invoice_id",
        "customer_id",
        "stock_code",
        F.col("date_key").alias("invoice_date"),
        "quantity",
        "unit_price",
        "line_revenue",
        "country",
        "segment_label",
        "r_score",
        "f_score",
        "m_score",
    )


def segment_pareto(dim_customer: DataFrame) -> DataFrame:
    """Each segment's share of customers and revenue, and the running revenue share."""
    agg = dim_customer.groupBy("segment_label").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("total_revenue").cast("decimal(28,2)").alias("revenue"),
    )
    everything = Window.partitionBy()
    running = Window.orderBy(F.desc("revenue"), F.asc("segment_label")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    with_totals = agg.select(
        "*",
        F.sum("customers").over(everything).alias("_all_customers"),
        F.sum("revenue").over(everything).alias("_all_revenue"),
        F.sum("revenue").over(running).alias("_cum_revenue"),
    )
    return with_totals.select(
        "segment_label",
        "customers",
        "revenue",
        pct(F.col("customers"), F.col("_all_customers")).alias("pct_customers"),
        pct(F.col("revenue"), F.col("_all_revenue"), part_scale=2, whole_scale=2).alias("pct_revenue"),
        pct(F.col("_cum_revenue"), F.col("_all_revenue"), part_scale=2, whole_scale=2).alias("cum_pct_revenue"),
    ).orderBy(F.desc("revenue"), F.asc("segment_label"))


def country_summary(dim_customer: DataFrame) -> DataFrame:
    """Customers, revenue, revenue share and mean customer value per primary country."""
    agg = dim_customer.groupBy("primary_country").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("total_revenue").cast("decimal(28,2)").alias("revenue"),
    )
    total = F.sum("revenue").over(Window.partitionBy())
    return agg.select(
        "primary_country",
        "customers",
        "revenue",
        pct(F.col("revenue"), total, part_scale=2, whole_scale=2).alias("pct_revenue"),
        round_ratio(F.col("revenue"), F.col("customers"), 0).alias("avg_customer_value"),
    )


def segment_monthly_revenue(fact: DataFrame, dim_customer: DataFrame, calendar: DataFrame) -> DataFrame:
    """Revenue, orders and customers per calendar month and current segment.

    Sales are summed per (customer, invoice, day) before any join. The calendar
    is a bounded dimension (one row a day), broadcast to them.
    """
    orders = fact.groupBy("customer_id", "invoice_id", "date_key").agg(F.sum("line_revenue").alias("revenue"))
    return (
        orders.join(F.broadcast(calendar.select("date_key", "year", "month")), "date_key")
        .join(dim_customer.select("customer_id", "segment_label"), "customer_id", "left")
        .groupBy("year", "month", "segment_label")
        .agg(
            F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
            F.count_distinct("invoice_id").alias("orders"),
            F.count_distinct("customer_id").alias("customers"),
        )
    )


def returns_summary(returns: DataFrame) -> DataFrame:
    """Lines, invoices, signed units and value per kind of return."""
    return returns.groupBy("is_cancellation", "is_return").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("invoice_id").alias("invoices"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("line_revenue").cast("decimal(28,2)").alias("value"),
    )
