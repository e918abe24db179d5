"""Product reports: rankings, returns, repeat buying, lifecycles, prices, naming.

Products are a small, slowly growing set, so windows per product or per
(country, product) run over pre-aggregated rows, never over raw lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll import config
from tillroll.functions.calendar import date_lit, month_start
from tillroll.functions.exact import pct
from tillroll.operators.ranking import top_k_per_group
from tillroll.operators.staging import is_purchase, is_return_or_cancellation


def top_products_by_country(purchases: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with most revenue in each line country."""
    per = purchases.groupBy("country", "stock_code").agg(
        F.sum("line_revenue").cast("decimal(28,2)").alias("revenue"),
        F.sum("quantity").cast("bigint").alias("units"),
    )
    top = top_k_per_group(per, ["country"], [F.col("revenue").desc(), F.col("stock_code").asc()], k, "product_rank")
    return top.select("country", "product_rank", "stock_code", "revenue", "units")


def return_rate_by_product(stg: DataFrame) -> DataFrame:
    """Units returned against units sold per product, products with only returns included."""
    returned = is_return_or_cancellation()
    agg = stg.filter(is_purchase() | returned).groupBy("stock_code").agg(
        F.coalesce(F.sum(F.when(~returned, F.col("quantity"))), F.lit(0)).cast("bigint").alias("sold_units"),
        F.coalesce(F.sum(F.when(F.col("quantity") < 0, -F.col("quantity"))), F.lit(0)).cast("bigint").alias("returned_units"),
        F.count(F.when(returned, F.lit(1))).alias("return_lines"),
    )
    return agg.select(
        "stock_code",
        "sold_units",
        "returned_units",
        "return_lines",
        pct(F.col("returned_units"), F.col("sold_units"), precision=12).alias("return_rate_pct"),
    )


def repeat_purchase_rate_by_product(purchases: DataFrame) -> DataFrame:
    """Per product: buyers, buyers on two or more invoices, and their share."""
    per_buyer = (
        purchases.filter(F.col("invoice_id").isNotNull())
        .groupBy("stock_code", "customer_id", "invoice_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("stock_code", "customer_id")
        .agg(F.count(F.lit(1)).alias("invoices"))
    )
    agg = per_buyer.groupBy("stock_code").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count(F.when(F.col("invoices") >= 2, F.lit(1))).alias("repeat_buyers"),
    )
    return agg.select("stock_code", "buyers", "repeat_buyers", pct(F.col("repeat_buyers"), F.col("buyers")).alias("repeat_pct"))


def product_lifecycle(purchases: DataFrame) -> DataFrame:
    """First and last sale, active months, and the month of peak revenue per product."""
    monthly = (
        purchases.filter(F.col("invoice_date").isNotNull())
        .groupBy("stock_code", month_start(F.col("invoice_date")).alias("month"))
        .agg(
            F.min("invoice_date").alias("first_date"),
            F.max("invoice_date").alias("last_date"),
            F.sum("line_revenue").alias("revenue"),
        )
    )
    per = monthly.groupBy("stock_code").agg(
        F.min("first_date").alias("first_sale_date"),
        F.max("last_date").alias("last_sale_date"),
        F.count(F.lit(1)).alias("active_months"),
        # Greatest revenue, then the earliest month: the minimum of (-revenue, month).
        F.min(F.struct((-F.col("revenue")).alias("neg"), F.col("month"), F.col("revenue"))).alias("_peak"),
    )
    return per.select(
        "stock_code",
        "first_sale_date",
        "last_sale_date",
        F.col("active_months").cast("bigint").alias("active_months"),
        F.col("_peak.month").alias("peak_month"),
        F.col("_peak.revenue").cast("decimal(28,2)").alias("peak_revenue"),
    )


def slow_moving_products(
    purchases: DataFrame, as_of: dt.date = config.AS_OF, idle_days: int = 90
) -> DataFrame:
    """Products whose last sale up to ``as_of`` is more than ``idle_days`` before it."""
    ref = date_lit(as_of)
    per = (
        purchases.filter(F.col("invoice_date").isNotNull() & (F.col("invoice_date") <= ref))
        .groupBy("stock_code")
        .agg(
            F.max("invoice_date").alias("last_sale_date"),
            F.sum("quantity").cast("bigint").alias("lifetime_units"),
            F.sum("line_revenue").cast("decimal(28,2)").alias("lifetime_revenue"),
        )
    )
    idle = F.datediff(ref, F.col("last_sale_date")).cast("int")
    return per.filter(idle > idle_days).select(
        "stock_code", "last_sale_date", idle.alias("days_idle"), "lifetime_units", "lifetime_revenue"
    )


def prices_with_median(purchases: DataFrame) -> DataFrame:
    """Each product's distinct prices with ``median2``, twice the exact median price of its lines.

    Lines are first counted per (product, price); the ordered window then
    runs over distinct prices only, so a product sold a billion times costs
    as much as its price list. Twice the median is the sum of the two middle values.
    """
    counts = purchases.filter(F.col("unit_price").isNotNull()).groupBy("stock_code", "unit_price").agg(
        F.count(F.lit(1)).alias("n")
    )
    product = Window.partitionBy("stock_code")
    upto = product.orderBy("unit_price").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = counts.withColumn("cum", F.sum("n").over(upto)).withColumn("total", F.sum("n").over(product))
    lo_rank = F.floor((F.col("total") + F.lit(1)) / F.lit(2))
    hi_rank = F.floor(F.col("total") / F.lit(2)) + F.lit(1)

    def price_at(rank):
        covers = (F.col("cum") - F.col("n") < rank) & (F.col("cum") >= rank)
        return F.max(F.when(covers, F.col("unit_price"))).over(product)

    return cum.select("stock_code", "unit_price", (price_at(lo_rank) + price_at(hi_rank)).alias("median2"))


def price_outliers(purchases: DataFrame, factor: int = 5) -> DataFrame:
    """Purchase lines priced above ``factor`` x or below 1/``factor`` of the product's median.

    Whether a price is an outlier is decided once per (product, price); only those
    few pairs are joined to the lines.
    """
    price = F.col("unit_price")
    outlier = (price * F.lit(2) > F.col("median2") * F.lit(factor)) | (price * F.lit(2 * factor) < F.col("median2"))
    median = F.col("median2").cast("double") / F.lit(2.0)
    return purchases.join(prices_with_median(purchases).filter(outlier), ["stock_code", "unit_price"]).select(
        "invoice_id",
        "stock_code",
        "invoice_ts",
        "unit_price",
        median.alias("median_price"),
        (price.cast("double") / median).alias("ratio"),
    )


def description_variants(raw: DataFrame) -> DataFrame:
    """Stock codes sold under two or more exact description texts."""
    per = (
        raw.filter(F.col("stockcode").isNotNull() & F.col("description").isNotNull())
        .groupBy("stockcode", "description")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    agg = per.groupBy("stockcode").agg(
        F.count(F.lit(1)).alias("variants"),
        # Most rows first, then the smallest text: the minimum of (-rows, text).
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("description"), F.col("n"))).alias("_top"),
        F.sum("n").alias("total_rows"),
    )
    return agg.filter(F.col("variants") >= 2).select(
        "stockcode",
        F.col("variants").cast("bigint").alias("variants"),
        F.col("_top.description").alias("top_description"),
        F.col("_top.n").cast("bigint").alias("top_rows"),
        F.col("total_rows").cast("bigint").alias("total_rows"),
    )


def segment_product_mix(fact: DataFrame, dim_customer: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` products with most revenue in each current customer segment.

    Sales are summed per (customer, product) before they meet the segments, so each
    joined row is one buyer of the product.
    """
    bought = fact.groupBy("customer_id", "stock_code").agg(F.sum("line_revenue").alias("revenue"))
    segments = dim_customer.select("customer_id", "segment_label")
    per = bought.join(segments, "customer_id", "left").groupBy("segment_label", "stock_code").agg(
        F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
        F.count(F.lit(1)).alias("customers"),
    )
    per = per.withColumn("_segment_revenue", F.sum("revenue").over(Window.partitionBy("segment_label")))
    top = top_k_per_group(per, ["segment_label"], [F.col("revenue").desc(), F.col("stock_code").asc()], k, "product_rank")
    return top.select(
        "segment_label",
        "product_rank",
        "stock_code",
        "revenue",
        "customers",
        pct(F.col("revenue"), F.col("_segment_revenue"), part_scale=2, whole_scale=2).alias("share_pct"),
    )
