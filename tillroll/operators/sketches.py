"""Approximate answers for very large inputs: distinct counts, quantiles, heavy hitters.

Distinct counts use HyperLogLog++ and quantiles the Greenwald-Khanna summary
of ``percentile_approx``; both merge partial sketches per task, so they need
no shuffle of the raw values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import month_start

# Relative standard deviation of the distinct-count sketch (about 1%).
DISTINCT_RSD = 0.01
# Accuracy of the quantile summary: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_customers_monthly(purchases: DataFrame) -> DataFrame:
    """Per month: exact lines and estimated distinct customers and invoices."""
    return (
        purchases.filter(F.col("invoice_date").isNotNull())
        .groupBy(month_start(F.col("invoice_date")).alias("month_start"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.approx_count_distinct("customer_id", DISTINCT_RSD).cast("double").alias("customers_est"),
            F.approx_count_distinct("invoice_id", DISTINCT_RSD).cast("double").alias("invoices_est"),
        )
    )


def approx_price_quantiles(purchases: DataFrame) -> DataFrame:
    """Per product: lines and estimated median, 90th and 99th percentile unit price."""
    agg = purchases.groupBy("stock_code").agg(
        F.count(F.lit(1)).alias("lines"),
        F.percentile_approx("unit_price", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("_q"),
    )
    return agg.select(
        "stock_code",
        "lines",
        F.col("_q")[0].cast("decimal(10,2)").alias("p50"),
        F.col("_q")[1].cast("decimal(10,2)").alias("p90"),
        F.col("_q")[2].cast("decimal(10,2)").alias("p99"),
    )


def approx_rfm_thresholds(aggregates: DataFrame, qs: tuple[float, ...] = (0.2, 0.4, 0.6, 0.8)) -> DataFrame:
    """Estimated quintile boundaries of recency, frequency and monetary value (long form)."""
    metrics = ("recency_days", "total_orders", "total_revenue")
    row = aggregates.agg(
        *[
            F.percentile_approx(F.col(m).cast("double"), list(qs), QUANTILE_ACCURACY).alias(m)
            for m in metrics
        ]
    )
    parts = []
    for m in metrics:
        for i, q in enumerate(qs):
            parts.append(f"'{m}', CAST({q} AS DOUBLE), {m}[{i}]")
    stack = ", ".join(parts)
    return row.select(F.expr(f"stack({len(parts)}, {stack}) AS (metric, q, threshold)")).select(
        "metric", "q", F.col("threshold").cast("double")
    )


def approx_heavy_hitter_products(purchases: DataFrame, share: float = 0.01) -> DataFrame:
    """Products with at least ``share`` of all purchase lines, with their line counts.

    The product codes are a small bounded set, so counts per code are exact in
    the same single scan (partial counts per task, then one small exchange);
    the total comes from the per-code counts, never from a second scan.
    """
    counts = purchases.groupBy("stock_code").agg(F.count(F.lit(1)).alias("lines_est"))
    total = F.sum("lines_est").over(Window.partitionBy())
    return counts.withColumn("_n", total).filter(F.col("lines_est") >= F.col("_n") * F.lit(share)).select(
        "stock_code", F.col("lines_est").cast("bigint")
    )
