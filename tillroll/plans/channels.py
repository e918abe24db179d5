"""One sales table from every channel, and customers segmented on all of their purchases."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll import config
from tillroll.operators import rfm, staging
from tillroll.schemas import RAW_COLUMNS


def all_channel_segments(raw: dict[str, DataFrame], codes: list[str], put: Callable[[DataFrame, str, str], DataFrame], main: str) -> DataFrame:
    """Customers scored on the purchases of all channels, with the revenue of each channel.

    ``raw`` maps a channel's name to its raw order lines; ``put(rows, layer, table)`` replaces a
    table and returns it as stored. Returns customer_id, total_revenue, segment_label,
    ``<channel>_revenue`` of every channel and ``<main>_segment_label``, the segment on the main
    channel's purchases alone (NULL without any).
    """
    lines = reduce(DataFrame.unionByName, [rows.select(*RAW_COLUMNS, F.lit(name).alias("channel")) for name, rows in raw.items()])
    sales = staging.stg_purchases(staging.conform(lines.filter(staging.validity_rule(codes)), "channel"))
    sales = put(sales, config.STAGING_LAYER, "all_channel_purchases")
    scored = put(rfm.dim_customer(sales), config.ANALYTICS_LAYER, "all_channel_customers")
    part = lambda name: F.coalesce(F.sum(F.when(F.col("channel") == name, F.col("line_revenue"))), F.lit(0)).cast("decimal(28,2)")
    parts = sales.groupBy("customer_id").agg(*[part(name).alias(f"{name}_revenue") for name in raw])
    alone = rfm.dim_customer(sales.filter(F.col("channel") == main)).select("customer_id", F.col("segment_label").alias(f"{main}_segment_label"))
    return (
        scored.select("customer_id", "total_revenue", "segment_label")
        .join(parts, "customer_id")
        .join(alone, "customer_id", "left")
        .select("customer_id", "total_revenue", "segment_label", *[f"{name}_revenue" for name in raw], f"{main}_segment_label")
    )
