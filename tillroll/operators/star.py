"""The star schema: calendar, product and sales fact tables."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import config
from tillroll.functions.calendar import date_lit, day_of_week0
from tillroll.functions.exact import round_ratio
from tillroll.operators.rfm import greatest_value
from tillroll.schemas import FACT_SALES_COLUMNS


def dim_date(
    spark: SparkSession,
    start: dt.date | str = config.CALENDAR_START,
    end: dt.date | str = config.CALENDAR_END,
    holiday_months: Sequence[int] = config.HOLIDAY_MONTHS,
) -> DataFrame:
    """Gap-free daily calendar from ``start`` to ``end`` inclusive.

    Week numbers are ISO weeks while ``year`` is the calendar year; days of
    the week count from Sunday = 0; names are three-letter English names.
    """
    start_d = dt.date.fromisoformat(start) if isinstance(start, str) else start
    end_d = dt.date.fromisoformat(end) if isinstance(end, str) else end
    n_days = (end_d - start_d).days + 1
    d = F.col("date_key")
    days = spark.range(max(n_days, 0), numPartitions=1).select(
        F.date_add(date_lit(start_d), F.col("id").cast("int")).alias("date_key")
    )
    return days.select(
        d,
        F.year(d).cast("int").alias("year"),
        F.quarter(d).cast("int").alias("quarter"),
        F.month(d).cast("int").alias("month"),
        F.date_format(d, "MMM").alias("month_name"),
        F.weekofyear(d).cast("int").alias("week_of_year"),
        day_of_week0(d).alias("day_of_week"),
        F.date_format(d, "EEE").alias("day_name"),
        day_of_week0(d).isin(0, 6).alias("is_weekend"),
        F.month(d).isin(*holiday_months).alias("is_holiday_season"),
    )


def dim_product(purchases: DataFrame) -> DataFrame:
    """Per stock code: greatest description, invoices, units, revenue, mean unit price.

    Aggregated per (code, invoice) first so the distinct invoice count is a
    plain count at the second level; the mean price is not weighted by units.
    """
    per_invoice = purchases.groupBy("stock_code", "invoice_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units"),
        F.sum("line_revenue").alias("revenue"),
        F.sum("unit_price").alias("price_sum"),
        F.count("unit_price").alias("price_count"),
    )
    per_code = per_invoice.groupBy("stock_code").agg(
        F.count("invoice_id").alias("times_purchased"),
        F.sum("units").cast("bigint").alias("total_units_sold"),
        F.sum("revenue").cast("decimal(28,2)").alias("total_revenue"),
        F.sum("price_sum").alias("price_sum"),
        F.sum("price_count").alias("price_count"),
    )
    descriptions = greatest_value(purchases, ["stock_code"], "product_description", "product_description")
    # Both sides come from the same lines: rename the key to keep the join unambiguous.
    descriptions = descriptions.withColumnRenamed("stock_code", "_code")
    per_code = per_code.join(descriptions, per_code["stock_code"].eqNullSafe(descriptions["_code"]), "left").drop("_code")
    return per_code.select(
        "stock_code",
        "product_description",
        "times_purchased",
        "total_units_sold",
        "total_revenue",
        round_ratio(F.col("price_sum"), F.col("price_count"), 2, precision=10).alias("avg_unit_price"),
    )


def fact_sales(purchases: DataFrame) -> DataFrame:
    """One row per purchase line; nothing is de-duplicated."""
    return purchases.withColumnRenamed("invoice_date", "date_key").select(*FACT_SALES_COLUMNS)
