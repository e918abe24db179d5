"""Cleaning and conforming the raw order lines (the staging layer).

All steps are narrow: a filter and a projection that run in one
whole-stage-codegen span next to the Parquet scan, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll import config
from tillroll.functions.calendar import day_of_week0
from tillroll.functions.text import is_blank, is_present, starts_with, trim_spaces
from tillroll.schemas import RAW_COLUMNS


def code_list(excluded: DataFrame | Iterable[str] | None) -> list[str]:
    """The excluded stock codes as a list.

    The codes table is a small fixed list; it is read to the driver once so
    the test becomes a literal ``NOT IN`` inside the scan's codegen stage.
    """
    if excluded is None:
        return list(config.EXCLUDED_CODES)
    if isinstance(excluded, DataFrame):
        return [r.code for r in excluded.select("code").collect()]
    return list(excluded)


def validity_rule(codes: list[str]) -> Column:
    """True for a raw line fit for analysis; never NULL."""
    return (
        is_present(F.col("customer_id"))
        & F.coalesce(F.col("price") > 0, F.lit(False))
        & is_present(F.col("description"))
        & F.col("stockcode").isNotNull()
        & ~F.col("stockcode").isin(*codes)
    )


def valid_transactions(raw: DataFrame, excluded: DataFrame | Iterable[str] | None = None) -> DataFrame:
    """Raw rows with a customer, a positive price, a description and a product code.

    Blank means empty after trimming U+0020 spaces. The code test is exact and
    case-sensitive. Rows are returned unchanged, repeats kept.
    """
    return raw.filter(validity_rule(code_list(excluded))).select(*RAW_COLUMNS)


def conform(valid: DataFrame, *keep: str) -> DataFrame:
    """Project valid raw rows into the eighteen staging columns; columns named in ``keep`` stay too."""
    ts = F.col("invoicedate")
    return valid.select(
        F.col("invoice").alias("invoice_id"),
        F.col("customer_id"),
        F.col("stockcode").alias("stock_code"),
        trim_spaces(F.col("description")).alias("product_description"),
        ts.alias("invoice_ts"),
        F.to_date(ts).alias("invoice_date"),
        F.year(ts).cast("int").alias("invoice_year"),
        F.month(ts).cast("int").alias("invoice_month"),
        F.dayofmonth(ts).cast("int").alias("invoice_day"),
        day_of_week0(ts).alias("invoice_dayofweek"),
        F.hour(ts).cast("int").alias("invoice_hour"),
        F.col("quantity"),
        F.col("price").alias("unit_price"),
        F.round(F.col("quantity").cast("decimal(20,0)") * F.col("price"), 2)
        .cast("decimal(18,2)")
        .alias("line_revenue"),
        F.col("country"),
        starts_with(F.col("invoice"), config.CANCELLATION_PREFIX).alias("is_cancellation"),
        F.coalesce(F.col("quantity") < 0, F.lit(False)).alias("is_return"),
        is_blank(F.col("customer_id")).alias("is_guest_checkout"),
        *keep,
    )


def stg_transactions(raw: DataFrame, excluded: DataFrame | Iterable[str] | None = None) -> DataFrame:
    """The staging table: valid lines with renamed columns, date parts, revenue and flags."""
    return conform(valid_transactions(raw, excluded))


def lines_with_validity(raw: DataFrame, excluded: DataFrame | Iterable[str] | None = None) -> DataFrame:
    """Every raw line in staging columns; ``is_valid`` tells whether the staging table keeps it.

    Reports that compare layers read this once instead of one table per layer.
    """
    return conform(raw.withColumn("is_valid", validity_rule(code_list(excluded))), "is_valid")


def is_return_or_cancellation() -> Column:
    return F.col("is_return") | F.col("is_cancellation")


def is_purchase() -> Column:
    return ~F.col("is_return") & ~F.col("is_cancellation") & F.coalesce(F.col("quantity") > 0, F.lit(False))


def stg_returns(stg: DataFrame) -> DataFrame:
    """Staged lines that are returns or cancellations, signs kept."""
    return stg.filter(is_return_or_cancellation())


def stg_purchases(stg: DataFrame) -> DataFrame:
    """Staged lines that are ordinary sales with a positive quantity."""
    return stg.filter(is_purchase())


def purchase_summary(purchases: DataFrame) -> DataFrame:
    """One row: distinct customers and invoices, gross revenue, first and last purchase date.

    Lines are summed per invoice first: two distinct counts copy their input once for each.
    """
    invoices = purchases.groupBy("customer_id", "invoice_id").agg(
        F.sum("line_revenue").alias("revenue"), F.min("invoice_date").alias("first"), F.max("invoice_date").alias("last")
    )
    return invoices.agg(
        F.count_distinct("customer_id").alias("analysable_customers"),
        F.count_distinct("invoice_id").alias("purchase_invoices"),
        F.sum("revenue").cast("decimal(28,2)").alias("total_revenue"),
        F.min("first").alias("first_purchase"),
        F.max("last").alias("last_purchase"),
    )
