"""Profiles of the raw table and reconciliations across layers.

Every profile is one global aggregation: partial aggregates per task, one
small exchange, a final aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import month_start
from tillroll.functions.exact import pct
from tillroll.functions.text import is_blank
from tillroll.operators.staging import is_purchase, is_return_or_cancellation

QUALITY_ISSUES = (
    "missing_customer_id",
    "negative_quantity",
    "zero_or_negative_price",
    "missing_description",
)


def raw_row_count(raw: DataFrame) -> DataFrame:
    """One row: the number of raw rows, repeats and NULL rows included."""
    return raw.agg(F.count(F.lit(1)).alias("total_rows"))


def raw_coverage(raw: DataFrame) -> DataFrame:
    """Time range and exact distinct customers, invoices and countries (exact strings).

    Several distinct counts copy their input once for each: lines are grouped by invoice first.
    """
    invoices = raw.groupBy("customer_id", "invoice", "country").agg(F.min("invoicedate").alias("first"), F.max("invoicedate").alias("last"))
    return invoices.agg(
        F.min("first").alias("earliest_date"),
        F.max("last").alias("latest_date"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.count_distinct("invoice").alias("unique_invoices"),
        F.count_distinct("country").alias("countries"),
    )


def _flag_sum(cond):
    # SUM of 1/0 flags: NULL (not 0) on empty input, as the profile promises.
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("bigint")


def raw_quality_profile(raw: DataFrame) -> DataFrame:
    """Counts of four untrimmed quality issues; a row may count under several."""
    return raw.agg(
        F.count(F.lit(1)).alias("total"),
        _flag_sum(F.col("customer_id").isNull() | (F.col("customer_id") == "")).alias("missing_customer_id"),
        _flag_sum(F.col("quantity") < 0).alias("negative_quantity"),
        _flag_sum(F.col("price") <= 0).alias("zero_or_negative_price"),
        _flag_sum(F.col("description").isNull() | (F.col("description") == "")).alias("missing_description"),
    )


def quality_issue_rates(profile: DataFrame) -> DataFrame:
    """The quality profile in long form with each issue's share of all rows."""
    stack = ", ".join(f"'{name}', {name}" for name in QUALITY_ISSUES)
    long = profile.select(
        F.col("total"),
        F.expr(f"stack({len(QUALITY_ISSUES)}, {stack}) AS (issue, row_count)"),
    )
    return long.select(
        "issue",
        F.col("row_count").cast("bigint").alias("row_count"),
        pct(F.col("row_count"), F.col("total"), precision=5).alias("pct_of_total"),
    )


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per named table: ``table_name``, ``row_count``."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.col("row_count")
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def layer_totals(lines: DataFrame, layers: dict[str, Column]) -> DataFrame:
    """Lines, units and value of each named layer, a layer being the lines its condition holds for.

    One pass over the lines serves every layer.
    """
    value = F.col("quantity").cast("decimal(20,0)") * F.col("unit_price")
    totals = lines.agg(
        *[
            F.struct(
                F.lit(name).alias("layer"),
                F.count(F.when(member, F.lit(1))).alias("lines"),
                F.sum(F.when(member, F.col("quantity"))).cast("bigint").alias("units"),
                F.sum(F.when(member, value)).cast("decimal(38,2)").alias("value"),
            ).alias(f"layer_{i}")
            for i, (name, member) in enumerate(layers.items())
        ]
    )
    return totals.select(F.inline(F.array(*totals.columns)))


def cleaning_retention(lines: DataFrame) -> DataFrame:
    """Rows reaching each staging table, as counts and shares of the raw rows.

    ``lines`` are all raw lines with ``is_valid`` (see ``staging.lines_with_validity``).
    """
    valid = F.col("is_valid")
    counts = layer_totals(
        lines,
        {
            "RAW.RAW_TRANSACTIONS": F.lit(True),
            "STAGING.STG_TRANSACTIONS": valid,
            "STAGING.STG_PURCHASES": valid & is_purchase(),
            "STAGING.STG_RETURNS": valid & is_return_or_cancellation(),
        },
    )
    # The raw table holds every line, so its count is the greatest of the four.
    raw_rows = F.max("lines").over(Window.partitionBy())
    return counts.select(
        F.col("layer").alias("table_name"),
        F.col("lines").alias("row_count"),
        pct(F.col("lines"), raw_rows, precision=5).alias("pct_of_raw"),
    )


def layer_revenue_reconciliation(lines: DataFrame) -> DataFrame:
    """Lines, units and value per layer; the sales fact holds exactly the purchases.

    ``lines`` are all raw lines with ``is_valid`` (see ``staging.lines_with_validity``).
    """
    valid = F.col("is_valid")
    purchases = valid & is_purchase()
    return layer_totals(
        lines,
        {
            "raw": F.lit(True),
            "staged": valid,
            "purchases": purchases,
            "returns": valid & is_return_or_cancellation(),
            "fact": purchases,
        },
    )


def guest_share_monthly(raw: DataFrame) -> DataFrame:
    """Per month: lines, guest lines (blank customer), their share and value."""
    guest = is_blank(F.col("customer_id"))
    value = F.col("quantity").cast("decimal(20,0)") * F.col("price")
    monthly = (
        raw.filter(F.col("invoicedate").isNotNull())
        .groupBy(month_start(F.col("invoicedate")).alias("month_start"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(guest, F.lit(1))).alias("guest_lines"),
            F.sum(F.when(guest, value)).alias("guest_value"),
        )
    )
    return monthly.select(
        "month_start",
        "lines",
        "guest_lines",
        pct(F.col("guest_lines"), F.col("lines"), precision=5).alias("guest_pct"),
        F.col("guest_value").cast("decimal(38,2)").alias("guest_value"),
    )
