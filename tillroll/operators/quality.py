"""Data-quality reports on raw values: copies, id spellings, invoice consistency,
country spellings, and the link of cancellations to the purchases they undo.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.partitions import dealt
from tillroll.schemas import RAW_COLUMNS


def duplicate_line_report(raw: DataFrame) -> DataFrame:
    """Whole-row copies: each distinct row value seen at least twice, with its count.

    Grouping treats NULL as equal to NULL, as the definition of a copy needs. Hardly any
    line has a copy, so a task's memory follows the lines dealt to it.
    """
    return (
        dealt(raw, *RAW_COLUMNS)
        .groupBy(*RAW_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") >= 2)
    )


def customer_id_anomalies(raw: DataFrame) -> DataFrame:
    """Customer ids that are not plain ASCII digit strings, with their kind and row count."""
    cid = F.col("customer_id")
    odd = raw.filter(cid.isNotNull() & ~cid.rlike("^[0-9]+\\z"))
    kind = (
        F.when(F.trim(cid) == "", F.lit("blank"))
        .when(cid.rlike("^ +[0-9]+ *\\z") | cid.rlike("^ *[0-9]+ +\\z"), F.lit("padded"))
        .when(cid.rlike("^[0-9]+\\.0\\z"), F.lit("decimal_suffix"))
        .otherwise(F.lit("other"))
    )
    return odd.groupBy("customer_id").agg(F.count(F.lit(1)).alias("rows")).select(
        "customer_id", kind.alias("kind"), "rows"
    )


def invoice_integrity(raw: DataFrame) -> DataFrame:
    """Invoices whose lines disagree on customer, country or time.

    Equal lines are counted first, which leaves about one row per invoice for the
    distinct counts.
    """
    headers = (
        raw.filter(F.col("invoice").isNotNull())
        .groupBy("invoice", "customer_id", "country", "invoicedate")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    agg = headers.groupBy("invoice").agg(
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("country").alias("countries"),
        F.count_distinct("invoicedate").alias("timestamps"),
        F.sum("n").alias("lines"),
    )
    return agg.filter((F.col("customers") > 1) | (F.col("countries") > 1) | (F.col("timestamps") > 1))


def country_variants(raw: DataFrame) -> DataFrame:
    """Raw country spellings that share a normalised form (trimmed, lower-cased)."""
    per = raw.filter(F.col("country").isNotNull()).groupBy("country").agg(F.count(F.lit(1)).alias("rows"))
    per = per.withColumn("norm", F.lower(F.trim(F.col("country"))))
    per = per.withColumn("variants", F.count(F.lit(1)).over(Window.partitionBy("norm")))
    return per.filter(F.col("variants") > 1).select("country", "norm", "rows", F.col("variants").cast("bigint"))


def cancellation_original_match(returns: DataFrame, purchases: DataFrame) -> DataFrame:
    """Each cancelled line with the latest earlier purchase of the same product by the same customer.

    An as-of join: purchases of a (customer, product) without a cancellation are left
    out, the others reduced to one row per (customer, product, time) holding the
    greatest invoice; then cancellations and
    purchases are merged in time order per (customer, product), and each
    cancellation takes the last purchase seen so far. A purchase at the same
    time as the cancellation counts as earlier.
    """
    cancels = returns.filter(F.col("is_cancellation") & F.col("invoice_ts").isNotNull()).select(
        "customer_id",
        "stock_code",
        F.col("invoice_ts").alias("ts"),
        F.lit(1).alias("kind"),
        F.col("invoice_id").alias("cancel_invoice_id"),
        F.col("quantity").alias("cancel_quantity"),
        F.lit(None).cast("struct<invoice_id:string,quantity:bigint,ts:timestamp_ntz>").alias("purchase"),
    )
    cancelled = cancels.select("customer_id", "stock_code").distinct()
    latest = (
        purchases.filter(F.col("invoice_ts").isNotNull())
        .join(cancelled, ["customer_id", "stock_code"], "left_semi")
        .groupBy("customer_id", "stock_code", F.col("invoice_ts").alias("ts"))
        .agg(F.max(F.struct("invoice_id", "quantity")).alias("best"))
        .select(
            "customer_id",
            "stock_code",
            "ts",
            F.lit(0).alias("kind"),
            F.lit(None).cast("string").alias("cancel_invoice_id"),
            F.lit(None).cast("bigint").alias("cancel_quantity"),
            F.struct(F.col("best.invoice_id"), F.col("best.quantity"), F.col("ts")).alias("purchase"),
        )
    )
    merged = cancels.unionByName(latest)
    w = (
        Window.partitionBy("customer_id", "stock_code")
        .orderBy("ts", "kind")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    matched = merged.withColumn("_match", F.last("purchase", ignorenulls=True).over(w)).filter(F.col("kind") == 1)
    return matched.select(
        F.col("cancel_invoice_id"),
        "customer_id",
        "stock_code",
        F.col("ts").alias("cancel_ts"),
        F.col("cancel_quantity").alias("quantity"),
        F.col("_match.invoice_id").alias("matched_invoice_id"),
        F.col("_match.ts").alias("matched_ts"),
        F.col("_match.quantity").alias("matched_quantity"),
    )
