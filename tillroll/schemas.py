"""Explicit schemas of the tables the pipeline reads and writes."""

from __future__ import annotations

from pyspark.sql import types as T

RAW_COLUMNS = (
    "invoice",
    "stockcode",
    "description",
    "quantity",
    "invoicedate",
    "price",
    "customer_id",
    "country",
)

RAW_SCHEMA = T.StructType(
    [
        T.StructField("invoice", T.StringType()),
        T.StructField("stockcode", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("invoicedate", T.TimestampNTZType()),
        T.StructField("price", T.DecimalType(10, 2)),
        T.StructField("customer_id", T.StringType()),
        T.StructField("country", T.StringType()),
    ]
)

LINE_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("arrived_at", T.TimestampNTZType()),
        *RAW_SCHEMA.fields,
    ]
)

CSV_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

STAGED_COLUMNS = (
    "invoice_id",
    "customer_id",
    "stock_code",
    "product_description",
    "invoice_ts",
    "invoice_date",
    "invoice_year",
    "invoice_month",
    "invoice_day",
    "invoice_dayofweek",
    "invoice_hour",
    "quantity",
    "unit_price",
    "line_revenue",
    "country",
    "is_cancellation",
    "is_return",
    "is_guest_checkout",
)

CUSTOMER_AGGREGATE_COLUMNS = (
    "customer_id",
    "primary_country",
    "first_purchase_date",
    "last_purchase_date",
    "total_orders",
    "total_units",
    "total_revenue",
    "avg_line_value",
    "recency_days",
    "tenure_days",
)

DIM_CUSTOMER_COLUMNS = (
    "customer_id",
    "primary_country",
    "first_purchase_date",
    "last_purchase_date",
    "tenure_days",
    "recency_days",
    "total_orders",
    "total_units",
    "total_revenue",
    "avg_line_value",
    "r_score",
    "f_score",
    "m_score",
    "rfm_total",
    "rfm_code",
    "segment_label",
)

FACT_SALES_COLUMNS = (
    "invoice_id",
    "customer_id",
    "stock_code",
    "date_key",
    "invoice_ts",
    "quantity",
    "unit_price",
    "line_revenue",
    "country",
)
