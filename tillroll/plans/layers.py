"""Materialising the raw, staging and analytics layers in dependency order.

Each table is written whole, never appended to, and named in the catalog; the next
step reads the written table back, so downstream tables are built from stored data.
A second run on the same input replaces every table with the same rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import config
from tillroll.operators import rfm, staging, star
from tillroll.operators.profiling import row_counts

LAYER_TABLES = (
    ("RAW.RAW_TRANSACTIONS", config.RAW_LAYER, "raw_transactions"),
    ("STAGING.STG_TRANSACTIONS", config.STAGING_LAYER, "stg_transactions"),
    ("STAGING.STG_PURCHASES", config.STAGING_LAYER, "stg_purchases"),
    ("STAGING.STG_RETURNS", config.STAGING_LAYER, "stg_returns"),
    ("DIM_DATE", config.ANALYTICS_LAYER, "dim_date"),
    ("DIM_CUSTOMER", config.ANALYTICS_LAYER, "dim_customer"),
    ("DIM_PRODUCT", config.ANALYTICS_LAYER, "dim_product"),
    ("FACT_SALES", config.ANALYTICS_LAYER, "fact_sales"),
)


def materialize_layers(
    spark: SparkSession,
    raw: DataFrame,
    excluded: Iterable[str],
    put: Callable[[DataFrame, str, str], DataFrame],
    as_of: dt.date = config.AS_OF,
    rules: Sequence[rfm.Rule] = config.SEGMENT_RULES,
) -> dict[str, DataFrame]:
    """Write all eight tables with ``put(rows, layer, table)``; return them as stored."""
    codes = list(excluded)
    out: dict[str, DataFrame] = {}
    out["RAW.RAW_TRANSACTIONS"] = put(raw, config.RAW_LAYER, "raw_transactions")
    stg = put(staging.stg_transactions(out["RAW.RAW_TRANSACTIONS"], codes), config.STAGING_LAYER, "stg_transactions")
    out["STAGING.STG_TRANSACTIONS"] = stg
    purchases = put(staging.stg_purchases(stg), config.STAGING_LAYER, "stg_purchases")
    out["STAGING.STG_PURCHASES"] = purchases
    out["STAGING.STG_RETURNS"] = put(staging.stg_returns(stg), config.STAGING_LAYER, "stg_returns")
    out["DIM_DATE"] = put(star.dim_date(spark), config.ANALYTICS_LAYER, "dim_date")
    out["DIM_CUSTOMER"] = put(rfm.dim_customer(purchases, as_of, rules), config.ANALYTICS_LAYER, "dim_customer")
    out["DIM_PRODUCT"] = put(star.dim_product(purchases), config.ANALYTICS_LAYER, "dim_product")
    out["FACT_SALES"] = put(star.fact_sales(purchases), config.ANALYTICS_LAYER, "fact_sales")
    return out


def layer_row_counts(stored: dict[str, DataFrame]) -> DataFrame:
    """Eight rows: each table's name and row count, read from the stored tables."""
    return row_counts(stored).select("table_name", F.col("row_count").cast("bigint"))


def column_profile(tables: dict[tuple[str, str], DataFrame]) -> DataFrame:
    """One row per column of the named tables: schema, table, column, all rows, and rows where it is NULL.

    Each table is read once for all its columns.
    """
    parts = []
    for (schema, table), rows in tables.items():
        counts = rows.agg(F.count(F.lit(1)).alias("row_count"), *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in rows.columns])
        columns = F.array(*[F.struct(F.lit(c.lower()).alias("column_name"), "row_count", F.col(f"null_{c}").alias("null_count")) for c in rows.columns])
        parts.append(counts.select(F.lit(schema.upper()).alias("schema_name"), F.lit(table.upper()).alias("table_name"), F.inline(columns)))
    return reduce(DataFrame.unionByName, parts)
