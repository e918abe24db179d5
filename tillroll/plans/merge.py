"""Adding feed lines to stored tables exactly once.

The raw table carries an ``event_id`` (NULL for lines loaded from files). A
merge inserts only event ids the table does not hold yet: the batch is first
reduced to one row per event id, then anti-joined with the ids already
stored (only that column is read), and the rest is appended. Rerunning a
batch therefore inserts nothing, and overlapping batches insert each event once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import config
from tillroll.operators import rfm, staging
from tillroll.functions.calendar import date_lit
from tillroll.schemas import CUSTOMER_AGGREGATE_COLUMNS, RAW_COLUMNS

MERGED_COLUMNS = ("event_id", *RAW_COLUMNS)


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per event id with its earliest arrival; the line values are equal in every delivery."""
    return events.groupBy("event_id").agg(
        F.min("arrived_at").alias("first_arrived_at"),
        *[F.first(c, ignorenulls=True).alias(c) for c in RAW_COLUMNS],
    )


def start_target(raw: DataFrame, path: str) -> None:
    """Create the target table from raw lines, each with a NULL event id."""
    raw.select(F.lit(None).cast("bigint").alias("event_id"), *RAW_COLUMNS).write.parquet(path)


def merge_events(spark: SparkSession, events: DataFrame, path: str) -> None:
    """Append the batch's event ids that the table at ``path`` does not hold yet.

    The stored files are listed when the batch is planned, so the anti-join
    sees the table as it was before this append, even if a task is retried.
    """
    stored_ids = spark.read.parquet(path).select("event_id").filter(F.col("event_id").isNotNull())
    new = distinct_events(events).select(*MERGED_COLUMNS).join(stored_ids, "event_id", "left_anti")
    new.write.mode("append").parquet(path)


def refresh_customer_aggregates(
    stored: DataFrame,
    stored_invoices: DataFrame,
    new_purchases: DataFrame,
    as_of: dt.date = config.AS_OF,
) -> DataFrame:
    """Customer metrics after new purchases, without the earlier lines.

    Only customers with new lines change: the new lines' totals are folded into their
    stored (customer, invoice) totals and greatest country. The others keep their row.
    """
    changed = new_purchases.select("customer_id").distinct()
    invoices = rfm.merged_invoice_totals(
        stored_invoices.join(changed, "customer_id", "left_semi").unionByName(
            rfm.customer_invoice_totals(new_purchases)
        )
    )
    new_countries = rfm.greatest_value(new_purchases, ["customer_id"], "country", "primary_country")
    countries = (
        stored.join(changed, "customer_id", "left_semi")
        .select("customer_id", "primary_country")
        .unionByName(new_countries)
        .groupBy("customer_id")
        .agg(F.max("primary_country").alias("primary_country"))
    )
    recomputed = rfm.metrics_from_invoices(invoices, countries, date_lit(as_of))
    kept = stored.join(changed, "customer_id", "left_anti")
    return kept.unionByName(recomputed).select(*CUSTOMER_AGGREGATE_COLUMNS)


def new_purchase_lines(events: DataFrame, excluded: Sequence[str]) -> DataFrame:
    """Staged purchase lines of the distinct events."""
    raw = distinct_events(events).select(*RAW_COLUMNS)
    return staging.stg_purchases(staging.stg_transactions(raw, list(excluded)))
