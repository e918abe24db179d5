"""Runnable jobs: each takes a SparkSession and the folder of input tables.

A job reads the tables it needs (``order_lines``, ``excluded_codes``,
``line_events``, ``csv_lines``, ``segment_rules``), runs the operators and
returns the result DataFrame. Jobs that publish a table write it under the
warehouse root first (see ``tillroll.storage``) and return what was written.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import config
from tillroll.operators import (
    baskets,
    customers,
    feed,
    history,
    identity,
    levels,
    models,
    periods,
    products,
    profiling,
    quality,
    reports,
    restock,
    rfm,
    sequences,
    sketches,
    staging,
    star,
    trends,
)
from tillroll.functions.calendar import date_lit
from tillroll.plans import channels, exports, layers, merge, rebuild
from tillroll.schemas import RAW_COLUMNS
from tillroll.sources import csv_upload, tables
from tillroll.storage import SCHEMA_PREFIX_CONF, name_version, new_version_path, publish_table, schema_name, warehouse_root
from tillroll.streaming import cancellations, runner, views


class Inputs:
    """Lazily built frames of one input folder; nothing here runs a Spark job."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def schema(self, layer: str) -> str:
        return schema_name(self.spark, self.data_dir, layer)

    def raw(self) -> DataFrame:
        return tables.order_lines(self.spark, self.data_dir)

    def codes(self) -> list[str]:
        return staging.code_list(tables.excluded_codes(self.spark, self.data_dir))

    def stg(self) -> DataFrame:
        return staging.stg_transactions(self.raw(), self.codes())

    def purchases(self) -> DataFrame:
        return staging.stg_purchases(self.stg())

    def club_purchases(self) -> DataFrame:
        return staging.stg_purchases(staging.stg_transactions(tables.club_lines(self.spark, self.data_dir), self.codes()))

    def returns(self) -> DataFrame:
        return staging.stg_returns(self.stg())

    def dim_customer(self, as_of=config.AS_OF) -> DataFrame:
        return rfm.dim_customer(self.purchases(), as_of)

    def fact(self) -> DataFrame:
        return star.fact_sales(self.purchases())

    def calendar(self) -> DataFrame:
        return star.dim_date(self.spark)

    def export_sales(self) -> DataFrame:
        return reports.export_sales(self.fact(), self.dim_customer())

    def publish(self, df: DataFrame, layer: str, table: str) -> DataFrame:
        """Replace the layer table with ``df`` and return the written table."""
        return publish_table(df, self.schema(layer), table)


# -- profiling ---------------------------------------------------------------


def raw_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the raw order-line table."""
    return profiling.raw_row_count(Inputs(spark, data_dir).raw())


def raw_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time range and distinct customers, invoices and countries of the raw table."""
    return profiling.raw_coverage(Inputs(spark, data_dir).raw())


def raw_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of the four raw quality issues."""
    return profiling.raw_quality_profile(Inputs(spark, data_dir).raw())


def quality_issue_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality issues in long form with their shares."""
    return profiling.quality_issue_rates(profiling.raw_quality_profile(Inputs(spark, data_dir).raw()))


def cleaning_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of raw, staged, purchase and return tables with shares of raw."""
    inp = Inputs(spark, data_dir)
    return profiling.cleaning_retention(staging.lines_with_validity(inp.raw(), inp.codes()))


def layer_revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, units and value of each layer."""
    inp = Inputs(spark, data_dir)
    return profiling.layer_revenue_reconciliation(staging.lines_with_validity(inp.raw(), inp.codes()))


def guest_share_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly share of raw lines and value placed by guests."""
    return profiling.guest_share_monthly(Inputs(spark, data_dir).raw())


# -- staging -----------------------------------------------------------------


def valid_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows fit for analysis."""
    inp = Inputs(spark, data_dir)
    return staging.valid_transactions(inp.raw(), inp.codes())


def stg_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staging table."""
    return Inputs(spark, data_dir).stg()


def stg_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged returns and cancellations."""
    return Inputs(spark, data_dir).returns()


def stg_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged ordinary sales."""
    return Inputs(spark, data_dir).purchases()


def purchase_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, invoices, revenue and date range of the purchases."""
    return staging.purchase_summary(Inputs(spark, data_dir).purchases())


# -- star schema and RFM -----------------------------------------------------


def customer_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer purchase metrics."""
    return rfm.customer_aggregates(Inputs(spark, data_dir).purchases())


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer metrics with exact global RFM quintile scores."""
    scored = rfm.rfm_scores(rfm.customer_aggregates(Inputs(spark, data_dir).purchases()))
    return scored.drop("_group_size")


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish the customer dimension."""
    inp = Inputs(spark, data_dir)
    return inp.publish(inp.dim_customer(), config.ANALYTICS_LAYER, "dim_customer")


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish the product dimension."""
    inp = Inputs(spark, data_dir)
    return inp.publish(star.dim_product(inp.purchases()), config.ANALYTICS_LAYER, "dim_product")


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish the sales fact."""
    inp = Inputs(spark, data_dir)
    return inp.publish(inp.fact(), config.ANALYTICS_LAYER, "fact_sales")


def segment_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and revenue per segment."""
    return reports.segment_breakdown(Inputs(spark, data_dir).dim_customer())


def export_segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The segment summary extract."""
    return reports.export_segment_summary(Inputs(spark, data_dir).dim_customer())


def export_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales extract with current segments."""
    return Inputs(spark, data_dir).export_sales()


def segment_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment shares of customers and revenue."""
    return reports.segment_pareto(Inputs(spark, data_dir).dim_customer())


def country_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and revenue per primary country."""
    return reports.country_summary(Inputs(spark, data_dir).dim_customer())


def segment_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue, orders and customers per current segment."""
    inp = Inputs(spark, data_dir)
    return reports.segment_monthly_revenue(inp.fact(), inp.dim_customer(), inp.calendar())


def returns_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns and cancellations per kind."""
    return reports.returns_summary(Inputs(spark, data_dir).returns())


# -- customers ---------------------------------------------------------------


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention of first-purchase-month cohorts."""
    return customers.customer_cohort_retention(Inputs(spark, data_dir).purchases())


def new_vs_returning_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """New and returning customers per month."""
    return customers.new_vs_returning_monthly(Inputs(spark, data_dir).purchases())


def customer_order_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and longest gaps between a repeat customer's orders."""
    return customers.customer_order_gaps(Inputs(spark, data_dir).purchases())


def net_revenue_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases netted against returns per customer."""
    return customers.net_revenue_by_customer(Inputs(spark, data_dir).stg())


def customer_profile_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide profile row per scored customer."""
    inp = Inputs(spark, data_dir)
    return customers.customer_profile_wide(inp.dim_customer(), inp.stg())


def segment_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross purchases, returns and return rate per current segment."""
    inp = Inputs(spark, data_dir)
    return customers.segment_return_rates(inp.dim_customer(), inp.stg())


def first_purchase_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products bought in customers' first orders."""
    return customers.first_purchase_products(Inputs(spark, data_dir).purchases())


def pareto_customer_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue share of the top customer percentiles."""
    return customers.pareto_customer_share(Inputs(spark, data_dir).dim_customer())


def stratified_customer_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A repeatable ten-percent sample of customers per segment."""
    return customers.stratified_customer_sample(Inputs(spark, data_dir).dim_customer())


def top_customers_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten highest-revenue customers per primary country."""
    return customers.top_customers_by_country(Inputs(spark, data_dir).dim_customer())


def rfm_scores_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM quintiles within each primary country."""
    return customers.rfm_scores_by_country(rfm.customer_aggregates(Inputs(spark, data_dir).purchases()))


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer moves between segments from 2010-12-09 to 2011-12-09."""
    return customers.segment_migration(Inputs(spark, data_dir).purchases())


def monthly_rfm_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment sizes and revenue at every month end."""
    return customers.monthly_rfm_snapshots(Inputs(spark, data_dir).purchases())


def sales_with_segment_at_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sold line with the segment its customer held when buying."""
    inp = Inputs(spark, data_dir)
    dates = customers.usual_snapshot_dates()
    periods = history.segment_periods(rfm.snapshot_dim_customers(inp.purchases(), dates), inp.dim_customer(), dates)
    # The dimension joins every sold line, so it is built and published first.
    stored = inp.publish(periods, config.ANALYTICS_LAYER, "customer_segment_periods")
    return history.sales_with_segment_at_sale(inp.fact(), stored, dates)


def customer_rfm_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose scores changed from one month end to the next."""
    dates = customers.usual_snapshot_dates()
    return history.customer_rfm_drift(rfm.snapshot_dim_customers(Inputs(spark, data_dir).purchases(), dates), dates)


def reorder_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of customers who haven't ordered again after so many days."""
    return customers.reorder_survival_curve(Inputs(spark, data_dir).purchases())


def segment_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each month end's segments bought in the 91 days after it."""
    purchases = Inputs(spark, data_dir).purchases()
    dates = [d for d in customers.usual_snapshot_dates() if d <= dt.date(2011, 8, 31)]
    return history.segment_backtest(rfm.snapshot_dim_customers(purchases, dates), purchases, dates)


# -- products and baskets ----------------------------------------------------


def top_products_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten best-selling products per line country."""
    return products.top_products_by_country(Inputs(spark, data_dir).purchases())


def return_rate_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units returned against units sold per product."""
    return products.return_rate_by_product(Inputs(spark, data_dir).stg())


def repeat_purchase_rate_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of a product's buyers who bought it again."""
    return products.repeat_purchase_rate_by_product(Inputs(spark, data_dir).purchases())


def product_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last sale, active and peak months per product."""
    return products.product_lifecycle(Inputs(spark, data_dir).purchases())


def slow_moving_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products with no sale in the 90 days before 2011-12-09."""
    return products.slow_moving_products(Inputs(spark, data_dir).purchases())


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase lines priced far from the product's median."""
    return products.price_outliers(Inputs(spark, data_dir).purchases())


def description_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock codes sold under several descriptions."""
    return products.description_variants(Inputs(spark, data_dir).raw())


def segment_product_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five top products per current segment."""
    inp = Inputs(spark, data_dir)
    return products.segment_product_mix(inp.fact(), inp.dim_customer())


def basket_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices holding each frequent pair of products."""
    return baskets.basket_pair_counts(Inputs(spark, data_dir).purchases())


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product association rules with support, confidence and lift."""
    return baskets.association_rules(Inputs(spark, data_dir).purchases())


def basket_size_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typical invoice size and value per month."""
    return baskets.basket_size_monthly(Inputs(spark, data_dir).purchases())


def next_basket_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten product recommendations per customer."""
    return baskets.next_basket_recommendation(Inputs(spark, data_dir).purchases())


def club_restock_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten products for each member of the reorder club to restock."""
    return restock.restock_recommendations(Inputs(spark, data_dir).club_purchases())


def purchase_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that many reorder-club customers buy one after another."""
    return sequences.purchase_sequences(Inputs(spark, data_dir).club_purchases())


def product_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strongly each reorder-club product leads on to others in the next order."""
    return sequences.product_influence_rank(Inputs(spark, data_dir).club_purchases())


def sales_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weeks in which a product's sales moved to a lastingly different level."""
    return levels.sales_level_shifts(Inputs(spark, data_dir).purchases())


# -- data quality ------------------------------------------------------------


def duplicate_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-row copies in the raw table."""
    return quality.duplicate_line_report(Inputs(spark, data_dir).raw())


def customer_id_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer ids that are not plain digit strings."""
    return quality.customer_id_anomalies(Inputs(spark, data_dir).raw())


def invoice_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices whose lines disagree on customer, country or time."""
    return quality.invoice_integrity(Inputs(spark, data_dir).raw())


def country_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country spellings differing only in case or spaces."""
    return quality.country_variants(Inputs(spark, data_dir).raw())


def cancellation_original_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cancelled line with the purchase it most likely undoes."""
    inp = Inputs(spark, data_dir)
    return quality.cancellation_original_match(inp.returns(), inp.purchases())


def customer_identity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer id spellings grouped into accounts."""
    return identity.customer_identity_components(Inputs(spark, data_dir).raw())


def split_account_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers split over several id spellings, and the segment of the whole account."""
    return identity.split_account_segments(Inputs(spark, data_dir).purchases())


# -- trends ------------------------------------------------------------------


def monthly_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue with month-over-month change."""
    return trends.monthly_revenue_trend(Inputs(spark, data_dir).purchases())


def daily_revenue_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue with a trailing seven-day mean."""
    inp = Inputs(spark, data_dir)
    return trends.daily_revenue_moving_average(inp.purchases(), inp.calendar())


def weekday_hour_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per weekday and hour."""
    return trends.weekday_hour_revenue(Inputs(spark, data_dir).purchases())


def country_month_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue pivoted per line country."""
    return trends.country_month_pivot(Inputs(spark, data_dir).purchases())


def segment_country_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue cube over segment and primary country."""
    return trends.segment_country_cube(Inputs(spark, data_dir).dim_customer())


def rfm_code_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and revenue in each of the 125 score cells."""
    return trends.rfm_code_distribution(Inputs(spark, data_dir).dim_customer())


def segment_rule_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """The segment each score triple gets under the rules table."""
    rules = rfm.rules_from_table(tables.segment_rules(spark, data_dir))
    return trends.segment_rule_grid(spark, rules)


def holiday_season_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekend and weekday revenue in and out of the holiday season."""
    inp = Inputs(spark, data_dir)
    return trends.holiday_season_revenue(inp.fact(), inp.calendar())


# -- approximate -------------------------------------------------------------


def approx_distinct_customers_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customers and invoices per month."""
    return sketches.approx_distinct_customers_monthly(Inputs(spark, data_dir).purchases())


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated price percentiles per product."""
    return sketches.approx_price_quantiles(Inputs(spark, data_dir).purchases())


def approx_rfm_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated RFM quintile boundaries."""
    return sketches.approx_rfm_thresholds(rfm.customer_aggregates(Inputs(spark, data_dir).purchases()))


def approx_heavy_hitter_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products with at least one percent of purchase lines."""
    return sketches.approx_heavy_hitter_products(Inputs(spark, data_dir).purchases())


def distinct_customers_any_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct and returning customers of periods, from stored daily summaries."""
    inp = Inputs(spark, data_dir)
    days = inp.publish(periods.daily_buyers(inp.purchases()), config.ANALYTICS_LAYER, "daily_buyers")
    return periods.distinct_customers(days, periods.weekly_periods(spark))


# -- layers, uploads, exports and merges ---------------------------------------


def refresh_all_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the raw, staging and analytics layers and count each table."""
    inp = Inputs(spark, data_dir)
    stored = layers.materialize_layers(spark, inp.raw(), inp.codes(), inp.publish)
    return layers.layer_row_counts(stored)


def publish_named_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the eight tables as raw.*, staging.* and analytics.*, and profile their columns by name.

    With ``tillroll.schema.prefix`` set, the schemas are ``<prefix>_raw`` and so on.
    """
    inp = Inputs(spark, data_dir)
    prefix = spark.conf.get(SCHEMA_PREFIX_CONF, None)
    schema = lambda layer: f"{prefix}_{layer}" if prefix else layer
    layers.materialize_layers(spark, inp.raw(), inp.codes(), lambda rows, layer, table: publish_table(rows, schema(layer), table))
    return layers.column_profile({(layer, table): spark.table(f"{schema(layer)}.{table}") for _, layer, table in layers.LAYER_TABLES})


def ingest_raw_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the uploaded CSV lines into the raw table, quarantining bad lines."""
    inp = Inputs(spark, data_dir)
    classified = csv_upload.classify_lines(tables.csv_lines(spark, data_dir))
    inp.publish(csv_upload.rejected_lines(classified), config.RAW_LAYER, "csv_rejects")
    inp.publish(csv_upload.wrong_headers(classified), config.RAW_LAYER, "csv_wrong_headers")
    return inp.publish(csv_upload.accepted_records(classified), config.RAW_LAYER, "raw_upload")


def load_csv_files(spark: SparkSession, paths: str | list[str], schema: str) -> DataFrame:
    """Load CSV files into ``schema.raw_transactions``; bad lines go to ``schema.csv_rejects``."""
    classified = csv_upload.classify_lines(csv_upload.file_lines(spark, paths))
    publish_table(csv_upload.rejected_lines(classified), schema, "csv_rejects")
    return publish_table(csv_upload.accepted_records(classified).select(*RAW_COLUMNS), schema, "raw_transactions")


def rebuild_from_csv_files(spark: SparkSession, paths: str | list[str], excluded: Iterable[str], schema_prefix: str) -> DataFrame:
    """Rebuild all layers and extracts from CSV files; returns the segmented customers.

    Tables are named ``<schema_prefix>_<layer>.<table>``; the extracts lie in the warehouse
    under ``<schema_prefix>_exports/dashboard``.
    """
    out_dir = os.path.join(warehouse_root(spark), f"{schema_prefix}_exports", "dashboard")
    put = lambda rows, layer, table: publish_table(rows, f"{schema_prefix}_{layer}", table)
    return rebuild.rebuild_from_files(spark, paths, excluded, put, out_dir)


def ingest_reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected CSV lines per file and reason."""
    classified = csv_upload.classify_lines(tables.csv_lines(spark, data_dir))
    return csv_upload.reject_summary(csv_upload.rejected_lines(classified))


def export_dashboard_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three dashboard CSV extracts and report what was written."""
    inp = Inputs(spark, data_dir)
    dim = inp.publish(inp.dim_customer(), config.ANALYTICS_LAYER, "dim_customer")
    sales = reports.export_sales(inp.fact(), dim)
    out_dir = os.path.join(warehouse_root(spark), inp.schema("exports"), "dashboard")
    return exports.export_dashboard_extracts(spark, dim, sales, out_dir)


def all_channel_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers segmented on the purchases of orders, uploads, feed and reorder club together."""
    inp = Inputs(spark, data_dir)
    raw = {
        "orders": inp.raw(),
        "upload": ingest_raw_csv(spark, data_dir),
        "feed": merge.distinct_events(tables.line_events(spark, data_dir)),
        "club": tables.club_lines(spark, data_dir),
    }
    return channels.all_channel_segments(raw, inp.codes(), inp.publish, main="orders")


def merge_line_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into the raw table in overlapping batches, each event once."""
    inp = Inputs(spark, data_dir)
    schema, table = inp.schema(config.RAW_LAYER), "raw_with_events"
    path = new_version_path(spark, schema, table)
    merge.start_target(inp.raw(), path)
    events = tables.line_events(spark, data_dir)
    day = F.to_date("arrived_at")
    bounds = events.agg(F.min(day).alias("lo"), F.max(day).alias("hi")).first()
    if bounds.lo is not None:
        span = (bounds.hi - bounds.lo).days
        cut1 = bounds.lo + dt.timedelta(days=span // 2)
        cut2 = bounds.lo + dt.timedelta(days=(3 * span) // 4)
        batches = [
            events.filter(day <= F.lit(cut2)),  # first batch
            events.filter(day >= F.lit(cut1)),  # overlaps the first
            events.filter(day >= F.lit(cut1)),  # a rerun of the second
        ]
        for batch in batches:
            merge.merge_events(spark, batch, path)
    return name_version(spark, path, schema, table)


def incremental_customer_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the customer dimension after the feed's lines, rescoring everyone."""
    inp = Inputs(spark, data_dir)
    purchases = inp.purchases()
    # The state that a refresh starts from: totals per invoice and metrics per customer.
    invoices = inp.publish(rfm.customer_invoice_totals(purchases), config.ANALYTICS_LAYER, "customer_invoices")
    countries = rfm.greatest_value(purchases, ["customer_id"], "country", "primary_country")
    stored = inp.publish(
        rfm.metrics_from_invoices(invoices, countries, date_lit(config.AS_OF)),
        config.ANALYTICS_LAYER,
        "customer_aggregates",
    )
    new_purchases = merge.new_purchase_lines(tables.line_events(spark, data_dir), inp.codes())
    refreshed = merge.refresh_customer_aggregates(stored, invoices, new_purchases)
    return inp.publish(rfm.dim_customer_from_aggregates(refreshed), config.ANALYTICS_LAYER, "dim_customer_refreshed")


def late_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed lines that arrived more than a day after their order time."""
    return feed.late_event_report(tables.line_events(spark, data_dir))


def event_redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed deliveries, events and repeats per arrival day."""
    return feed.event_redelivery_report(tables.line_events(spark, data_dir))


def late_revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each order month's feed revenue became known as late lines arrived."""
    events = merge.distinct_events(tables.line_events(spark, data_dir))
    return feed.late_revenue_by_month(views.feed_purchases(events, Inputs(spark, data_dir).codes()))


# -- live feed (Structured Streaming) ---------------------------------------------


def _run_view(spark: SparkSession, data_dir: str, view) -> runner.ViewRunner:
    feed_runner = runner.ViewRunner(spark, view, tables.table_path(data_dir, "line_events"))
    feed_runner.run()
    return feed_runner


def stream_hourly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase revenue per order hour, maintained from the feed."""
    codes = Inputs(spark, data_dir).codes()
    return _run_view(spark, data_dir, runner.hourly_revenue_view(codes)).results()


def stream_sliding_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 24-hour purchase revenue for every whole hour, maintained from the feed."""
    codes = Inputs(spark, data_dir).codes()
    return _run_view(spark, data_dir, runner.sliding_revenue_view(codes)).results()


def stream_customer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers' shopping sessions, maintained from the feed."""
    codes = Inputs(spark, data_dir).codes()
    return _run_view(spark, data_dir, runner.customer_sessions_view(codes)).results()


def stream_running_customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running purchase totals per customer, maintained from the feed."""
    codes = Inputs(spark, data_dir).codes()
    return _run_view(spark, data_dir, runner.running_customer_totals_view(codes)).results()


def stream_top_products_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five best-selling products of each order day, maintained from the feed."""
    codes = Inputs(spark, data_dir).codes()
    return _run_view(spark, data_dir, runner.top_products_daily_view(codes)).results()


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed events failing each cleaning rule per arrival hour."""
    codes = Inputs(spark, data_dir).codes()
    return _run_view(spark, data_dir, runner.quality_monitor_view(codes)).results()


def stream_line_events_to_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed loaded into a raw table, each event once."""
    return _run_view(spark, data_dir, runner.raw_loader_view()).events().select(*runner.EVENT_COLUMNS)


def stream_cancellations_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cancellation of the feed with the purchase it most likely undoes."""
    codes = Inputs(spark, data_dir).codes()
    matcher = cancellations.CancellationMatcher(spark, tables.table_path(data_dir, "line_events"), codes)
    matcher.run()
    return matcher.results()


def stream_revenue_with_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly feed revenue finalised after a two-hour lateness allowance."""
    codes = Inputs(spark, data_dir).codes()
    source = tables.table_path(data_dir, "line_events")
    root = runner.view_root(spark, "revenue_with_watermark", source)
    sink = f"{root}/result"
    runner.watermarked_hourly_revenue(spark, source, codes, sink, f"{root}/checkpoint")
    return spark.read.schema(
        "window_start timestamp_ntz, window_end timestamp_ntz, lines bigint, revenue decimal(28,2)"
    ).parquet(sink)


# -- models --------------------------------------------------------------------


def churn_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn probability per customer after 2011-09-09."""
    return models.churn_prediction(Inputs(spark, data_dir).purchases())


def clv_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast revenue per customer for the 91 days after 2011-09-09."""
    return models.clv_forecast(Inputs(spark, data_dir).purchases())


def customer_kmeans_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """K-means clusters of customers on scaled RFM values."""
    return models.customer_kmeans_segments(Inputs(spark, data_dir).dim_customer())


def demand_forecast_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly unit forecasts of the 50 best-selling products."""
    return models.demand_forecast_weekly(Inputs(spark, data_dir).purchases())
