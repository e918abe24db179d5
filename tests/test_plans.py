"""Layer refresh, exports, merges and incremental refresh over a sample folder."""

from __future__ import annotations

import os

from tests.helpers import spark_rows
from tillroll import jobs
from tillroll.operators import rfm, staging
from tillroll.plans import merge
from tillroll.sources import tables


def test_refresh_layers_twice_gives_same_tables(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    first = {r.table_name: r.row_count for r in jobs.refresh_all_layers(spark, data_dir).collect()}
    second = {r.table_name: r.row_count for r in jobs.refresh_all_layers(spark, data_dir).collect()}
    assert first == second
    assert first["DIM_DATE"] == 761
    assert first["FACT_SALES"] == first["STAGING.STG_PURCHASES"]
    assert first["STAGING.STG_PURCHASES"] + first["STAGING.STG_RETURNS"] <= first["STAGING.STG_TRANSACTIONS"]


def test_exports_report_rows_and_columns(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    report = {r.dataset: (r.row_count, r.column_count) for r in jobs.export_dashboard_extracts(spark, data_dir).collect()}
    dim = jobs.dim_customer(spark, data_dir).count()
    assert report["dim_customer"] == (dim, 16)
    assert report["segment_summary"][1] == 6
    assert report["fact_sales"] == (jobs.fact_sales(spark, data_dir).count(), 12)


def test_merge_adds_each_event_once(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    merged = jobs.merge_line_events(spark, data_dir)
    raw_rows = tables.order_lines(spark, data_dir).count()
    events = tables.line_events(spark, data_dir).select("event_id").distinct().count()
    assert merged.count() == raw_rows + events
    assert merged.filter("event_id IS NOT NULL").select("event_id").distinct().count() == events


def test_incremental_refresh_equals_full_rebuild(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    got = spark_rows(jobs.incremental_customer_refresh(spark, data_dir))
    inp = jobs.Inputs(spark, data_dir)
    combined = inp.raw().unionByName(merge.distinct_events(tables.line_events(spark, data_dir)).select(*inp.raw().columns))
    want = spark_rows(rfm.dim_customer(staging.stg_purchases(staging.stg_transactions(combined, inp.codes()))))
    assert got == want
