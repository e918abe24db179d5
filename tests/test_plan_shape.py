"""Plans stay on the JVM: no Python UDF or pandas operator in any batch job but those named here."""

from __future__ import annotations

import inspect
import os
import re

import pytest

from tillroll import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas", "PythonMapInArrow")

# Scores from vectors, and the best division of a series, have no built-in function.
PYTHON_JOBS = ("club_restock_recommendation", "sales_level_shifts")

BATCH_JOBS = sorted(
    name
    for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__
    and list(inspect.signature(fn).parameters) == ["spark", "data_dir"]
    and not name.startswith(("stream_", "_"))
    and name not in PYTHON_JOBS
)


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_in_plan(spark, data_root, name, capsys):
    df = getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001"))
    capsys.readouterr()
    df.explain(mode="formatted")
    plan = capsys.readouterr().out
    assert plan
    for node in PYTHON_NODES:
        assert node not in plan, f"{name} runs Python: {node}"


def test_customer_metrics_hash_aggregate(spark, data_root, capsys):
    df = jobs.customer_aggregates(spark, os.path.join(data_root, "sf0.01"))
    capsys.readouterr()
    df.explain()
    plan = capsys.readouterr().out
    # Lines are hash-aggregated per invoice and country before the greatest country is
    # taken, and the cleaning filter reaches the Parquet scan.
    assert re.search(r"(?<!t)HashAggregate\(keys=\[customer_id#\d+, invoice_id#\d+, country#\d+\]", plan)
    assert "PushedFilters: [IsNotNull(stockcode)" in plan


@pytest.mark.parametrize(
    "name",
    [
        "raw_coverage",
        "purchase_summary",
        "customer_aggregates",
        "cleaning_retention",
        "layer_revenue_reconciliation",
        "customer_cohort_retention",
        "new_vs_returning_monthly",
        "net_revenue_by_customer",
        "return_rate_by_product",
        "country_month_pivot",
        "invoice_integrity",
    ],
)
def test_lines_are_read_once(spark, data_root, name):
    df = getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1


@pytest.mark.parametrize("name", ["raw_coverage", "purchase_summary"])
def test_lines_are_summed_before_distinct_counts_copy_them(spark, data_root, name):
    df = getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert "Expand" in plan and "Aggregate" in plan[plan.index("Expand") :]


def test_baskets_are_shuffled_by_invoice_only_once(spark, data_root):
    df = jobs.basket_pair_counts(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    # Deduplication and the pair join need no shuffle beside the one that all readers share.
    assert "REPARTITION_BY_COL" in plan
    assert not re.search(r"hashpartitioning\(invoice_id#\d+.*ENSURE_REQUIREMENTS", plan)


def test_recommendations_are_summed_and_ranked_where_the_history_is(spark, data_root):
    df = jobs.next_basket_recommendation(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    # What follows from a customer's history is many times as large, and isn't shuffled.
    assert plan.count("Exchange hashpartitioning") == 1
    assert "REPARTITION_BY_COL" in plan
