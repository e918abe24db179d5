"""Queries without one exact answer, checked against brute force or held-out data."""

from __future__ import annotations

import csv
import datetime as dt
import math
import os
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from tillroll import jobs
from tillroll.operators import baskets, models
from tillroll.sources import tables


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


def _duck(data_dir, sql):
    con = duckdb.connect()
    for t in ("order_lines", "excluded_codes", "csv_lines"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


def test_approx_distinct_within_five_percent(spark, sf):
    got = jobs.approx_distinct_customers_monthly(spark, sf)
    exact = jobs.stg_purchases(spark, sf).filter("invoice_date IS NOT NULL").groupBy(
        F.trunc("invoice_date", "month").alias("month_start")
    ).agg(F.count_distinct("customer_id").alias("c"), F.count_distinct("invoice_id").alias("i"), F.count("*").alias("n"))
    rows = got.join(exact, "month_start").collect()
    assert len(rows) == got.count() == exact.count()
    for r in rows:
        assert r.lines == r.n
        assert abs(r.customers_est - r.c) <= 0.05 * r.c
        assert abs(r.invoices_est - r.i) <= 0.05 * r.i


def _rank_ok(values, q, answer):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    slack = max(1, 0.01 * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == answer]
    return any(abs(rank - target) <= slack for rank in ranks)


def test_price_quantiles_rank_error(spark, sf):
    got = {r.stock_code: r for r in jobs.approx_price_quantiles(spark, sf).collect()}
    prices = {}
    for r in jobs.stg_purchases(spark, sf).select("stock_code", "unit_price").collect():
        prices.setdefault(r.stock_code, []).append(r.unit_price)
    assert set(got) == set(prices)
    for code, values in prices.items():
        row = got[code]
        assert row.lines == len(values)
        assert row.p50 <= row.p90 <= row.p99
        for q, answer in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert _rank_ok(values, q, answer)


def test_rfm_thresholds_rank_error(spark, sf):
    got = jobs.approx_rfm_thresholds(spark, sf).collect()
    agg = jobs.customer_aggregates(spark, sf).collect()
    assert len(got) == 12
    for r in got:
        values = [float(getattr(a, r.metric)) for a in agg if getattr(a, r.metric) is not None]
        assert _rank_ok(values, r.q, r.threshold)


def test_heavy_hitters(spark, sf):
    got = {r.stock_code: r.lines_est for r in jobs.approx_heavy_hitter_products(spark, sf).collect()}
    counts = {r.stock_code: r["count"] for r in jobs.stg_purchases(spark, sf).groupBy("stock_code").count().collect()}
    n = sum(counts.values())
    for code, c in counts.items():
        if c >= 0.01 * n:
            assert code in got
    for code, est in got.items():
        assert counts[code] >= 0.009 * n
        assert abs(est - counts[code]) <= 0.001 * n


def test_stratified_sample_sizes_and_repeatability(spark, sf):
    first = jobs.stratified_customer_sample(spark, sf).collect()
    second = jobs.stratified_customer_sample(spark, sf).collect()
    assert sorted(first) == sorted(second)
    sizes = {r.segment_label: r["count"] for r in jobs.Inputs(spark, sf).dim_customer().groupBy("segment_label").count().collect()}
    taken = {}
    for r in first:
        taken[r.segment_label] = taken.get(r.segment_label, 0) + 1
    assert taken == {s: math.ceil(0.1 * n) for s, n in sizes.items()}
    assert len({r.customer_id for r in first}) == len(first)


def test_identity_components_match_union_find(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    got = {r.customer_id: (r.core, r.component_id, r.component_size) for r in jobs.customer_identity_components(spark, data_dir).collect()}
    rows = tables.order_lines(spark, data_dir).select("invoice", "customer_id").collect()
    ids = sorted({r.customer_id for r in rows if r.customer_id is not None and r.customer_id.strip(" ") != ""})
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    def core(x):
        t = x.strip(" ")
        return t[:-2] if t.endswith(".0") else t

    groups = {}
    for r in rows:
        if r.invoice is not None and r.customer_id in parent:
            groups.setdefault(("inv", r.invoice), []).append(r.customer_id)
    for i in ids:
        groups.setdefault(("core", core(i)), []).append(i)
    for members in groups.values():
        for m in members[1:]:
            union(members[0], m)
    comp = {i: find(i) for i in ids}
    size = {}
    for c in comp.values():
        size[c] = size.get(c, 0) + 1
    want = {i: (core(i), comp[i], size[comp[i]]) for i in ids}
    assert got == want


def test_churn_auc(spark, sf):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    scored = jobs.churn_prediction(spark, sf)
    test = scored.filter("in_test").withColumn("label", F.col("churned").cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="churn_probability", labelCol="label").evaluate(test)
    assert auc >= 0.70
    share = scored.filter("in_test").count() / scored.count()
    assert 0.1 < share < 0.3


def test_clv_beats_naive(spark, sf):
    row = jobs.clv_forecast(spark, sf).agg(
        F.avg(F.abs(F.col("predicted_revenue") - F.col("actual_revenue"))).alias("model"),
        F.avg(F.abs(F.col("naive_revenue") - F.col("actual_revenue"))).alias("naive"),
        F.min("predicted_revenue").alias("low"),
    ).first()
    assert row.model <= row.naive and row.low >= 0


def test_demand_forecast_beats_naive(spark, sf):
    df = jobs.demand_forecast_weekly(spark, sf)
    row = df.agg(
        F.sum(F.abs(F.col("forecast_units") - F.col("actual_units"))).alias("model"),
        F.sum(F.abs(F.col("naive_units") - F.col("actual_units"))).alias("naive"),
        F.count("*").alias("n"),
        F.countDistinct("stock_code").alias("products"),
    ).first()
    assert row.model <= row.naive
    assert row.products == 50 and row.n == 400


def test_kmeans_groups_beat_random_assignment(spark, sf):
    out = jobs.customer_kmeans_segments(spark, sf).withColumn("x", F.col("scaled_rfm"))
    pdf = out.select("cluster", "x").toPandas()
    import numpy as np

    points = np.array(pdf["x"].tolist())
    labels = pdf["cluster"].to_numpy()

    def spread(lab):
        return sum(((points[lab == c] - points[lab == c].mean(axis=0)) ** 2).sum() for c in np.unique(lab))

    rng = np.random.default_rng(0)
    assert len(np.unique(labels)) == 5
    assert spread(labels) < 0.6 * spread(rng.permutation(labels))


def test_recommendations_beat_popularity_on_held_out_month(spark, sf):
    purchases = jobs.stg_purchases(spark, sf)
    cut = dt.date(2011, 9, 9)
    history = purchases.filter(F.col("invoice_date") <= F.lit(cut))
    future = purchases.filter(F.col("invoice_date") > F.lit(cut)).select("customer_id", "stock_code").distinct()
    recs = baskets.next_basket_recommendation(history)
    popular = history.groupBy("stock_code").agg(F.countDistinct("customer_id").alias("n")).orderBy(F.desc("n"), "stock_code").limit(10)
    customers = recs.select("customer_id").distinct()
    pop_recs = customers.crossJoin(popular.select("stock_code"))
    hits = recs.join(future, ["customer_id", "stock_code"]).count()
    pop_hits = pop_recs.join(future, ["customer_id", "stock_code"]).count()
    assert recs.groupBy("customer_id").count().agg(F.max("count")).first()[0] <= 10
    assert hits >= pop_hits > 0


def test_csv_upload_matches_python_csv(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    got = {(r.file_name, r.line_no): tuple(r)[2:] for r in jobs.ingest_raw_csv(spark, data_dir).collect()}
    lines = tables.csv_lines(spark, data_dir).orderBy("file_name", "line_no").collect()
    header = "invoice,stockcode,description,quantity,invoicedate,price,customer_id,country"
    want = {}
    for r in lines:
        text = r.line[:-1] if r.line.endswith("\r") else r.line
        if r.line_no == 1 or text in ("", header):
            continue
        fields = next(csv.reader([text]))
        raw = [f for f in text.split(",")]
        if len(fields) != 8:
            continue
        quoted_empty = {i for i, f in enumerate(fields) if f == "" and '""' in text}
        del raw, quoted_empty
        q, ts, p = fields[3], fields[4], fields[5]
        try:
            qv = int(q) if q else None
            tv = dt.datetime.strptime(ts, "%Y-%m-%d %H:%M:%S") if ts else None
            if p and (len(p.split(".")[-1]) > 2 if "." in p else False):
                continue
            pv = Decimal(p) if p else None
        except ValueError:
            continue
        if q and not q.lstrip("+-").isdigit():
            continue
        want[(r.file_name, r.line_no)] = (fields[0], fields[1], fields[2], qv, tv, pv, fields[6], fields[7])

    def unify(row):
        # Python's csv reader cannot tell an unquoted empty field from a quoted one.
        return tuple("" if v is None else v for v in row)

    assert {k: unify(v) for k, v in got.items()} == {k: unify(v) for k, v in want.items()}
