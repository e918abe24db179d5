"""The distributed exact quintiles equal SQL's NTILE, for any partitioning."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tillroll.functions.exact import round_ratio
from tillroll.operators.ranking import Ordering, exact_ntiles, ntile_bucket, top_k_per_group
from tillroll.operators.rfm import segment_label
from tillroll.operators.trends import score_grid
from tillroll import config


def _metric_rows(n, kind):
    rows = []
    for i in range(n):
        if kind == "distinct":
            v = i * 7 % (n or 1)
        elif kind == "equal":
            v = 3
        else:
            v = None if i % 3 == 0 else i % 4
        rows.append((f"id{i:05d}", v))
    return rows


@pytest.mark.parametrize("n", [0, 1, 4, 5, 7, 61])
@pytest.mark.parametrize("kind", ["distinct", "equal", "nulls"])
@pytest.mark.parametrize("parts", [1, 3, 8])
def test_matches_builtin_ntile(spark, n, kind, parts):
    df = spark.createDataFrame(_metric_rows(n, kind), "customer_id string, metric long")
    got = exact_ntiles(
        df,
        "customer_id",
        {"asc_score": Ordering("metric"), "desc_score": Ordering("metric", descending=True, nulls_first=True)},
        5,
        num_partitions=parts,
    )
    want = df.select(
        "customer_id",
        F.ntile(5).over(Window.orderBy(F.col("metric").asc_nulls_first(), "customer_id")).alias("asc_score"),
        F.ntile(5).over(Window.orderBy(F.col("metric").desc_nulls_first(), "customer_id")).alias("desc_score"),
    )
    got_rows = sorted(tuple(r) for r in got.select("customer_id", "asc_score", "desc_score").collect())
    want_rows = sorted(tuple(r) for r in want.collect())
    assert got_rows == want_rows


def test_seven_rows_split(spark):
    df = spark.range(7).select(F.col("id").alias("pos"))
    got = [r[0] for r in df.select(ntile_bucket(F.col("pos"), F.lit(7), 5)).collect()]
    assert got == [1, 1, 2, 2, 3, 4, 5]


def test_grouped_ntile_matches_partitioned_window(spark):
    rows = [(f"c{i:03d}", ["UK", "FR", None][i % 3] if i < 200 else "UK", i % 11) for i in range(260)]
    df = spark.createDataFrame(rows, "customer_id string, country string, metric long")
    got = exact_ntiles(df, "customer_id", {"s": Ordering("metric")}, 5, group_cols=["country"], num_partitions=4)
    w = Window.partitionBy("country").orderBy(F.col("metric").asc_nulls_first(), "customer_id")
    want = df.select("customer_id", F.ntile(5).over(w).alias("s"))
    assert sorted(tuple(r) for r in got.select("customer_id", "s").collect()) == sorted(
        tuple(r) for r in want.collect()
    )


def test_top_k_with_salt_matches_window(spark):
    rows = [(["UK", "FR"][i % 5 == 0], f"c{i:04d}", (i * 37) % 101) for i in range(1000)]
    df = spark.createDataFrame(rows, "country string, customer_id string, revenue long")
    order = [F.col("revenue").desc(), F.col("customer_id").asc()]
    got = top_k_per_group(df, ["country"], order, 10, "rk", salt_col="customer_id", salt_buckets=16)
    w = Window.partitionBy("country").orderBy(*order)
    want = df.withColumn("rk", F.row_number().over(w)).filter("rk <= 10")
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in want.collect())


def test_segment_cells(spark):
    grid = score_grid(spark)
    labels = grid.select(segment_label(F.col("r_score"), F.col("f_score"), F.col("m_score")).alias("s"))
    counts = {r.s: r["count"] for r in labels.groupBy("s").count().collect()}
    assert counts == {
        "Champions": 8,
        "Loyal Customers": 4,
        "New Customers": 20,
        "Potential Loyalists": 18,
        "At Risk": 8,
        "Cant Lose Them": 22,
        "Lost": 8,
        "Need Attention": 13,
        "Other": 24,
    }
    assert len(config.SEGMENT_RULES) == 9


def test_mean_rounds_once(spark):
    rows = [(1.01,)] * 10_000 + [(1.00,)] * 10_001
    df = spark.createDataFrame(rows, "x double").select(F.col("x").cast("decimal(20,2)").alias("x"))
    mean = df.agg(round_ratio(F.sum("x"), F.count("x"), 2).alias("m")).first().m
    assert str(mean) == "1.00"


@pytest.mark.parametrize(
    "num,den,places,expected",
    [(1, 8, 2, "0.13"), (-1, 8, 2, "-0.13"), (5, 2, 0, "3"), (-5, 2, 0, "-3"), (1, 3, 1, "0.3"), (2, 3, 1, "0.7")],
)
def test_round_half_away_from_zero(spark, num, den, places, expected):
    df = spark.range(1).select(
        round_ratio(F.lit(num).cast("decimal(10,2)"), F.lit(den), places).alias("v"),
    )
    assert str(df.first().v) == expected
