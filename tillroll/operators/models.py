"""Predictive customer and product models on Spark ML.

Features are per-customer (or per product-week) aggregates computed with
DataFrame operations, so model inputs are small, one row per customer, and
training runs distributed in ``pyspark.ml``. Every model only sees lines up to
its cutoff; targets come from the period after it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll import config
from tillroll.functions.calendar import date_lit, week_start
from tillroll.storage import written_table

CHURN_CUTOFF = dt.date(2011, 9, 9)
HORIZON_DAYS = 91

FEATURES = (
    "recency",
    "tenure",
    "orders",
    "lines",
    "units",
    "revenue",
    "products",
    "orders_90",
    "revenue_90",
    "orders_180",
    "revenue_180",
    "avg_order_value",
)


def customer_features(purchases: DataFrame, cutoff: dt.date) -> DataFrame:
    """One row per customer with a dated purchase on or before ``cutoff``: history features."""
    ref = date_lit(cutoff)
    lines = purchases.filter(F.col("invoice_date").isNotNull() & (F.col("invoice_date") <= ref))
    age = F.datediff(ref, F.col("invoice_date"))
    per_invoice = lines.groupBy("customer_id", "invoice_id").agg(
        F.min("invoice_date").alias("d"),
        F.count(F.lit(1)).alias("n"),
        F.sum("quantity").alias("q"),
        F.sum("line_revenue").alias("r"),
        F.min(age).alias("age"),
    )
    per_customer = per_invoice.groupBy("customer_id").agg(
        F.min("d").alias("first_date"),
        F.max("d").alias("last_date"),
        F.count("invoice_id").alias("orders"),
        F.sum("n").alias("lines"),
        F.sum("q").alias("units"),
        F.sum("r").alias("revenue"),
        F.count(F.when(F.col("age") < 90, F.lit(1))).alias("orders_90"),
        F.coalesce(F.sum(F.when(F.col("age") < 90, F.col("r"))), F.lit(0)).alias("revenue_90"),
        F.count(F.when(F.col("age") < 180, F.lit(1))).alias("orders_180"),
        F.coalesce(F.sum(F.when(F.col("age") < 180, F.col("r"))), F.lit(0)).alias("revenue_180"),
    )
    products = lines.groupBy("customer_id").agg(F.count_distinct("stock_code").alias("products"))
    out = per_customer.join(products, "customer_id").select(
        "customer_id",
        F.datediff(ref, F.col("last_date")).cast("double").alias("recency"),
        F.datediff(F.col("last_date"), F.col("first_date")).cast("double").alias("tenure"),
        F.col("orders").cast("double").alias("orders"),
        F.col("lines").cast("double").alias("lines"),
        F.col("units").cast("double").alias("units"),
        F.col("revenue").cast("double").alias("revenue"),
        F.col("products").cast("double").alias("products"),
        F.col("orders_90").cast("double").alias("orders_90"),
        F.col("revenue_90").cast("double").alias("revenue_90"),
        F.col("orders_180").cast("double").alias("orders_180"),
        F.col("revenue_180").cast("double").alias("revenue_180"),
        # Lines without an invoice number count as one order here.
        (F.col("revenue") / F.greatest("orders", F.lit(1))).cast("double").alias("avg_order_value"),
    )
    return out


def future_revenue(purchases: DataFrame, start_exclusive: dt.date, end_inclusive: dt.date) -> DataFrame:
    """Per customer: lines and revenue dated after ``start_exclusive`` up to ``end_inclusive``."""
    lines = purchases.filter(
        (F.col("invoice_date") > date_lit(start_exclusive)) & (F.col("invoice_date") <= date_lit(end_inclusive))
    )
    return lines.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("future_lines"), F.sum("line_revenue").alias("future_revenue")
    )


def in_test_split(customer_id, test_share: float = 0.2, seed: int = 7):
    """Repeatable random split: a customer is in the test set by a hash of its id."""
    return F.pmod(F.xxhash64(F.lit(seed), customer_id), F.lit(1000)) < F.lit(int(test_share * 1000))


def _assembler(cols=FEATURES) -> VectorAssembler:
    return VectorAssembler(inputCols=list(cols), outputCol="features")


def churn_prediction(
    purchases: DataFrame,
    cutoff: dt.date = CHURN_CUTOFF,
    horizon_end: dt.date = config.AS_OF,
    seed: int = 7,
) -> DataFrame:
    """Probability that each customer buys nothing in the horizon after ``cutoff``.

    Gradient-boosted trees on history features; trained on a repeatable 80%
    of customers, scored for all, with ``in_test`` marking the held-out 20%.
    """
    feats = customer_features(purchases, cutoff)
    future = future_revenue(purchases, cutoff, horizon_end)
    data = written_table(
        feats.join(future, "customer_id", "left")
        .withColumn("churned", F.when(F.col("future_lines").isNull(), F.lit(1)).otherwise(F.lit(0)))
        .withColumn("label", F.col("churned").cast("double"))
        .withColumn("in_test", in_test_split(F.col("customer_id"), seed=seed))
    )
    model = Pipeline(
        stages=[_assembler(), GBTClassifier(featuresCol="features", labelCol="label", maxIter=20, maxDepth=3, seed=seed)]
    ).fit(data.filter(~F.col("in_test")))
    scored = model.transform(data)
    return scored.select(
        "customer_id",
        F.col("churned").cast("int"),
        vector_to_array("probability")[1].alias("churn_probability"),
        "in_test",
    )


def value_bin(features: DataFrame) -> DataFrame:
    """Add ``bin``: 125 cells of recency x recent orders x recent revenue."""
    r = (
        F.when(F.col("recency") <= 30, 0)
        .when(F.col("recency") <= 90, 1)
        .when(F.col("recency") <= 180, 2)
        .when(F.col("recency") <= 365, 3)
        .otherwise(4)
    )
    f = (
        F.when(F.col("orders_180") == 0, 0)
        .when(F.col("orders_180") <= 1, 1)
        .when(F.col("orders_180") <= 3, 2)
        .when(F.col("orders_180") <= 7, 3)
        .otherwise(4)
    )
    m = (
        F.when(F.col("revenue_90") <= 0, 0)
        .when(F.col("revenue_90") <= 200, 1)
        .when(F.col("revenue_90") <= 1000, 2)
        .when(F.col("revenue_90") <= 5000, 3)
        .otherwise(4)
    )
    return features.withColumn("bin", (r * 25 + f * 5 + m).cast("int"))


def clv_forecast(
    purchases: DataFrame,
    cutoff: dt.date = CHURN_CUTOFF,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Forecast each customer's revenue in the ``horizon_days`` after ``cutoff``.

    Absolute error is smallest at the conditional median, and future revenue
    is zero for many customers and heavy-tailed for the rest. The model is a
    conditional median: customers are binned by recency, recent orders and
    recent revenue, and each bin's median future revenue is learned one
    horizon earlier (features up to cutoff - horizon, revenue of the horizon
    up to the cutoff). ``naive_revenue`` is the revenue of the horizon before
    the cutoff.
    """
    train_cut = cutoff - dt.timedelta(days=horizon_days)
    horizon_end = cutoff + dt.timedelta(days=horizon_days)
    train = value_bin(customer_features(purchases, train_cut)).join(
        future_revenue(purchases, train_cut, cutoff), "customer_id", "left"
    )
    target = F.coalesce(F.col("future_revenue"), F.lit(0)).cast("double")
    # At most 125 bins, plus one overall median as the fallback.
    medians = train.groupBy("bin").agg(F.percentile_approx(target, 0.5, 10_000).alias("bin_median"))
    overall = train.agg(F.percentile_approx(target, 0.5, 10_000).alias("overall_median"))
    feats = value_bin(customer_features(purchases, cutoff))
    naive = future_revenue(purchases, train_cut, cutoff).select(
        "customer_id", F.col("future_revenue").cast("double").alias("naive_revenue")
    )
    actual = future_revenue(purchases, cutoff, horizon_end)
    scored = (
        feats.join(F.broadcast(medians), "bin", "left")
        .crossJoin(F.broadcast(overall))
        .join(actual, "customer_id", "left")
        .join(naive, "customer_id", "left")
    )
    return scored.select(
        "customer_id",
        F.greatest(F.coalesce(F.col("bin_median"), F.col("overall_median"), F.lit(0.0)), F.lit(0.0)).alias(
            "predicted_revenue"
        ),
        F.coalesce(F.col("future_revenue"), F.lit(0)).cast("double").alias("actual_revenue"),
        F.coalesce(F.col("naive_revenue"), F.lit(0.0)).alias("naive_revenue"),
    )


def customer_kmeans_segments(dim_customer: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """Clusters of customers by scaled log recency, frequency and monetary value.

    Features are log1p of days since last purchase (shifted to be >= 0),
    orders and revenue, standardised; k-means|| with a fixed seed. A customer
    without a dated purchase counts as long ago as the one that has waited longest.
    """
    longest = dim_customer.agg(F.coalesce(F.max("recency_days"), F.lit(0))).first()[0]
    recency = F.coalesce("recency_days", F.lit(longest))
    feats = dim_customer.select(
        "customer_id",
        "segment_label",
        "recency_days",
        "total_orders",
        "total_revenue",
        F.log1p(F.greatest(recency, F.lit(0)).cast("double")).alias("r"),
        F.log1p(F.col("total_orders").cast("double")).alias("f"),
        F.log1p(F.greatest(F.col("total_revenue"), F.lit(0)).cast("double")).alias("m"),
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=["r", "f", "m"], outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed),
        ]
    )
    model = pipeline.fit(feats)
    out = model.transform(feats)
    return out.select(
        "customer_id",
        F.col("cluster").cast("int"),
        "segment_label",
        "recency_days",
        "total_orders",
        "total_revenue",
        vector_to_array("features").alias("scaled_rfm"),
    )


def demand_forecast_weekly(
    purchases: DataFrame,
    last_train_week: dt.date = dt.date(2011, 9, 26),
    weeks: int = 8,
    top_n: int = 50,
    history_weeks: int = 26,
) -> DataFrame:
    """Weekly units of the ``top_n`` products for ``weeks`` weeks after the last training week.

    Weekly units of a product are lumpy (a few very large orders), so the
    forecast is the median of its last ``history_weeks`` training weeks, weeks
    without sales counted as zero. ``naive_units`` is the same week a year
    (52 weeks) earlier. Weeks start on Monday.
    """
    dated = purchases.filter(F.col("invoice_date").isNotNull()).withColumn("week_start", week_start(F.col("invoice_date")))
    weekly = dated.groupBy("stock_code", "week_start").agg(F.sum("quantity").alias("units"))
    train_end = date_lit(last_train_week)
    ranking = (
        weekly.filter(F.col("week_start") <= train_end)
        .groupBy("stock_code")
        .agg(F.sum("units").alias("total"))
        .withColumn("rk", F.row_number().over(Window.orderBy(F.col("total").desc(), F.col("stock_code").asc())))
        .filter(F.col("rk") <= top_n)
        .select("stock_code")
    )
    # A top-N list is at most top_n rows.
    units = weekly.join(F.broadcast(ranking), "stock_code")
    history = [last_train_week - dt.timedelta(days=7 * i) for i in range(history_weeks)]
    past = (
        ranking.select("stock_code", F.explode(F.array(*[date_lit(d) for d in history])).alias("week_start"))
        .join(units, ["stock_code", "week_start"], "left")
        .groupBy("stock_code")
        .agg(F.median(F.coalesce(F.col("units"), F.lit(0)).cast("double")).alias("level"))
    )
    horizon = [last_train_week + dt.timedelta(days=7 * (i + 1)) for i in range(weeks)]
    grid = ranking.select("stock_code", F.explode(F.array(*[date_lit(d) for d in horizon])).alias("week_start"))
    actual = units.select("stock_code", "week_start", F.col("units").alias("actual_units"))
    naive = units.select(
        "stock_code", F.date_add(F.col("week_start"), 364).alias("week_start"), F.col("units").alias("naive_units")
    )
    joined = (
        grid.join(actual, ["stock_code", "week_start"], "left")
        .join(naive, ["stock_code", "week_start"], "left")
        .join(past, "stock_code", "left")
    )
    return joined.select(
        "stock_code",
        "week_start",
        F.greatest(F.coalesce(F.col("level"), F.lit(0.0)), F.lit(0.0)).alias("forecast_units"),
        F.coalesce(F.col("actual_units"), F.lit(0)).cast("bigint").alias("actual_units"),
        F.coalesce(F.col("naive_units"), F.lit(0)).cast("bigint").alias("naive_units"),
    )
