"""Time trends: monthly and daily revenue, buying hours, pivots, cubes and calendars.

Each report first aggregates to a calendar grain (month, day, hour of week),
so the ordered windows without a partition see at most a few thousand rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll import config
from tillroll.functions.calendar import date_lit, month_start
from tillroll.functions.exact import pct
from tillroll.operators.rfm import Rule, segment_label, segment_rule_no


def monthly_revenue_trend(purchases: DataFrame) -> DataFrame:
    """Gross revenue, orders and customers per month, gaps filled with zeros, with month-over-month change."""
    dated = purchases.filter(F.col("invoice_date").isNotNull())
    monthly = dated.groupBy(month_start(F.col("invoice_date")).alias("month_start")).agg(
        F.sum("line_revenue").alias("revenue"),
        F.count_distinct("invoice_id").alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
    )
    bounds = monthly.agg(F.min("month_start").alias("lo"), F.max("month_start").alias("hi"))
    months = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month_start"))
    filled = months.join(monthly, "month_start", "left").select(
        "month_start",
        F.coalesce(F.col("revenue"), F.lit(0)).cast("decimal(28,2)").alias("revenue"),
        F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce(F.col("customers"), F.lit(0)).cast("bigint").alias("customers"),
    )
    prev = F.lag("revenue").over(Window.orderBy("month_start"))
    with_prev = filled.withColumn("prev_revenue", prev.cast("decimal(28,2)"))
    change = F.col("revenue") - F.col("prev_revenue")
    return with_prev.select(
        "month_start",
        "revenue",
        "orders",
        "customers",
        "prev_revenue",
        pct(change, F.col("prev_revenue"), precision=12, part_scale=2, whole_scale=2).alias("mom_pct"),
    )


def daily_revenue_moving_average(purchases: DataFrame, calendar: DataFrame, days: int = 7) -> DataFrame:
    """Revenue of each calendar day and its trailing ``days``-day mean over the gap-free calendar."""
    daily = purchases.filter(F.col("invoice_date").isNotNull()).groupBy(F.col("invoice_date").alias("date_key")).agg(
        F.sum("line_revenue").alias("revenue"), F.count(F.lit(1)).alias("lines")
    )
    # The calendar is a bounded dimension; the day totals join it by date.
    joined = calendar.select("date_key").join(daily, "date_key", "left").select(
        "date_key",
        F.coalesce(F.col("revenue"), F.lit(0)).cast("decimal(28,2)").alias("revenue"),
        F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
    )
    w = Window.orderBy("date_key").rowsBetween(-(days - 1), Window.currentRow)
    return joined.select("date_key", "revenue", F.avg(F.col("revenue").cast("double")).over(w).alias("avg_7d"), "lines")


def weekday_hour_revenue(purchases: DataFrame) -> DataFrame:
    """Lines, orders, revenue and revenue share per weekday (0 = Sunday) and hour."""
    agg = (
        purchases.filter(F.col("invoice_ts").isNotNull())
        .groupBy("invoice_dayofweek", "invoice_hour")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("invoice_id").alias("orders"),
            F.sum("line_revenue").cast("decimal(28,2)").alias("revenue"),
        )
    )
    total = F.sum("revenue").over(Window.partitionBy())
    return agg.select(
        "invoice_dayofweek",
        "invoice_hour",
        "lines",
        "orders",
        "revenue",
        pct(F.col("revenue"), total, part_scale=2, whole_scale=2).alias("share_pct"),
    )


def month_keys(start: dt.date, end: dt.date) -> list[str]:
    """Column names m_YYYY_MM of every month from ``start`` to ``end``."""
    out = []
    y, m = start.year, start.month
    while (y, m) <= (end.year, end.month):
        out.append(f"m_{y:04d}_{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def country_month_pivot(
    purchases: DataFrame, start: dt.date = config.CALENDAR_START, end: dt.date = config.CALENDAR_END
) -> DataFrame:
    """One row per line country with one revenue column per month and the total.

    Lines are summed per (country, month) once; months and total come from those sums.
    """
    keys = month_keys(start, end)
    lines = purchases.filter(
        F.col("invoice_date").isNotNull()
        & (F.col("invoice_date") >= date_lit(start))
        & (F.col("invoice_date") <= date_lit(end))
    ).withColumn("month_key", F.date_format(F.col("invoice_date"), "'m_'yyyy_MM"))
    monthly = lines.groupBy("country", "month_key").agg(F.sum("line_revenue").alias("revenue"))
    return monthly.groupBy("country").agg(
        *[F.sum(F.when(F.col("month_key") == key, F.col("revenue"))).cast("decimal(28,2)").alias(key) for key in keys],
        F.sum("revenue").cast("decimal(28,2)").alias("total"),
    )


def segment_country_cube(dim_customer: DataFrame) -> DataFrame:
    """Revenue over every combination of segment and primary country, with subtotals and total."""
    cube = dim_customer.cube("segment_label", "primary_country").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("total_revenue").cast("decimal(28,2)").alias("revenue"),
        F.grouping("segment_label").alias("_gs"),
        F.grouping("primary_country").alias("_gc"),
    )
    level = (
        F.when((F.col("_gs") == 0) & (F.col("_gc") == 0), F.lit("both"))
        .when(F.col("_gs") == 0, F.lit("segment"))
        .when(F.col("_gc") == 0, F.lit("country"))
        .otherwise(F.lit("all"))
    )
    return cube.select(level.alias("level"), "segment_label", "primary_country", "customers", "revenue")


def score_grid(spark: SparkSession, tiles: int = config.RFM_TILES) -> DataFrame:
    """All score triples (r, f, m) in 1..tiles."""
    ids = spark.range(tiles**3, numPartitions=1)
    return ids.select(
        (F.floor(F.col("id") / F.lit(tiles * tiles)) + 1).cast("int").alias("r_score"),
        (F.floor(F.col("id") / F.lit(tiles)) % tiles + 1).cast("int").alias("f_score"),
        (F.col("id") % tiles + 1).cast("int").alias("m_score"),
    )


def rfm_code_distribution(dim_customer: DataFrame, rules: Sequence[Rule] = config.SEGMENT_RULES) -> DataFrame:
    """Customers and revenue in each of the 125 score cells, empty cells included."""
    spark = dim_customer.sparkSession
    grid = score_grid(spark)
    r, f, m = F.col("r_score"), F.col("f_score"), F.col("m_score")
    cells = grid.select(
        F.concat(r.cast("string"), f.cast("string"), m.cast("string")).alias("rfm_code"),
        segment_label(r, f, m, rules).alias("segment_label"),
    )
    counts = dim_customer.groupBy("rfm_code").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("total_revenue").alias("revenue")
    )
    return cells.join(counts, "rfm_code", "left").select(
        "rfm_code",
        "segment_label",
        F.coalesce(F.col("customers"), F.lit(0)).cast("bigint").alias("customers"),
        F.coalesce(F.col("revenue"), F.lit(0)).cast("decimal(28,2)").alias("revenue"),
    )


def segment_rule_grid(spark: SparkSession, rules: Sequence[Rule]) -> DataFrame:
    """The rule number and label that each of the 125 score triples gets."""
    grid = score_grid(spark)
    r, f, m = F.col("r_score"), F.col("f_score"), F.col("m_score")
    return grid.select(
        "r_score",
        "f_score",
        "m_score",
        segment_rule_no(r, f, m, rules).alias("rule_no"),
        segment_label(r, f, m, rules).alias("segment_label"),
    )


def holiday_season_revenue(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Revenue on weekends and weekdays, in and out of the holiday season, per year."""
    cal = calendar.select("date_key", "year", "is_holiday_season", "is_weekend")
    day_counts = cal.groupBy("year", "is_holiday_season", "is_weekend").agg(F.count(F.lit(1)).alias("days"))
    sales = (
        fact.join(F.broadcast(cal), "date_key")
        .groupBy("year", "is_holiday_season", "is_weekend")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("line_revenue").cast("decimal(28,2)").alias("revenue"))
    )
    return sales.join(day_counts, ["year", "is_holiday_season", "is_weekend"]).select(
        "year",
        "is_holiday_season",
        "is_weekend",
        F.col("days").cast("bigint").alias("days"),
        "lines",
        "revenue",
        (F.col("revenue").cast("double") / F.col("days").cast("double")).alias("revenue_per_day"),
    )
