"""Distinct customers of any period from small daily summaries.

A day's summary is a Theta sketch of its buyers: at most 2^14 hashes, however many bought.
Sketches can be united and intersected, so that a period's buyers, and those who also
bought in the period before, need no order line. Summaries are also united into blocks of
2, 4, 8, ... days. A period consists of a few such blocks instead of all its days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.calendar import date_lit

SKETCH_BITS = 14  # a standard error of 0.8%
BLOCK_LEVELS = 10  # blocks of up to 512 days


def daily_buyers(purchases: DataFrame) -> DataFrame:
    """One summary of the distinct customers for every day with a purchase: invoice_date, buyers."""
    return purchases.filter(F.col("invoice_date").isNotNull()).groupBy("invoice_date").agg(F.theta_sketch_agg("customer_id", SKETCH_BITS).alias("buyers"))


def _blocks(days: DataFrame) -> DataFrame:
    """Summaries of aligned blocks of days: level (2^level days), block (its number) and buyers."""
    levels = F.explode(F.sequence(F.lit(0), F.lit(BLOCK_LEVELS - 1))).alias("level")
    placed = days.select(levels, F.unix_date("invoice_date").alias("day"), "buyers")
    return placed.groupBy("level", F.expr("shiftright(day, level)").alias("block")).agg(F.theta_union_agg("buyers", SKETCH_BITS).alias("buyers"))


def _parts(first: Column, last: Column) -> Column:
    """The largest aligned blocks that make up the days from ``first`` to ``last`` (day numbers)."""
    found = []
    for level in range(BLOCK_LEVELS):
        begin, end = F.ceil(first / F.lit(1 << level)), F.shiftright(last + 1, level)  # whole blocks inside: begin to end - 1
        if level == BLOCK_LEVELS - 1:
            ends = F.when(begin < end, F.sequence(begin, end - 1))
        else:
            # Blocks that the next level doesn't cover: an odd first one and an even last one.
            odd_first = F.when((begin < end) & (begin % 2 != 0), F.array(begin))
            even_last = F.when((begin < end) & (end % 2 != 0), F.array(end - 1))
            none = F.array().cast("array<bigint>")
            ends = F.array_distinct(F.concat(F.coalesce(odd_first, none), F.coalesce(even_last, none)))
        numbers = F.coalesce(ends, F.array().cast("array<bigint>"))
        found.append(F.arrays_zip(F.array_repeat(F.lit(level), F.size(numbers)).alias("level"), numbers.alias("block")))
    return F.concat(*found)


def distinct_customers(days: DataFrame, periods: DataFrame) -> DataFrame:
    """Estimated customers of each period, and how many of them also bought in the equally long period before.

    ``days`` are daily summaries, ``periods`` have first_date and last_date. Returns these with
    customers_est and returning_est, 0 where nobody bought.
    """
    first, last = F.unix_date("first_date"), F.unix_date("last_date")
    asked = periods.select("first_date", "last_date").distinct()
    both = F.array(F.struct(F.lit("now").alias("which"), first.alias("a"), last.alias("b")), F.struct(F.lit("before").alias("which"), (first * 2 - last - 1).alias("a"), (first - 1).alias("b")))
    parts = asked.select("first_date", "last_date", F.inline(both)).select("first_date", "last_date", "which", F.inline(_parts(F.col("a"), F.col("b"))))
    buyers = parts.join(_blocks(days), ["level", "block"]).groupBy("first_date", "last_date").agg(
        *[F.theta_union_agg(F.when(F.col("which") == which, F.col("buyers")), SKETCH_BITS).alias(which) for which in ("now", "before")]
    )
    estimated = buyers.select(
        F.col("first_date").alias("f"),
        F.col("last_date").alias("l"),
        F.theta_sketch_estimate("now").alias("customers"),
        F.theta_sketch_estimate(F.theta_intersection("now", "before")).alias("returning"),
    )
    return asked.join(estimated, (F.col("first_date") == F.col("f")) & (F.col("last_date") == F.col("l")), "left").select(
        "first_date",
        "last_date",
        F.coalesce("customers", F.lit(0)).cast("double").alias("customers_est"),
        F.coalesce("returning", F.lit(0)).cast("double").alias("returning_est"),
    )


def weekly_periods(spark: SparkSession, first_end: dt.date = dt.date(2009, 12, 6), last_end: dt.date = dt.date(2011, 12, 4), lengths: tuple[int, ...] = (7, 28, 91, 364)) -> DataFrame:
    """Periods of several lengths that end on every seventh day: first_date, last_date."""
    ends = spark.range((last_end - first_end).days // 7 + 1).select(F.date_add(date_lit(first_end), (F.col("id") * 7).cast("int")).alias("last_date"))
    return ends.select(F.explode(F.array(*[F.date_sub("last_date", n - 1) for n in lengths])).alias("first_date"), "last_date")
