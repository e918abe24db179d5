"""Lasting changes in the level of products' weekly sales."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.calendar import date_lit, week_start

FIRST_WEEK = dt.date(2009, 12, 7)
WEEKS = 104
SHORTEST = 8
PENALTY = 4.0


def level_starts(sales: np.ndarray, shortest: int = SHORTEST, penalty: float = PENALTY) -> list[int]:
    """Where the levels of a series begin, the first at 0.

    The division has the least squared distance of weeks from their level's mean, plus a fee for
    each shift that grows with the ordinary variation from week to week. Of equally good
    divisions the one with fewest shifts counts, then the one that shifts earliest.
    """
    n = len(sales)
    fee = penalty * math.log(n) * float(np.mean(np.diff(sales) ** 2)) / 2
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (sales, sales**2))
    slack = 1e-9 * (1 + squares[-1])
    # From the end: cost and number of shifts of the best division of all weeks from each on.
    cost, shifts, following = np.full(n + 1, np.inf), np.zeros(n + 1, np.int64), np.full(n + 1, n)
    cost[n] = 0.0
    for begin in range(n - shortest, -1, -1):
        end = np.append(np.arange(begin + shortest, n - shortest + 1), n)
        total = squares[end] - squares[begin] - (sums[end] - sums[begin]) ** 2 / (end - begin) + cost[end] + fee * (end < n)
        count = shifts[end] + (end < n)
        good = np.flatnonzero(total <= total.min() + slack)
        best = good[np.lexsort((end[good], count[good]))[0]]
        cost[begin], shifts[begin], following[begin] = total[best], count[best], end[best]
    starts = [0]
    while following[starts[-1]] < n:
        starts.append(int(following[starts[-1]]))
    return starts


def sales_level_shifts(purchases: DataFrame, first_week: dt.date = FIRST_WEEK, weeks: int = WEEKS) -> DataFrame:
    """Weeks in which a product's weekly number of orders moved to another level: stock_code, shift_week, level_before, level_after.

    Lines are counted per product and week before products are looked at one by one, so that
    a product has no more rows than there are weeks.
    """
    last_day = first_week + dt.timedelta(days=7 * weeks - 1)
    dated = purchases.filter(F.col("invoice_date").between(date_lit(first_week), date_lit(last_day)) & F.col("invoice_id").isNotNull())
    week = F.floor(F.datediff(week_start(F.col("invoice_date")), date_lit(first_week)) / 7).cast("int")
    orders = dated.select("stock_code", week.alias("week"), "invoice_id").distinct().groupBy("stock_code", "week").count()

    def shifts(rows: pd.DataFrame) -> pd.DataFrame:
        sales = np.zeros(weeks)
        sales[rows["week"]] = rows["count"]
        starts = level_starts(sales)
        means = [sales[a:b].mean() for a, b in zip(starts, [*starts[1:], weeks])]
        days = [first_week + dt.timedelta(days=7 * s) for s in starts[1:]]
        return pd.DataFrame({"stock_code": rows["stock_code"].iloc[0], "shift_week": pd.Series(days, dtype=object), "level_before": means[:-1], "level_after": means[1:]})

    return orders.groupBy("stock_code").applyInPandas(shifts, "stock_code string, shift_week date, level_before double, level_after double")
