"""Level shifts: planted ones are found, and every division is as good as the best of all."""

from __future__ import annotations

import datetime as dt
import math
import random
from itertools import combinations

import numpy as np

from tillroll.operators.levels import FIRST_WEEK, level_starts, sales_level_shifts


def _best_of_all(sales, shortest, penalty):
    n = len(sales)
    fee = penalty * math.log(n) * sum((a - b) ** 2 for a, b in zip(sales, sales[1:])) / (n - 1) / 2
    found = []
    for k in range(n // shortest):
        for cuts in combinations(range(shortest, n - shortest + 1), k):
            bounds = [0, *cuts, n]
            if all(b - a >= shortest for a, b in zip(bounds, bounds[1:])):
                cost = sum(float(np.var(sales[a:b]) * (b - a)) for a, b in zip(bounds, bounds[1:])) + fee * k
                found.append((round(cost, 7), k, cuts))
    return [0, *min(found)[2]]


def test_best_division():
    rnd = random.Random(5)
    shifted = 0
    for _ in range(150):
        levels = [rnd.randint(0, 12) for _ in range(4)]
        sales = np.array([float(levels[i // 5] + rnd.choice([0, 0, 1, 2])) for i in range(20)])
        expected = _best_of_all(sales, 3, 1.0)
        assert level_starts(sales, 3, 1.0) == expected
        shifted += len(expected) > 1
    assert shifted > 50
    assert level_starts(np.zeros(104)) == [0]


def test_planted_shifts(spark):
    """One product moves up and down again (made up), one stays level, one sells in a single week."""
    rows = []
    for week in range(104):
        day = FIRST_WEEK + dt.timedelta(days=7 * week + week % 7)
        for code, n in (("moves", 9 + week % 2 if 40 <= week < 70 else 2 + week % 2), ("level", 3 + week % 3), ("once", 5 * (week == 50))):
            rows += [(code, f"{code}-{week}-{i}", day) for i in range(n)]
    rows += rows[:50] + [("moves", None, FIRST_WEEK), ("level", "early", FIRST_WEEK - dt.timedelta(days=1)), ("level", "undated", None)]
    found = sales_level_shifts(spark.createDataFrame(rows, "stock_code string, invoice_id string, invoice_date date")).collect()
    week = lambda n: FIRST_WEEK + dt.timedelta(days=7 * n)
    assert sorted(map(tuple, found)) == [("moves", week(40), 2.5, 9.5), ("moves", week(70), 9.5, 2.5)]
