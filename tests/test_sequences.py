"""Frequent sequences against trying every sequence, and influence against solving the equations."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from itertools import product

import numpy as np
import pytest

from tillroll.operators.sequences import product_influence_rank, purchase_sequences

LINES = "customer_id string, invoice_id string, stock_code string, invoice_ts timestamp_ntz, invoice_date date"


def _orders(seed, customers=30, codes=6):
    """Made-up orders, some on the same day or at the same time, with repeated lines."""
    rnd = random.Random(seed)
    rows = []
    for c in range(customers):
        for o in range(rnd.randint(1, 9)):
            ts = dt.datetime(2010, 1, 1) + dt.timedelta(days=rnd.randint(0, 12), hours=rnd.randint(0, 2))
            rows += [(f"c{c}", f"i{c}-{o}", f"p{rnd.randrange(codes)}", ts, ts.date()) for _ in range(rnd.randint(1, 3))]
    return rows + rows[:5] + [("c1", None, "p1", None, None), ("c2", "i", "p2", None, None)]


def _follows(days, sequence):
    """Whether the codes can be found in this order on later and later days."""
    at = dt.date.min
    for code in sequence:
        at = min((d for d in days.get(code, ()) if d > at), default=None)
        if at is None:
            return False
    return True


def test_sequences_equal_trying_all(spark):
    rows = _orders(1)
    days = defaultdict(lambda: defaultdict(set))
    for customer, _, code, _, day in rows:
        if day:
            days[customer][code].add(day)
    expected, length = {}, 1
    while length == 1 or any(len(s) == length for s in expected):
        length += 1
        for sequence in product(sorted({r[2] for r in rows}), repeat=length):
            n = sum(_follows(d, sequence) for d in days.values())
            if n >= 8:
                expected[sequence] = n
    found = purchase_sequences(spark.createDataFrame(rows, LINES)).collect()
    assert {tuple(r.sequence.split(" > ")): r.customers for r in found} == expected
    assert len(found) == len(expected) > 40 and all(r.length == r.sequence.count(">") + 1 for r in found)
    assert max(r.length for r in found) >= 3


def _solution(rows):
    """The influences as the solution of their equations."""
    orders = defaultdict(lambda: [None, set()])
    for customer, invoice, code, ts, _ in rows:
        if invoice and ts:
            order = orders[customer, invoice]
            order[0] = min(order[0] or ts, ts)
            order[1].add(code)
    codes = sorted({c for _, held in orders.values() for c in held})
    w = np.zeros((len(codes),) * 2)
    placed = sorted((customer, ts, invoice, held) for (customer, invoice), (ts, held) in orders.items())
    for (who, *_, earlier), (next_who, *_, later) in zip(placed, placed[1:]):
        for a, b in product(earlier, later):
            if who == next_who and a != b:
                w[codes.index(b), codes.index(a)] += 1
    given = w.sum(1, keepdims=True)
    shares = np.where(given > 0, w / np.maximum(given, 1), 1 / len(codes))
    return dict(zip(codes, np.linalg.solve(np.eye(len(codes)) - 0.85 * shares.T, np.full(len(codes), 0.15 / len(codes)))))


@pytest.mark.parametrize("customers", [1, 40])
def test_influence_equals_the_solution(spark, customers):
    rows = _orders(2, customers, codes=12)
    # One product leads to nothing, as it is only in last orders; one is never followed.
    rows += [("z", "1", "first", dt.datetime(2010, 1, 1), None), ("z", "2", "p1", dt.datetime(2010, 1, 2), None), ("y", "3", "alone", dt.datetime(2010, 1, 2), None)]
    expected = _solution(rows)
    found = {r.stock_code: r.influence for r in product_influence_rank(spark.createDataFrame(rows, LINES)).collect()}
    assert found.keys() == expected.keys() and abs(sum(found.values()) - 1) < 1e-9
    assert all(abs(found[c] / expected[c] - 1) < 0.001 for c in expected)


def test_no_purchases(spark):
    none = spark.createDataFrame([], LINES)
    assert purchase_sequences(none).collect() == [] and product_influence_rank(none).collect() == []
