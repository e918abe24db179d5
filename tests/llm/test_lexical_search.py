"""Ranked search against scoring every document for every item."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from tests.llm.texts import SCHEMA, documents, with_clashing_columns
from tillroll.llm.lexical_search import CAPITALS, SMALL, TERM, search_items

ITEMS = "item_id long, text string"


def _terms(text):
    return re.findall(TERM, (text or "").translate(str.maketrans(CAPITALS, SMALL)))


def _scored(rows, items):
    docs = [(r[0], Counter(_terms(r[1]))) for r in rows]
    docs = [(i, c, c.total()) for i, c in docs if c]
    n_docs, length = len(docs), sum(n for *_, n in docs)
    df = Counter(t for _, c, _ in docs for t in c)
    asked = {}
    for item, text in items:
        asked.setdefault(item, set()).update(_terms(text))
    found = []
    for item, terms in asked.items():
        scores = []
        for doc_id, counts, n in docs:
            m = 50 + 50 * n * n_docs // length
            weigh = lambda t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
            score = sum(weigh(t) * (10**9 * counts[t] // (1000 * counts[t] + 20 * m)) for t in terms if t in counts)
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        found += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:50], 1)]
    return found


def _order(rows):
    return sorted(rows, key=lambda r: (r[0] is None, r))


@pytest.mark.parametrize(("seed", "block_terms"), [(21, 10**6), (22, 60)])
def test_equals_scoring_everything(spark, seed, block_terms):
    """With all items in one block and with few in each."""
    rows = documents(seed, 400)
    rows += [(None, rows[5][1], "en", "web", 1), (None, "ONE Ünlike the other-one", None, None, 1), (9001, "İ i I KK one_ONE", None, None, 1)]
    items = [(i, t) for i, (_, t, *_) in enumerate(rows[:60]) if t and len(t) < 600]
    items += [(500, None), (501, " - "), (502, "nowhere"), (503, "one"), (503, "OTHER"), (None, "one"), (504, "i K")]
    docs = with_clashing_columns(spark.createDataFrame(rows, SCHEMA)).repartition(6)
    found = search_items(docs, spark.createDataFrame(items, ITEMS), block_terms).collect()
    assert _order(map(tuple, found)) == _order(_scored(rows, items))


def test_many_equal_documents(spark):
    """Of equal documents those with the smallest ids are listed."""
    rows = [(i, "red apple pie", None, None, 13) for i in range(300, 0, -1)] + [(i, f"w{i} apple", None, None, 8) for i in range(1000, 1900)]
    items = [(1, "apple red"), (2, "apple")]
    found = search_items(spark.createDataFrame(rows, SCHEMA).repartition(4), spark.createDataFrame(items, ITEMS)).collect()
    assert _order(map(tuple, found)) == _order(_scored(rows, items))
    assert [r.doc_id for r in sorted(found) if r.item_id == 1] == list(range(1, 51))


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], SCHEMA), spark.createDataFrame([(1, "one")], ITEMS)
    assert search_items(docs, items).collect() == []
    assert search_items(spark.createDataFrame([(1, None, None, None, None)], SCHEMA), items).collect() == []
    assert search_items(docs, spark.createDataFrame([], ITEMS)).collect() == []
