"""Source mixing: targets against a plain resharing loop, takings near their targets."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from tests.llm.texts import SCHEMA, documents, with_clashing_columns, words
from tillroll.llm.mixing import mix_sources, repeat_to_targets, source_targets


def _targets(sizes, weights=(5, 2, 1), most=3):
    """Share the total by weight; fix sources above their limit there, and share again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    total, fixed = float(sum(sizes.values())), {}
    while True:
        open_ = [s for s in order if s not in fixed]
        left = total - sum(fixed.values())
        share = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        above = [s for s in open_ if share[s] > most * sizes[s]]
        if not above:
            return fixed | share
        fixed |= {s: float(most * sizes[s]) for s in above}


@pytest.mark.parametrize(
    "sizes",
    [{"a": 10, "b": 1000, None: 50}, {"a": 1, "b": 1, "c": 1000, "d": 10, "é": 7}, {"a": 100}, {"a": 0, "b": 10}, {"a": 0}, {"B": 5, "a": 5, "b": 5, "": 5}, {None: 900, "a": 1, "b": 2, "c": 3, "d": 4, "e": 5}],
)
def test_targets(spark, sizes):
    found = source_targets(spark.createDataFrame(list(sizes.items()), "source string, size long")).collect()
    assert {r.source: r.target for r in found} == pytest.approx(_targets(sizes))
    assert {r.source: r.source_size for r in found} == sizes


def test_takings(spark):
    rows = documents(3, 900)
    df = spark.createDataFrame(rows, SCHEMA)
    found = mix_sources(with_clashing_columns(df).drop("hash")).collect()
    size = {d: len(words(t)) for d, t, *_ in rows}
    assert {r.doc_id: r["size"] for r in found} == size and len(found) == len(rows)
    assert all(r.taken in [r["size"] * k for k in range(4)] for r in found)
    sums, targets, largest = Counter(), {}, defaultdict(int)
    for r in found:
        sums[r.source] += r.taken
        targets[r.source] = r.target
        largest[r.source] = max(largest[r.source], r["size"])
    for source, target in targets.items():
        assert abs(sums[source] - target) <= largest[source] / 2 + 1, source
    again = mix_sources(df.repartition(7)).collect()
    assert sorted((r.doc_id, r.taken) for r in again) == sorted((r.doc_id, r.taken) for r in found)
    # The mixed rows hold each document as often as it is taken.
    mixed = Counter(r.doc_id for r in repeat_to_targets(df).collect())
    assert mixed == Counter({r.doc_id: r.copies for r in found if r.copies})


def test_repeated_rows_and_null_ids(spark):
    rows = [(None, "a b c", None, None, None)] * 2 + [(1, "d e f", "en", "web", 5)] * 3 + [(1, None, "en", "web", None)]
    df = spark.createDataFrame(rows, SCHEMA)
    found = mix_sources(df).collect()
    assert len(found) == len(rows)
    assert repeat_to_targets(df).count() == sum(r.copies for r in found)


def test_empty_tables(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA)).collect() == []
    found = mix_sources(spark.createDataFrame([(1, None, None, None, None), (2, " ", None, "a", None)], SCHEMA)).collect()
    assert [(r["size"], r.taken) for r in found] == [(0, 0), (0, 0)]
