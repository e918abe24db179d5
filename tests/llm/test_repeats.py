"""Repeated windows and passages against dictionaries of all windows."""

from __future__ import annotations

import hashlib

import pytest

from tests.llm.texts import SCHEMA, documents, with_clashing_columns, words
from tillroll.llm.recompression import remove_repeated_windows
from tillroll.llm.suffixes import repeated_passages


def _covered(rows, size):
    """Each document's words, and the places covered by a window that starts earlier, too."""
    seen, out = set(), {}
    for doc_id, text, *_ in sorted(rows, key=lambda r: r[0]):
        w, gone = words(text), set()
        for i in range(len(w) - size + 1):
            window = tuple(w[i : i + size])
            if window in seen:
                gone.update(range(i, i + size))
            seen.add(window)
        out[doc_id] = w, gone
    return out


@pytest.mark.parametrize("seed", [5, 6])
def test_removed_windows(spark, seed):
    rows = documents(seed, 200)
    expected = {}
    for doc_id, (w, gone) in _covered(rows, 20).items():
        kept = " ".join(x for i, x in enumerate(w) if i not in gone)
        expected[doc_id] = len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest()
    assert sum(n for _, n, _ in expected.values()) > 1000
    found = remove_repeated_windows(with_clashing_columns(spark.createDataFrame(rows, SCHEMA)).repartition(5)).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in found} == expected


@pytest.mark.parametrize("seed", [7, 8])
def test_passages(spark, seed):
    rows = documents(seed, 200)
    expected = {(d, i) for d, (_, gone) in _covered(rows, 50).items() for i in gone}
    assert len(expected) > 500
    found = repeated_passages(with_clashing_columns(spark.createDataFrame(rows, SCHEMA)).repartition(5)).collect()
    assert {(r.doc_id, i) for r in found for i in range(r.start_word, r.start_word + r.n_words)} == expected
    assert all(r.n_words >= 50 and r.first_doc_id <= r.doc_id for r in found)


def test_null_and_repeated_ids(spark):
    """Rows without an id are compared with themselves only; a repeated row isn't its own source."""
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(None, text, None, None, None), (1, text, None, None, None), (1, text, None, None, None), (None, f"{text} {text}", None, None, None)]
    df = spark.createDataFrame(rows, SCHEMA)
    found = remove_repeated_windows(df).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in found) == [(0, 0), (0, 60), (1, 0), (1, 0)]
    assert repeated_passages(df).collect() == []


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert remove_repeated_windows(none).collect() == []
    assert repeated_passages(none).collect() == []
