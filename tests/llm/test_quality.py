"""Quality counts against plain loops; fences that follow each language and source."""

from __future__ import annotations

from collections import Counter

from tests.llm.texts import SCHEMA, documents, with_clashing_columns, words
from tillroll.llm.quality import document_quality, keep_good


def _counts(text):
    w = words(text)
    seen, dup = set(), 0
    for line in (text or "").split("\n"):
        if words(line):
            dup += line in seen
            seen.add(line)
    windows = [tuple(w[i : i + 8]) for i in range(len(w) - 7)]
    often = Counter(windows)
    inside = {i + j for i, x in enumerate(windows) if often[x] > 1 for j in range(8)}
    return len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text or ""), dup, len(inside)


def test_counts_and_base_rules(spark):
    rows = documents(4)
    found = document_quality(with_clashing_columns(spark.createDataFrame(rows, SCHEMA))).collect()
    assert len(found) == len(rows)
    by = {r.doc_id: r for r in found}
    for doc_id, text, *_ in rows:
        r, expected = by[doc_id], _counts(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected, doc_id
        assert r.base_failed == (expected[0] < 20 or 100 * expected[4] > 30 * expected[0])
        assert not (r.kept and r.base_failed)


def test_junk_goes_and_prose_stays(spark):
    """Symbol soup is an outlier among prose, but ordinary in a source of tables."""
    prose = [(i, " ".join(f"w{(i * j) % 97}" for j in range(1, 60)), "en", "web", 0) for i in range(1, 400)]
    soup = "| a1 # b2 % c3 " * 1 + " ".join(f"|{j}# <{j}>" for j in range(40))
    tables = [(1000 + i, f"{soup} {i}", "en", "tables", 0) for i in range(300)]
    junk = [(5000, soup, "en", "web", 0), (5001, " ".join(f"{'x' * 70}{j}" for j in range(30)), "en", "web", 0)]
    odd = [(6000, None, None, None, None), (None, prose[5][1], None, None, None)]
    df = spark.createDataFrame(prose + tables + junk + odd, SCHEMA)
    kept = keep_good(df)
    assert kept.columns == df.columns
    ids = {r.doc_id for r in kept.collect()}
    assert not ids & {5000, 5001, 6000}
    assert {r[0] for r in tables} <= ids and None in ids
    base = {r.doc_id for r in document_quality(df).filter("NOT base_failed").collect()}
    assert {r[0] for r in prose} & base <= ids


def test_a_small_source_is_judged_by_its_own_documents(spark):
    """Tables stay beside a large source of prose, however few they are."""
    prose = [(i, " ".join(f"w{(i * j) % 97}" for j in range(1, 60)), "en", "web", 0) for i in range(1, 400)]
    tables = [(1000 * n + i, " ".join(f"|{j}# <{j + i}>" for j in range(40)), "en", f"tables {n}", 0) for n in (1, 5, 60) for i in range(n)]
    kept = {r.doc_id for r in keep_good(spark.createDataFrame(prose + tables, SCHEMA)).collect()}
    assert {r[0] for r in tables} <= kept


def test_empty_table(spark):
    assert document_quality(spark.createDataFrame([], SCHEMA)).collect() == []
