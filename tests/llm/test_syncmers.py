"""Syncmer fingerprints against a plain search for anchors, and their likeness against whole sets of anchors."""

from __future__ import annotations

import hashlib
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.texts import SCHEMA, documents, with_clashing_columns
from tillroll.llm.syncmers import KEPT_ANCHORS, PIECE, compare_with_edits, with_fingerprint, with_likeness, with_next


def _signed(n):
    return n - (1 << 64) if n >> 63 else n


def _anchors(text):
    """All anchors of a text with the places where they stand first."""
    pieces = [_signed(xxhash.xxh64_intdigest(w.encode(), 42)) for w in re.findall(PIECE, text or "")]
    row = [-(1 << 63)] * 2 + pieces + [-(1 << 63)] * 2
    found = {}
    count = 0
    for i in range(len(row) - 4):
        run = row[i : i + 5]
        if min(run) in (run[0], run[4]):
            seed = 42
            for h in run:
                seed = xxhash.xxh64_intdigest((h % (1 << 64)).to_bytes(8, "little"), seed)
            count += 1
            found.setdefault(_signed(seed), count)
    return found


def test_fingerprints_hold_the_smallest_anchors(spark):
    rows = documents(11, 60)
    found = with_fingerprint(spark.createDataFrame(rows, SCHEMA).withColumn("text", F.coalesce("text", F.lit(""))), "text", "print").collect()
    for r in found:
        anchors = _anchors(r.text)
        expected = [h >> 16 << 16 | min(anchors[h] // 8, 65535) for h in sorted(anchors)[:KEPT_ANCHORS]]
        assert r.print == expected, r.text[:80]


def _follow(rows):
    """Each row's edited text and the next text, in the order of ids."""
    ordered = sorted(rows, key=lambda r: r[0])
    for (doc_id, text, *_), (_, following, *_) in zip(ordered, ordered[1:] + ordered[:1]):
        text, following = text or "", following or ""
        quarter = len(text) // 4
        yield doc_id, text, text[: len(text) - quarter] + following[:quarter], following


@pytest.mark.parametrize("partitions", [1, 7])
def test_edited_and_next_texts(spark, partitions):
    rows = documents(12, 150)
    found = {r.doc_id: r for r in compare_with_edits(with_clashing_columns(spark.createDataFrame(rows, SCHEMA)).repartition(partitions)).collect()}
    assert len(found) == len(rows)
    prints = {}
    for doc_id, text, edited, following in _follow(rows):
        r = found[doc_id]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert prints.setdefault(text, r.fingerprint) == r.fingerprint
        assert (r.edited_fingerprint == r.fingerprint) or edited != text
        own = set(_anchors(text))
        for near, other in ((r.near_edited, set(_anchors(edited))), (r.near_next, set(_anchors(following)))):
            exact = 2 * len(own & other) / (len(own) + len(other)) if own | other else 1.0
            # Whole sets up to the number kept; beyond it an estimate.
            assert abs(near - exact) < (0.02 if len(own | other) <= KEPT_ANCHORS else 0.3), (text[:60], near, exact)
    assert sum(r.near_edited for r in found.values()) / len(found) > 0.6


def test_scattered_phrases_are_no_copy(spark):
    """The same phrases in another order count less than a text that moved as a whole."""
    phrases = [" ".join(f"p{i}w{j}" for j in range(12)) for i in range(40)]
    moved = " ".join(["begin"] * 3 + phrases)
    scattered = " ".join(phrases[i * 17 % 40] for i in range(40))
    pairs = spark.createDataFrame([(" ".join(phrases), moved), (" ".join(phrases), scattered)], "a string, b string")
    prints = with_fingerprint(with_fingerprint(pairs, "a", "x"), "b", "y")
    near = [r.near for r in with_likeness(prints, "x", "y", "near").collect()]
    assert near[0] > 0.9 and near[1] < 0.75


def test_next_over_every_number_of_slices(spark):
    """Gaps between ids, very large ids, rows without one and repeated ids all have their follower."""
    ids = [None, None, -5, 0, 3, 4, 4, 4, 1000, 2**62, 2**62 + 1]
    rows = [(doc_id, f"text {i}") for i, doc_id in enumerate(ids)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    for slices in (1, 2, 5, 40):
        found = with_next(docs, ["text", "doc_id"], slices).collect()
        assert sorted(r.text for r in found) == sorted(t for _, t in rows)
        following = {r.text: r for r in found}
        at, seen = rows[0][1], []
        for _ in rows:
            seen.append(following[at].doc_id)
            at = following[at].next_text
        start = max(i for i, x in enumerate(seen) if x == 2**62 + 1) + 1
        assert seen[start:] + seen[:start] == ids


def test_few_rows(spark):
    assert compare_with_edits(spark.createDataFrame([], SCHEMA)).collect() == []
    (only,) = compare_with_edits(spark.createDataFrame([(7, None, None, None, None)], SCHEMA)).collect()
    assert list(only) == [7, 0, hashlib.sha256(b"").hexdigest(), "", "", 1.0, 1.0]
