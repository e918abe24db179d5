"""SimHash groups against fingerprints and links made one by one."""

from __future__ import annotations

import random

import xxhash

from tests.llm.texts import SCHEMA, documents, with_clashing_columns, words
from tillroll.llm.simhash import drop_near_duplicates, near_duplicate_groups, near_pairs


def _lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def _fingerprint(text):
    w = words(_lower(text))
    shingles = [" ".join(w[i : i + 3]) for i in range(max(1, len(w) - 2))] if w else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << i for i in range(64) if 2 * sum(h >> i & 1 for h in hashes) > len(hashes))


def _groups(marks):
    """Smallest id reachable over links of at most two bits, by flooding."""
    left, out = dict(sorted(marks.items())), {}
    for start in sorted(marks):
        if start not in left:
            continue
        front = [start]
        left.pop(start)
        while front:
            at = front.pop()
            out[at] = start
            near = [d for d, f in left.items() if (f ^ marks[at]).bit_count() <= 2]
            front += near
            for d in near:
                left.pop(d)
    return out


def test_groups_equal_brute_force(spark):
    rows = documents(2)
    rows += [(10_000 + i, t.upper(), "en", "web", 0) for i, (_, t, *_) in enumerate(rows[:30]) if t]
    marks = {d: _fingerprint(t) for d, t, *_ in rows}
    found = near_duplicate_groups(with_clashing_columns(spark.createDataFrame(rows, SCHEMA))).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: int(r.fingerprint, 16) for r in found} == marks
    assert {r.doc_id: r.component_id for r in found} == _groups(marks)


def test_every_near_pair_is_found(spark):
    rnd = random.Random(4)
    base = [rnd.getrandbits(64) for _ in range(60)]
    marks = {0, 2**64 - 1, *base}
    marks |= {f ^ sum(1 << b for b in rnd.sample(range(64), rnd.randint(1, 3))) for f in base for _ in range(4)}
    signed = {f: f - 2**64 if f >= 2**63 else f for f in marks}
    expected = {tuple(sorted((signed[a], signed[b]))) for a in marks for b in marks if a != b and (a ^ b).bit_count() <= 2}
    found = near_pairs(spark.createDataFrame([(f,) for f in signed.values()], "fingerprint long")).collect()
    assert sorted((r.a, r.b) for r in found) == sorted(expected)


def test_one_document_of_each_group_stays(spark):
    rows = [(3, "a b c d", "en", "x", 7), (1, "A b c D", "en", "y", 7), (5, "quite other words here", "en", "x", 1), (1, "A b c D", "en", "y", 7), (None, "a b c d", None, None, None)]
    kept = drop_near_duplicates(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert sorted(r.doc_id for r in kept.collect()) == [1, 5]


def test_same_id_with_different_texts(spark):
    rows = [(1, "a b c d", None, None, None), (1, "quite other words here", None, None, None), (2, "quite other words here", None, None, None)]
    kept = drop_near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(r.text for r in kept) == ["a b c d", "quite other words here"]


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert near_duplicate_groups(none).collect() == []
    assert drop_near_duplicates(none).collect() == []
