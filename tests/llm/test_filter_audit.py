"""The filter audit against running every order of the filters over every document."""

from __future__ import annotations

import re
from itertools import permutations

from tests.llm.texts import SCHEMA, documents, with_clashing_columns, words
from tillroll.llm.filter_audit import audit_filters

LABELS = "doc_id long, quality int, toxic int"


def _failed(rows):
    """Each row with the filters that it fails, tested one by one."""
    out = []
    for doc_id, text, *_ in rows:
        text = text or ""
        w = words(text)
        checks = {
            "A": len(w) < 200,
            "B": 100 * len(set(w)) < 50 * len(w),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": re.search(r"[#$%&*|]", text) is not None,
            "E": any((t or "") == text and i < doc_id for i, t, *_ in rows),
        }
        out.append({name for name, failed in checks.items() if failed})
    return out


def _every_order(rows, good, toxic):
    failed, found = _failed(rows), {}
    parts = {r[2] or "" for r in rows}
    for part in parts:
        docs = [(r[0], f) for r, f in zip(rows, failed) if (r[2] or "") == part]
        removed_by = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = docs
            for step, name in enumerate(order, 1):
                gone = [d for d, f in left if name in f]
                early = [d for d, f in docs if name in f and d not in {x for x, _ in left}]
                left = [(d, f) for d, f in left if name not in f]
                removed_by[name] += len(gone)
                only = sum(f == {name} for _, f in docs)
                found[part, "".join(order), step] = [len(left), len(gone), len(early), only, len(good & set(gone)), len(toxic & set(gone))]
        for (p, order, step), values in found.items():
            if p == part:
                values.append(removed_by[order[step - 1]])
    return found


def test_equals_running_every_order(spark):
    rows = documents(3, 150)
    # Made-up shouting and copies, so that every filter has documents that only it catches.
    rows += [(1000 + i, " ".join(f"W{i}x{j}" for j in range(250)), "en", "web", 0) for i in range(3)]
    rows += [(1010 + i, " ".join(f"v{j}" for j in range(250)), "en", "web", 0) for i in range(4)]
    ids = [r[0] for r in rows]
    labels = [(i, int(i % 3 != 0), int(i % 7 == 0)) for i in ids[::2]] + [(None, 1, 1), (10**9, 1, 1), (ids[1], None, None)]
    good, toxic = ({i for i, *v in labels if v[k] == 1} for k in (0, 1))
    docs = with_clashing_columns(spark.createDataFrame(rows, SCHEMA)).repartition(5)
    found = audit_filters(docs, spark.createDataFrame(labels, LABELS)).collect()
    assert {(r.part, r.filter_order, r.step): list(r)[3:] for r in found} == _every_order(rows, good, toxic)
    assert len(found) == 600 * len({r[2] or "" for r in rows})
    assert all(any(r.unique_fails for r in found if r.filter_order[r.step - 1] == name) for name in "ABCE")


def test_repeated_rows_and_null_ids(spark):
    """One row of each text isn't a copy: never one without an id while another has one."""
    rows = [(1, "a", "en", None, 1), (1, "a", "en", None, 1), (None, "a", "de", None, 1), (None, None, None, None, None), (None, "", None, None, 0)]
    found = audit_filters(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(1, 1, 0), (1, 0, 1)], LABELS))
    first = {r.part: r for r in found.filter("filter_order = 'EABCD' AND step = 1").collect()}
    assert {p: (r.removed, r.kept, r.good_lost, r.toxic_lost) for p, r in first.items()} == {"en": (1, 1, 1, 1), "de": (1, 0, 0, 0), "": (1, 1, 0, 0)}


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert audit_filters(none, spark.createDataFrame([], LABELS)).collect() == []
    one = spark.createDataFrame([(1, "word", "en", "web", 4)], SCHEMA)
    assert audit_filters(one, spark.createDataFrame([], LABELS)).count() == 600
