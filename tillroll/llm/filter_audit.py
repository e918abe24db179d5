"""How text filters interact: what each removes in every order in which they can run.

Which filters a document fails decides its fate in all 120 orders of the five filters. So
each possible set of failed filters is mapped once to a very wide integer with one field for
every order and step, holding 1 where such a document is removed. Tasks add these integers up
per part of the corpus; the sum's fields are the removals of all 600 steps. A field has 64
bits, so no count flows over into the next. Everything else follows from the fields: a
filter's failures are what it removes when it runs first, and the documents that only
it catches are what it removes when it runs last.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.tables import read_table
from tillroll.storage import written_table

WORD = r"[^\x20\x09-\x0D]+"
FILTERS = "ABCDE"
ORDERS = ["".join(p) for p in permutations(FILTERS)]
STEPS = len(FILTERS)

FIELD_BITS = 64
FIELDS = len(ORDERS) * STEPS + 1  # the last field counts the documents
GOOD, TOXIC = 1 << STEPS, 2 << STEPS
PACKED_BYTES = 3 * FIELDS * FIELD_BITS // 8
# Partial sums of a part are first added up in this many groups.
MERGE_GROUPS = 64

RESULT = "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, good_lost long, toxic_lost long, shapley long"


def _outcome(kind: int) -> int:
    """The wide integer of one document: fields of all, of good and of toxic documents side by side."""
    total = 1 << FIELD_BITS * (FIELDS - 1)
    for i, order in enumerate(ORDERS):
        step = next((s for s, name in enumerate(order) if kind >> FILTERS.index(name) & 1), None)
        if step is not None:
            total += 1 << FIELD_BITS * (i * STEPS + step)
    wide = total
    if kind & GOOD:
        wide += total << FIELD_BITS * FIELDS
    if kind & TOXIC:
        wide += total << FIELD_BITS * 2 * FIELDS
    return wide


def failures(docs: DataFrame) -> DataFrame:
    """doc_id, part, two hashes of the text, and the failed filters A to D as bits of ``mask``.

    A: under 200 words. B: less than half of the words are different. C: over 3% of the
    characters are capitals A-Z. D: holds one of ``#$%&*|``. A null text is empty.
    """
    texts = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    words = texts.withColumn("words", F.regexp_extract_all("text", F.lit(WORD), F.lit(0)))
    n = F.size("words")
    failed = (
        n < 200,
        100 * F.size(F.array_distinct("words")) < 50 * n,
        100 * F.regexp_count("text", F.lit("[A-Z]")) > 3 * F.length("text"),
        F.col("text").rlike(r"[#$%&*|]"),
    )
    mask = sum((F.when(f, 1 << i).otherwise(0) for i, f in enumerate(failed)), F.lit(0))
    return words.select("doc_id", "part", F.xxhash64("text").alias("text_a"), F.xxhash64(F.lit(1), "text").alias("text_b"), mask.alias("mask"))


def _kinds(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Rows of part, kind (failed filters and labels as bits) and count, to be added up.

    All documents are first counted as copies (filter E). Of each text's documents the one
    with the smallest id isn't a copy: it is taken out again and counted without E. So
    no copy has to meet the others of its text, however many there are.
    """
    marked = labels.groupBy("doc_id").agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"), F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic")
    )
    kind = F.col("mask") + F.when(F.col("good"), GOOD).otherwise(0) + F.when(F.col("toxic"), TOXIC).otherwise(0)
    known = written_table(failures(docs).join(marked, "doc_id", "left").select("doc_id", "part", "text_a", "text_b", kind.alias("kind")))
    copy = 1 << FILTERS.index("E")
    first = known.groupBy("text_a", "text_b").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "part", "kind")).alias("first")).select("first.*")
    changes = F.array(F.struct((F.col("kind") + copy).alias("kind"), F.lit(-1).alias("n")), F.struct("kind", F.lit(1).alias("n")))
    return known.select("part", (F.col("kind") + copy).alias("kind"), F.lit(1).alias("n")).unionByName(first.select("part", F.inline(changes)))


def _packed(total: int) -> bytes:
    return total.to_bytes(PACKED_BYTES + 1, "little", signed=True)


def _sum_kinds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One wide sum for each part and batch."""
    outcomes: dict[int, int] = {}
    for batch in batches:
        sums: dict[str, int] = {}
        counts = pa.Table.from_batches([batch]).group_by(["part", "kind"]).aggregate([("n", "sum")])
        for part, kind, n in zip(*(counts.column(c).to_pylist() for c in ("part", "kind", "n_sum"))):
            if kind not in outcomes:
                outcomes[kind] = _outcome(kind)
            sums[part] = sums.get(part, 0) + n * outcomes[kind]
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.string()), pa.array([_packed(t) for t in sums.values()], pa.binary())], ["part", "packed"])


def _sum_packed(rows: pa.Table) -> int:
    return sum(int.from_bytes(p.as_py(), "little", signed=True) for p in rows.column("packed"))


def _merge(rows: pa.Table) -> pa.Table:
    return pa.table({"part": rows.column("part")[:1], "packed": pa.array([_packed(_sum_packed(rows))], pa.binary())})


def _report(rows: pa.Table) -> pa.Table:
    """The 600 rows of one part, read from the fields of its sum."""
    fields = np.frombuffer(_sum_packed(rows).to_bytes(PACKED_BYTES, "little"), "<u8").astype(np.int64).reshape(3, FIELDS)
    removed, good, toxic = (f[:-1].reshape(len(ORDERS), STEPS) for f in fields)
    runs = np.array([[FILTERS.index(name) for name in order] for order in ORDERS])
    fails, alone, over_orders = (np.zeros(STEPS, np.int64) for _ in range(3))
    fails[runs[:, 0]] = removed[:, 0]
    alone[runs[:, -1]] = removed[:, -1]
    np.add.at(over_orders, runs, removed)
    columns = {
        "kept": fields[0, -1] - np.cumsum(removed, axis=1),
        "removed": removed,
        "redundant": fails[runs] - removed,
        "unique_fails": alone[runs],
        "good_lost": good,
        "toxic_lost": toxic,
        "shapley": over_orders[runs],
    }
    n = removed.size
    names = {"part": pa.array([rows.column("part")[0].as_py()] * n, pa.string()), "filter_order": pa.array(np.repeat(ORDERS, STEPS))}
    return pa.table(names | {"step": pa.array(np.tile(np.arange(1, STEPS + 1, dtype=np.int32), len(ORDERS)))} | {c: pa.array(v.ravel()) for c, v in columns.items()})


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter removes at each step of every order, per language.

    ``docs`` has doc_id, text and lang, ``labels`` has doc_id, quality and toxic; other columns
    are ignored. A null language is the part ``''``. Filter E fails a document whose text a
    document with a smaller id has, too; a null id comes after all others, and of rows that
    repeat an id and its text one isn't a copy. A document labelled several times is good
    (toxic) if one label says so. Every part has 600 rows; an empty table gives none.
    """
    sums = _kinds(docs, labels).mapInArrow(_sum_kinds, "part string, packed binary")
    some = sums.groupBy("part", (F.spark_partition_id() % MERGE_GROUPS).alias("some")).applyInArrow(_merge, "part string, packed binary")
    return some.groupBy("part").applyInArrow(_report, RESULT)


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the filters interact on all documents."""
    return audit_filters(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
