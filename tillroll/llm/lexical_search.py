"""Ranked search for the words of query items in all documents, over an index in strata.

A document's score depends on how often it holds a term and on its length, through a whole
number m. Documents of equal m form a stratum; there the worth of a term depends on its
count alone and is computed once for each count. The most that a stratum can give an item follows
from its best posting of each term. Strata are visited from the best of these bounds on,
and those whose bound lies under the results found already are left out. No document that
belongs to the result is missed.

The index holds the counts of the items' terms in every document, sorted by length. Items are
searched in blocks of limited size, so that only a block's terms go to every task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.words import blocks
from tillroll.operators.ranking import top_k_per_group
from tillroll.sources.tables import read_table
from tillroll.storage import written_table

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
RESULTS = 50
BLOCK_TERMS = 50_000  # terms of the items that are searched together

# Bytes as they count in terms: capitals become small, whatever parts terms becomes a space.
_LETTERS = np.arange(256, dtype=np.uint8)
_LETTERS[ord("A") : ord("Z") + 1] += 32
_LETTERS[[b for b in range(128) if not chr(b).isalnum()]] = 0x20

INDEX = "doc_id long, n long, terms array<int>, counts array<int>"


def _plain(texts: pa.Array) -> pa.Array:
    """The texts with spaces between their terms and nothing else."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    letters = _LETTERS[np.frombuffer(data or b"", np.uint8)]
    return pa.Array.from_buffers(pa.large_binary(), len(texts), [None, offsets, pa.py_buffer(letters)], offset=texts.offset)


def _index(batches: Iterator[pa.RecordBatch], vocabulary: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Each document's number of terms, and how often it holds those of the sorted ``vocabulary``."""
    for batch in batches:
        for b in blocks(_plain(batch.column("text"))):
            at = np.minimum(np.searchsorted(vocabulary, b.codes), len(vocabulary) - 1)
            known = vocabulary[at] == b.codes
            pairs, counts = np.unique(b.doc[known] * len(vocabulary) + at[known], return_counts=True)
            bounds = np.searchsorted(pairs, np.arange(b.n_docs + 1) * len(vocabulary)).astype(np.int32)
            lists = [pa.ListArray.from_arrays(pa.array(bounds), pa.array(v.astype(np.int32))) for v in (pairs % len(vocabulary), counts)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id")[b.first : b.first + b.n_docs].cast(pa.int64()), pa.array(np.diff(b.bounds)), *lists], ["doc_id", "n", "terms", "counts"])


class _Best:
    """The best documents of every item so far: highest score first, then smallest id."""

    def __init__(self, items: int):
        self.ids = [np.zeros(0, np.int64)] * items
        self.scores = [np.zeros(0, np.int64)] * items

    def least(self, item: int) -> int:
        """The score that a further document must reach."""
        return self.scores[item][-1] if len(self.scores[item]) == RESULTS else 1

    def add(self, item: int, ids: np.ndarray, scores: np.ndarray) -> None:
        enough = scores >= self.least(item)
        ids, scores = np.append(self.ids[item], ids[enough]), np.append(self.scores[item], scores[enough])
        best = np.lexsort((ids, -scores))[:RESULTS]
        self.ids[item], self.scores[item] = ids[best], scores[best]


class _Strata:
    """Postings of some documents, sorted by length: by term, and for each term by stratum."""

    def __init__(self, batch: pa.RecordBatch, weights: np.ndarray, documents: int, words: int):
        self.ids = batch.column("doc_id").to_numpy()
        n = batch.column("n").to_numpy()
        m, stratum = np.unique(50 + 50 * n * documents // words, return_inverse=True)
        self.sizes = np.bincount(stratum)
        lists = batch.column("terms")
        held = np.repeat(np.arange(len(n)), lists.value_lengths().to_numpy())
        term, count = lists.flatten().to_numpy().astype(np.int64), batch.column("counts").flatten().to_numpy().astype(np.int64)
        order = np.argsort(term, kind="stable")
        term, count, self.doc = term[order], count[order], held[order]
        self.stratum = stratum[self.doc]
        # The worth of a count in a stratum, once for every count that occurs there.
        most = int(count.max(initial=0)) + 1
        cases, case = np.unique(self.stratum * most + count, return_inverse=True)
        tf = cases % most
        self.value = weights[term] * (1_000_000_000 * tf // (1000 * tf + 20 * m[cases // most]))[case]
        self.bounds = np.searchsorted(term, np.arange(len(weights) + 1))
        # Best posting of every term and stratum.
        new = np.flatnonzero(np.append(True, (term[1:] != term[:-1]) | (self.stratum[1:] != self.stratum[:-1]))[: len(term)])
        self.top = np.maximum.reduceat(self.value, new) if len(new) else np.zeros(0, np.int64)
        self.top_stratum = self.stratum[new]
        self.top_bounds = np.searchsorted(term[new], np.arange(len(weights) + 1))

    def search(self, terms: np.ndarray, item: int, best: _Best) -> None:
        tops = _ranges(self.top_bounds, terms)
        most = np.bincount(self.top_stratum[tops], self.top[tops], len(self.sizes))
        order = np.argsort(-most, kind="stable")
        postings = _ranges(self.bounds, terms)
        # First as many of the best strata as can fill the result, then all that can still better it.
        first = order[: np.searchsorted(np.cumsum(self.sizes[order]), RESULTS) + 1]
        for visited in (first, np.setdiff1d(order, first)):
            chosen = np.zeros(len(self.sizes), bool)
            chosen[visited[most[visited] >= best.least(item)]] = True
            if chosen.any():
                some = postings[chosen[self.stratum[postings]]]
                # Sums stay far under 2^53, so that doubles hold them exactly.
                scores = np.bincount(self.doc[some], self.value[some], len(self.ids)).astype(np.int64)
                best.add(item, self.ids, scores)


def _ranges(bounds: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """All places that belong to one of the terms."""
    return np.concatenate([np.arange(bounds[t], bounds[t + 1]) for t in terms])


def _search_block(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The best documents of each item (item_id, terms), of which there are few enough for every task."""
    rows = items.collect()
    words = sorted({t for r in rows for t in r.terms})
    codes = np.concatenate([b.codes for b in blocks(pa.array(words))])
    vocabulary = np.sort(codes)
    place = dict(zip(words, np.searchsorted(vocabulary, codes)))
    wanted = [np.array([place[t] for t in r.terms]) for r in rows]
    item_ids = pa.array([r.item_id for r in rows], pa.int64())

    index = written_table(docs.select("doc_id", "text").mapInArrow(lambda batches: _index(batches, vocabulary), INDEX))
    documents, length = index.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(vocabulary), np.int64)
    for r in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[r.term] = r["count"]
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in holding.tolist()])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _Best(len(wanted))
        for batch in batches:
            if batch.num_rows:
                strata = _Strata(batch, weights, documents, length)
                for item, terms in enumerate(wanted):
                    strata.search(terms, item, best)
        for item in range(len(wanted)):
            ids = pa.array(best.ids[item])
            yield pa.RecordBatch.from_arrays([item_ids.take(pa.array(np.full(len(ids), item))), ids, pa.array(best.scores[item])], ["item_id", "doc_id", "score"])

    # Equal lengths lie together; ids share out a length that very many documents have.
    strata = index.filter("doc_id IS NOT NULL AND size(terms) > 0").repartitionByRange("n", "doc_id").sortWithinPartitions("n")
    return strata.mapInArrow(search, "item_id long, doc_id long, score long")


def search_items(docs: DataFrame, items: DataFrame, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """The 50 best documents of each item: item_id, rank, doc_id and score; equal scores by doc_id.

    ``docs`` has doc_id and text, ``items`` has item_id and text, with whole-number ids; other
    columns are ignored. Terms are runs of letters and digits, where only A-Z lose their case.
    An item in several rows is searched for the terms of all of them. Documents without an
    id count in the statistics but are never a result; a row that repeats another is a result
    of its own. Items without a term, or without a document that holds one, have no rows.
    """
    terms = F.array_distinct(F.regexp_extract_all(F.translate("text", CAPITALS, SMALL), F.lit(TERM), F.lit(0)))
    asked = items.select("item_id", F.explode(terms).alias("term")).groupBy("item_id").agg(F.collect_set("term").alias("terms"))
    n_blocks = -(-(asked.agg(F.sum(F.size("terms"))).first()[0] or 0) // block_terms)
    found = docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    for block in range(n_blocks):
        some = asked.filter(F.pmod(F.xxhash64("item_id"), F.lit(n_blocks)) == block)
        if not some.isEmpty():
            found = found.unionByName(_search_block(docs, some))
    best_first = [F.col("score").desc(), F.col("doc_id").asc()]
    return top_k_per_group(found, ["item_id"], best_first, RESULTS, "rank", salt_col="doc_id").select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that best match each benchmark item."""
    return search_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
