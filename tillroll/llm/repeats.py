"""Word windows that occur in several documents, found from the few that share a landmark.

Comparing every window of every document would shuffle as many rows as there are words.
So each window is first given a landmark: a key that depends on the window's words alone,
and that its neighbours mostly share. Only windows whose landmark also lies elsewhere are
compared, by two independent 64-bit hashes of all their words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.words import Block, blocks, in_document, mix, repeated, stretch_hashes

# Gives the first words of a block's windows, the landmark of each, and what tells one landmark from the next.
Landmarks = Callable[[Block], tuple[np.ndarray, np.ndarray, np.ndarray]]


def _longs(*columns: np.ndarray) -> list[pa.Array]:
    return [pa.array(c.view(np.int64) if c.dtype == np.uint64 else c.astype(np.int64)) for c in columns]


def landmark_rows(docs: DataFrame, landmarks: Landmarks, once: bool = False) -> DataFrame:
    """(key, doc_id) for the landmarks of each document; with ``once``, for the different ones only."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for b in blocks(batch.column("text")):
                starts, keys, place = landmarks(b)
                doc = b.doc[starts]
                new = np.ones(len(keys), bool)
                new[1:] = (place[1:] != place[:-1]) | (doc[1:] != doc[:-1])
                if once:
                    new[new] = ~repeated(in_document(keys[new], doc[new]))[1]
                yield pa.RecordBatch.from_arrays(_longs(keys[new], ids[doc[new] + b.first]), ["key", "doc_id"])

    return docs.filter("doc_id IS NOT NULL").select("doc_id", "text").mapInArrow(run, "key long, doc_id long")


def candidate_windows(docs: DataFrame, shared: DataFrame, landmarks: Landmarks, size: int) -> DataFrame:
    """Windows with a landmark that is shared: (hash_a, hash_b, doc_id, at, seen).

    ``shared`` has doc_id and keys, the list of the document's landmarks that also lie
    elsewhere. ``at`` is the window's first word; ``seen`` says that the document has held
    the same window before.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch.column("keys").is_valid())
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            lists = batch.column("keys")
            if not len(batch):
                continue
            owner = np.repeat(np.arange(len(batch)), np.diff(lists.offsets.to_numpy()))
            wanted = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
            wanted = wanted ^ mix(owner.astype(np.uint64))
            for b in blocks(batch.column("text")):
                starts, keys, _ = landmarks(b)
                doc = b.doc[starts] + b.first
                span = slice(*np.searchsorted(owner, [b.first, b.first + b.n_docs]))
                at = starts[np.isin(keys ^ mix(doc.astype(np.uint64)), wanted[span])]
                doc = b.doc[at]
                a, other = (stretch_hashes(b.codes, at, at + size, which) for which in (0, 1))
                _, seen = repeated(in_document(a, doc))
                yield pa.RecordBatch.from_arrays([*_longs(a, other, ids[doc + b.first], at - b.bounds[doc]), pa.array(seen)], ["hash_a", "hash_b", "doc_id", "at", "seen"])

    marked = docs.select("doc_id", "text").join(shared.withColumnRenamed("doc_id", "d").hint("shuffle_hash"), F.col("doc_id") == F.col("d"), "left")
    return marked.select("doc_id", "text", "keys").mapInArrow(run, "hash_a long, hash_b long, doc_id long, at long, seen boolean")


def later_windows(windows: DataFrame) -> DataFrame:
    """The windows that a document with a smaller id also holds: (doc_id, at, first_id).

    Each window is sorted to the documents that hold it, of which a task reads one at a time.
    """
    same = Window.partitionBy("hash_a", "hash_b").orderBy("doc_id")
    found = windows.filter("NOT seen").withColumn("first_id", F.first("doc_id").over(same))
    return found.filter("doc_id > first_id").select("doc_id", "at", "first_id")
