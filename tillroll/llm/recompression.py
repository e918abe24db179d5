"""Removing repeated word windows by recompression.

Recompression (Jez, "Recompression: a simple and powerful technique for word equations",
2016) shortens all texts in rounds. A round first names every run of one symbol, then every
pair of an opening and a closing symbol; which symbols open is drawn anew from their names.
Names are hashes of what they stand for, so all tasks give equal strings equal names without
exchanging a dictionary. What happens to a symbol depends on its neighbours only, so equal
substrings get equal symbols except near their ends, and each symbol knows the words that
decided it. A symbol of the highest level that a window has marks where its landmark begins;
documents that share landmarks are compared there window by window.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.batches import with_columns
from tillroll.llm.repeats import candidate_windows, landmark_rows, later_windows
from tillroll.llm.words import Block, blocks, covered, in_document, mix, repeated, stretch_hashes
from tillroll.sources.tables import read_table

WINDOW_WORDS = 20
ROUNDS = 2
LANDMARK_WORDS = 6


def recompress(b: Block, rounds: int = ROUNDS) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The symbols of a block after each round: names, and the stretch of words that decided each.

    A symbol at the edge of its document is decided by that edge: its stretch sticks out by a word.
    """
    names, doc = b.codes, b.doc
    left = np.arange(len(names))
    right = left + 1
    for turn in range(rounds):
        # Runs. The symbols before and after a run decide where it ends.
        new = np.ones(len(names), bool)
        new[1:] = (names[1:] != names[:-1]) | (doc[1:] != doc[:-1])
        at = np.flatnonzero(new)
        length = np.diff(np.append(at, len(names)))
        before, after = _around(b, doc, left, right, at, at + length)
        names, doc, left, right = np.where(length > 1, mix(names[at] + mix(length.astype(np.uint64))), names[at]), doc[at], before, after

        # Pairs. An opening symbol looks at the next one, a closing symbol at the one before.
        opens = (mix(names + np.uint64(turn)) & np.uint64(1)).astype(bool)
        at = np.arange(len(names))
        before, after = _around(b, doc, left, right, at, at + 1)
        joins = np.zeros(len(names), bool)
        joins[:-1] = opens[:-1] & ~opens[1:] & (doc[1:] == doc[:-1])
        second = np.zeros(len(names), bool)
        second[1:] = joins[:-1]
        follower = np.append(names[1:], names[:1])
        pair = mix(mix(names) + (follower << np.uint64(1)) + np.uint64(turn))
        names = np.where(joins, pair, names)
        left = np.where(opens, left, before)
        right = np.where(opens, after, right)
        right[:-1] = np.where(joins[:-1], right[1:], right[:-1])
        names, doc, left, right = names[~second], doc[~second], left[~second], right[~second]
        yield names, left, right


def _around(b: Block, doc: np.ndarray, left: np.ndarray, right: np.ndarray, at: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What decided the symbols before ``at`` and from ``end`` on, or a word beyond the document."""
    mine = doc[at]
    before, after = np.maximum(at - 1, 0), np.minimum(end, len(doc) - 1)
    inner = (at > 0) & (doc[before] == mine)
    inner_end = (end < len(doc)) & (doc[after] == mine)
    return np.where(inner, left[before], b.bounds[mine] - 1), np.where(inner_end, right[after], b.bounds[mine + 1] + 1)


def _smallest(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The smallest of ``values[low:high]`` for each of many stretches, none of them empty."""
    # Smallest values of stretches of 1, 2, 4, ...; two of them cover any stretch.
    tables, size = [values], high - low
    while 2 ** len(tables) <= size.max(initial=0):
        half, last = 2 ** (len(tables) - 1), tables[-1]
        tables.append(np.append(np.minimum(last[:-half], last[half:]), last[-half:]))
    level = np.frexp(size)[1] - 1
    table = np.stack(tables)
    return np.minimum(table[level, low], table[level, high - 2**level])


def window_landmarks(b: Block, size: int = WINDOW_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first words of all windows, the landmark of each, and what tells one landmark from the next.

    The landmark begins at the smallest of the highest names decided inside the window, and is
    LANDMARK_WORDS long. The highest are those of the last round that has any in reach: they
    stand for the most words. A window
    without any such name, such as one inside a long run, is its own landmark.
    """
    starts = b.windows(size)
    reach = size - LANDMARK_WORDS
    place = np.full(len(starts), -1)
    for names, left, right in recompress(b) if len(starts) else ():
        low, high = np.searchsorted(left, starts), np.searchsorted(right, starts + reach, "right")
        some = high > low
        # The low bits of a name give way to its number, so that a minimum tells where it is.
        bits = np.uint64(len(names).bit_length())
        ranked = (mix(names) >> bits << bits) | np.arange(len(names), dtype=np.uint64)
        place[some] = left[(_smallest(ranked, low[some], high[some]) & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)]
    alone = place < 0
    begin, end = np.where(alone, starts, place), np.where(alone, starts + size, place + LANDMARK_WORDS)
    return starts, stretch_hashes(b.codes, begin, end), np.where(alone, -1 - starts, place)


def _kept(b: Block, later: list[np.ndarray | None], size: int) -> list[tuple[int, int, str]]:
    """Words, removed words and the digest of the kept words of each document."""
    starts = b.windows(size)
    _, before = repeated(in_document(stretch_hashes(b.codes, starts, starts + size), b.doc[starts]))
    moved = [p + b.bounds[i] for i, p in enumerate(later) if p is not None]
    gone = covered(np.concatenate([starts[before], *moved]).astype(np.int64), size, len(b.codes))
    out = []
    text = b.data.tobytes()
    for i in range(b.n_docs):
        words = text[b.offsets[i] : b.offsets[i + 1]].split()
        drop = gone[b.bounds[i] : b.bounds[i + 1]]
        n = int(drop.sum())
        kept = words if not n else [w for w, d in zip(words, drop.tolist(), strict=True) if not d]
        out.append((len(words), n, hashlib.sha256(b" ".join(kept)).hexdigest()))
    return out


def remove_repeated_windows(docs: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Remove every word in a window of ``size`` words that also starts earlier.

    Earlier means in a document with a smaller doc_id, or before in the same document.
    ``docs`` has doc_id and text; other columns are ignored. Returns doc_id, n_words,
    n_removed and kept_sha256 (of the kept words, joined by single spaces) for each row. A null
    text has no words. Rows with one doc_id count as one document; those with a null doc_id
    are compared only with themselves.
    """

    def landmarks(b: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return window_landmarks(b, size)

    # Sorted by document, a landmark that lies elsewhere has a neighbour.
    order = Window.partitionBy("key").orderBy("doc_id")
    beside = F.coalesce(F.lag("doc_id").over(order), F.lead("doc_id").over(order))
    shared = landmark_rows(docs, landmarks, once=True).withColumn("beside", beside).filter("beside IS NOT NULL").groupBy("doc_id").agg(F.collect_list("key").alias("keys"))
    later = later_windows(candidate_windows(docs, shared, landmarks, size))
    places = later.groupBy(F.col("doc_id").alias("d")).agg(F.collect_list(F.col("at").cast("int")).alias("later"))
    marked = docs.select("doc_id", "text").join(places.hint("shuffle_hash"), F.col("doc_id") == F.col("d"), "left").select("doc_id", "text", "later")

    def make(batch: pa.RecordBatch) -> list[pa.Array]:
        places = batch.column("later")
        found = [row for b in blocks(batch.column("text")) for row in _kept(b, [places[b.first + i].values.to_numpy() if places[b.first + i].is_valid else None for i in range(b.n_docs)], size)]
        words, removed, digest = zip(*found, strict=True) if found else ((), (), ())
        return [pa.array(words, pa.int64()), pa.array(removed, pa.int64()), pa.array(digest, pa.string())]

    added = [T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()), T.StructField("kept_sha256", T.StringType())]
    return with_columns(marked, added, make).drop("text", "later")


def recompressed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once repeated windows are removed."""
    return remove_repeated_windows(read_table(spark, data_dir, "documents"))
