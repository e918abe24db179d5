"""Repeated passages found with a sparse suffix array.

Suffixes are kept only at minimisers: in every stretch of neighbouring word groups, the
group with the smallest hash. Equal passages keep the same suffixes. Spark range-partitions
and sorts them by their first words, so that suffixes which begin alike become neighbours, and
each is compared with the two beside it. From those with an equal neighbour, matches are
extended left and right to their full length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.repeats import candidate_windows, landmark_rows, later_windows
from tillroll.llm.words import Block, stretch_hashes
from tillroll.sources.tables import read_table

PASSAGE_WORDS = 50
GROUP_WORDS = 8


def suffix_keys(b: Block, size: int = PASSAGE_WORDS, group: int = GROUP_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first words of all passages of ``size`` words, the suffix each keeps, and where that begins.

    A passage keeps the suffix at the minimiser of its first half. The key stands for
    that suffix's first words, half a passage, which thus lie inside the passage.
    """
    starts = b.windows(size)
    if not len(starts):
        return starts, np.zeros(0, np.uint64), starts
    half = size // 2
    group = min(group, half)
    at = np.arange(len(b.codes) - group + 1)
    # The low bits of a hash give way to the position, so that a minimum tells where it is.
    bits = np.uint64(len(at).bit_length())
    ranked = (stretch_hashes(b.codes, at, at + group) >> bits << bits) | at.astype(np.uint64)
    stretch = half - group + 1
    width, lowest = 1, ranked
    while 2 * width <= stretch:
        lowest = np.minimum(lowest[:-width], lowest[width:])
        width *= 2
    lowest = np.minimum(lowest[starts], lowest[starts + stretch - width])
    place = (lowest & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    return starts, stretch_hashes(b.codes, place, place + half), place


def _with_equal_neighbour(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of sorted suffixes, those that begin like the one before or after.

    The first and last of a partition may have their like in the next one: they stay.
    """
    held: pa.RecordBatch | None = None  # the last suffix so far, whose next one is still unseen
    stays = True  # whether that suffix is kept whatever comes next
    for batch in batches:
        if not len(batch):
            continue
        rows = pa.Table.from_batches([held, batch] if held else [batch]).combine_chunks().to_batches()[0]
        keys = rows.column("key").to_numpy()
        same = keys[1:] == keys[:-1]
        keep = np.append(False, same) | np.append(same, False)
        keep[0] |= stays
        held, stays = rows.slice(len(rows) - 1), bool(keep[-1])
        keep[-1] = False
        yield rows.filter(pa.array(keep))
    if held:
        yield held


def repeated_passages(docs: DataFrame, size: int = PASSAGE_WORDS) -> DataFrame:
    """Passages of at least ``size`` words that an earlier text also holds.

    Earlier means in a document with a smaller doc_id, or before in the same document.
    ``docs`` has doc_id and text; other columns are ignored, and so are rows whose doc_id or
    text is null. Returns one row for each longest stretch of such words: doc_id, start_word
    (from 0), n_words and first_doc_id, the smallest doc_id that holds a part of it of ``size`` words.
    """

    def landmarks(b: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return suffix_keys(b, size)

    suffixes = landmark_rows(docs, landmarks)
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = suffixes.repartitionByRange(parts, "key", "doc_id").sortWithinPartitions("key", "doc_id")
    shared = ordered.mapInArrow(_with_equal_neighbour, ordered.schema).groupBy("doc_id").agg(F.collect_list("key").alias("keys"))
    windows = candidate_windows(docs, shared, landmarks, size)
    later = later_windows(windows).unionByName(windows.filter("seen").select("doc_id", "at", F.col("doc_id").alias("first_id")))
    # Windows that overlap or touch make one passage.
    order = Window.partitionBy("doc_id").orderBy("at")
    begins = F.coalesce(F.col("at") > F.lag("at").over(order) + size, F.lit(True))
    passages = later.withColumn("begins", begins.cast("int")).withColumn("passage", F.sum("begins").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return passages.groupBy("doc_id", "passage").agg(
        F.min("at").alias("start_word"), (F.max("at") - F.min("at") + size).alias("n_words"), F.min("first_id").alias("first_doc_id")
    ).drop("passage")


def repeated_document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that documents repeat."""
    return repeated_passages(read_table(spark, data_dir, "documents"))
