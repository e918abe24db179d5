"""SimHash near-duplicates, searched with tables of distances to reference fingerprints.

A document's fingerprint has bit i set if over half the hashes of its word shingles
have it set. Documents whose fingerprints differ in few bits are linked, and links are
followed to whole groups.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.batches import with_columns
from tillroll.llm.words import Block, blocks
from tillroll.operators.components import connected_components
from tillroll.sources.tables import read_table
from tillroll.storage import reliable_checkpoint

SHINGLE_WORDS = 3
MOST_BITS = 2
SEED = 42

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def _fingerprints(b: Block, size: int) -> np.ndarray:
    """64-bit fingerprints of a block's documents; 0 for a document without words."""
    # Words joined by one space each, so that every shingle is a slice.
    lengths = b.ends - b.starts
    begin = np.cumsum(lengths + 1) - lengths - 1
    joined = np.full(int(begin[-1] + lengths[-1] + 1) if len(lengths) else 0, 32, np.uint8)
    inside = np.arange(int(lengths.sum())) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    joined[np.repeat(begin, lengths) + inside] = _LOWER[b.data[np.repeat(b.starts, lengths) + inside]]
    text = joined.tobytes()

    n = np.diff(b.bounds)
    shingles = np.where(n > 0, np.maximum(n - size + 1, 1), 0)
    first = np.repeat(b.bounds[:-1], shingles) + np.arange(int(shingles.sum())) - np.repeat(np.cumsum(shingles) - shingles, shingles)
    last = np.minimum(first + size, np.repeat(b.bounds[1:], shingles)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(text[s:e], SEED) for s, e in zip(begin[first].tolist(), (begin[last] + lengths[last]).tolist(), strict=True)), np.uint64, len(first))

    out = np.zeros(b.n_docs, np.uint64)
    some = np.flatnonzero(shingles)
    if len(some):
        bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ends = np.cumsum(shingles)[some]
        counts = np.stack([bits[e - k : e].sum(0, dtype=np.int64) for e, k in zip(ends, shingles[some], strict=True)])
        out[some] = np.packbits(2 * counts > shingles[some][:, None], axis=1).view(">u8").ravel().astype(np.uint64)
    return out


def text_fingerprints(texts: pa.Array, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Fingerprints of a column of texts."""
    return np.concatenate([np.zeros(0, np.uint64), *(_fingerprints(b, size) for b in blocks(texts))])


# The search ------------------------------------------------------------------------------------------------

# Reference fingerprints: any fixed ones serve; random ones keep their distances independent.
PIVOTS = tuple(int(x) for x in np.random.Generator(np.random.PCG64(11)).integers(-(2**63), 2**63, 12))


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with the whole text replaced by its fingerprint, a long. A null text has fingerprint 0."""
    make = lambda batch: [pa.array(text_fingerprints(batch.column("text"), shingle_words).view(np.int64))]
    return with_columns(docs, [T.StructField("fingerprint", T.LongType())], make).drop("text")


def block_keys(most_bits: int) -> Column:
    """One key per choice of blocks that two fingerprints within ``most_bits`` may have in common."""
    width = 64 // (most_bits + 2)
    masks = [((1 << width) - 1) << (i * width) for i in range(most_bits + 1)]
    masks.append((2**64 - 1) ^ sum(masks))
    keys = []
    for chosen in combinations(masks, 2):
        mask = sum(chosen)
        keys.append(F.struct(F.lit(len(keys)).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(mask - 2**64 if mask >= 2**63 else mask)).alias("bits")))
    return F.explode(F.array(*keys))


def near_pairs(distinct: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """All pairs (a, b) of the given distinct fingerprints, a < b, that differ in at most ``most_bits`` bits.

    The table holds each fingerprint's distance to every pivot. By the triangle inequality
    two fingerprints are at least as far apart as any of these distances differ, so a pair
    whose largest difference exceeds ``most_bits`` is discarded; the rest is verified. Only
    fingerprints with two equal blocks out of ``most_bits`` + 2 are paired at all.
    """
    distance = lambda pivot: F.bit_count(F.col("fingerprint").bitwiseXOR(F.lit(pivot))).cast("byte")
    table = distinct.select("fingerprint", *[distance(p).alias(f"d{i}") for i, p in enumerate(PIVOTS)])
    keyed = table.withColumn("key", block_keys(most_bits)).select("key.choice", "key.bits", "fingerprint", *[f"d{i}" for i in range(len(PIVOTS))])
    a, b = keyed.alias("a"), keyed.alias("b")
    farthest = F.greatest(*[F.abs(F.col(f"a.d{i}") - F.col(f"b.d{i}")) for i in range(len(PIVOTS))])
    same = (F.col("a.choice") == F.col("b.choice")) & (F.col("a.bits") == F.col("b.bits")) & (F.col("a.fingerprint") < F.col("b.fingerprint"))
    verified = F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))) <= most_bits
    return a.join(b, same & (farthest <= most_bits) & verified).select(F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b")).distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """Every document's group of near-duplicates: doc_id, fingerprint (16 hex digits) and component_id.

    ``docs`` has doc_id (of any orderable type) and text; other columns are ignored.
    component_id is the smallest doc_id that links lead to. Documents without words have fingerprint 0 and are linked
    like others. Copies are joined by fingerprint before any pair is formed.
    """
    marked = reliable_checkpoint(fingerprints(docs.select("doc_id", "text"), shingle_words))
    first = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    pairs = near_pairs(first.select("fingerprint"), most_bits)
    linked = connected_components(pairs.select(F.col("a").alias("src"), F.col("b").alias("dst")))
    # Groups are named by a fingerprint so far; their id is the smallest doc_id of all their fingerprints.
    named = first.join(linked, F.col("fingerprint") == F.col("node"), "left").select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("group"))
    ids = named.groupBy(F.col("group").alias("g")).agg(F.min("first_id").alias("component_id"))
    groups = named.join(ids, F.col("group") == F.col("g")).select(F.col("fingerprint").alias("f"), "component_id")
    hexed = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return marked.join(groups, F.col("fingerprint") == F.col("f")).select("doc_id", hexed.alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of each group of near-duplicates, with its own columns.

    The one with the smallest doc_id stays (a null one comes last); among rows of one
    doc_id, the text with the smallest hash. Of repeated rows, one stays.
    """
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text_hash"))
    marked = docs.withColumn("simhash_row", row)
    stay = near_duplicate_groups(marked.select(F.col("simhash_row").alias("doc_id"), "text")).select(F.col("component_id").alias("simhash_stays")).distinct()
    return marked.dropDuplicates(["simhash_row"]).join(stay, F.col("simhash_row") == F.col("simhash_stays"), "left_semi").select(*docs.columns)


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))
