"""Mixing sources to target weights, repeating small sources and thinning large ones.

Every source gets a target number of words. Where it is q times the source's size or
more, each document is taken q times; the rest of the budget goes to documents
whose hash lies under a threshold. The threshold is read from nested histograms of words
by source and hash bucket: each level refines only the bucket in which the budget runs out,
so nothing is sorted and the same rows are taken on every run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.batches import given_back, set_aside
from tillroll.sources.tables import read_table
from tillroll.storage import reliable_checkpoint

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
# Three levels of 2^12 buckets: documents in the last boundary bucket are decided together.
LEVEL_BITS = 12
LEVELS = 3


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """Target words of every source: (source, source_size, target).

    Sources by code point, null last, weigh ``weights`` in turn and share the words of all
    of them. A target stops at ``most`` times its source's size, and the excess goes to the
    others by weight. Sources ordered by size per weight reach their limit in that order,
    so one running sum finds the level at which the rest share what is left.
    There is one row per source here, not per document.
    """
    per = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    limited = per.withColumn("weight", weight).withColumn("limit", F.col("source_size") * F.lit(float(most)))
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, rest = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    # The first source that its share does not fill sets the level for itself and all after it.
    shared = limited.withColumn("level", level).withColumn("open", F.col("level") * F.col("weight") <= F.col("limit"))
    common = F.first(F.when(F.col("open"), F.col("level")), ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return shared.select("source", "source_size", F.coalesce(F.least("limit", common * F.col("weight")), "limit").alias("target"))


def _boundary(rows: DataFrame, level: int) -> DataFrame:
    """One level of the threshold: per source, the bucket where the budget runs out and what is left for it."""
    shift = 64 - LEVEL_BITS * (level + 1)
    bucket = F.shiftrightunsigned("hash", shift).bitwiseAND(F.lit((1 << LEVEL_BITS) - 1))
    sums = rows.groupBy("source", "budget", bucket.alias("bucket")).agg(F.sum("size").alias("words"))
    upto = F.sum("words").over(Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    over = sums.withColumn("upto", upto).filter(F.col("upto") > F.col("budget"))
    return over.groupBy("source").agg(F.min_by(F.struct("bucket", (F.col("budget") - F.col("upto") + F.col("words")).alias("left"), "words"), "bucket").alias("b"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """How often the mix takes each document: all rows with doc_id, size, source_size, target, copies and taken.

    A document's size is its number of words (null text: 0). ``copies`` is 0 to ``most``
    and ``taken`` is copies times size. Rows that agree in doc_id and text are decided alike.
    Empty sources have target 0. An empty table gives an empty result.
    """
    sized = reliable_checkpoint(
        docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"), F.xxhash64("doc_id", "text").alias("hash"))
    )
    targets = reliable_checkpoint(source_targets(sized, weights, most))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int")
    plan = targets.withColumn("whole", whole).withColumn("budget", F.col("target") - F.col("whole") * F.col("source_size"))

    # Thresholds: a source's path of boundary buckets, one more for every level.
    at_edge = sized.join(plan.select(F.col("source").alias("s"), "budget"), F.col("source").eqNullSafe(F.col("s"))).drop("s")
    for level in range(LEVELS):
        edge = _boundary(at_edge, level).select(F.col("source").alias("s"), F.col("b.bucket").alias(f"edge_{level}"), F.col("b.left").alias("left"), F.col("b.words").alias("edge_words"))
        edge = reliable_checkpoint(edge)
        plan = plan.drop("left", "edge_words").join(edge, F.col("source").eqNullSafe(F.col("s")), "left").drop("s")
        shift = 64 - LEVEL_BITS * (level + 1)
        inside = F.shiftrightunsigned("hash", shift).bitwiseAND(F.lit((1 << LEVEL_BITS) - 1)) == F.col(f"edge_{level}")
        at_edge = at_edge.drop("budget").join(edge, F.col("source").eqNullSafe(F.col("s")) & inside).select("source", "size", "hash", F.col("left").alias("budget"))
    path = sum((F.col(f"edge_{i}") * F.lit(1 << LEVEL_BITS * (LEVELS - 1 - i)) for i in range(LEVELS)), F.lit(0))
    # The last boundary bucket is taken if that comes nearer to the budget than leaving it.
    plan = plan.select(F.col("source").alias("s"), "source_size", "target", "whole", "edge_0", path.alias("edge"), (F.col("left") * 2 >= F.col("edge_words")).alias("with_edge"))
    key = F.shiftrightunsigned("hash", 64 - LEVEL_BITS * LEVELS)
    # No boundary: the budget holds the whole source, which happens only when nothing is left to thin.
    extra = F.when(F.col("edge_0").isNull(), F.lit(False)).otherwise((key < F.col("edge")) | ((key == F.col("edge")) & F.col("with_edge")))
    copies = F.col("whole") + F.when(extra & (F.col("whole") < most), 1).otherwise(0)
    taken = sized.join(plan, F.col("source").eqNullSafe(F.col("s"))).withColumn("copies", copies)
    return taken.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).cast("long").alias("taken"), "copies", "source", "hash")


def repeat_to_targets(docs: DataFrame) -> DataFrame:
    """The mixed rows with their own columns, each as often as the mix takes it."""
    own, names = set_aside(docs)
    row = F.xxhash64(names["doc_id"], names["text"])
    copies = mix_sources(docs).filter("copies > 0").select(F.col("hash").alias("mixed_hash"), F.col("source").alias("mixed_source"), "copies").distinct()
    mixed = own.join(copies.hint("shuffle_hash"), (row == F.col("mixed_hash")) & F.col(names["source"]).eqNullSafe(F.col("mixed_source")))
    return given_back(mixed.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))), names)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of all documents: what each contributes to its source's target."""
    return mix_sources(read_table(spark, data_dir, "documents")).drop("hash")
