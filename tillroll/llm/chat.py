"""Chat logs: keep maximal conversations and write them in a chat format.

A logged conversation is often a snapshot of one that went on. Every prefix of every
conversation gets a rolling hash: the XOR of 64-bit hashes of (position, turn), with two
seeds. A conversation whose whole hash is a longer one's prefix hash is dropped by an
anti-join; of equal conversations the one with the smallest id stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.sources.tables import read_table

_STATE = ["n_turns", "hash_a", "hash_b"]


def render_turn(role: Column, text: Column) -> Column:
    """One turn in the chat format; a null role or text is written as nothing."""
    return F.concat(F.lit("<|"), F.coalesce(role, F.lit("")), F.lit("|>\n"), F.coalesce(text, F.lit("")), F.lit("<|end|>\n"))


def rolling_prefixes(turns: DataFrame) -> DataFrame:
    """Each turn with its rendered text and the hash of its conversation up to it.

    Turns are ordered by number (null first), then by their rendered text. A repeated row
    counts once. Rows without a conversation id take no part.
    """
    rows = (
        turns.filter(F.col("conv_id").isNotNull())
        .select("conv_id", "turn", render_turn(F.col("role"), F.col("text")).alias("rendered"))
        .distinct()
    )
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "rendered")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = rows.withColumn("n_turns", F.row_number().over(order)).withColumn("is_last", F.lead(F.lit(False), 1, True).over(order))
    return placed.withColumn("hash_a", F.bit_xor(F.xxhash64("n_turns", "rendered")).over(so_far)).withColumn(
        "hash_b", F.bit_xor(F.xxhash64("rendered", "n_turns", F.lit(1))).over(so_far)
    )


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """The conversations that no longer one begins with, as chat texts.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. Returns conv_id,
    n_turns, n_copies (logged conversations equal to it, itself included) and text.
    """
    prefixes = rolling_prefixes(turns)
    whole = prefixes.filter("is_last").groupBy(*_STATE).agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_copies"))
    continued = prefixes.filter("NOT is_last").select(*_STATE).distinct()
    kept = whole.join(continued, _STATE, "left_anti").select("conv_id", "n_turns", "n_copies")
    texts = prefixes.select("conv_id", F.struct(F.col("n_turns").alias("n"), "rendered").alias("t"))
    return (
        texts.join(kept, "conv_id")
        .groupBy("conv_id", "n_turns", "n_copies")
        .agg(F.array_join(F.transform(F.array_sort(F.collect_list("t")), lambda t: t["rendered"]), "").alias("text"))
    )


def chat_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximal conversations of the chat log, in the chat format."""
    return maximal_conversations(read_table(spark, data_dir, "conversations"))
