"""Connected components of a graph given as an edge table.

Alternates two steps until nothing changes (Kiveris et al., "Connected Components in
MapReduce and Beyond", 2014). In the first, every node's larger neighbours link to its
smallest neighbour; in the second, its smaller ones do. Each step only needs the smallest
neighbour of a node, so a node with very many links costs one pre-aggregated minimum and a
join whose large side can be split. Every component ends as a star around its smallest node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.storage import reliable_checkpoint


def _larger_to_smallest(edges: DataFrame) -> DataFrame:
    """``edges`` hold (u, v) with u > v: link each node's larger neighbours to its smallest neighbour or itself."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy(F.col("u").alias("n")).agg(F.min("v").alias("m")).select("n", F.least("n", "m").alias("m"))
    # A node's larger neighbours are the u of the edges in which it is v.
    return edges.join(least, F.col("v") == F.col("n")).select("u", F.col("m").alias("v")).distinct()


def _smaller_to_smallest(edges: DataFrame) -> DataFrame:
    """Link each node's smaller neighbours, and the node itself, to the smallest of them."""
    least = edges.groupBy(F.col("u").alias("n")).agg(F.min("v").alias("m"))
    moved = edges.join(least, F.col("u") == F.col("n")).filter("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.select(F.col("n").alias("u"), F.col("m").alias("v"))).distinct()


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v")), F.bit_xor(F.xxhash64("v", "u"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node with a link; the component is its smallest node.

    ``edges`` has src and dst of one orderable type. Loops, repeated edges and nulls are ignored.
    """
    src, dst = F.col("src"), F.col("dst")
    stars = reliable_checkpoint(edges.filter(src != dst).select(F.greatest(src, dst).alias("u"), F.least(src, dst).alias("v")).distinct())
    before, now = None, _digest(stars)
    while now[0] and now != before:
        stars = reliable_checkpoint(_smaller_to_smallest(_larger_to_smallest(stars)))
        before, now = now, _digest(stars)
    members = stars.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return members.unionByName(stars.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
