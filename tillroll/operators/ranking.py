"""Distributed exact ranking: global and per-group positions, quantile buckets, top-k.

``NTILE`` and ``row_number`` over a window without ``PARTITION BY`` (or with
one hot partition) run in a single task. Here the rows are range-partitioned
on the full sort key, which ends in a unique id so that heavy ties still
spread over many tasks. Each row's position is its partition's offset plus its
index inside the partition. The partitioned rows are checkpointed first, since
range bounds are sampled and two evaluations could cut the rows differently.
Only one row per partition (its count) is gathered, to compute the offsets.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.storage import reliable_checkpoint

_PID_SHIFT = 33
_LOCAL_MASK = (1 << _PID_SHIFT) - 1


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def ranked_within_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    position_col: str = "_position",
    size_col: str = "_group_size",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add the 0-based position of each row within its group and the group size.

    ``order`` must make the order total (end it with a unique id), so the
    result does not depend on partitioning. The group columns lead the range
    key, so a hot group is cut into many range partitions. Statistics are
    kept per (range partition, group): at most one row per partition plus
    one per group, joined back on that pair, which is balanced by construction.
    """
    n_parts = _partitions(df, num_partitions)
    groups = [F.col(c) for c in group_cols]
    key = [*(g.asc_nulls_first() for g in groups), *order]
    placed = (
        df.repartitionByRange(n_parts, *key)
        .sortWithinPartitions(*key)
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    placed = reliable_checkpoint(placed)
    placed = placed.withColumn("_pid", F.shiftright(F.col("_mid"), _PID_SHIFT)).withColumn(
        "_local", F.col("_mid").bitwiseAND(F.lit(_LOCAL_MASK))
    )
    slices = placed.groupBy("_pid", *group_cols).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_first_local")
    )
    # Rows before each range partition: a running sum over at most one row per partition.
    per_pid = slices.groupBy("_pid").agg(F.sum("_n").alias("_pid_rows"))
    offsets = per_pid.select(
        "_pid",
        F.coalesce(
            F.sum("_pid_rows").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    in_group = Window.partitionBy(*groups) if group_cols else Window.partitionBy()
    stats = slices.join(offsets, "_pid").select(
        "_pid",
        *[F.col(c).alias(f"_g_{c}") for c in group_cols],
        F.col("_offset"),
        F.min(F.col("_offset") + F.col("_first_local")).over(in_group).alias("_group_start"),
        F.sum("_n").over(in_group).alias(size_col),
    )
    cond = [placed["_pid"] == stats["_pid"]] + [placed[c].eqNullSafe(stats[f"_g_{c}"]) for c in group_cols]
    joined = placed.join(stats, cond, "inner").drop(stats["_pid"]).drop(*[f"_g_{c}" for c in group_cols])
    return joined.withColumn(
        position_col, F.col("_offset") + F.col("_local") - F.col("_group_start")
    ).drop("_mid", "_pid", "_local", "_offset", "_group_start")


def ntile_bucket(position: Column, size: Column, tiles: int) -> Column:
    """NTILE bucket (1-based) of a 0-based position among ``size`` rows.

    With q = size div tiles and r = size mod tiles the first r buckets hold
    q + 1 rows and the rest q, as SQL's NTILE does.
    """
    q = F.floor(size / F.lit(tiles)).cast("long")
    r = (size - q * F.lit(tiles)).cast("long")
    head = r * (q + F.lit(1))
    return (
        F.when(position < head, F.floor(position / (q + F.lit(1))) + F.lit(1))
        .otherwise(r + F.floor((position - head) / q) + F.lit(1))
        .cast("int")
    )


@dataclass(frozen=True)
class Ordering:
    """Sort order of one numeric metric: direction and where NULLs go."""

    column: str
    descending: bool = False
    nulls_first: bool = True

    def key(self) -> tuple[Column, Column]:
        """(null rank, ascending decimal key) that sort like this ordering."""
        col = F.col(self.column)
        null_rank = F.when(col.isNull(), F.lit(0 if self.nulls_first else 1)).otherwise(
            F.lit(1 if self.nulls_first else 0)
        )
        value = col.cast("decimal(38,2)")
        if self.descending:
            value = (-value).cast("decimal(38,2)")
        return null_rank, value


def exact_ntiles(
    df: DataFrame,
    id_col: str,
    scores: dict[str, Ordering],
    tiles: int,
    group_cols: Sequence[str] = (),
    num_partitions: int | None = None,
) -> DataFrame:
    """Bucket numbers 1..tiles for several orderings at once, per group.

    ``scores`` maps an output column to the ordering of its ranking, made
    total by ``id_col`` ascending. The orderings are stacked in long form and
    share one range sort. Returns one row per (group, id) with one column per
    score and ``_group_size`` (rows of the group).
    """
    longs = []
    for idx, ordering in enumerate(scores.values()):
        null_rank, value = ordering.key()
        longs.append(
            df.select(
                *[F.col(c) for c in group_cols],
                F.col(id_col),
                F.lit(idx).alias("_metric"),
                null_rank.alias("_null_rank"),
                value.alias("_value"),
            )
        )
    long = longs[0]
    for part in longs[1:]:
        long = long.unionByName(part)
    ranked = ranked_within_groups(
        long,
        ["_metric", *group_cols],
        [F.col("_null_rank").asc(), F.col("_value").asc(), F.col(id_col).asc()],
        num_partitions=num_partitions,
    )
    bucketed = ranked.withColumn("_bucket", ntile_bucket(F.col("_position"), F.col("_group_size"), tiles))
    return bucketed.groupBy(*group_cols, id_col).agg(
        *[F.max(F.when(F.col("_metric") == idx, F.col("_bucket"))).alias(name) for idx, name in enumerate(scores)],
        F.max("_group_size").alias("_group_size"),
    )


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str,
    salt_col: str | None = None,
    salt_buckets: int = 512,
) -> DataFrame:
    """The first ``k`` rows of each group by ``order`` (a total order), ranked 1..k.

    When rows of one group can be many (customers of a country), a first pass
    keeps the top k of each (group, salt) slice, so no task holds a whole hot
    group; the final ranking then sees at most k x salt_buckets rows a group.
    The result is exact because every global top-k row is top-k in its slice.
    """
    groups = [F.col(c) for c in group_cols]
    candidates = df
    if salt_col is not None:
        salt = F.pmod(F.xxhash64(F.col(salt_col)), F.lit(salt_buckets))
        sliced = df.withColumn("_salt", salt)
        w_slice = Window.partitionBy(*groups, F.col("_salt")).orderBy(*order)
        candidates = (
            sliced.withColumn("_slice_rank", F.row_number().over(w_slice))
            .filter(F.col("_slice_rank") <= k)
            .drop("_salt", "_slice_rank")
        )
    w = Window.partitionBy(*groups).orderBy(*order)
    return candidates.withColumn(rank_col, F.row_number().over(w).cast("int")).filter(F.col(rank_col) <= k)
