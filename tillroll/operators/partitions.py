"""Dealing large tables to enough tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_PER_TASK = 1_000_000


def dealt(df: DataFrame, *keys: str, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``df`` partitioned by ``keys``, into more parts than the session's usual number if each would get too many rows.

    So a task's memory doesn't grow with the table. The rows are counted first, which
    reads little of a Parquet table.
    """
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    needed = -(-df.count() // rows_per_task)
    return df.repartition(needed, *keys) if needed > usual else df.repartition(*keys)
