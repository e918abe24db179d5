"""Columns computed from Arrow batches inside Spark's tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def slices(batch: pa.RecordBatch, size: int) -> Iterator[pa.RecordBatch]:
    """The batch in parts of about ``size`` bytes."""
    rows = max(1, batch.num_rows * size // max(batch.nbytes, 1))
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)


def with_columns(df: DataFrame, added: list[T.StructField], make: Callable[[pa.RecordBatch], list[pa.Array]], size: int | None = None) -> DataFrame:
    """``df`` with the columns that ``make`` gives for a batch; columns of these names are replaced.

    With ``size``, batches are cut into parts of about so many bytes before ``make`` sees them.
    """
    names = {f.name for f in added}
    keep = [f for f in df.schema.fields if f.name not in names]
    out = [f.name for f in keep] + [f.name for f in added]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches if size is None else (part for whole in batches for part in slices(whole, size)):
            yield pa.RecordBatch.from_arrays([batch.column(f.name) for f in keep] + make(batch), out)

    return df.mapInArrow(run, T.StructType(keep + added))


def set_aside(df: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """``df`` under column names that no operator makes itself, and the new name of each column."""
    names = {c: f"own_{i}" for i, c in enumerate(df.columns)}
    return df.toDF(*names.values()), names


def given_back(df: DataFrame, names: dict[str, str]) -> DataFrame:
    """The columns that were set aside, as they were called."""
    return df.select(*[F.col(own).alias(name) for name, own in names.items()])
