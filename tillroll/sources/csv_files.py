"""Reading and writing CSV datasets with settings that keep values exactly.

NULL and the empty string stay distinct (NULL is an unquoted empty field, ''
is ``""``), outer spaces are kept, quotes are doubled, and the schema is
always given, never inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Marker that never occurs in the data, so only unquoted empty fields read as NULL.
_NULL_MARKER = "\\N"

_COMMON = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "dateFormat": "yyyy-MM-dd",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a CSV dataset with a header, replacing earlier content."""
    df.write.mode("overwrite").options(**_COMMON).csv(path)


def read_csv(spark: SparkSession, path: str | list[str], schema: StructType, strict: bool = True) -> DataFrame:
    """Read a CSV dataset with an explicit schema; ``strict`` fails on a malformed line."""
    return (
        spark.read.schema(schema)
        .options(**_COMMON)
        .option("nullValue", _NULL_MARKER)
        .option("mode", "FAILFAST" if strict else "PERMISSIVE")
        .csv(path)
    )
