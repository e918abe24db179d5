"""String predicates of the cleaning rules.

Only U+0020 spaces are trimmed: Spark's ``trim`` removes exactly those, so a
no-break space or a tab stays part of the value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_spaces(col: Column) -> Column:
    """The value without leading or trailing U+0020 spaces."""
    return F.trim(col)


def is_blank(col: Column) -> Column:
    """True when the value is NULL or empty after trimming spaces; never NULL."""
    return F.coalesce(F.trim(col) == F.lit(""), F.lit(True))


def is_present(col: Column) -> Column:
    """True when the value is not NULL and not empty after trimming spaces."""
    return ~is_blank(col)


def starts_with(col: Column, prefix: str) -> Column:
    """Case-sensitive prefix test that is false, not NULL, for a NULL value."""
    return F.coalesce(col.startswith(prefix), F.lit(False))
