"""Exact decimal arithmetic for money and percentages.

Averages and shares are rounded once from their exact value, halves away from
zero. ``round(avg(x), 2)`` is not good enough: Spark first divides to six
places (rounding once) and then rounds again, so a true 1.004999 can end as
1.01. Here both operands become integers and the rounded quotient is formed
with integer division: for a >= 0 and b > 0, round(a / b) = (2a + b) div (2b).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT = "decimal(38,0)"


def _units(col: Column, scale: int) -> Column:
    """The value as an integral count of 10**-scale units, as decimal(38,0)."""
    if scale == 0:
        return col.cast(_INT)
    return (col.cast("decimal(38,8)") * F.lit(10**scale)).cast(_INT)


def int_div(a: Column, b: Column) -> Column:
    """Exact a div b for non-negative integral decimals, b > 0.

    Decimal division is rounded to six places, so its floor can be one too
    high or too low; one correction step with exact products fixes it.
    """
    q = F.floor(a / b).cast(_INT)
    rem = (a - q * b).cast(_INT)
    return (
        F.when(rem < 0, q - F.lit(1))
        .when(rem >= b, q + F.lit(1))
        .otherwise(q)
        .cast(_INT)
    )


def round_ratio(
    num: Column,
    den: Column,
    places: int,
    precision: int = 28,
    num_scale: int = 2,
    den_scale: int = 0,
) -> Column:
    """num / den rounded once to ``places`` decimals, halves away from zero.

    ``num_scale`` and ``den_scale`` are the decimal places of the operands
    (2 for money, 0 for counts). The result is decimal(precision, places) and
    NULL when the denominator is 0 or NULL.
    """
    a = (_units(num, num_scale) * F.lit(10 ** (den_scale + places))).cast(_INT)
    b = (_units(den, den_scale) * F.lit(10**num_scale)).cast(_INT)
    abs_a = F.abs(a).cast(_INT)
    abs_b = F.abs(b).cast(_INT)
    q = int_div((abs_a * F.lit(2) + abs_b).cast(_INT), (abs_b * F.lit(2)).cast(_INT))
    signed = F.when((a < 0) != (b < 0), -q).otherwise(q).cast(_INT)
    value = (signed / F.lit(10**places)).cast(f"decimal({precision},{places})")
    return F.when(b.isNull() | (b == 0) | a.isNull(), F.lit(None)).otherwise(value).cast(
        f"decimal({precision},{places})"
    )


def pct(
    part: Column,
    whole: Column,
    places: int = 1,
    precision: int = 5,
    part_scale: int = 0,
    whole_scale: int = 0,
) -> Column:
    """100 x part / whole, rounded once to ``places``; NULL when whole is 0."""
    return round_ratio(
        part * F.lit(100),
        whole,
        places,
        precision=precision,
        num_scale=part_scale,
        den_scale=whole_scale,
    )


def money(col: Column, precision: int = 28) -> Column:
    """Cast an exact sum of money to decimal(precision, 2)."""
    return col.cast(f"decimal({precision},2)")
