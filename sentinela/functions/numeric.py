"""Exact decimal rounding of ratios.

``round(a * 100 / b, 2)`` on doubles can land on the wrong side of a tie,
so shares are computed with integer arithmetic: the exact rational value is
rounded half away from zero, then scaled back to a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_div(a: Column, b: Column) -> Column:
    """Exact ``floor(a / b)`` of non-negative longs and a positive divisor."""
    return F.call_function("div", a, F.nullif(b, F.lit(0)))


def ratio_half_up(numerator: Column, denominator: Column, scale: int = 100, digits: int = 2) -> Column:
    """``numerator * scale / denominator`` rounded half up to ``digits`` decimals.

    Works on integral columns; ties round away from zero. A null or
    non-positive denominator gives null.
    """
    unit = 10**digits
    num = numerator.cast("long")
    den = denominator.cast("long")
    # floor((2 * |n| * scale * unit + d) / (2 * d)) is |n| * scale * unit / d rounded half up.
    magnitude = floor_div(F.abs(num) * F.lit(2 * scale * unit) + den, den * F.lit(2))
    signed = F.when(num < 0, -magnitude).otherwise(magnitude)
    return F.when(den > 0, signed / F.lit(float(unit)))


def percent_half_up(part: Column, whole: Column, digits: int = 2) -> Column:
    """Share of ``part`` in ``whole`` as a percentage rounded half up."""
    return ratio_half_up(part, whole, 100, digits)
