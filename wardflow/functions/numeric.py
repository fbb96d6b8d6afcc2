"""Exact percentages.

Percentages are computed in integer arithmetic and rounded to one decimal with
halves away from zero, so 23 of 80 gives 28.8 (a double division would give
28.7).  A zero denominator gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardflow.functions.text import col_of


def percent_1dp(numerator, denominator) -> Column:
    """numerator * 100 / denominator, rounded half away from zero to 1 decimal; null on 0."""
    n = col_of(numerator).cast("long")
    d = col_of(denominator).cast("long")
    sign = F.signum(n) * F.signum(d)
    # floor of the ratio is exact in double: for 32-bit inputs both operands stay
    # far below 2**52, so no quotient can round onto the next integer.
    tenths = F.floor((F.abs(n) * 2000 + F.abs(d)) / (F.abs(d) * 2)).cast("long")
    return F.when(d == 0, F.lit(None).cast("double")).otherwise((sign * tenths).cast("double") / 10.0)
