"""Arithmetic with IEEE double semantics under ANSI mode.

ANSI mode raises on division by zero even for doubles; these helpers give the
IEEE result (or null) explicitly instead, so one bad bar cannot fail a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def ieee_divide(a: Column, b: Column) -> Column:
    """a / b as IEEE doubles: x/0 is +-Infinity by the sign of x, 0/0 and NaN/0 are NaN."""
    zero_result = (
        F.when(F.isnan(a) | (a == 0), F.lit(float("nan")))
        .when(a > 0, F.lit(INF))
        .otherwise(F.lit(-INF))
    )
    return F.when(b == 0, zero_result).otherwise(a / b)


def relative_change(new: Column, old: Column) -> Column:
    """new / old - 1, null unless both are finite and old isn't zero."""
    finite = (F.abs(new) < INF) & (F.abs(old) < INF)
    return F.when(finite, safe_divide(new, old) - 1)


def safe_divide(a: Column, b: Column) -> Column:
    """a / b, null when b is zero or either side is null."""
    return F.when(b != 0, a / b)
