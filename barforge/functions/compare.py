"""Comparisons with the store's equality rules: null equals null, NaN equals NaN."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def same(a: Column, b: Column) -> Column:
    """Null-safe equality; Spark already treats NaN as equal to NaN."""
    return a.eqNullSafe(b)


def keys_match(left, right, keys: Sequence[str]) -> Column:
    """Join condition on `keys` where a null key matches a null key."""
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def differing(pairs: Sequence[tuple[str, Column, Column]]) -> Column:
    """Names of the pairs whose two sides differ, in the given order."""
    return F.filter(
        F.array(*[F.when(~same(a, b), F.lit(name)) for name, a, b in pairs]),
        lambda x: x.isNotNull(),
    )


def issue_codes(checks: Sequence[tuple[str, Column]]) -> Column:
    """Sorted, distinct codes of the checks that hold (a null check does not)."""
    arr = F.array(*[F.when(cond, F.lit(code)) for code, cond in checks])
    return F.array_sort(F.array_distinct(F.filter(arr, lambda x: x.isNotNull())))


def is_finite(c: Column) -> Column:
    """True for a number that is neither null, NaN nor infinite."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))
