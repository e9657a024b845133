"""Numeric helpers that handle nulls, non-finite values and division by zero consistently."""

from collections.abc import Iterable
from itertools import pairwise
from math import inf

from pyspark.sql import Column
from pyspark.sql import functions as F

# Floating-point tolerance for constant-column checks, bin edges and outlier fences.
EPSILON = 1e-9

# Boundaries of the magnitude buckets that are summed separately, in descending order.
_MAGNITUDES = (inf, 1e28, 1e14, 1e7, 0)


def finite_sql(expr: str) -> str:
    """Return SQL that casts ``expr`` to double and replaces NaN and infinities with null."""
    cast_expr = f"CAST({expr} AS DOUBLE)"
    return f"IF(abs({cast_expr}) < double('inf'), {cast_expr}, NULL)"


def double_sql(value: float) -> str:
    """Return a SQL literal that parses back to exactly ``value``."""
    return f"double('{float(value)!r}')"


def double_array_sql(values: Iterable[float]) -> str:
    """Return a SQL literal for an array of doubles."""
    values_csv = ",".join(repr(float(value)) for value in values)
    return f"CAST(array_remove(split('{values_csv}', ','), '') AS ARRAY<DOUBLE>)"


def per_capita(amount_col: str, population_col: str) -> Column:
    """Divide an amount by a population; null if either is null or the population is zero."""
    return F.try_divide(amount_col, population_col)


def percentage(part: Column, total: Column) -> Column:
    """Express ``part`` as a percentage of ``total``; null if the total is null or zero."""
    return F.try_divide(100 * part, total)


def stable_mean(column: str) -> Column:
    """Compute a numerically stable mean of finite values.

    Sums are bucketed by magnitude so small values are not lost when large values cancel out.
    """
    magnitude = F.abs(column)
    buckets = (
        (magnitude < high) & (magnitude >= low) for high, low in pairwise(_MAGNITUDES)
    )
    total = sum(
        F.sum(F.when(in_bucket, F.col(column)).otherwise(0.0)) for in_bucket in buckets
    )
    return F.try_divide(total, F.count(column))


def has_variation(column: str) -> Column:
    """Return an aggregate that is true if the column's range is at least ``EPSILON``."""
    return F.expr(
        f"coalesce(max({column}) - min({column}) >= {double_sql(EPSILON)}, false)"
    )
