"""Standardize columns to zero mean and unit variance."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from spend_outcomes.functions.numeric import double_array_sql
from spend_outcomes.operators.matrix import COLUMN, VALUES, ColumnStats, Matrix

# The last digits of a distributed sum depend on the summation order. Rounding them off ensures
# that a refit produces identical scaled values, and therefore identical trees.
_STABLE_DECIMALS = 11


@dataclass(frozen=True)
class Standardizer:
    """Per-column mean and population standard deviation; constant columns use a scale of 1."""

    means: list[float]
    deviations: list[float]

    @classmethod
    def of(cls, column_stats: list[ColumnStats]) -> Standardizer:
        """Create a standardizer from per-column statistics."""
        moments = [_round_moments(stats) for stats in column_stats]
        return cls([mean for mean, _ in moments], [stddev for _, stddev in moments])

    def transform(self, matrix: Matrix) -> Matrix:
        """Standardize a matrix that has the fitted columns in the fitted order."""
        scaled = (
            f"transform({VALUES}, (number, place) -> {self._sql('number', 'place')})"
        )
        return matrix.with_rows(matrix.rows.withColumn(VALUES, F.expr(scaled)))

    def of_cell(self, value_col: str) -> Column:
        """Standardize ``value_col`` in a table of indexed cells."""
        return F.expr(self._sql(value_col, COLUMN))

    def _sql(self, value: str, index: str) -> str:
        means = double_array_sql(self.means)
        stddevs = double_array_sql(self.deviations)
        return f"({value} - {means}[{index}]) / {stddevs}[{index}]"


def _round_moments(stats: ColumnStats) -> tuple[float, float]:
    if stats.low == stats.high:
        return stats.low, 1.0
    mean = round(stats.mean, _STABLE_DECIMALS) or 0.0
    return mean, float(f"{stats.deviation:.{_STABLE_DECIMALS}e}")
