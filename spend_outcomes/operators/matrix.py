"""Wide tables whose columns are determined by the data."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spend_outcomes.errors import ConfigurationError
from spend_outcomes.functions.text import make_unique_column_names, quote_identifier

VALUES = "row_values"
COLUMN = "column_index"

# Up to this many labels, a pivot is one aggregation with a column per label, which Spark can still
# compile. Larger pivots take a second shuffle but no longer slow down with each additional label.
_FEW_LABELS = 48


@dataclass(frozen=True)
class ColumnStats:
    """Summary statistics of a matrix column; ``deviation`` is the population standard deviation."""

    count: int = 0
    low: float = 0.0
    high: float = 0.0
    mean: float = 0.0
    deviation: float = 0.0


@dataclass(frozen=True)
class Matrix:
    """A wide table that stores its values in one array column, ``VALUES``, named by ``labels``.

    Labels are raw text: unlike Spark column names, they may be blank or differ only in case. The
    other columns of ``rows`` identify a row and pass through every method.
    """

    rows: DataFrame
    labels: tuple[str, ...]

    @classmethod
    def from_cells(cls, cells: DataFrame, value: str, labels: Sequence[str]) -> Matrix:
        """Invert ``indexed_cells``; every column except ``COLUMN`` and ``value`` is a row key."""
        keys = [name for name in cells.columns if name not in (COLUMN, value)]
        values_sql = (
            f"sort_array(collect_list(struct({COLUMN}, {value}))).{value} AS {VALUES}"
        )
        return cls(cells.groupBy(keys).agg(F.expr(values_sql)), tuple(labels))

    @property
    def row_columns(self) -> list[str]:
        """The names of the pass-through columns."""
        return [name for name in self.rows.columns if name != VALUES]

    def with_rows(self, rows: DataFrame) -> Matrix:
        """Return a matrix with the given rows and the same labels."""
        return Matrix(rows, self.labels)

    def where(self, condition: Column | str) -> Matrix:
        """Keep the rows that meet a condition."""
        return self.with_rows(self.rows.where(condition))

    def select(self, labels: Iterable[str]) -> Matrix:
        """Select and reorder columns by label. A missing label becomes a column of zeros."""
        labels = tuple(labels)
        if labels == self.labels:
            return self
        label_to_index = {label: index for index, label in enumerate(self.labels)}
        indices_sql = ", ".join(str(label_to_index.get(label, -1)) for label in labels)
        values_sql = _gather_sql(
            VALUES, f"array({indices_sql})", "IF(place < 0, 0D, source[place])"
        )
        return Matrix(self.rows.withColumn(VALUES, F.expr(values_sql)), labels)

    def append(self, column: str) -> Matrix:
        """Append a copy of a pass-through column as the last matrix column."""
        extended = F.expr(f"array_append({VALUES}, double({column}))")
        return Matrix(self.rows.withColumn(VALUES, extended), (*self.labels, column))

    def renamed(self, prefix: str = "", suffix: str = "") -> Matrix:
        """Add a prefix and a suffix to every label."""
        return Matrix(
            self.rows, tuple(prefix + label + suffix for label in self.labels)
        )

    def fill_zero(self) -> Matrix:
        """Replace null values with zero."""
        filled = F.expr(f"transform({VALUES}, number -> coalesce(number, 0D))")
        return self.with_rows(self.rows.withColumn(VALUES, filled))

    def indexed_cells(self, value: str) -> DataFrame:
        """Unpivot to one row per cell, with its zero-based column index in ``COLUMN``."""
        # A non-outer explode would evaluate the array a second time just to check if it is empty.
        explode_func = "posexplode_outer" if self.labels else "posexplode"
        return self.rows.selectExpr(
            *self.row_columns, f"{explode_func}({VALUES}) AS ({COLUMN}, {value})"
        )

    def cells(self, label: str, value: str) -> DataFrame:
        """Unpivot to one row per cell, with its column label."""
        return (
            self.indexed_cells(value)
            .withColumn(label, label_at(self.labels))
            .drop(COLUMN)
        )

    def to_columns(self, names: Iterable[str] | None = None) -> DataFrame:
        """Expand the value array into top-level columns, named after the labels by default."""
        names = (
            make_unique_column_names(self.labels, self.row_columns)
            if names is None
            else names
        )
        value_exprs = [
            f"{VALUES}[{index}] AS {quote_identifier(name)}"
            for index, name in enumerate(names)
        ]
        return self.rows.selectExpr(*self.row_columns, *value_exprs)


def label_array(labels: Sequence[str]) -> Column:
    """Return the labels as an array literal."""
    return F.from_json(F.lit(json.dumps(list(labels))), "array<string>")


def label_at(labels: Sequence[str], index: str = COLUMN) -> Column:
    """Look up the label at the zero-based position in the column ``index``."""
    return F.get(label_array(labels), F.col(index))


def distinct_labels(rows: DataFrame, column: str) -> tuple[str, ...]:
    """Return a column's non-null values by code point, within ``spark.sql.pivotMaxValues``."""
    max_values = int(rows.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    labels_df = rows.select(column).where(F.col(column).isNotNull()).distinct()
    label_rows = labels_df.orderBy(column).limit(max_values + 1).collect()
    if len(label_rows) > max_values:
        raise ConfigurationError(
            f"{column} has over {max_values} distinct values, too many to become columns;"
            " raise spark.sql.pivotMaxValues if they are all meant"
        )
    return tuple(row[0] for row in label_rows)


def pivot_mean(
    rows: DataFrame, keys: Sequence[str], label: str, value: str, labels: Sequence[str]
) -> Matrix:
    """Pivot to one row per key and one column per label.

    Each cell is the mean, not the sum, of its values, or null if it has none. Partial aggregation
    runs before any shuffle, so hot keys do not cause skew.
    """
    label_index = F.array_position(label_array(labels), F.col(label)).cast("int") - 1
    indexed = rows.withColumn(COLUMN, label_index)
    if len(labels) <= _FEW_LABELS:
        means_sql = ", ".join(
            f"avg({value}) FILTER (WHERE {COLUMN} = {i})" for i in range(len(labels))
        )
        row_values = F.expr(f"CAST(array({means_sql}) AS ARRAY<DOUBLE>) AS {VALUES}")
        return Matrix(indexed.groupBy(*keys).agg(row_values), tuple(labels))
    cells = indexed.groupBy(*keys, COLUMN).agg(F.avg(value).alias("mean"))
    mean_map_sql = f"map_from_entries(collect_list(struct({COLUMN}, mean)))"
    row_values = F.expr(
        _gather_sql(mean_map_sql, f"sequence(0, {len(labels) - 1})", "source[place]")
    )
    return Matrix(cells.groupBy(*keys).agg(row_values.alias(VALUES)), tuple(labels))


def column_stats(matrix: Matrix) -> list[ColumnStats]:
    """Compute summary statistics for every matrix column in one pass."""
    stats_df = (
        matrix.indexed_cells("number")
        .groupBy(COLUMN)
        .agg(
            *(
                F.expr(f"{name}(number)")
                for name in ("count", "min", "max", "avg", "stddev_pop")
            )
        )
    )
    stats_by_index = {row[0]: ColumnStats(*row[1:]) for row in stats_df.collect()}
    return [
        stats_by_index.get(index, ColumnStats()) for index in range(len(matrix.labels))
    ]


def _gather_sql(source: str, indices_sql: str, element_sql: str) -> str:
    """Return SQL that evaluates ``element_sql`` at each index ``place``, computing ``source`` once."""
    transform_sql = (
        f"transform(CAST({indices_sql} AS ARRAY<INT>), place -> {element_sql})"
    )
    return f"transform(array({source}), source -> {transform_sql})[0]"
