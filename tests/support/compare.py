"""Compare tables regardless of row order."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from spend_outcomes import definitions


def run_reference_sql(query_name: str, source_dir: str) -> pa.Table:
    """Run a query's reference SQL in DuckDB against a directory of source tables."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(source_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).to_view(path.stem)
        return connection.sql(definitions.sql(query_name)).to_arrow_table()


def assert_matches_reference_sql(
    actual: DataFrame | pa.Table, query_name: str, source_dir: str
) -> None:
    """Assert that a query's result matches the output of its reference SQL."""
    assert_same_rows(actual, run_reference_sql(query_name, source_dir))


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that column names, types and rows match, including duplicates.

    Floating-point values may differ by ``tolerance``.
    """
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=tolerance,
                atol=tolerance,
                err_msg=name,
            )
        else:
            assert actual_col.equals(expected_col), f"values differ in {name}"


def assert_close(
    actual: pd.DataFrame | pd.Series,
    expected: pd.DataFrame | pd.Series,
    tolerance: float = 1e-7,
) -> None:
    """Assert that two pandas objects have the same labels, in any order, and close values."""
    assert [sorted(axis) for axis in actual.axes] == [
        sorted(axis) for axis in expected.axes
    ]
    np.testing.assert_allclose(
        actual.reindex_like(expected), expected, rtol=tolerance, atol=tolerance
    )


def to_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    rows = [tuple(row) for row in df.select(*(columns or ["*"])).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _get_column_types(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [(field.name, field.type) for field in table.schema]


def _sort_table(table: DataFrame | pa.Table) -> pa.Table:
    """Sort by non-floating-point columns first so that rounding errors do not reorder rows."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    fields = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in fields])
