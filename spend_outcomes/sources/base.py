"""Common interface for all data sources."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from spend_outcomes import settings
from spend_outcomes.concurrency import map_concurrently
from spend_outcomes.errors import SourceError
from spend_outcomes.operators.filters import filter_cohort
from spend_outcomes.sources.ranges import MATCH_ALL_PREDICATE, KeyStats
from spend_outcomes.sources.schemas import CANDIDATES, SCHEMAS, conform_to_schema

DEFAULT_FETCH_SIZE = 50_000


@dataclass(frozen=True)
class TableChunk:
    """A subset of a table that one Spark job can read: a file list, a key range, or both."""

    files: list[str] | None = None
    predicate: str = MATCH_ALL_PREDICATE


class Sources(ABC):
    """Base class for reading source tables with their declared names and types.

    The ``table.<table>`` and ``column.<table>.<column>`` settings map declared names to physical
    names in the source, where they differ.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._tables: dict[str, DataFrame] = {}

    def read(self, table: str) -> DataFrame:
        """Return a table's declared columns as a DataFrame that is safe to scan repeatedly."""
        if table not in self._tables:
            self._tables[table] = self._pin(
                self.scan(table).selectExpr(*SCHEMAS[table])
            )
        return self._tables[table]

    def cohort(self, columns: Sequence[str]) -> DataFrame:
        """Return ``columns`` for the cohort's candidates, fetching no other rows or columns."""
        return self._pin(filter_cohort(self.scan(CANDIDATES)).select(*columns))

    def require(self, *tables: str) -> None:
        """Validate tables concurrently so that a job fails fast on an invalid source."""
        map_concurrently(self.spark, self.check, tables)

    def stream(self, table: str) -> DataFrame:
        """Return a table's declared columns as a streaming DataFrame."""
        raise SourceError(f"{table} can be streamed only from a folder of files")

    def check_files(self, table: str, urls: Sequence[str]) -> None:
        """Raise a ``SourceError`` if any of the given files is missing a required column."""
        self.check(table)

    @abstractmethod
    def scan(self, table: str) -> DataFrame:
        """Return the full table, with declared columns first and any extra columns after."""

    @abstractmethod
    def check(self, table: str) -> None:
        """Raise a ``SourceError`` if any part of the table is missing a required column."""

    @abstractmethod
    def count(self, table: str) -> int:
        """Count a table's rows without fetching them."""

    @abstractmethod
    def extent(self, table: str) -> KeyStats:
        """Return the row count and min/max key of a table with an integer key."""

    @abstractmethod
    def divide(self, table: str, extent: KeyStats, count: int) -> list[TableChunk]:
        """Split a table into at most ``count`` chunks with roughly equal row counts."""

    @abstractmethod
    def scan_portion(self, table: str, chunk: TableChunk, fetch_size: int) -> DataFrame:
        """Return one chunk of a table, with the same columns as ``scan``."""

    def _pin(self, df: DataFrame) -> DataFrame:
        """Make repeated scans of ``df`` cheap and consistent. A no-op for file sources."""
        return df

    def _stored_table(self, table: str) -> str:
        return settings.get_setting(self.spark, f"table.{table}") or table

    def _stored_column(self, table: str, column: str) -> str:
        return settings.get_setting(self.spark, f"column.{table}.{column}") or column

    def _conform(self, raw_df: DataFrame, table: str) -> DataFrame:
        column_mapping = {
            column: self._stored_column(table, column) for column in SCHEMAS[table]
        }
        return conform_to_schema(raw_df, table, column_mapping)
