"""Source tables stored in a relational database."""

import os
from collections.abc import Sequence
from functools import partial
from math import floor
from operator import attrgetter

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import (
    DecimalType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
)

from spend_outcomes import settings
from spend_outcomes.concurrency import map_concurrently
from spend_outcomes.sources.base import DEFAULT_FETCH_SIZE, TableChunk, Sources
from spend_outcomes.sources.ranges import (
    MATCH_ALL_PREDICATE,
    SplitPoint,
    KeyStats,
    build_range_predicates,
    find_integer_split_points,
)
from spend_outcomes.sources.schemas import SCHEMAS
from spend_outcomes.storage.scratch import materialize

DEFAULT_CONNECTIONS = 8

CREDENTIAL_ENV_VARS = {
    "user": "SPEND_OUTCOMES_DB_USER",
    "password": "SPEND_OUTCOMES_DB_PASSWORD",
}


class DatabaseSources(Sources):
    """A JDBC source that is read in parallel over multiple connections.

    Settings under ``jdbc.`` are passed as connection properties. The user and password can also
    be set through environment variables.
    """

    def __init__(self, spark: SparkSession, url: str):
        super().__init__(spark)
        self._url = url
        self._connections = settings.get_positive_int_setting(
            spark, "connections", DEFAULT_CONNECTIONS
        )
        credentials = {
            name: os.environ[env_var]
            for name, env_var in CREDENTIAL_ENV_VARS.items()
            if env_var in os.environ
        }
        self._properties = credentials | settings.get_settings_section(spark, "jdbc")

    def scan(self, table: str) -> DataFrame:
        return self.scan_portion(table, TableChunk(), DEFAULT_FETCH_SIZE)

    def check(self, table: str) -> None:
        self._keys(table)

    def count(self, table: str) -> int:
        return int(
            self._value(
                f"SELECT COUNT(*) AS row_count FROM {self._stored_table(table)}"
            )
        )

    def extent(self, table: str) -> KeyStats:
        return self._measure(
            table, _quote_identifier(self._keys(table)[0]), MATCH_ALL_PREDICATE
        )

    def divide(self, table: str, extent: KeyStats, count: int) -> list[TableChunk]:
        predicates = self._parts(table, MATCH_ALL_PREDICATE, self._keys(table), count)
        return [TableChunk(predicate=predicate) for predicate in predicates]

    def scan_portion(self, table: str, chunk: TableChunk, fetch_size: int) -> DataFrame:
        raw_df = self.spark.read.jdbc(
            self._url,
            self._stored_table(table),
            predicates=self._parts(
                table, chunk.predicate, self._keys(table), self._connections
            ),
            properties={"fetchsize": str(fetch_size)} | self._properties,
        )
        return self._conform(raw_df, table)

    def _parts(
        self, table: str, where: str, keys: Sequence[StructField], count: int
    ) -> list[str]:
        """Split ``where`` into balanced partition predicates; later columns subdivide hot keys."""
        if count == 1 or not keys:
            return [where]
        column = _quote_identifier(keys[0])
        if isinstance(keys[0].dataType, NumericType):
            key_stats = self._measure(table, column, where)
            compute_histogram = partial(self._count_bins, table, column, where)
            row_count, split_points = key_stats.rows, find_integer_split_points(
                column, key_stats, count, compute_histogram
            )
        else:
            row_count, split_points = self._text_cuts(table, column, where, count)
        return [
            sub_predicate
            for predicate, num_splits in build_range_predicates(
                column, split_points, row_count, count
            )
            for sub_predicate in self._parts(
                table, f"{where} AND {predicate}", keys[1:], num_splits
            )
        ]

    def _count_bins(
        self, table: str, column: str, where: str, bin_sql: str, range_predicate: str
    ) -> list[KeyStats]:
        binned_query = f"SELECT {bin_sql} AS key_bin, {column} {self._from(table, where)} AND {range_predicate}"
        histogram_query = f"(SELECT {_key_stats_sql(column)} FROM ({binned_query}) binned GROUP BY key_bin) bins"
        return list(map(_parse_key_stats, self._query(histogram_query).collect()))

    def _text_cuts(
        self, table: str, column: str, where: str, count: int
    ) -> tuple[int, list[SplitPoint]]:
        """Return the row count and a string key's quantile split points, in database collation."""
        from_clause = self._from(table, where)

        def count_matching_rows(conditions: list[str]) -> list[int]:
            count_exprs = ", ".join(
                f"COUNT(CASE WHEN {condition} THEN 1 END) AS count_{index}"
                for index, condition in enumerate(conditions)
            )
            return list(
                map(
                    int,
                    self._query(f"(SELECT {count_exprs} {from_clause}) counts").first(),
                )
            )

        def fetch_key_at(offset: int) -> str | None:
            sorted_keys_query = (
                f"SELECT {column} {from_clause} AND {column} IS NOT NULL ORDER BY 1"
            )
            return self._value(
                f"{sorted_keys_query} OFFSET {offset - null_count} ROWS FETCH FIRST 1 ROW ONLY"
            )

        row_count, null_count = count_matching_rows(
            [MATCH_ALL_PREDICATE, f"{column} IS NULL"]
        )
        offsets = sorted(
            {max(row_count * index // count, null_count) for index in range(1, count)}
        )
        boundary_keys = dict.fromkeys(
            map_concurrently(self.spark, fetch_key_at, offsets, self._connections)
        )
        # Skip keys containing a backslash, whose meaning in a string literal varies by database.
        escaped_keys = (
            key.replace("'", "''") for key in boundary_keys if key and "\\" not in key
        )
        conditions = [
            f"{column} {op} '{key}'" for key in escaped_keys for op in ("<", "<=")
        ]
        condition_counts = zip(
            conditions, conditions and count_matching_rows(conditions)
        )
        split_points = [
            SplitPoint(condition, null_count + match_count)
            for condition, match_count in condition_counts
        ]
        return row_count, [
            SplitPoint(f"{column} IS NULL", null_count),
            *sorted(split_points, key=attrgetter("rows_before")),
        ]

    def _pin(self, df: DataFrame) -> DataFrame:
        """Materialize ``df``, since rescanning a live database is slow and its data may change."""
        return materialize(df)

    def _keys(self, table: str) -> list[StructField]:
        """Validate columns and return the key, then other exact-typed fields in declared order."""
        raw_df = self._query(self._stored_table(table))
        self._conform(raw_df, table)
        fields = {field.name.lower(): field for field in raw_df.schema}
        key_field, *other_fields = (
            fields[self._stored_column(table, name).lower()] for name in SCHEMAS[table]
        )
        exact_types = (IntegralType, DecimalType, StringType)
        return [
            key_field,
            *(
                field
                for field in other_fields
                if isinstance(field.dataType, exact_types)
            ),
        ]

    def _measure(self, table: str, column: str, where: str) -> KeyStats:
        stats_query = (
            f"(SELECT {_key_stats_sql(column)} {self._from(table, where)}) extent"
        )
        return _parse_key_stats(self._query(stats_query).first())

    def _from(self, table: str, where: str) -> str:
        return f"FROM {self._stored_table(table)} WHERE {where}"

    def _value(self, statement: str):
        rows = self._query(f"({statement}) answer").collect()
        return rows[0][0] if rows else None

    def _query(self, relation: str) -> DataFrame:
        return self.spark.read.jdbc(self._url, relation, properties=self._properties)


def _key_stats_sql(column: str) -> str:
    return f"COUNT(*) AS row_count, MIN({column}) AS low_key, MAX({column}) AS high_key"


def _parse_key_stats(figures: Row) -> KeyStats:
    return KeyStats(*(None if value is None else floor(value) for value in figures))


def _quote_identifier(field: StructField) -> str:
    return '"' + field.name.replace('"', '""') + '"'
