"""Source tables stored as Parquet."""

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spend_outcomes import settings
from spend_outcomes.errors import MissingOutputError, SourceError
from spend_outcomes.functions.text import quote_identifier
from spend_outcomes.sources.base import TableChunk, Sources
from spend_outcomes.sources.footers import require_columns
from spend_outcomes.sources.ranges import (
    KeyStats,
    build_range_predicates,
    group_into_balanced_chunks,
    find_integer_split_points,
)
from spend_outcomes.sources.schemas import SCHEMAS, key_column
from spend_outcomes.storage import folders
from spend_outcomes.storage.batches import BATCH_COLUMN

DEFAULT_FILES_PER_TRIGGER = 1000

# Paths where a batched copy stores its plan and, on completion, its row count.
COPY_PLAN_PATH = "_copy"
COPY_RESULT_PATH = f"{COPY_PLAN_PATH}/result"


class FileSources(Sources):
    """A source folder in which ``<table>.parquet`` is a single file or a folder of files."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark)
        self.folder = folder.rstrip("/")
        self._opened: dict[str, DataFrame] = {}

    def scan(self, table: str) -> DataFrame:
        return self._conform(self._raw(table), table)

    def stream(self, table: str) -> DataFrame:
        files_per_trigger = settings.get_positive_int_setting(
            self.spark, "filesPerTrigger", DEFAULT_FILES_PER_TRIGGER
        )
        reader = self.spark.readStream.schema(self._stream_schema(table))
        path = self._path(table)
        if not folders.is_folder(self.spark, path):
            # A file stream requires a folder or a glob, so match a single file with a glob.
            path = f"{self.folder}/{{{self._stored_table(table)}}}.parquet"
        stream_df = reader.option("maxFilesPerTrigger", files_per_trigger).parquet(path)
        return self._conform(stream_df, table).selectExpr(*SCHEMAS[table])

    def check(self, table: str) -> None:
        self.read(table)

    def check_files(self, table: str, urls: Sequence[str]) -> None:
        """Validate each file: Spark infers the schema from one and reads missing columns as null."""
        if folders.is_folder(self.spark, self._path(table)):
            required_columns = [
                self._stored_column(table, column) for column in SCHEMAS[table]
            ]
            require_columns(self.spark, table, sorted(urls), required_columns)

    def count(self, table: str) -> int:
        return self.read(table).count()

    def extent(self, table: str) -> KeyStats:
        return KeyStats(
            *self.read(table).agg(*_key_stats_exprs(key_column(table))).first()
        )

    def divide(self, table: str, extent: KeyStats, count: int) -> list[TableChunk]:
        """Group whole files into chunks by row count so each is read once; split large files."""
        if count == 1:
            return [TableChunk()]
        file_row_counts = sorted(
            self._raw(table).groupBy("_metadata.file_path").count().collect()
        )
        chunks = []
        for file_slice, num_splits in group_into_balanced_chunks(
            [row_count for _, row_count in file_row_counts], count
        ):
            files = [unquote(url) for url, _ in file_row_counts[file_slice]]
            chunks += (
                self._cut(table, files, num_splits)
                if num_splits > 1
                else [TableChunk(files)]
            )
        return chunks

    def scan_portion(self, table: str, chunk: TableChunk, fetch_size: int) -> DataFrame:
        df = self._scan_files(table, chunk.files) if chunk.files else self.scan(table)
        return df.where(chunk.predicate)

    def _scan_files(self, table: str, files: list[str]) -> DataFrame:
        if not folders.is_folder(self.spark, self._path(table)):
            return self.scan(table)
        reader = self.spark.read.schema(self._raw(table).schema)
        return self._conform(
            reader.option("basePath", self._path(table)).parquet(*files), table
        )

    def _cut(self, table: str, files: list[str], count: int) -> list[TableChunk]:
        """Split ``files`` into key-range chunks, distributing a hot key's rows by row index."""
        key = key_column(table)
        df = self._scan_files(table, files)

        def compute_histogram(bin_sql: str, predicate: str) -> list[KeyStats]:
            histogram_df = (
                df.where(predicate).groupBy(F.expr(bin_sql)).agg(*_key_stats_exprs(key))
            )
            return [KeyStats(*row[1:]) for row in histogram_df.collect()]

        key_stats = KeyStats(*df.agg(*_key_stats_exprs(key)).first())
        ranges = build_range_predicates(
            key,
            find_integer_split_points(key, key_stats, count, compute_histogram),
            key_stats.rows,
            count,
        )
        return [
            TableChunk(
                files,
                f"{predicate} AND _metadata.row_index % {num_splits} = {split_index}",
            )
            for predicate, num_splits in ranges
            for split_index in range(num_splits)
        ]

    def _conform(self, raw_df: DataFrame, table: str) -> DataFrame:
        return super()._conform(raw_df.drop(BATCH_COLUMN), table)

    def _stream_schema(self, table: str) -> StructType | str:
        """Return the inferred schema for later validation, or the declared one if no files exist."""
        declared_schema = ", ".join(
            f"{quote_identifier(self._stored_column(table, column))} {dtype}"
            for column, dtype in SCHEMAS[table].items()
        )
        try:
            return self._open(table).schema
        except AnalysisException as error:
            if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
                return declared_schema
            raise

    def _path(self, table: str) -> str:
        return f"{self.folder}/{self._stored_table(table)}.parquet"

    def _raw(self, table: str) -> DataFrame:
        """Return the raw table, reusing the file listing from when it was first opened."""
        if table not in self._opened:
            raw_df = self._open(table)
            if len(files := raw_df.inputFiles()) > 1:
                self.check_files(table, files)
            self._opened[table] = raw_df
        return self._opened[table]

    def _open(self, table: str) -> DataFrame:
        path = self._path(table)
        if not folders.exists(self.spark, path):
            raise SourceError(f"{table} was not found at {path}")
        if is_partial_copy(self.spark, path):
            raise MissingOutputError(path, "extract-candidates")
        return self.spark.read.parquet(path)


def _key_stats_exprs(key: str) -> list[Column]:
    return [F.count("*"), F.min(key), F.max(key)]


def is_partial_copy(spark: SparkSession, path: str) -> bool:
    """Return whether a batched copy at ``path`` was started but not completed."""
    plan_path, result_path = (
        f"{path}/{marker}" for marker in (COPY_PLAN_PATH, COPY_RESULT_PATH)
    )
    return folders.is_committed(spark, plan_path) and not folders.is_committed(
        spark, result_path
    )
