"""Extract the source tables to Parquet copies, which every other job accepts as its source."""

import logging
import time
from collections.abc import Callable
from dataclasses import asdict
from functools import partial
from math import ceil

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spend_outcomes.concurrency import map_concurrently
from spend_outcomes.errors import ConfigurationError, SourceError
from spend_outcomes.functions.text import quote_identifier
from spend_outcomes.operators.counting import union_all
from spend_outcomes.operators.matrix import COLUMN, label_at
from spend_outcomes.settings import get_positive_int_setting
from spend_outcomes.sources import open_sources
from spend_outcomes.sources.base import DEFAULT_FETCH_SIZE, Sources
from spend_outcomes.sources.files import (
    COPY_PLAN_PATH,
    COPY_RESULT_PATH,
    is_partial_copy,
)
from spend_outcomes.sources.schemas import CANDIDATES, SCHEMAS, STUDY_TABLES
from spend_outcomes.storage.batches import BatchTable
from spend_outcomes.storage.folders import is_read_from
from spend_outcomes.storage.tables import (
    fingerprint,
    read_metadata,
    write_metadata,
    write_table,
)
from spend_outcomes.storage.workspace import Workspace

logger = logging.getLogger(__name__)

SOURCE_COPIES_FOLDER = "sources"

# Batches written per Spark job, which bounds the work repeated by a retry or restart.
DEFAULT_BATCHES_PER_JOB = 1000
MAX_ATTEMPTS = 3
RETRY_PAUSE_SECONDS = 1.0


def extract_source_tables(
    spark: SparkSession, source: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Copy the five source tables, and return row and null counts for each copied column."""
    sources = open_sources(spark, source)
    workspace = Workspace.at(spark, out_dir)

    def extract_table(table: str) -> DataFrame:
        path = workspace.path(SOURCE_COPIES_FOLDER, f"{table}.parquet")
        return _count_missing_values(
            write_table(_read_source_for_copy(sources, table, path), path), table
        )

    return union_all(map_concurrently(spark, extract_table, STUDY_TABLES))


def extract_candidates_in_batches(
    spark: SparkSession,
    source: str | None = None,
    out_dir: str | None = None,
    fetch_size: int = DEFAULT_FETCH_SIZE,
) -> DataFrame:
    """Copy the candidates in batches to a single Parquet table, and return that table."""
    path = Workspace.at(spark, out_dir).path(
        SOURCE_COPIES_FOLDER, f"{CANDIDATES}.parquet"
    )
    copied_df = copy_in_batches(
        open_sources(spark, source), CANDIDATES, path, fetch_size
    )
    return copied_df.selectExpr(*SCHEMAS[CANDIDATES])


def copy_in_batches(
    sources: Sources, table: str, path: str, fetch_size: int
) -> DataFrame:
    """Copy a table in batches, writing one file of at most ``fetch_size`` rows per batch.

    Each chunk of about ``batchesPerJob`` batches runs as one parallel Spark job, which commits
    independently and is retried on failure. An interrupted copy resumes by skipping completed
    chunks, unless the source or its chunking has changed. Rerunning a completed copy
    starts from scratch.
    """
    if fetch_size < 1:
        raise ValueError(f"fetch_size must be positive, not {fetch_size}")
    spark = sources.spark
    extent = sources.extent(table)
    rows_per_job = fetch_size * get_positive_int_setting(
        spark, "batchesPerJob", DEFAULT_BATCHES_PER_JOB
    )
    chunks = sources.divide(table, extent, max(ceil(extent.rows / rows_per_job), 1))
    chunking_hash = fingerprint(
        {"fetch_size": fetch_size, "portions": list(map(asdict, chunks))}
    )
    plan = {"extent": asdict(extent), "division": chunking_hash}
    target_table = BatchTable(
        spark, path, _read_source_for_copy(sources, table, path).schema
    )
    if not _is_resumable(spark, path, plan):
        target_table.start()
        write_metadata(spark, plan, f"{path}/{COPY_PLAN_PATH}")

    def copy_chunk(chunk_id: int) -> None:
        target_table.write(
            sources.scan_portion(table, chunks[chunk_id], fetch_size),
            chunk_id,
            fetch_size,
        )

    pending_ids = sorted(set(range(len(chunks))) - set(target_table.numbers()))
    map_concurrently(
        spark, lambda chunk_id: _retry(partial(copy_chunk, chunk_id)), pending_ids
    )
    copied_df = target_table.read()
    row_count = copied_df.count()
    if row_count != extent.rows:
        write_metadata(spark, {"abandoned": True}, f"{path}/{COPY_PLAN_PATH}")
        raise SourceError(
            f"{table} changed while it was read: {extent.rows} rows, then {row_count}"
        )
    write_metadata(spark, {"rows": row_count}, f"{path}/{COPY_RESULT_PATH}")
    logger.info(
        "Loaded %d rows of %s in %d batches",
        row_count,
        table,
        len(copied_df.inputFiles()),
    )
    return copied_df


def _read_source_for_copy(sources: Sources, table: str, copy_path: str) -> DataFrame:
    """Return the source table, raising an error if writing to ``copy_path`` would overwrite it."""
    source_df = sources.scan(table)
    if is_read_from(source_df, copy_path):
        raise ConfigurationError(
            f"{copy_path} is the source of {table}; use another output folder"
        )
    return source_df


def _is_resumable(spark: SparkSession, path: str, plan: dict) -> bool:
    """Return whether ``path`` holds an incomplete copy started with the same plan."""
    return (
        is_partial_copy(spark, path)
        and read_metadata(spark, f"{path}/{COPY_PLAN_PATH}", "extract-candidates")
        == plan
    )


def _retry(action: Callable[[], object]) -> None:
    for attempt in range(1, MAX_ATTEMPTS + 1):
        try:
            action()
            return
        except (Py4JJavaError, PySparkException) as error:
            if attempt == MAX_ATTEMPTS:
                raise
            logger.warning(
                "Attempt %d to read a batch failed: %s", attempt, type(error).__name__
            )
            time.sleep(attempt * RETRY_PAUSE_SECONDS)


def _count_missing_values(rows: DataFrame, table: str) -> DataFrame:
    non_null_counts_sql = ", ".join(
        f"count({quote_identifier(name)})" for name in rows.columns
    )
    return (
        rows.selectExpr(
            "count(*) AS row_count", f"array({non_null_counts_sql}) AS filled"
        )
        .selectExpr("row_count", f"posexplode(filled) AS ({COLUMN}, filled)")
        .select(
            F.lit(table).alias("table_name"),
            label_at(rows.columns).alias("column_name"),
            "row_count",
            F.expr("row_count - filled AS missing_count"),
        )
    )
