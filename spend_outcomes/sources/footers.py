"""Validate that every Parquet file in a table has the required columns, reading only footers."""

from collections.abc import Iterator, Sequence
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from spend_outcomes.concurrency import map_concurrently
from spend_outcomes.errors import SourceError
from spend_outcomes.operators.counting import create_small_dataframe


def require_columns(
    spark: SparkSession,
    table: str,
    urls: Sequence[str],
    required_columns: Sequence[str],
) -> None:
    """Raise a ``SourceError`` naming the file and columns if any required columns are missing.

    Footers are read on the executors. Files that PyArrow cannot access are then opened
    individually with Spark. Partition columns in a file's path count as present.
    """

    def find_missing_columns(url: str, file_columns: Sequence[str]) -> list[str]:
        partition_columns = (
            segment.split("=")[0]
            for segment in unquote(url).split("/")
            if "=" in segment
        )
        present = {name.lower() for name in (*file_columns, *partition_columns)}
        return [name for name in required_columns if name.lower() not in present]

    def read_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            missing = []
            for url in batch["url"].to_pylist():
                try:
                    fs, path = pyarrow.fs.FileSystem.from_uri(url)
                    missing.append(
                        find_missing_columns(
                            url, pq.read_schema(path, filesystem=fs).names
                        )
                    )
                except (pa.ArrowException, OSError):
                    missing.append(None)
            yield batch.append_column(
                "missing", pa.array(missing, pa.list_(pa.string()))
            )

    def raise_if_missing_columns(footer_result: tuple[str, list[str] | None]) -> None:
        url, missing = footer_result
        if missing := missing or find_missing_columns(
            url, spark.read.parquet(unquote(url)).columns
        ):
            raise SourceError(
                f"{table} lacks the required column(s) {', '.join(missing)} in {unquote(url)}"
            )

    if urls:
        footers_df = create_small_dataframe(spark, zip(urls), "url string").mapInArrow(
            read_footers, "url string, missing array<string>"
        )
        flagged_files = footers_df.where(
            "missing IS NULL OR size(missing) > 0"
        ).collect()
        map_concurrently(spark, raise_if_missing_columns, flagged_files)
