"""Read and write tables and JSON metadata that are always overwritten in full.

Readers accept only committed writes, so partial output is never mistaken for a complete table.
"""

import json
from hashlib import sha256
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from spend_outcomes.errors import MissingOutputError
from spend_outcomes.storage.folders import is_committed, read_single_part_file


def write_table(
    df: DataFrame, path: str, rows_per_file: int | None = None
) -> DataFrame:
    """Overwrite ``path`` with ``df`` as Parquet and return a DataFrame backed by the new files."""
    write_options = {"maxRecordsPerFile": rows_per_file} if rows_per_file else {}
    overwrite_writer(df).options(**write_options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, path: str, made_by: str) -> DataFrame:
    """Read a table, or raise ``MissingOutputError`` naming the upstream job ``made_by``."""
    if not is_committed(spark, path):
        raise MissingOutputError(path, made_by)
    return spark.read.parquet(path)


def write_metadata(spark: SparkSession, metadata: dict[str, Any], path: str) -> None:
    """Write ``metadata`` as JSON to the folder ``path``, replacing all of its contents."""
    json_df = spark.range(1, numPartitions=1).select(
        F.lit(json.dumps(metadata)).alias("value")
    )
    overwrite_writer(json_df).text(path, compression="none")


def read_metadata(spark: SparkSession, path: str, made_by: str) -> dict[str, Any]:
    """Read JSON metadata, or raise ``MissingOutputError`` naming the upstream job ``made_by``."""
    if not is_committed(spark, path):
        raise MissingOutputError(path, made_by)
    try:
        return json.loads(read_single_part_file(spark, path))
    except Exception as error:
        raise MissingOutputError(path, made_by, "is unreadable") from error


def fingerprint(metadata: dict[str, Any]) -> str:
    """Return a SHA-256 digest of ``metadata`` that is stable across a JSON round trip."""
    return sha256(json.dumps(metadata, sort_keys=True).encode()).hexdigest()


def overwrite_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that overwrites its entire target and writes a success marker on commit."""
    return (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    )
