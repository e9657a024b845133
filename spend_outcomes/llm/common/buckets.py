"""Read and write Parquet directories bucketed by a join key to avoid shuffling them in joins.

Spark only tracks bucketing in its catalog, so the directory is temporarily registered as an
external table. Dropping that table affects neither the files nor the DataFrame.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from spend_outcomes.llm.common.documents import temp_column_name


def write_bucketed(df: DataFrame, path: str, key: str, n_buckets: int) -> None:
    """Write ``df`` to a new path, with one file per bucket if it is partitioned by ``key``."""
    with _temporary_table_name(df.sparkSession) as name:
        writer = df.write.format("parquet").bucketBy(n_buckets, key)
        writer.saveAsTable(name, path=path, compression="zstd")


def read_bucketed(
    spark: SparkSession, path: str, schema: str, key: str, n_buckets: int
) -> DataFrame:
    """Read data written by ``write_bucketed``; the key and bucket count must match."""
    with _temporary_table_name(spark) as name:
        layout = f"CLUSTERED BY ({key}) INTO {n_buckets} BUCKETS LOCATION :path"
        spark.sql(
            f"CREATE TABLE {name} ({schema}) USING parquet {layout}", {"path": path}
        )
        return spark.table(name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    name = f"buckets{temp_column_name()}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
