"""An append-only table made of numbered batches."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from spend_outcomes.operators.counting import create_small_dataframe
from spend_outcomes.storage.folders import list_committed_subfolders
from spend_outcomes.storage.tables import overwrite_writer, write_table

BATCH_COLUMN = "batch_number"


@dataclass(frozen=True)
class BatchTable:
    """A Parquet table partitioned by batch number.

    A batch is visible only once committed, and rewriting a batch number overwrites its partition.
    Writes are therefore idempotent: a retry or replay neither loses nor duplicates rows.
    """

    spark: SparkSession
    path: str
    schema: StructType

    def start(self) -> None:
        """Initialize an empty table, overwriting any existing one."""
        overwrite_writer(self.read_numbered([])).partitionBy(BATCH_COLUMN).parquet(
            self.path
        )

    def write(
        self, df: DataFrame, batch_number: int, rows_per_file: int | None = None
    ) -> DataFrame:
        """Write one batch and return a DataFrame backed by the written files."""
        return write_table(df, self.folder(batch_number), rows_per_file)

    def numbers(self) -> list[int]:
        """Return the committed batch numbers in ascending order."""
        folder_names = list_committed_subfolders(self.spark, self.path)
        return sorted(
            int(name.split("=")[1])
            for name in folder_names
            if name.startswith(f"{BATCH_COLUMN}=")
        )

    def read(self) -> DataFrame:
        """Read all committed batches without deduplicating."""
        return self.read_numbered(self.numbers()).drop(BATCH_COLUMN)

    def read_numbered(self, batch_numbers: Sequence[int]) -> DataFrame:
        """Read the given batches, including the batch number column."""
        schema = StructType([*self.schema, StructField(BATCH_COLUMN, LongType())])
        if not batch_numbers:
            return create_small_dataframe(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*map(self.folder, batch_numbers))

    def folder(self, batch_number: int) -> str:
        """Return the partition path of a batch."""
        return f"{self.path}/{BATCH_COLUMN}={batch_number}"
