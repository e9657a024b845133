"""Output folder, checkpoint and query management shared by all streaming jobs."""

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from functools import partial
from threading import Lock

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from spend_outcomes import settings
from spend_outcomes.errors import ConfigurationError, SpendOutcomesError
from spend_outcomes.operators.counting import create_small_dataframe
from spend_outcomes.session import ROCKSDB_PROVIDER, STATE_STORE_PROVIDER_KEY
from spend_outcomes.sources.base import Sources
from spend_outcomes.storage import folders
from spend_outcomes.storage.batches import BatchTable
from spend_outcomes.storage.keyed import KeyedTable
from spend_outcomes.storage.scratch import scratch_scope
from spend_outcomes.storage.workspace import Workspace
from spend_outcomes.streaming.arrivals import files_of_batch

# Spark settings applied to every streaming query's cloned session.
_STREAM_SETTINGS = {
    # Map state requires the RocksDB state store.
    STATE_STORE_PROVIDER_KEY: ROCKSDB_PROVIDER,
    # The JVM does not JIT-compile larger methods, which codegen can produce for wide aggregates.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

_start_lock = Lock()


class StreamJob:
    """A streaming job with an input stream (``arrivals``), a checkpoint and output tables.

    By default, a job processes the data added since its last run and stops. If ``triggerInterval``
    is set, it runs until stopped. Jobs use no watermark, because late rows must never be dropped.
    """

    def __init__(
        self, workspace: Workspace, name: str, sources: Sources, source_table: str
    ):
        self.spark = workspace.spark
        self.name = name
        self.arrivals = sources.stream(source_table)
        self._check_files = partial(sources.check_files, source_table)
        self._tables: list[KeyedTable] = []
        self._folder = workspace.path("streams", name)
        checkpoint = self.path("checkpoint")
        if folders.exists(self.spark, self._folder) and not folders.exists(
            self.spark, checkpoint
        ):
            raise ConfigurationError(
                f"{checkpoint} is gone, so the stream would add all input to its tables again;"
                " restore it or use another output folder"
            )
        folders.make_folder(self.spark, checkpoint)

    def path(self, name: str) -> str:
        """Return the path of one of the job's tables."""
        return f"{self._folder}/{name}"

    def keyed_table(
        self, name: str, schema: StructType | str, keys: Sequence[str]
    ) -> KeyedTable:
        """Open the keyed table if it exists, or create an empty one."""
        if KeyedTable.exists(self.spark, self.path(name)):
            table = KeyedTable.open(self.spark, self.path(name), f"stream {self.name}")
        else:
            table = KeyedTable.create(
                create_small_dataframe(self.spark, [], schema), self.path(name), keys
            )
        self._tables.append(table)
        return table

    def for_each_batch(
        self,
        stream: DataFrame,
        handler: Callable[[DataFrame, int], object],
        mode: str = "append",
    ) -> None:
        """Call ``handler`` with each micro-batch and a 1-based version that is stable on replay.

        Input files are validated first, so an invalid file fails the query before it is processed.
        """
        batch_errors = []

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            try:
                self._check_files(
                    files_of_batch(self.spark, self.path("checkpoint"), batch_id)
                )
                with scratch_scope(self.spark):
                    handler(batch, batch_id + 1)
            except SpendOutcomesError as error:
                batch_errors.append(error)
                raise
            for table in self._tables:
                table.expire()

        interval = settings.get_setting(self.spark, "triggerInterval")
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            stream.writeStream.outputMode(mode)
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        query = self._start(
            writer.option("checkpointLocation", self.path("checkpoint"))
        )
        try:
            query.awaitTermination()
        except StreamingQueryException as query_error:
            if batch_errors:
                raise batch_errors[0] from query_error
            raise
        finally:
            query.stop()

    def keep_current(self, aggregate: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Upsert the changed rows of a streaming aggregate into a table, and return the table."""
        table = self.keyed_table("table", aggregate.schema, keys)
        self.for_each_batch(
            aggregate,
            lambda updates, version: table.upsert(updates, version=version),
            "update",
        )
        return table.read()

    def append(
        self, stream: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Append each transformed batch exactly once to a table, and return the table."""
        schema = transform(create_small_dataframe(self.spark, [], stream.schema)).schema
        table = BatchTable(self.spark, self.path("table"), schema)
        self.for_each_batch(
            stream, lambda batch, version: table.write(transform(batch), version)
        )
        return table.read()

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start the query, which copies the stream settings, then restore the session config."""
        with _start_lock, ExitStack() as stack:
            for key, value in _STREAM_SETTINGS.items():
                stack.callback(self.spark.conf.set, key, self.spark.conf.get(key))
                self.spark.conf.set(key, value)
            return writer.start()
