"""Upserts and deletes on plain Parquet."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spend_outcomes.errors import MissingOutputError
from spend_outcomes.operators.joins import fits_broadcast, join_lookup
from spend_outcomes.storage.batches import BATCH_COLUMN, BatchTable
from spend_outcomes.storage.folders import list_committed_subfolders, remove_folder
from spend_outcomes.storage.tables import read_metadata, write_metadata

CHANGES_PER_COMPACTION = 16

_TOMBSTONE_COLUMN = "key_removed"


class KeyedTable:
    """A merge-on-read table that supports replacing or deleting all rows for a key.

    An upsert writes only its own rows, as a numbered change batch on top of the latest snapshot.
    Reads resolve each key to the latest batch that contains it. Nothing is rewritten in place, so
    an interrupted write leaves the table unchanged, and a DataFrame from ``read`` is unaffected
    by later upserts until ``expire`` is called.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], schema: StructType
    ):
        self.keys = list(keys)
        self.columns = schema.names
        self._copies = BatchTable(spark, f"{path}/full", schema)
        change_schema = StructType(list(schema)).add(_TOMBSTONE_COLUMN, "boolean")
        self._changes = BatchTable(spark, f"{path}/changes", change_schema)
        self._written: set[str] = set()

    @classmethod
    def create(cls, rows: DataFrame, path: str, keys: Sequence[str]) -> KeyedTable:
        """Write ``rows`` as version 0, overwriting any existing table at ``path``."""
        spark = rows.sparkSession
        write_metadata(
            spark, {"keys": list(keys), "schema": rows.schema.jsonValue()}, path
        )
        table = cls(spark, path, keys, rows.schema)
        table._write(table._copies, rows, 0)
        return table

    @classmethod
    def open(cls, spark: SparkSession, path: str, made_by: str) -> KeyedTable:
        """Open a table, or raise ``MissingOutputError`` naming the upstream job ``made_by``."""
        if not cls.exists(spark, path):
            raise MissingOutputError(path, made_by)
        metadata = read_metadata(spark, path, made_by)
        return cls(
            spark, path, metadata["keys"], StructType.fromJson(metadata["schema"])
        )

    @staticmethod
    def exists(spark: SparkSession, path: str) -> bool:
        """Return whether a table with a committed snapshot exists at ``path``."""
        return bool(list_committed_subfolders(spark, f"{path}/full"))

    def read(self) -> DataFrame:
        """Return the latest snapshot merged with any pending changes."""
        snapshot_version, pending_versions = self._versions()
        snapshot_df = self._copies.read_numbered([snapshot_version]).select(
            self.columns
        )
        if not pending_versions:
            return snapshot_df
        changes_df = self._changes.read_numbered(pending_versions)
        latest_versions_df = changes_df.groupBy(self.keys).agg(
            F.max(BATCH_COLUMN).alias(BATCH_COLUMN)
        )
        if len(pending_versions) > 1:
            changes_df = join_lookup(
                changes_df, latest_versions_df, [*self.keys, BATCH_COLUMN], "semi"
            )
        unchanged_df = join_lookup(
            snapshot_df, latest_versions_df.select(self.keys), self.keys, "anti"
        )
        return (
            changes_df.where(~F.col(_TOMBSTONE_COLUMN))
            .select(self.columns)
            .unionByName(unchanged_df)
        )

    def upsert(
        self,
        rows: DataFrame,
        removed: DataFrame | None = None,
        version: int | None = None,
    ) -> None:
        """Replace the stored rows for each key in ``rows``, and delete keys only in ``removed``.

        Keys must not be null. Streaming callers pass a ``version`` derived from the micro-batch,
        so that replays are idempotent.
        """
        changes_df = rows.select(*self.columns, F.lit(False).alias(_TOMBSTONE_COLUMN))
        if removed is not None:
            tombstones_df = removed.select(
                *self.keys, F.lit(True).alias(_TOMBSTONE_COLUMN)
            )
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        snapshot_version, pending_versions = self._versions()
        if version is None:
            version = max([snapshot_version, *pending_versions]) + 1
        self._write(self._changes, changes_df, version)
        if len({*pending_versions, version}) >= CHANGES_PER_COMPACTION:
            self.compact()

    def compact(self) -> None:
        """Merge the pending changes into a new snapshot, so that reads are a plain scan."""
        _, pending_versions = self._versions()
        if pending_versions:
            self._write(self._copies, self.read(), pending_versions[-1])

    def compact_if_costly(self) -> None:
        """Compact if pending changes are too large to broadcast, to avoid a shuffle per read."""
        _, pending_versions = self._versions()
        if not fits_broadcast(self._changes.read_numbered(pending_versions)):
            self.compact()

    def expire(self) -> None:
        """Delete superseded snapshots and change batches, but only those this instance wrote."""
        snapshot_version, pending_versions = self._versions()
        active_folders = {
            self._copies.folder(snapshot_version),
            *map(self._changes.folder, pending_versions),
        }
        for folder in self._written - active_folders:
            remove_folder(self._copies.spark, folder)
        self._written &= active_folders

    def _write(self, table: BatchTable, rows: DataFrame, version: int) -> None:
        table.write(rows, version)
        self._written.add(table.folder(version))

    def _versions(self) -> tuple[int, list[int]]:
        """Return the latest snapshot version and the versions of the change batches after it."""
        snapshot_version = self._copies.numbers()[-1]
        return snapshot_version, [
            version for version in self._changes.numbers() if version > snapshot_version
        ]
