"""Incremental exact deduplication of texts, ignoring ASCII whitespace.

Each batch is deduplicated and stored as an immutable snapshot: its distinct texts bucketed by
digest, and binary fuse filters of those digests. Later batches probe the filters with their
digests, and only the positives are compared byte for byte with the bucketed texts. Each text is
therefore shuffled only once, at ingestion.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spend_outcomes.concurrency import map_concurrently
from spend_outcomes.llm.common.buckets import read_bucketed, write_bucketed
from spend_outcomes.llm.common.documents import (
    document_key,
    doc_id_from_key,
    exclude_documents,
)
from spend_outcomes.llm.dedup.binary_fuse import SLOT_TYPE, FuseFilter
from spend_outcomes.operators.counting import union_all
from spend_outcomes.operators.joins import join_group_aggregates, join_lookup
from spend_outcomes.storage.folders import qualify_path
from spend_outcomes.storage.scratch import materialize, scratch_path
from spend_outcomes.storage.tables import read_metadata, write_metadata

# Average number of digests per task when building or probing a filter.
DIGESTS_PER_FILTER = 1 << 20

_WHITESPACE = " \t\n\v\f\r"
_TEXTS_SCHEMA = "digest long, content binary"
_FILTERS_SCHEMA = "shard long, seed long, segment_bits long, slots binary"


@dataclass(frozen=True)
class Snapshot:
    """The distinct ``texts`` of one batch, and the ``filters`` of their digests, one per shard."""

    texts: DataFrame
    filters: DataFrame
    n_texts: int
    n_shards: int

    @classmethod
    def create(cls, docs: DataFrame, path: str | None = None) -> Snapshot:
        """Write a batch to a new path (scratch by default), with one bucket per shuffle partition.

        Map-side deduplication keeps large duplicate groups from skewing the shuffle.
        """
        spark = docs.sparkSession
        path = qualify_path(spark, path or scratch_path(spark))
        n_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        distinct_texts = (
            docs.select(_normalized_content().alias("content"))
            .groupBy(_digest().alias("digest"))
            .agg(F.explode(F.collect_set("content")).alias("content"))
        )
        write_bucketed(distinct_texts, f"{path}/texts", "digest", n_buckets)
        digests = (
            spark.read.schema(_TEXTS_SCHEMA).parquet(f"{path}/texts").select("digest")
        )
        n_texts = digests.count()
        n_shards = max(ceil(n_texts / DIGESTS_PER_FILTER), n_buckets)
        shards = digests.withColumn("shard", F.pmod("digest", F.lit(n_shards))).groupBy(
            "shard"
        )
        shards.applyInArrow(_build_filter, _FILTERS_SCHEMA).write.parquet(
            f"{path}/filters"
        )
        sizes = {"buckets": n_buckets, "texts": n_texts, "shards": n_shards}
        write_metadata(spark, sizes, f"{path}/sizes")
        return cls.open(spark, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Snapshot:
        """Open a fully written snapshot."""
        path = qualify_path(spark, path)
        sizes = read_metadata(spark, f"{path}/sizes", "Snapshot.create")
        texts = read_bucketed(
            spark, f"{path}/texts", _TEXTS_SCHEMA, "digest", sizes["buckets"]
        )
        filters = spark.read.schema(_FILTERS_SCHEMA).parquet(f"{path}/filters")
        return cls(texts, filters, sizes["texts"], sizes["shards"])

    def screen(self, incoming: Snapshot) -> DataFrame:
        """Return the distinct digests of ``incoming`` that pass this snapshot's filters.

        A batch much larger than the snapshot is partitioned across replicas of each filter.
        """
        n_replicas = max(ceil(incoming.n_texts / self.n_shards / DIGESTS_PER_FILTER), 1)
        n_partitions = n_replicas * self.n_shards
        partition_ids = F.sequence(
            "shard", F.lit(n_partitions - 1), F.lit(self.n_shards)
        )
        filters = self.filters.withColumn("lane", F.explode(partition_ids)).groupBy(
            "lane"
        )
        digests = incoming.texts.select(
            "digest", F.pmod("digest", F.lit(n_partitions)).alias("lane")
        )
        return (
            digests.groupBy("lane")
            .cogroup(filters)
            .applyInArrow(_probe_filters, "digest long")
        )

    def shared_texts(self, incoming: Snapshot) -> DataFrame:
        """Return the ``text_sha256`` of ``incoming`` texts with an exact match in this snapshot."""
        stored = self.texts.withColumnRenamed("content", "stored")
        candidates = incoming.texts.join(materialize(self.screen(incoming)), "digest")
        # Compare after the join: as a join key, the content would force a shuffle of both sides.
        compared = candidates.join(stored.hint("merge"), "digest").select(
            F.sha2("content", 256).alias("text_sha256"),
            F.expr("content = stored AS is_equal"),
        )
        return materialize(compared).where("is_equal").select("text_sha256")


def find_first_occurrences(
    docs: DataFrame, own: Snapshot, prior_snapshots: Sequence[Snapshot]
) -> DataFrame:
    """Find the first snapshot that contains each row's text; ``own`` is the snapshot of ``docs``.

    Returns ``doc``, ``n_chars``, ``text_sha256`` and ``origin``: the index of that snapshot in
    ``prior_snapshots``, or ``len(prior_snapshots)`` if the text is new.
    """
    hashed_docs = docs.select(
        document_key().alias("doc"),
        F.zeroifnull(F.length("text")).alias("n_chars"),
        F.sha2(_normalized_content(), 256).alias("text_sha256"),
    )
    if not prior_snapshots:
        return hashed_docs.withColumn("origin", F.lit(0))
    matches = union_all(
        snapshot.shared_texts(own).withColumn("origin", F.lit(i))
        for i, snapshot in enumerate(prior_snapshots)
    )
    first_seen = materialize(
        matches.groupBy("text_sha256").agg(F.min("origin").alias("origin"))
    )
    docs_with_origin = join_lookup(
        materialize(hashed_docs), first_seen, ["text_sha256"], "left"
    )
    return docs_with_origin.fillna(len(prior_snapshots), "origin")


def find_exact_duplicates(batches: Sequence[DataFrame]) -> DataFrame:
    """Return (doc_id, keep_id, group_size, kept, text_sha256) for every row of all batches.

    Texts are compared with ASCII whitespace removed; ``text_sha256`` hashes the normalized text.
    Each duplicate group keeps the text with the most code points, regardless of batch, with ties
    broken by smallest id (nulls last). Null, empty and blank texts form one group. Rows with the
    same id and text are each counted and get the same result. Other columns are ignored, and empty
    batches contribute no rows.
    """
    snapshots = map_concurrently(batches[0].sparkSession, Snapshot.create, batches)
    docs_with_origin = union_all(
        find_first_occurrences(docs, snapshots[i], snapshots[:i])
        for i, docs in enumerate(batches)
    )
    return _with_duplicate_groups(docs_with_origin).select(
        doc_id_from_key(F.col("doc")).alias("doc_id"),
        doc_id_from_key(F.col("keeper")).alias("keep_id"),
        "group_size",
        (F.col("keeper") == F.col("doc")).alias("kept"),
        "text_sha256",
    )


def deduplicate_batch(
    docs: DataFrame, own: Snapshot, prior_snapshots: Sequence[Snapshot]
) -> DataFrame:
    """Deduplicate a batch internally and against prior snapshots, preserving all columns.

    A text already in ``prior_snapshots`` is dropped even if the new row is longer, so the corpus
    stays append-only. For every other text, keep the row that ``find_exact_duplicates`` selects
    within the batch, with the same rules for nulls, ties and duplicate rows.
    """
    docs_with_groups = _with_duplicate_groups(
        find_first_occurrences(docs, own, prior_snapshots)
    )
    is_duplicate = (F.col("origin") < len(prior_snapshots)) | (
        F.col("keeper") != F.col("doc")
    )
    return exclude_documents(
        docs, materialize(docs_with_groups.where(is_duplicate).select("doc").distinct())
    )


def split_by_id_range(docs: DataFrame, count: int) -> list[DataFrame]:
    """Split a corpus into at most ``count`` id ranges with roughly equal row counts."""
    quantiles = F.lit([i / count for i in range(count)])
    (lower_bounds,) = docs.agg(F.percentile_approx("doc_id", quantiles, 100)).first()
    batches = []
    remaining = docs
    doc_id = F.col("doc_id")
    for bound in sorted(set(lower_bounds or []))[1:]:
        batches.append(remaining.where(doc_id < bound))
        remaining = docs.where((doc_id >= bound) | doc_id.isNull())
    return [*batches, remaining]


def _with_duplicate_groups(docs_with_origin: DataFrame) -> DataFrame:
    """Add the canonical document (``keeper``) and ``group_size`` of each row's duplicate group."""
    docs = materialize(docs_with_origin)
    group_keys = ["origin", "text_sha256"]
    groups = docs.groupBy(group_keys).agg(
        F.min(F.struct(-F.col("n_chars"), "doc"))["doc"].alias("keeper"),
        F.count("*").alias("group_size"),
    )
    duplicate_groups = materialize(groups.where("group_size > 1"))
    return join_group_aggregates(
        docs, duplicate_groups, group_keys, "group_size", "left"
    ).withColumns(
        {
            "keeper": F.coalesce("keeper", "doc"),
            "group_size": F.coalesce("group_size", F.lit(1)),
        }
    )


def _normalized_content() -> Column:
    """Return the text as bytes without whitespace; six literal replaces are faster than a regex."""
    text = F.coalesce("text", F.lit(""))
    for character in _WHITESPACE:
        text = F.replace(text, F.lit(character))
    return text.cast("binary")


def _digest() -> Column:
    return F.xxhash64("content")


def _build_filter(shard: pa.Table) -> pa.Table:
    fuse_filter = FuseFilter.of(shard["digest"].to_numpy())
    row = {
        "shard": shard["shard"][0].as_py(),
        **fuse_filter._asdict(),
        "slots": fuse_filter.slots.tobytes(),
    }
    return pa.Table.from_pylist([row])


def _probe_filters(lane: pa.Table, filters: pa.Table) -> pa.Table:
    """Return a partition's digests that pass its filter. Empty shards have no filter; none pass."""
    digests = np.unique(lane["digest"].to_numpy())
    is_candidate = np.zeros(len(digests), bool)
    for row in filters.to_pylist():
        slots = np.frombuffer(row["slots"], SLOT_TYPE)
        is_candidate |= FuseFilter(row["seed"], row["segment_bits"], slots).may_hold(
            digests
        )
    return pa.table({"digest": digests[is_candidate]})
