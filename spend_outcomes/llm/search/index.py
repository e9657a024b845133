"""Batch BM25 search over a document-partitioned inverted index.

Each shard is a bounded run of documents from one partition, so indexing needs no shuffle and
posting lists are bounded by the shard size, even for very frequent terms. A search only shuffles
the posting lists it needs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial
from itertools import pairwise
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spend_outcomes.llm.common.arrays import offsets, apply_text_udf, sanitize_text
from spend_outcomes.llm.common.documents import document_key, doc_id_from_key
from spend_outcomes.llm.search.maxscore import top_k_documents
from spend_outcomes.llm.search.postings import (
    DIRECTORY_KEY,
    POSTINGS_SCHEMA,
    PAIR_POSTINGS_SCHEMA,
    BM25Scorer,
    Shard,
    invert,
    pair_key,
    split_terms,
)
from spend_outcomes.operators.counting import create_small_dataframe, union_all
from spend_outcomes.storage.scratch import materialize
from spend_outcomes.storage.tables import read_metadata, write_metadata

SHARD_BYTES = 32 << 20

# Approximate bytes of query text per broadcast block. Each block requires another index scan.
BLOCK_BYTES = 1 << 20

# One in this many shards is searched first to get a minimum score for pruning the other shards.
_SHARDS_PER_SCOUT = 8

_HITS_SCHEMA = "query long, id long, score long"


@dataclass(frozen=True)
class SearchIndex:
    """An inverted index: term postings (``lists``), optional term ``pairs`` and a BM25 scorer."""

    lists: DataFrame
    pairs: DataFrame
    scoring: BM25Scorer

    @classmethod
    def build(
        cls, docs: DataFrame, shard_bytes: int = SHARD_BYTES, **bm25_params
    ) -> SearchIndex:
        """Index the full text of each document. ``bm25_params`` are passed to ``BM25Scorer``.

        Each row is one document, and rows are not deduplicated. Null and empty texts have no terms
        and never match. Other columns are ignored, and an empty index returns no results.
        """
        texts = docs.select(
            document_key()["id"].alias("id"), sanitize_text().alias("text")
        )
        postings = materialize(
            texts.mapInArrow(partial(invert, shard_bytes=shard_bytes), POSTINGS_SCHEMA)
        )
        sums = (F.zeroifnull(F.sum(name)) for name in ("n_docs", "n_terms"))
        scorer = BM25Scorer(
            *postings.where(F.col("key") == DIRECTORY_KEY).agg(*sums).first(),
            **bm25_params,
        )
        return cls(
            postings,
            create_small_dataframe(docs.sparkSession, [], PAIR_POSTINGS_SCHEMA),
            scorer,
        )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> SearchIndex:
        """Load an index written by a completed call to ``save``."""
        scorer = BM25Scorer(
            **read_metadata(spark, f"{path}/scoring", "SearchIndex.save")
        )
        postings = spark.read.schema(POSTINGS_SCHEMA).parquet(f"{path}/lists")
        return cls(
            postings,
            spark.read.schema(PAIR_POSTINGS_SCHEMA).parquet(f"{path}/pairs"),
            scorer,
        )

    @classmethod
    def combine(cls, indexes: Sequence[SearchIndex]) -> SearchIndex:
        """Merge several indexes into one without re-reading the documents.

        Term postings store raw term frequencies and stay valid. Pair score bounds depend on corpus
        statistics, so the result has no pairs until ``with_pairs`` is called.
        """
        scorer_configs = {
            replace(index.scoring, n_docs=0, n_terms=0) for index in indexes
        }
        if len(scorer_configs) != 1:
            raise ValueError(
                "one or more indexes with the same scoring parameters are needed"
            )
        scorer = replace(
            scorer_configs.pop(),
            n_docs=sum(index.scoring.n_docs for index in indexes),
            n_terms=sum(index.scoring.n_terms for index in indexes),
        )
        renumbered, shard_offset = [], 0
        for index in indexes:
            renumbered.append(
                index.lists.withColumn("shard", F.col("shard") + shard_offset)
            )
            shard_offset += index.lists.agg(F.zeroifnull(F.max("shard") + 1)).first()[0]
        return cls(union_all(renumbered), indexes[0].pairs.limit(0), scorer)

    def save(self, path: str) -> None:
        """Write the index to a new path so that it persists after the application exits."""
        self.lists.write.parquet(f"{path}/lists")
        self.pairs.write.parquet(f"{path}/pairs")
        write_metadata(self.lists.sparkSession, asdict(self.scoring), f"{path}/scoring")

    def with_pairs(
        self, workload: DataFrame, block_bytes: int = BLOCK_BYTES
    ) -> SearchIndex:
        """Precompute term-pair intersections for typical queries, replacing any existing ones.

        Only terms that are adjacent in weight order are paired, so a query has fewer pairs than
        terms. Pairs improve pruning and never change search results.
        """
        blocks = self._blocks(_distinct_queries(workload), block_bytes)
        pair_dfs = [materialize(self._intersections(block)) for block in blocks]
        return replace(self, pairs=union_all([self.pairs.limit(0), *pair_dfs]))

    def search(
        self, queries: DataFrame, k: int = 10, block_bytes: int = BLOCK_BYTES
    ) -> DataFrame:
        """Return (item_id, rank, doc_id, score) for the top ``k`` documents of each query.

        ``queries`` has columns (item_id, text). Repeated terms in a query count once. Only positive
        scores are returned, and ties are broken by ascending ``doc_id``, nulls last. Null and empty
        queries return no results, and query rows are deduplicated. Different texts with the same
        id, including a null id, are ranked separately.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        distinct_queries = _distinct_queries(queries)
        hits = [create_small_dataframe(queries.sparkSession, [], _HITS_SCHEMA)]
        is_sampled = F.pmod(F.xxhash64("shard"), F.lit(_SHARDS_PER_SCOUT)) == 0
        for block in self._blocks(distinct_queries, block_bytes):
            sample_hits = materialize(
                _top_k_hits(self._hits(block, is_sampled, k, {}), k)
            )
            min_scores = dict(
                sample_hits.where(F.col("rank") == k).select("query", "score").collect()
            )
            hits += sample_hits.drop("rank"), materialize(
                self._hits(block, ~is_sampled, k, min_scores)
            )
        return (
            _top_k_hits(union_all(hits), k)
            .join(distinct_queries.select("query", "item_id"), "query")
            .select(
                "item_id",
                "rank",
                doc_id_from_key(F.struct("id")).alias("doc_id"),
                "score",
            )
        )

    def _blocks(self, queries: DataFrame, block_bytes: int) -> Iterator[_QueryBlock]:
        """Collect queries one block at a time, dropping unindexed and zero-weight terms."""
        (n_bytes,) = queries.agg(F.zeroifnull(F.sum("n_bytes"))).first()
        n_blocks = ceil(n_bytes / block_bytes)
        for block_id in range(n_blocks):
            in_block = F.pmod(F.xxhash64("query"), F.lit(n_blocks)) == block_id
            query_terms = dict(
                queries.where(in_block).select("query", "terms").collect()
            )
            doc_freqs = (
                _filter_postings_by_keys(self.lists, set().union(*query_terms.values()))
                .groupBy("key")
                .sum("n_docs")
            )
            weights = {
                term: self.scoring.weight(doc_freq)
                for term, doc_freq in doc_freqs.collect()
            }
            sorted_terms = {
                query_id: sorted(
                    filter(weights.get, terms), key=lambda term: (weights[term], term)
                )
                for query_id, terms in query_terms.items()
            }
            yield _QueryBlock(sorted_terms, weights)

    def _intersections(self, block: _QueryBlock) -> DataFrame:
        def intersect_pairs(shard: Shard, block: _QueryBlock) -> pa.Table:
            pairs = [pair for pair in block.pairs() if shard.terms.keys() >= set(pair)]
            intersections = [shard.intersect(*pair) for pair in pairs]
            return pa.table(
                {
                    "shard": np.full(len(pairs), shard.number),
                    "key": pa.array([pair_key(*pair) for pair in pairs], pa.string()),
                    "docs": pa.array(
                        [entry.docs.tobytes() for entry in intersections], pa.binary()
                    ),
                    "joint_maximum": pa.array(
                        [entry.maximum for entry in intersections], pa.int64()
                    ),
                }
            )

        return self._per_shard(self.lists, block, intersect_pairs, PAIR_POSTINGS_SCHEMA)

    def _hits(
        self,
        block: _QueryBlock,
        shard_filter: Column,
        k: int,
        min_scores: dict[int, int],
    ) -> DataFrame:
        def search_shard(shard: Shard, block: _QueryBlock) -> pa.Table:
            hits = [np.empty((3, 0), np.int64)]
            for query_id, terms in block.terms.items():
                ids, scores, _ = top_k_documents(
                    shard, terms, k, min_scores.get(query_id, 0)
                )
                hits.append(np.stack([np.full(len(ids), query_id), ids, scores]))
            return pa.table(list(np.hstack(hits)), ["query", "id", "score"])

        postings = union_all([self.lists, self.pairs]).where(shard_filter)
        return self._per_shard(postings, block, search_shard, _HITS_SCHEMA)

    def _per_shard(
        self,
        postings: DataFrame,
        block: _QueryBlock,
        shard_fn: Callable[..., pa.Table],
        schema: str,
    ) -> DataFrame:
        """Group a query block's postings by shard and apply ``shard_fn(shard, block)`` to each."""
        spark = postings.sparkSession
        scorer = self.scoring
        broadcast_block = spark.sparkContext.broadcast(tuple(block))

        def process_shard(shard_postings: pa.Table) -> pa.Table:
            block = _QueryBlock(*broadcast_block.value)
            return shard_fn(Shard(shard_postings, scorer, block.weights), block)

        keys = {
            DIRECTORY_KEY,
            *block.weights,
            *(pair_key(*pair) for pair in block.pairs()),
        }
        # Pin the partition count: packed postings cost far more to process than their size suggests.
        n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        block_postings = (
            _filter_postings_by_keys(postings, keys)
            .drop("n_docs", "n_terms")
            .repartition(n_partitions, "shard")
        )
        return block_postings.groupBy("shard").applyInArrow(process_shard, schema)


class _QueryBlock(NamedTuple):
    """A block of queries: each query's terms in ascending weight order, and the term weights."""

    terms: dict[int, list[str]]
    weights: dict[str, int]

    def pairs(self) -> set[tuple[str, str]]:
        return {pair for terms in self.terms.values() for pair in pairwise(terms)}


def _distinct_queries(queries: DataFrame) -> DataFrame:
    """Materialize the distinct non-empty queries with an id, byte size and distinct terms."""

    def extract_terms(texts: pa.Array) -> pa.Array:
        words = split_terms(texts)
        list_offsets = offsets(np.bincount(words.row, minlength=len(texts)))
        return pa.ListArray.from_arrays(list_offsets, words.distinct.take(words.code))

    return materialize(
        queries.select("item_id", "text")
        .where("text != ''")
        .distinct()
        .select(
            F.monotonically_increasing_id().alias("query"),
            "item_id",
            F.octet_length("text").alias("n_bytes"),
            F.array_distinct(apply_text_udf(extract_terms, "array<string>")).alias(
                "terms"
            ),
        )
    )


def _filter_postings_by_keys(postings: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Filter postings to ``keys``, which come from one query block and are safe to broadcast."""
    keys_df = create_small_dataframe(postings.sparkSession, zip(keys), "key string")
    return postings.join(F.broadcast(keys_df), "key", "semi")


def _top_k_hits(hits: DataFrame, k: int) -> DataFrame:
    """Keep the top ``k`` hits per query. Each task applies the limit locally before the shuffle."""
    rank_window = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return hits.withColumn("rank", F.row_number().over(rank_window)).where(
        F.col("rank") <= k
    )
