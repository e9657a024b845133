"""Near-duplicate document detection using SimHash fingerprints and sharded BK-trees."""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat
from math import ceil, log2

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spend_outcomes.llm.common.arrays import apply_text_udf
from spend_outcomes.llm.common.documents import (
    KEY_TYPE,
    document_key,
    doc_id_from_key,
    temp_column_name,
)
from spend_outcomes.llm.dedup.bk_tree import build_tree, search_tree
from spend_outcomes.llm.dedup.components import connected_components, union_components
from spend_outcomes.operators.joins import fits_broadcast, join_group_aggregates
from spend_outcomes.storage.scratch import materialize, materialize_with_metric

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
TREE_SIZE = 2048

_SEED = 42
_PROBE_BATCH_SIZE = 256
_TREE_TYPE = "struct<nodes: array<long>, edges: array<long>>"


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    tree_size: int = TREE_SIZE,
) -> DataFrame:
    """Return (doc, doc_id, fingerprint, component_id, is_duplicate) for every row of ``docs``.

    Documents are connected if their fingerprints are within Hamming distance ``max_distance``.
    ``component_id`` is the smallest ``doc_id`` in the connected component, and every other document
    in it is a duplicate. Null and empty texts have fingerprint zero and are clustered as usual.
    A null id is used as ``component_id`` only if the component has no other id. Duplicate rows get
    identical results, other columns are ignored, and empty input produces empty output.
    ``tree_size`` only affects the execution plan: shards with more fingerprints than this are
    split across multiple trees.
    """
    fingerprints = materialize(
        docs.select(
            document_key().alias("doc"), fingerprint(shingle_words).alias("node")
        )
    )
    distinct_fingerprints, n_distinct = materialize_with_metric(
        fingerprints.groupBy("node").agg(
            F.min("doc").alias("first"), F.count("*").alias("copies")
        ),
        F.count("*"),
    )
    edges = find_spanning_edges(
        distinct_fingerprints.select("node"), n_distinct, max_distance, tree_size
    )
    members = materialize(
        distinct_fingerprints.join(connected_components(edges), "node", "left")
        .where("copies > 1 OR root IS NOT NULL")
        .withColumn("root", F.coalesce("root", "node"))
    )
    canonical_docs = materialize(
        members.groupBy("root").agg(
            F.min("first").alias("keeper"), F.count("*").alias("size")
        )
    )
    clusters = materialize(
        join_group_aggregates(members, canonical_docs, ["root"], "size").select(
            "node", "copies", "keeper"
        )
    )
    canonical_key = F.coalesce("keeper", "doc")
    return join_group_aggregates(
        fingerprints, clusters, ["node"], "copies", "left"
    ).select(
        "doc",
        doc_id_from_key(F.col("doc")).alias("doc_id"),
        F.col("node").alias("fingerprint"),
        doc_id_from_key(canonical_key).alias("component_id"),
        (F.col("doc") != canonical_key).alias("is_duplicate"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row, with all its columns, for the first document in each near-duplicate cluster.

    If that document has multiple rows, ties are broken by the other columns cast to a string.
    """
    clusters = cluster_near_duplicates(docs, shingle_words, max_distance)
    key_col = temp_column_name()
    order_col = temp_column_name()
    duplicates = clusters.where("is_duplicate").select(F.col("doc").alias(key_col))
    tiebreaker = F.struct(docs.colRegex("`(?!text$).*`")).cast("string")
    dedup_window = Window.partitionBy(key_col).orderBy(order_col)
    # With matching key types, the window reuses the sort-merge join's partitioning.
    join_key = document_key().cast(KEY_TYPE)
    return (
        docs.withColumns({key_col: join_key, order_col: tiebreaker})
        .join(duplicates.hint("merge"), key_col, "anti")
        .withColumn(order_col, F.row_number().over(dedup_window))
        .where(F.col(order_col) == 1)
        .drop(key_col, order_col)
    )


def fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the SimHash of ``text`` as a signed 64-bit integer.

    The text is split on ASCII whitespace and A-Z is lowercased. Each shingle of ``shingle_words``
    words (or all words, if there are fewer) is joined with spaces and hashed with XXH64. A
    fingerprint bit is set if it is set in more than half of the shingle hashes.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    return apply_text_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), "long"
    )


def find_spanning_edges(
    fingerprints: DataFrame,
    n_fingerprints: int,
    radius: int,
    tree_size: int = TREE_SIZE,
) -> DataFrame:
    """Return edges (node, other) that span each connected component of the distinct fingerprints.

    Any two fingerprints within ``radius`` share at least one shard, and each shard is indexed by a
    BK-tree. The trees are joined to the probes by broadcast if their materialized size allows it,
    and by sort-merge join otherwise. A skewed shard is split into multiple trees, each of which is
    probed by half of the others.
    """
    masks = shard_masks(radius, ceil(log2(max(4 * n_fingerprints / tree_size, 1))))
    node = F.col("node")
    shard_keys = [
        F.xxhash64(F.lit(mask), node.bitwiseAND(F.lit(mask))) for mask in masks
    ]
    members = fingerprints.select(node, F.explode(F.array(*shard_keys)).alias("shard"))
    skewed_shards = materialize(
        members.groupBy("shard").count().where(F.col("count") > tree_size)
    )
    n_parts = F.coalesce(F.ceil(F.col("count") / tree_size), F.lit(1))
    trees = materialize(
        join_group_aggregates(members, skewed_shards, ["shard"], "count", "left")
        .groupBy(
            "shard",
            n_parts.alias("n_parts"),
            F.pmod(F.xxhash64(node), n_parts).alias("part"),
        )
        .agg(F.sort_array(F.collect_set(node)).alias("members"))
        .select(
            "shard",
            "n_parts",
            "part",
            F.arrow_udf(_build_trees, _TREE_TYPE)("members").alias("tree"),
        )
    )
    probes = trees.selectExpr(
        "shard",
        "tree.nodes AS probes",
        "explode(transform(sequence(0, n_parts div 2), step -> (part + step) % n_parts)) AS part",
    )
    hinted_trees = F.broadcast(trees) if fits_broadcast(trees) else trees.hint("merge")
    search_inputs = probes.join(hinted_trees, ["shard", "part"]).select(
        "tree.*", "probes"
    )
    return search_inputs.mapInArrow(
        partial(_search_trees, radius=radius), "node long, other long"
    )


def shard_masks(radius: int, n_bits: int) -> list[int]:
    """Return masks of ``n_bits`` bits; fingerprints within ``radius`` match under at least one.

    By the pigeonhole principle, at least k of radius + k bit blocks are equal. The masks cover all
    combinations of k blocks, using the smallest k that provides enough bits. This keeps shard
    sizes stable as the corpus grows.
    """
    if not 0 <= radius < 16:
        raise ValueError("the bit distance must be between 0 and 15")
    n_bits = min(n_bits, 64 - radius)
    n_matching = next(k for k in range(1, 65) if 64 // (radius + k) * k >= n_bits)
    blocks = np.array_split(np.arange(64), radius + n_matching)
    mask_positions = (
        np.concatenate(combo)[:n_bits] for combo in combinations(blocks, n_matching)
    )
    return sorted(
        {int(np.bitwise_or.reduce(1 << positions)) for positions in mask_positions}
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    majority_bits = np.zeros((len(texts), 64), bool)
    for row, text in enumerate(texts.cast(pa.binary()).to_pylist()):
        words = text.lower().split()
        shingles = zip(
            *(words[offset:] for offset in range(min(shingle_words, len(words))))
        )
        digests = map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(_SEED))
        bits = np.unpackbits(np.frombuffer(b"".join(digests), np.uint8)).reshape(-1, 64)
        majority_bits[row] = bits.sum(axis=0, dtype=np.uint32) > len(bits) // 2
    return pa.array(np.packbits(majority_bits).view(">i8").astype(np.int64))


def _to_uint64(values: pa.ListScalar) -> np.ndarray:
    return values.values.to_numpy().view(np.uint64)


def _build_trees(shards: pa.Array) -> pa.Array:
    trees = (build_tree(_to_uint64(members)) for members in shards)
    return pa.array(
        [
            {"nodes": nodes.view(np.int64), "edges": edges.view(np.int64)}
            for nodes, edges in trees
        ]
    )


def _search_trees(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Probe each tree and emit member-to-root edges for each component instead of all pairs."""
    for batch in batches:
        for row in zip(*batch.columns):
            nodes, edges, probes = map(_to_uint64, row)
            members, member_ids = np.unique(
                np.concatenate([nodes, probes]), return_inverse=True
            )
            roots = np.arange(len(members))
            for start in range(0, len(probes), _PROBE_BATCH_SIZE):
                probe_batch = probes[start : start + _PROBE_BATCH_SIZE]
                probe_idx, node_idx = search_tree(nodes, edges, probe_batch, radius)
                roots = union_components(
                    roots,
                    member_ids[len(nodes) + start + probe_idx],
                    member_ids[node_idx],
                )
            is_non_root = roots != np.arange(len(members))
            signed = members.view(np.int64)
            if is_non_root.any():
                yield pa.record_batch(
                    {"node": signed[is_non_root], "other": signed[roots[is_non_root]]}
                )
