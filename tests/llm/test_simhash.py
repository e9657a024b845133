"""Tests for SimHash fingerprints, BK-trees, sharding and connected components."""

from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spend_outcomes.llm import queries
from spend_outcomes.llm.dedup.bk_tree import build_tree, search_tree
from spend_outcomes.llm.dedup.components import connected_components
from spend_outcomes.llm.dedup.simhash import (
    cluster_near_duplicates,
    shard_masks,
    find_spanning_edges,
)
from spend_outcomes.operators.counting import create_small_dataframe
from tests.llm import brute_force
from tests.llm.corpus import make_corpus, collect_sorted, generate_prose
from tests.support.sessions import NO_BROADCAST_CONF, SMALL_GROUPS_CONF, configured


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def generate_clustered_fingerprints(count):
    """Generate random walks of a few bit flips per step: chains, dense clusters and near misses."""
    rng, fingerprints = Random(4), [0]
    while len(fingerprints) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        fingerprints.append(
            rng.choice(fingerprints) ^ flip_mask
            if len(fingerprints) % 9
            else rng.getrandbits(64)
        )
    return np.unique(np.array(fingerprints, np.uint64))


@pytest.mark.parametrize("radius", [0, 4, 64])
def test_bk_tree_radius_search_matches_brute_force(radius):
    probes = np.append(generate_clustered_fingerprints(300), np.uint64(2**64 - 1))
    nodes, edges = build_tree(np.append(probes[:-1:2], probes[-1]))
    expected = np.argwhere(np.bitwise_count(probes[:, None] ^ nodes) <= radius)
    assert sorted(zip(*search_tree(nodes, edges, probes, radius))) == list(
        map(tuple, expected)
    )


@settings(deadline=None)
@given(st.integers(0, 36), st.sets(st.integers(0, 63), max_size=4))
def test_near_duplicate_fingerprints_share_a_shard_at_every_corpus_size(
    n_bits, flipped_bits
):
    masks = [mask % 2**64 for mask in shard_masks(4, n_bits)]
    assert {mask.bit_count() for mask in masks} == {n_bits}
    assert any(not mask & sum(1 << bit for bit in flipped_bits) for mask in masks)


@pytest.mark.parametrize(
    "route", [{}, SMALL_GROUPS_CONF | NO_BROADCAST_CONF], ids=["broadcast", "shuffle"]
)
def test_oversized_shards_preserve_connectivity(spark, route):
    fingerprints = generate_clustered_fingerprints(500).view(np.int64).tolist()
    with configured(spark, route):
        edges_df = find_spanning_edges(
            create_small_dataframe(spark, zip(fingerprints), "node long"),
            len(fingerprints),
            4,
            16,
        )
        roots = dict(connected_components(edges_df).collect())
    expected = brute_force.components(
        fingerprints, lambda left, right: hamming_distance(left, right) <= 4
    )
    assert {node: roots.get(node, node) for node in fingerprints} == expected


def test_connected_components_on_long_path_and_large_star_graphs(spark):
    path = Random(5).sample(range(100), 100)
    edges = [*zip(path, path[1:]), *((999, leaf) for leaf in range(200, 300))]
    roots = dict(
        connected_components(
            create_small_dataframe(spark, edges, "node long, other long")
        ).collect()
    )
    assert roots == dict.fromkeys(path, 0) | dict.fromkeys([999, *range(200, 300)], 200)


def test_fingerprints_and_clusters_edge_case_texts(spark):
    long_text = generate_prose(1, 3000)
    texts = [
        None,
        " \t",
        "One",
        "a\vB\fc",
        "É İ \xa0x\x1cy",
        "a b c d a b c d",
        long_text,
        long_text + " more",
    ]
    rows = collect_sorted(cluster_near_duplicates(make_corpus(spark, texts)))
    assert [row.fingerprint % 2**64 for row in rows] == list(
        map(brute_force.simhash, texts)
    )
    assert [row.component_id for row in rows] == [0, 0, 2, 3, 4, 5, 6, 6]


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    rows = collect_sorted(queries.simhash_near_dedup(spark, sample_dir))
    docs = collect_sorted(queries.read_table(spark, sample_dir, "documents"))
    for row, doc in list(zip(rows, docs))[::20]:
        assert row.fingerprint == f"{brute_force.simhash(doc.text):016x}"
    fingerprints = {row.doc_id: int(row.fingerprint, 16) for row in rows}
    expected = brute_force.components(
        fingerprints,
        lambda a, b: hamming_distance(fingerprints[a], fingerprints[b]) <= 4,
    )
    assert {row.doc_id: row.component_id for row in rows} == expected
