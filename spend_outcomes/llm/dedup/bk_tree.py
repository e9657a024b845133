"""BK-trees over 64-bit fingerprints, stored in two flat arrays (Burkhard and Keller, 1973).

``nodes`` lists the fingerprints in breadth-first order, with siblings sorted by Hamming distance
to their parent. Bit d - 1 of a node's entry in ``edges`` is set if it has a child at distance d.
"""

import numpy as np

from spend_outcomes.llm.common.arrays import offsets, concat_ranges

# Entry d is the bitmask of the edges at distances 1 to d.
_DISTANCE_MASKS = np.array([(1 << distance) - 1 for distance in range(65)], np.uint64)


def build_tree(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build a BK-tree from one or more distinct fingerprints and return its nodes and edges."""
    nodes = fingerprints[:1]
    pending = fingerprints[1:]
    edges = np.zeros(len(fingerprints), np.uint64)
    parent = np.zeros(len(pending), np.int64)
    while len(pending):
        bit = np.bitwise_count(pending ^ nodes[parent]) - 1
        _, children, subtree = np.unique(
            parent * 64 + bit, return_index=True, return_inverse=True
        )
        np.bitwise_or.at(edges, parent[children], np.uint64(1) << bit[children])
        parent = np.delete(len(nodes) + subtree, children)
        nodes = np.concatenate([nodes, pending[children]])
        pending = np.delete(pending, children)
    return nodes, edges


def search_tree(
    nodes: np.ndarray, edges: np.ndarray, probes: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the probe and node indices of all pairs within Hamming distance ``radius``.

    For a node at distance d, the triangle inequality limits the search to edges d - radius through
    d + radius. All probes traverse the tree together, one level at a time.
    """
    first_child = 1 + offsets(np.bitwise_count(edges))
    probe = np.arange(len(probes))
    node = np.zeros(len(probes), np.int64)
    matched_probes = [probe[:0]]
    matched_nodes = [node[:0]]
    while len(probe):
        distance = np.bitwise_count(probes[probe] ^ nodes[node]).astype(np.int64)
        matched_probes.append(probe[distance <= radius])
        matched_nodes.append(node[distance <= radius])
        child_start = np.bitwise_count(
            edges[node] & _DISTANCE_MASKS.take(distance - radius - 1, mode="clip")
        )
        child_stop = np.bitwise_count(
            edges[node] & _DISTANCE_MASKS.take(distance + radius, mode="clip")
        )
        n_children = child_stop - child_start
        probe = np.repeat(probe, n_children)
        node = concat_ranges(first_child[node] + child_start, n_children)
    return np.concatenate(matched_probes), np.concatenate(matched_nodes)
