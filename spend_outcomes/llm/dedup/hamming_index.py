"""Multi-index hashing to find all fingerprints within a Hamming radius (Norouzi et al., 2012).

Fingerprints that differ in at most r bits differ in at most r // 4 bits of one of their four 16-bit
blocks. Each is indexed under all such variants of its blocks, so a search takes four exact lookups.
"""

from typing import NamedTuple

import numpy as np

from spend_outcomes.llm.common.arrays import offsets, concat_ranges

_BLOCKS = 4
_BLOCK_VALUES = 1 << 16


class HammingIndex(NamedTuple):
    """Inverted index from block values to fingerprint indices.

    For each block, ``entries[bounds[value]:bounds[value + 1]]`` is the posting list of ``value``.
    """

    fingerprints: np.ndarray
    radius: int
    is_used: np.ndarray
    bounds: np.ndarray
    entries: np.ndarray

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and fingerprint indices of pairs within the radius; pairs may repeat."""
        pairs = []
        for block, values in enumerate(_blocks(queries)):
            query_idx = np.flatnonzero(self.is_used[block].take(values))
            keys = values[query_idx].astype(np.int64)
            starts = self.bounds[block][keys]
            counts = self.bounds[block][keys + 1] - starts
            query_idx = np.repeat(query_idx, counts)
            candidate_idx = self.entries[block][concat_ranges(starts, counts)]
            within_radius = (
                np.bitwise_count(queries[query_idx] ^ self.fingerprints[candidate_idx])
                <= self.radius
            )
            pairs.append((query_idx[within_radius], candidate_idx[within_radius]))
        return tuple(map(np.concatenate, zip(*pairs)))


def build_index(fingerprints: np.ndarray, radius: int) -> HammingIndex:
    """Index unsigned 64-bit fingerprints for searches within ``radius`` bits."""
    masks = _bit_flip_masks(radius)
    variants = [(values[:, None] ^ masks).ravel() for values in _blocks(fingerprints)]
    counts = np.array([np.bincount(keys, minlength=_BLOCK_VALUES) for keys in variants])
    bounds = np.array([offsets(sizes) for sizes in counts], np.int32)
    entries = np.array(
        [np.argsort(keys, stable=True) // len(masks) for keys in variants], np.int32
    )
    return HammingIndex(fingerprints, radius, counts > 0, bounds, entries)


def bytes_per_fingerprint(radius: int) -> int:
    """Return the number of bytes that each fingerprint adds to an index."""
    return 8 + 4 * _BLOCKS * len(_bit_flip_masks(radius))


def _bit_flip_masks(radius: int) -> np.ndarray:
    values = np.arange(_BLOCK_VALUES, dtype=np.uint16)
    return values[np.bitwise_count(values) <= radius // _BLOCKS]


def _blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, _BLOCKS).T
