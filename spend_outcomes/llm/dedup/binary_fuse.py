"""Static membership filters for 64-bit keys (Graf and Lemire, "Binary fuse filters", 2022).

Each key maps to one slot in each of three consecutive segments, and the slots are filled so that
those three XOR to its fingerprint. There are no false negatives; the false positive rate is 1 in
65,536.
"""

from __future__ import annotations

from itertools import count
from math import ceil, log
from typing import NamedTuple

import numpy as np

from spend_outcomes.llm.common.hashing import mix64

SLOT_TYPE = np.dtype("<u2")

_ARITY = 3
_MAX_SEGMENT_BITS = 18


class FuseFilter(NamedTuple):
    """A binary fuse filter: the hash seed, log2 of the segment size, and the slot array."""

    seed: int
    segment_bits: int
    slots: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> FuseFilter:
        """Build a filter from ``keys``, retrying with new seeds until every key can be peeled."""
        keys = np.unique(keys)
        size = max(len(keys), 2)
        # Sizing from the paper for arity 3; small sets need more slots per key.
        segment_bits = min(int(log(size, 3.33) + 2.25), _MAX_SEGMENT_BITS)
        capacity = size * max(1.125, 0.875 + 0.25 * log(1e6, size))
        n_segments = max(ceil(capacity / 2**segment_bits), _ARITY)
        for seed in count():
            fuse = cls(
                seed,
                segment_bits,
                np.zeros(n_segments + seed << segment_bits, SLOT_TYPE),
            )
            slot_ids, fingerprints = fuse._locate(keys)
            layers = _peel(slot_ids, len(fuse.slots))
            if sum(len(peeled) for peeled, _ in layers) == len(keys):
                for peeled, free_slots in reversed(layers):
                    fuse.slots[free_slots] = fingerprints[peeled] ^ fuse._combined(
                        slot_ids[peeled]
                    )
                return fuse

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the keys that may be in the filter."""
        slot_ids, fingerprints = self._locate(keys)
        return self._combined(slot_ids) == fingerprints

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the three slot indices and the fingerprint of each key."""
        hashes = mix64(mix64(keys.view(np.uint64)) + np.uint64(self.seed + 1))
        n_starts = (len(self.slots) >> self.segment_bits) - (_ARITY - 1)
        steps = np.arange(_ARITY, dtype=np.uint64)
        segments = ((hashes >> 32) * np.uint64(n_starts) >> 32)[:, None] + steps
        offsets = mix64(hashes)[:, None] >> steps * _MAX_SEGMENT_BITS & (
            2**self.segment_bits - 1
        )
        return (segments << self.segment_bits | offsets).astype(np.intp), hashes.astype(
            SLOT_TYPE
        )

    def _combined(self, slot_ids: np.ndarray) -> np.ndarray:
        return np.bitwise_xor.reduce(self.slots[slot_ids], axis=1)


def _peel(slot_ids: np.ndarray, n_slots: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Repeatedly remove keys in singleton slots; return the key and slot indices of each layer."""
    key_counts = np.bincount(slot_ids.ravel(), minlength=n_slots)
    # When a slot has one key left, the sum of its key indices is that key's index.
    key_index_sums = np.zeros(n_slots, np.int64)
    np.add.at(key_index_sums, slot_ids.ravel(), np.arange(len(slot_ids)).repeat(_ARITY))
    layers = []
    singletons = np.flatnonzero(key_counts == 1)
    while len(singletons):
        peeled, first_indices = np.unique(key_index_sums[singletons], return_index=True)
        layers.append((peeled, singletons[first_indices]))
        affected_slots = slot_ids[peeled].ravel()
        np.subtract.at(key_counts, affected_slots, 1)
        np.subtract.at(key_index_sums, affected_slots, peeled.repeat(_ARITY))
        singletons = affected_slots[key_counts[affected_slots] == 1]
    return layers
