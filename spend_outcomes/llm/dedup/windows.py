"""Word shingle hashing, with sliding-window SimHash and cosine similarity."""

from collections.abc import Collection

import numpy as np

from spend_outcomes.llm.common.hashing import substring_hashes

_WINDOW_BATCH_SIZE = 2048


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash every complete shingle of ``width`` consecutive words."""
    n_shingles = max(len(words) - width + 1, 0)
    return substring_hashes(words, slice(n_shingles), slice(width, width + n_shingles))


def window_fingerprints(
    hashes: np.ndarray, sizes: Collection[int]
) -> dict[int, np.ndarray]:
    """Return the SimHash of every complete sliding window over ``hashes``, keyed by window size.

    A window's per-bit counts are the difference of two prefix sums, which are shared by all sizes.
    """
    fingerprints = {
        size: np.empty(max(len(hashes) - size + 1, 0), np.uint64) for size in sizes
    }
    counter_dtype = np.min_scalar_type(max(sizes))
    for start in range(0, len(hashes), _WINDOW_BATCH_SIZE):
        batch = hashes[start : start + _WINDOW_BATCH_SIZE + max(sizes) - 1]
        bits = (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .astype(counter_dtype, copy=False)
        )
        # Several counters are packed into each uint64. Their carries cancel out on subtraction.
        prefix_sums = np.zeros((len(batch) + 1, 64), counter_dtype).view(np.uint64)
        np.cumsum(bits.view(np.uint64), axis=0, out=prefix_sums[1:])
        for size, size_fingerprints in fingerprints.items():
            out = size_fingerprints[start : start + _WINDOW_BATCH_SIZE]
            bit_counts = (
                prefix_sums[size : size + len(out)] - prefix_sums[: len(out)]
            ).view(counter_dtype)
            out[:] = np.packbits(bit_counts > size // 2, bitorder="little").view(
                np.uint64
            )
    return fingerprints


def window_cosines(
    shingles: np.ndarray, query: np.ndarray, weights: np.ndarray, default_weight: float
) -> np.ndarray:
    """Return the cosine similarity between ``query`` and each sliding window of the same length.

    The vectors are weighted shingle counts. ``weights`` is aligned with the query's shingles, and
    all other shingles use ``default_weight``. Adding or removing a shingle with c other occurrences
    in the window changes its squared count by 2c + 1, so the window norms can be computed from
    cumulative sums, as can the dot products with the query.
    """
    size = len(query)
    vocabulary, codes = np.unique(
        np.concatenate([query, shingles]), return_inverse=True
    )
    query_codes, codes = codes[:size], codes[size:]
    squared_weights = np.full(len(vocabulary), default_weight**2)
    squared_weights[query_codes] = weights**2
    dot_terms = squared_weights * np.bincount(query_codes, minlength=len(vocabulary))

    sort_keys = codes * (len(codes) + size) + np.arange(len(codes))
    lower, rank, upper = np.searchsorted(
        np.sort(sort_keys), sort_keys + [[1 - size], [0], [size]]
    )
    entry_deltas, exit_deltas = (
        squared_weights[codes] * (2 * c + 1) for c in (rank - lower, upper - rank - 1)
    )

    def rolling_sum(added: np.ndarray, removed: np.ndarray) -> np.ndarray:
        return np.cumsum(added - np.concatenate([np.zeros(size), removed[:-size]]))[
            size - 1 :
        ]

    dot_products = rolling_sum(dot_terms[codes], dot_terms[codes])
    return (
        dot_products
        / np.sqrt(dot_terms[query_codes].sum() * rolling_sum(entry_deltas, exit_deltas))
    ).round(9)
