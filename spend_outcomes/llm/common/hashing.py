"""Vectorized 64-bit hashes of substrings and words."""

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spend_outcomes.llm.common.arrays import classify_code_points, to_code_points

# Must be odd to be invertible modulo 2**64.
_BASE = 0x9E3779B97F4A7C15


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer so that every input bit affects all output bits."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def substring_hashes(
    symbols: np.ndarray, starts: np.ndarray | slice, stops: np.ndarray | slice
) -> np.ndarray:
    """Hash ``symbols[start:stop]`` for every start and stop, in constant time per substring."""
    prefix_sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(_powers(_BASE, len(symbols)) * symbols, out=prefix_sums[1:])
    inverse_powers = _powers(pow(_BASE, -1, 2**64), len(symbols) + 1)
    return mix64((prefix_sums[stops] - prefix_sums[starts]) * inverse_powers[starts])


def find_word_spans(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return lowercased code points, word starts, word stops and each text's word offset.

    A word is a run of letters, marks and digits, so case, punctuation and spacing are ignored.
    """
    code_points, bounds = to_code_points(
        pc.binary_join_element_wise(pc.utf8_lower(texts), "", " ")
    )
    edges = np.flatnonzero(
        np.diff(
            classify_code_points(code_points, _is_word_char).view(bool), prepend=False
        )
    )
    return code_points, edges[0::2], edges[1::2], np.searchsorted(edges[0::2], bounds)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of all word hashes and the offset of each text within it."""
    code_points, starts, stops, bounds = find_word_spans(texts)
    return substring_hashes(code_points, starts, stops), bounds


def _is_word_char(character: str) -> bool:
    return unicodedata.category(character)[0] in "LMN"


def _powers(base: int, count: int) -> np.ndarray:
    """Return the first ``count`` powers of ``base`` modulo 2**64, starting with 1."""
    powers = np.ones(count, np.uint64)
    n_computed = 1
    while n_computed < count:
        chunk = powers[n_computed : 2 * n_computed]
        np.multiply(
            powers[: len(chunk)], np.uint64(pow(base, n_computed, 2**64)), out=chunk
        )
        n_computed *= 2
    return powers
