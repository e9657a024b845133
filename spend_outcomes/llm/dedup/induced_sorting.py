"""The suffix array of one shard by induced sorting, and its permuted common prefixes.

The sorting is SA-IS (Nong, Zhang and Chan, 2009). The prefixes follow Kärkkäinen, Manzini and
Puglisi (2009). A text is an array of integers that ends with its only 0.
"""

import numpy as np

from spend_outcomes.llm.common.arrays import offsets, concat_ranges


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the starts of all suffixes in ascending order, in linear time."""
    if len(text) == 1:
        return np.zeros(1, np.int64)
    is_smaller = _classify_suffixes(text)
    is_leftmost = np.append(False, is_smaller[1:] & ~is_smaller[:-1])
    leftmost = np.flatnonzero(is_leftmost)

    # Inducing from the leftmost-smaller suffixes in any order sorts the substrings between them.
    rough = _induced_sort(text, is_smaller, leftmost)
    ordered = rough[is_leftmost[rough]]
    reduced = _rank_lms_substrings(text, leftmost, ordered)
    if reduced.max() + 1 < len(reduced):
        ordered = leftmost[build_suffix_array(reduced)]
    return _induced_sort(text, is_smaller, ordered)


def compute_permuted_lcp(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return, in text order, how much each suffix shares with the one before it in ``order``.

    Where both are preceded by the same symbol, that is one less than at the previous position. Only
    the other pairs are compared, in strides that double.
    """
    before = np.empty_like(order)
    before[order] = np.roll(order, 1)
    position = np.arange(len(text))
    match_end = position.copy()
    matching = np.flatnonzero(text[position - 1] != text[before - 1])
    stride = 1
    while len(matching):
        own = match_end[matching, None] + np.arange(stride)
        other = own + (before[matching] - matching)[:, None]
        differs = text.take(own, mode="clip") != text.take(other, mode="clip")
        ends = differs.any(axis=1)
        match_end[matching] += np.where(ends, differs.argmax(axis=1), stride)
        matching, stride = matching[~ends], 2 * stride
    return np.maximum.accumulate(match_end) - position


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Tell which suffixes are smaller than the next: their next different symbol is larger."""
    run_ends = np.flatnonzero(np.append(text[:-1] != text[1:], True))
    rises = np.append(text[run_ends[:-1]] < text[run_ends[1:]], True)
    return np.repeat(rises, np.diff(run_ends, prepend=-1))


def _induced_sort(
    text: np.ndarray, is_smaller: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    """Put the seeds at the ends of their buckets, and let each placed suffix place its predecessor.

    Larger suffixes fill the buckets from the front in one pass, and smaller ones from the back in a
    second. Memory views read and write the arrays in place, so a pass sees what it has just placed.
    """
    buckets = offsets(np.bincount(text))
    order = np.zeros(len(text), np.int32)
    slots = memoryview(order)

    free = (buckets[1:] - 1).tolist()
    for start, symbol in zip(seeds[::-1].tolist(), text[seeds[::-1]].tolist()):
        slots[free[symbol]] = start
        free[symbol] -= 1

    forwards = (1, buckets[:-1], ~is_smaller)
    backwards = (-1, buckets[1:] - 1, is_smaller)
    for step, ends, is_induced in (forwards, backwards):
        # The closing 0 precedes nothing, so it can stand for "nothing to induce".
        preceding = memoryview(np.roll(text * is_induced, 1))
        free = ends.tolist()
        for start in slots[::step]:
            if symbol := preceding[start]:
                slots[free[symbol]] = start - 1
                free[symbol] += step
    return order.astype(np.int64)


def _rank_lms_substrings(
    text: np.ndarray, leftmost: np.ndarray, ordered: np.ndarray
) -> np.ndarray:
    """Rank the substrings from each leftmost-smaller position to the next, in text order."""
    per_position = np.zeros(len(text), np.int64)
    per_position[leftmost] = np.diff(leftmost, append=len(text) - 1) + 1
    lengths = per_position[ordered]
    is_new = np.append(False, lengths[1:] != lengths[:-1])
    alike = np.flatnonzero(~is_new)[1:]
    own, previous = (
        text[concat_ranges(ordered[rank], lengths[alike])]
        for rank in (alike, alike - 1)
    )
    is_new[np.repeat(alike, lengths[alike])[own != previous]] = True
    per_position[ordered] = np.cumsum(is_new)
    return per_position[leftmost].astype(np.int32)
