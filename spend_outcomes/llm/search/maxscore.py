"""MaxScore (Turtle and Flood, 1995) within one shard, with upper bounds tightened by term pairs.

Terms are sorted by ascending weight. Leading terms whose combined upper bound is below the
threshold are non-essential. Only documents that contain an essential term are candidates, and
non-essential posting lists are probed only for candidates that can still reach the threshold.
"""

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from spend_outcomes.llm.search.postings import (
    DOC_NUMBER_DTYPE,
    Intersection,
    Postings,
    Shard,
    pair_key,
)

# Number of documents processed between threshold updates.
_WINDOW_DOCS = 8192


class Hits(NamedTuple):
    """A shard's top documents in rank order, and the number of postings read or probed."""

    ids: np.ndarray
    scores: np.ndarray
    n_visited: int


def top_k_documents(
    shard: Shard, terms: Sequence[str], k: int, min_score: int = 0
) -> Hits:
    """Return the top ``k`` documents with a positive score of at least ``min_score``.

    ``terms`` are the query terms in ascending weight order. Ties are broken by id. If ``min_score``
    is 0, the initial threshold is derived from the pair intersections.
    """
    matched_terms = [term for term in terms if term in shard.terms]
    posting_lists = [shard.terms[term] for term in matched_terms]
    pairs = [shard.pairs.get(pair_key(*pair)) for pair in pairwise(matched_terms)]
    bounds = prefix_upper_bounds(posting_lists, pairs)
    threshold = max(min_score or _min_score_from_pairs(posting_lists, pairs, k), 1)
    ids = np.empty(0, np.int64)
    scores = np.empty(0, np.int64)
    n_visited = 0
    for start in range(0, len(shard.ids), _WINDOW_DOCS):
        if bounds[-1] < threshold:
            break
        docs, window_scores, window_visited = _search_window(
            posting_lists, bounds, threshold, start
        )
        ids = np.append(ids, shard.ids[docs])
        scores = np.append(scores, window_scores)
        top_k = np.lexsort((ids, -scores))[:k]
        ids = ids[top_k]
        scores = scores[top_k]
        n_visited = n_visited + window_visited
        threshold = scores[-1] if len(scores) == k else threshold
    return Hits(ids, scores, n_visited)


def prefix_upper_bounds(
    posting_lists: Sequence[Postings], pairs: Sequence[Intersection | None]
) -> np.ndarray:
    """Return upper bounds on a document's score from the first 0, 1, 2, ... posting lists.

    ``pairs`` holds the intersections of adjacent lists, where available. A document is either in
    the intersection or contains at most one of the two terms. Each bound is the minimum over all
    ways to cover the prefix with single terms and pairs.
    """
    bounds = [0, *(postings.maximum for postings in posting_lists[:1])]
    for (previous, current), pair in zip(pairwise(posting_lists), pairs):
        bound = bounds[-1] + current.maximum
        if pair is not None:
            bound = min(
                bound, bounds[-2] + max(pair.maximum, previous.maximum, current.maximum)
            )
        bounds.append(bound)
    return np.array(bounds)


def _min_score_from_pairs(
    posting_lists: Sequence[Postings], pairs: Sequence[Intersection | None], k: int
) -> int:
    """Return a lower bound on the k-th best score, using documents in the highest-weight pairs."""
    docs = np.empty(0, DOC_NUMBER_DTYPE)
    for pair in filter(None, reversed(pairs)):
        docs = np.union1d(docs, pair.docs[: 4 * k])
        if len(docs) >= 4 * k:
            break
    if len(docs) < k:
        return 0
    return np.sort(sum(postings.impacts_of(docs) for postings in posting_lists))[-k]


def _search_window(
    posting_lists: Sequence[Postings], bounds: np.ndarray, threshold: int, start: int
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return (documents, scores, postings visited) for a window's hits that reach the threshold."""
    n_nonessential = bounds.searchsorted(threshold) - 1
    first_doc = DOC_NUMBER_DTYPE.type(start)
    last_doc = DOC_NUMBER_DTYPE.type(start + _WINDOW_DOCS - 1)
    partial_scores = np.zeros(_WINDOW_DOCS, np.int64)
    n_visited = 0
    for term_docs, impacts, _ in posting_lists[n_nonessential:]:
        window = slice(
            term_docs.searchsorted(first_doc), term_docs.searchsorted(last_doc, "right")
        )
        partial_scores[term_docs[window] - first_doc] += impacts[window]
        n_visited += window.stop - window.start
    candidates = np.flatnonzero(partial_scores >= threshold - bounds[n_nonessential])
    docs = candidates.astype(DOC_NUMBER_DTYPE) + first_doc
    scores = partial_scores[candidates]
    for i in reversed(range(n_nonessential)):
        if not len(docs):
            break
        n_visited += len(docs)
        scores += posting_lists[i].impacts_of(docs)
        is_competitive = scores >= threshold - bounds[i]
        docs = docs[is_competitive]
        scores = scores[is_competitive]
    return docs, scores, n_visited
