"""Feature screening: find terms and term pairs whose labels deviate from a model's predictions.

With hundreds of words per text, the gradient of one informative pair is lost in the noise from the
others. Per-pair counts isolate that signal, so they are used to initialize the factors. The input
has a ``row`` id, a ``label``, ``chance`` (predicted probability of label 1) and distinct ``terms``.
"""

from collections.abc import Iterator
from itertools import accumulate
from math import ceil, exp, inf, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spend_outcomes.llm.filters.factorization import quantize
from spend_outcomes.operators.joins import join_lookup
from spend_outcomes.storage.scratch import materialize, materialize_with_metric

# Probabilities are quantized to multiples of 2**-12, so a float32 sum of 2**12 of them is exact.
CHANCE_BITS = 12

# The tolerated fraction of false positives among the selected terms and pairs.
_FALSE_DISCOVERY_RATE = 0.1

# Approximate number of terms per tile. A task counts the pairs between two tiles.
_TILE_TERMS = 1024

_SUM_COLUMNS = ("n_rows", "observed", "expected", "loss")
_TERM_SUMS_SCHEMA = (
    "term long, n_rows double, observed double, expected double, loss double"
)
_PAIRS_SCHEMA = "term long, partner long, surprise double, is_raised boolean"


def compute_term_evidence(predictions: DataFrame) -> DataFrame:
    """Materialize the surprisal and total row loss of each term that occurs in multiple rows."""

    @F.arrow_udf("double")
    def surprisal_udf(
        n_rows: pa.Array, observed: pa.Array, expected: pa.Array
    ) -> pa.Array:
        return pa.array(
            _compute_surprisal(
                n_rows.to_numpy(), observed.to_numpy(), expected.to_numpy()
            )
        )

    return materialize(
        predictions.mapInArrow(_compute_term_sums, _TERM_SUMS_SCHEMA)
        .groupBy("term")
        .agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS))
        .where("n_rows > 1")
        .select("term", surprisal_udf(*_SUM_COLUMNS[:3]).alias("surprise"), "loss")
    )


def select_significant_terms(evidence: DataFrame) -> np.ndarray:
    """Return all statistically significant terms, with no cap on their number.

    The surprisal threshold drops as more terms are selected (Benjamini and Hochberg, 1995).
    """
    histogram = (
        evidence.groupBy(F.floor(4 * F.least("surprise", F.lit(64))) / 4)
        .count()
        .collect()
    )
    histogram.sort(reverse=True)
    cumulative_counts = list(accumulate(count for _, count in histogram))
    valid_thresholds = (
        threshold
        for (threshold, _), n_selected in zip(histogram, cumulative_counts)
        if threshold > 0
        and cumulative_counts[-1] * exp(-threshold)
        <= max(1, _FALSE_DISCOVERY_RATE * n_selected)
    )
    return (
        evidence.where(F.col("surprise") >= min(valid_thresholds, default=inf))
        .toArrow()["term"]
        .to_numpy()
    )


def select_significant_pairs(
    predictions: DataFrame, evidence: DataFrame
) -> list[tuple[int, int, bool]]:
    """Return (term, partner, is_raised) for each term's top-scoring pair, if it is significant.

    A pair's surprisal is bounded by the total loss of the rows containing either term. This prunes
    most terms, and all of them once the model fits the labels. The remaining pairs are counted by
    matrix multiplication.
    """
    candidate_terms, n_terms = materialize_with_metric(
        evidence.where(F.col("loss") >= _pair_threshold(_TILE_TERMS)).select("term"),
        F.count("*"),
    )
    if n_terms < 2:
        return []
    threshold = _pair_threshold(max(n_terms, _TILE_TERMS))
    tile_expr = f"pmod(term, {ceil(n_terms / _TILE_TERMS)})"

    def score_pairs(tiles: pa.Table) -> pa.Table:
        return _score_tile_pairs(tiles, threshold)

    exploded_terms = predictions.select(
        "row", "label", "chance", F.explode("terms").alias("term")
    )
    term_tiles = materialize(
        join_lookup(exploded_terms, candidate_terms, ["term"], "semi")
        .groupBy("row", "label", "chance", F.expr(f"{tile_expr} AS tile"))
        .agg(F.collect_list("term").alias("terms"))
    )
    partner_tiles = term_tiles.selectExpr(
        "row", "tile AS other_tile", "terms AS partners"
    )
    best_pairs = (
        term_tiles.join(partner_tiles, "row")
        .where("tile <= other_tile")
        .groupBy("tile", "other_tile")
        .applyInArrow(score_pairs, _PAIRS_SCHEMA)
        .groupBy("term")
        .agg(F.max(F.struct("surprise", "partner", "is_raised")).alias("best"))
    )
    return sorted(
        map(
            tuple, best_pairs.select("term", "best.partner", "best.is_raised").collect()
        )
    )


def _pair_threshold(n_terms: int) -> float:
    return log(n_terms**2 / 2 / _FALSE_DISCOVERY_RATE)


def _compute_surprisal(
    n_rows: np.ndarray, observed: np.ndarray, expected: np.ndarray
) -> np.ndarray:
    """Return the negative log of the Chernoff tail bound for the observed number of positives."""
    class_counts = (observed, expected), (n_rows - observed, n_rows - expected)
    return sum(
        count * np.log(np.maximum(count, 1) / expected_count)
        for count, expected_count in class_counts
    )


def _compute_term_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        labels = batch["label"].to_numpy()
        probs = batch["chance"].to_numpy()
        losses = quantize(-np.log(np.where(labels, probs, 1 - probs)))
        terms, sizes = (
            batch["terms"].flatten().dictionary_encode(),
            batch["terms"].value_lengths(),
        )
        row_stats = np.ones(len(batch)), labels, probs, losses
        sums = (
            np.bincount(terms.indices, stat.repeat(sizes)).astype(float)
            for stat in row_stats
        )
        yield pa.record_batch([terms.dictionary, *sums], ["term", *_SUM_COLUMNS])


def _score_tile_pairs(tiles: pa.Table, threshold: float) -> pa.Table:
    """Score all term pairs across two tiles and keep each term's best if it meets ``threshold``."""
    term_columns = tiles["terms"], tiles["partners"]
    terms, partners = (
        pc.list_flatten(column).unique().sort() for column in term_columns
    )
    sums = np.zeros((3, len(terms), len(partners)))
    for batch in tiles.to_batches(2**CHANCE_BITS):
        left = _build_presence_matrix(batch["terms"], terms)
        right = _build_presence_matrix(batch["partners"], partners)
        is_positive = batch["label"].to_numpy() == 1
        probs = np.float32(batch["chance"])
        sums += (
            left.T @ right,
            left[is_positive].T @ right[is_positive],
            left.T * probs @ right,
        )
    terms = terms.to_numpy()
    partners = partners.to_numpy()
    is_pair = (sums[0] > 1) & (terms[:, None] != partners)
    surprisal = np.zeros(sums.shape[1:])
    surprisal[is_pair] = _compute_surprisal(*sums[:, is_pair])
    is_above_expected = sums[1] > sums[2]

    def select_best_pairs(
        row_terms: np.ndarray,
        col_terms: np.ndarray,
        scores: np.ndarray,
        above_expected: np.ndarray,
    ):
        significant_rows = np.flatnonzero(scores.max(axis=1) >= threshold)
        best_indices = significant_rows, scores[significant_rows].argmax(axis=1)
        columns = [
            row_terms[significant_rows],
            col_terms[best_indices[1]],
            scores[best_indices],
            above_expected[best_indices],
        ]
        return pa.table(columns, ["term", "partner", "surprise", "is_raised"])

    forward_pairs = select_best_pairs(terms, partners, surprisal, is_above_expected)
    return pa.concat_tables(
        [
            forward_pairs,
            select_best_pairs(partners, terms, surprisal.T, is_above_expected.T),
        ]
    )


def _build_presence_matrix(term_lists: pa.ListArray, terms: pa.Array) -> np.ndarray:
    matrix = np.zeros((len(term_lists), len(terms)), np.float32)
    row_indices = np.arange(len(term_lists)).repeat(term_lists.value_lengths())
    matrix[row_indices, pc.index_in(term_lists.flatten(), terms)] = 1
    return matrix
