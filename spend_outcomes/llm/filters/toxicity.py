"""Score toxicity with a factorization machine over hashed terms.

The model learns pairwise interactions as well as per-term weights. Unlike a linear model, it can
therefore learn that an insult is toxic alongside the mention of a group and harmless elsewhere.
Any term can get a weight and factors, but they stay zero and are not stored until screening finds
the term significant, alone or in a pair.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spend_outcomes.llm.common.arrays import offsets, apply_text_udf, concat_ranges
from spend_outcomes.llm.common.hashing import substring_hashes, find_word_spans
from spend_outcomes.llm.filters import screening
from spend_outcomes.llm.filters.factorization import (
    FactorizationMachine,
    fit_factorization_machine,
    quantize,
    sigmoid,
)
from spend_outcomes.llm.filters.labels import sample_labelled_documents
from spend_outcomes.storage.scratch import materialize_with_metric, scratch_scope

# Word prefixes of these lengths are also terms, so unseen inflections of an insult still match.
_STEM_LETTERS = range(4, 8)

# Approximate norm of the initial factor vectors for a newly selected pair.
_FACTOR_INIT_SCALE = 0.4


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings: maximum sample size, number of factors and number of screening rounds.

    Each round adds all terms and pairs that the model fails to explain, then refits the model.
    """

    sample_rows: int = 20_000
    rank: int = 8
    rounds: int = 3
    seed: int = 42


@dataclass(frozen=True)
class ToxicityModel:
    """A factorization machine and its vocabulary of sorted term hashes."""

    terms: np.ndarray
    machine: FactorizationMachine

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability that the whole text is toxic, without a shuffle.

        Null and empty texts get the score of a text without known terms. Every row is scored,
        including duplicates. Other columns pass through, and empty input gives empty output.
        """

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(self._chances(hashed_terms(texts)).round(10))

        return docs.withColumn("score", apply_text_udf(score_batch, "double"))

    def _chances(self, terms: pa.ListArray) -> np.ndarray:
        return sigmoid(self.machine.logits(self._columns(terms)))

    def _columns(self, terms: pa.ListArray) -> pa.ListArray:
        """Map each list of terms to sorted, distinct feature indices, dropping unknown terms."""
        feature_indices = pc.index_in(terms.flatten(), pa.array(self.terms))
        stride = len(self.terms) + 1
        row_indices = np.arange(len(terms)).repeat(terms.value_lengths())[
            np.flatnonzero(feature_indices.is_valid())
        ]
        flat_indices = np.unique(
            row_indices * stride + feature_indices.drop_null().to_numpy()
        )
        row_offsets = flat_indices.searchsorted(np.arange(len(terms) + 1) * stride)
        return pa.ListArray.from_arrays(
            row_offsets, (flat_indices % stride).astype(np.int32)
        )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Train a model on the texts of at most ``sample_rows`` ids in ``labels`` (doc_id, label).

    The sample is deduplicated and stays on the executors. With no labelled texts every score is
    0.5, and with a single class all scores are biased towards that class.
    """
    with scratch_scope(docs.sparkSession):
        terms = F.array_distinct(apply_text_udf(hashed_terms, "array<long>"))
        sample, (n_rows, n_toxic) = materialize_with_metric(
            sample_labelled_documents(docs, labels, settings.sample_rows)
            .distinct()
            .select(
                F.xxhash64("text", "label").alias("row"), "label", terms.alias("terms")
            ),
            F.array(F.count("*"), F.count_if(F.col("label") == 1)),
        )
        prior = log((n_toxic + 0.5) / (n_rows - n_toxic + 0.5))
        model = ToxicityModel(
            np.empty(0, np.int64),
            FactorizationMachine(prior, np.empty(0), np.empty((0, 0))),
        )
        for round_index in range(settings.rounds if 0 < n_toxic < n_rows else 0):
            predictions = sample.withColumn("chance", _predict_probability(model))
            evidence = screening.compute_term_evidence(predictions)
            new_terms = np.setdiff1d(
                screening.select_significant_terms(evidence), model.terms
            )
            # Until a significant term has a weight, every pair containing it looks significant.
            should_screen_pairs = settings.rank and (round_index or not len(new_terms))
            pairs = (
                screening.select_significant_pairs(predictions, evidence)
                if should_screen_pairs
                else []
            )
            if not len(new_terms) and not pairs:
                break
            model = _fit_model(
                _expand_vocabulary(model, new_terms, pairs, settings), sample
            )
    return model


def hashed_terms(texts: pa.Array) -> pa.ListArray:
    """Return the 64-bit hashes of each text's lowercased words and their stems."""
    code_points, starts, stops, text_offsets = find_word_spans(texts)
    n_terms = 1 + np.searchsorted(_STEM_LETTERS, stops - starts)
    term_starts = np.repeat(starts, n_terms)
    term_stops = concat_ranges(starts + _STEM_LETTERS[0], n_terms)
    word_offsets = offsets(n_terms)
    term_stops[word_offsets[1:] - 1] = stops
    hashes = substring_hashes(code_points, term_starts, term_stops)
    # Offset whole-word hashes so they do not collide with an identically spelled stem.
    hashes[word_offsets[1:] - 1] += np.uint64(1)
    return pa.ListArray.from_arrays(word_offsets[text_offsets], hashes.view(np.int64))


def _predict_probability(model: ToxicityModel) -> Column:
    bits = screening.CHANCE_BITS

    @F.arrow_udf("double")
    def predict_udf(terms: pa.Array) -> pa.Array:
        return pa.array(
            quantize(model._chances(terms), bits).clip(2**-bits, 1 - 2**-bits)
        )

    return predict_udf("terms")


def _expand_vocabulary(
    model: ToxicityModel,
    new_terms: np.ndarray,
    pairs: Sequence[tuple[int, int, bool]],
    settings: ToxicitySettings,
) -> ToxicityModel:
    """Add new terms and initialize each pair's factors for a positive or negative interaction."""
    pair_terms = np.array([pair[:2] for pair in pairs], np.int64)
    terms = np.unique(np.hstack([model.terms, new_terms, pair_terms.ravel()]))
    previous = model.machine
    rank = settings.rank if pairs else len(previous.factors)
    existing_indices = terms.searchsorted(model.terms)
    weights = np.zeros(len(terms))
    factors = np.zeros((rank, len(terms)))
    weights[existing_indices], factors[: len(previous.factors), existing_indices] = (
        previous.weights,
        previous.factors,
    )
    rng = np.random.default_rng([settings.seed, len(terms)])
    for (term, partner), (*_, is_above_expected) in zip(
        terms.searchsorted(pair_terms), pairs
    ):
        direction = rng.normal(0, _FACTOR_INIT_SCALE / rank**0.5, rank)
        factors[:, term] += direction
        factors[:, partner] += direction if is_above_expected else -direction
    return ToxicityModel(terms, FactorizationMachine(previous.bias, weights, factors))


def _fit_model(model: ToxicityModel, sample: DataFrame) -> ToxicityModel:
    @F.arrow_udf("array<int>")
    def encode_terms_udf(terms: pa.Array) -> pa.Array:
        return model._columns(terms)

    train_df = sample.select("label", encode_terms_udf("terms").alias("columns"))
    return ToxicityModel(
        model.terms, fit_factorization_machine(train_df, model.machine)
    )
