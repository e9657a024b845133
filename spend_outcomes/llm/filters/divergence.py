"""Filter out documents whose character or common-word distribution diverges from their language's.

Reference distributions are learned from a trusted corpus if given, and otherwise from the input
documents classified as prose. The first scan finds each language's common words. The second
materializes per-document histograms, which are then averaged per language and smoothed towards a
generic prose prior.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spend_outcomes.llm.common.arrays import sanitize_text, iter_slices
from spend_outcomes.llm.common.documents import (
    document_key,
    doc_id_from_key,
    bind_once,
    temp_column_name,
)
from spend_outcomes.llm.common.sieve import might_contain_document
from spend_outcomes.llm.common.words import split_words
from spend_outcomes.llm.filters import prose
from spend_outcomes.llm.filters.text_profile import (
    PROFILE_TYPE,
    WordLists,
    profile_texts,
)
from spend_outcomes.operators.counting import union_all
from spend_outcomes.operators.joins import join_lookup
from spend_outcomes.storage.scratch import materialize, materialize_with_metric

_HISTOGRAMS = ("characters", "common_words")
_WORD_COUNTS_SCHEMA = "lang string, word string, n_docs long, n_uses long"

# Word counts are pre-aggregated in Python over text chunks of this size.
_COUNTED_BYTES = 4 << 20

# Fixed-point scale for proportions. Summing integers makes the result independent of row order.
_UNIT = 1 << 20

# A text contributes to another label's reference only if that label's common words make up at least
# this percentage of it. Otherwise incidental matches in low-quality text from a high-resource
# language would dominate the reference of a low-resource one.
_ADOPTED_PERCENT = 10

# Weight of the generic prose prior in each reference, as a pseudo-count of texts.
_PRIOR_TEXTS = 2

# Expected common-word coverage of a natural language, as multiples of the Zipf's law prediction.
_COVERAGE = (1 / 6, 2.5)


@dataclass(frozen=True)
class DivergenceThreshold:
    """Maximum allowed distance between a histogram and its reference.

    Histograms with fewer than ``min_count`` observations are skipped. Short texts have more
    sampling noise, so the limit for n observations is sqrt(max_distance**2 + slack / n).
    """

    max_distance: float
    slack: float
    min_count: int

    def is_exceeded(self, distance: Column, count: Column) -> Column:
        """Check if ``distance`` exceeds the limit for ``count`` observations; false if null."""
        limit = F.sqrt(self.max_distance**2 + F.try_divide(F.lit(self.slack), count))
        return F.coalesce((count >= self.min_count) & (distance > limit), F.lit(False))


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality rules.

    Every ``lang`` label whose texts are prose, including null, gets its own common words and
    reference regardless of row count. About ``languages_per_scan`` languages are broadcast at a
    time; additional languages require extra scans but do not change the results.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    characters: DivergenceThreshold = DivergenceThreshold(
        max_distance=0.15, slack=20, min_count=100
    )
    common_words: DivergenceThreshold = DivergenceThreshold(
        max_distance=0.22, slack=3, min_count=30
    )
    words_per_language: int = 10
    languages_per_scan: int = 10_000


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    trusted: DataFrame | None = None,
) -> DataFrame:
    """Return counts, distances and a verdict for each (doc_id, text) row; ``lang`` is optional.

    Words are split on ASCII whitespace. The counts are ``n_words``, ``word_chars``, ``n_symbols``
    (any of ``#*$%&|<>``), ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and
    ``n_repeat_words`` (words in a 5-gram that repeats within the text). ``base_failed`` is set if
    there are too few words or too many repeated words. Otherwise a document is ``kept`` unless the
    Jensen-Shannon ``characters_distance`` or ``common_words_distance`` exceeds its threshold.

    Common words are counted per ``lang``, or over all texts if that column is missing. A label
    whose texts are not prose gets no reference regardless of row count, and each text is compared
    with its best-matching ``language``. If ``trusted`` is given, references are built from all of
    its texts and no others. Null and empty texts have zero counts and fail. The common-word
    distance is null if the text has no words, there is no word list, or the script does not use
    spaces. Duplicate rows get identical results, other columns are ignored, and empty input
    produces empty output.
    """
    return _compute_verdicts(docs, rules, trusted).select(
        "doc",
        doc_id_from_key(F.col("doc")).alias("doc_id"),
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        _fails_base_rules(rules).alias("base_failed"),
        "kept",
        "language",
        *(f"{name}_distance" for name in _HISTOGRAMS),
    )


def keep_good_documents(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    trusted: DataFrame | None = None,
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with all columns; few rows are shuffled."""
    rejected = materialize(
        _compute_verdicts(docs, rules, trusted).where("NOT kept").select("doc", "lang")
    )
    key_col = temp_column_name()
    maybe_rejected = might_contain_document(rejected)
    rejected_keys = rejected.select(F.struct("doc", "lang").alias(key_col))
    false_positives = docs.where(maybe_rejected).join(
        rejected_keys, F.struct(*_verdict_key(docs)) == F.col(key_col), "anti"
    )
    return docs.where(~maybe_rejected).union(false_positives)


def jensen_shannon(counts: Column, other_counts: Column) -> Column:
    """Return the Jensen-Shannon distance in [0, 1]; null if either histogram is null or all zero."""

    def normalize(histogram: Column) -> Column:
        return bind_once(
            _array_sum(histogram),
            lambda n: F.transform(histogram, lambda c: F.try_divide(c, n)),
        )

    def kl_term(p: Column, q: Column) -> Column:
        return F.when(p == 0, 0.0).otherwise(p * F.log2(2 * p / (p + q)))

    terms = F.zip_with(
        normalize(counts),
        normalize(other_counts),
        lambda p, q: kl_term(p, q) + kl_term(q, p),
    )
    return F.sqrt(F.abs(_array_sum(terms)) / 2)


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def _language_label(docs: DataFrame) -> Column:
    label = F.col("lang") if "lang" in map(str.lower, docs.columns) else F.lit(None)
    return F.make_valid_utf8(label.cast("string")).alias("lang")


def _verdict_key(docs: DataFrame) -> tuple[Column, Column]:
    """Return the document key and language label, which together determine a row's verdict."""
    return document_key().alias("doc"), _language_label(docs)


def _reference_key() -> Column:
    """Return a null-safe join key built from a text's script and language."""
    return F.concat_ws("=", "script", "language").alias("reference")


def _compute_verdicts(
    docs: DataFrame, rules: QualityRules, trusted: DataFrame | None
) -> DataFrame:
    """Return every row's profile with its distances and verdict."""
    is_trusted = trusted is not None
    language_blocks = _build_language_blocks(
        trusted if is_trusted else docs, rules, is_trusted
    )
    profiles = _materialize_profiles(docs, language_blocks)
    examples = (
        _materialize_profiles(trusted, language_blocks)
        if is_trusted
        else profiles.where("is_prose")
    )
    references = materialize(_build_reference_histograms(examples, rules))
    characters_diverge, words_diverge = (
        getattr(rules, name).is_exceeded(
            F.col(f"{name}_distance"), _array_sum(F.col(name))
        )
        for name in _HISTOGRAMS
    )
    return (
        join_lookup(
            profiles.select("*", _reference_key()), references, ["reference"], "left"
        )
        .withColumns(_histogram_distances(rules))
        .withColumn(
            "kept", ~(_fails_base_rules(rules) | characters_diverge | words_diverge)
        )
    )


def _build_language_blocks(
    docs: DataFrame, rules: QualityRules, is_trusted: bool
) -> list[DataFrame]:
    """Materialize each language's common words and return them in broadcast-sized blocks."""
    common_words = _find_common_words(docs, rules, is_trusted)
    languages, n_languages = materialize_with_metric(common_words, F.count("*"))
    n_blocks = ceil(n_languages / rules.languages_per_scan)
    block_id = F.pmod(F.xxhash64("lang"), F.lit(n_blocks))
    return [languages.where(block_id == i) for i in range(n_blocks)]


def _build_profile_column(docs: DataFrame, languages: list[tuple]) -> Column:
    """Broadcast the (lang, n_docs, words) rows and return a column that profiles each text.

    Languages are sorted by descending document count, with the null label last.
    """
    sorted_languages = sorted(
        map(tuple, languages), key=lambda row: (row[0] is None, -row[1], row[0])
    )
    broadcast_languages = docs.sparkSession.sparkContext.broadcast(sorted_languages)

    @F.arrow_udf(PROFILE_TYPE)
    def profile(texts: pa.Array, labels: pa.Array) -> pa.Array:
        word_lists = WordLists(broadcast_languages.value)
        return pa.concat_arrays(
            [
                profile_texts(texts[rows], labels[rows], word_lists)
                for rows in iter_slices(texts)
            ]
        )

    return profile(sanitize_text(), _language_label(docs))


def _materialize_profiles(
    docs: DataFrame, language_blocks: list[DataFrame]
) -> DataFrame:
    """Materialize each row's profile for its best-matching language across all blocks."""

    def scan(block: list[tuple]) -> DataFrame:
        profiles = docs.select(
            *_verdict_key(docs), _build_profile_column(docs, block).alias("profile")
        )
        return materialize(profiles.select("doc", "lang", "profile.*"))

    blocks = filter(None, (block.collect() for block in language_blocks))
    block_profiles = list(map(scan, blocks)) or [scan([(None, 0, [])])]
    if len(block_profiles) == 1:
        return block_profiles[0]
    fields = block_profiles[0].drop("doc", "lang").columns
    match_score = "n_common * language_docs / (language_docs + 1)"
    sort_key = F.expr(
        f"(-{match_score}, NOT is_own_label, language IS NULL, -language_docs, language)"
    )
    return materialize(
        union_all(block_profiles)
        .groupBy("doc", "lang")
        .agg(
            F.min_by(F.struct(*fields), sort_key).alias("best"),
            F.expr(f"count(*) div {len(block_profiles)} AS copies"),
        )
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
        .select("doc", "lang", "best.*")
    )


def _fails_base_rules(rules: QualityRules) -> Column:
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    return (F.col("n_words") < rules.min_words) | is_repetitive


def _zipf_shares(rules: QualityRules) -> list[float]:
    return [
        prose.COMMONEST_WORD_SHARE / (rank + 1)
        for rank in range(rules.words_per_language)
    ]


def _histogram_distances(rules: QualityRules) -> dict[str, Column]:
    """Return each histogram's distance from its reference, which is smoothed with a prose prior."""
    word_prior = F.slice(F.lit(_zipf_shares(rules)), 1, F.size("common_words") - 1)
    char_priors = F.array(*(F.lit(list(shares)) for shares in prose.USUAL_CHARACTERS))
    has_word_list = (F.size("common_words") > 1) & (F.col("script") != prose.UNSPACED)

    def compute_distance(name: str, prior: Column) -> Column:
        def smooth(sqrt_sum: Column, prior_prob: Column) -> Column:
            return F.pow(
                F.zeroifnull(sqrt_sum) / _UNIT + _PRIOR_TEXTS * F.sqrt(prior_prob), 2
            )

        reference = F.zip_with(F.coalesce(f"{name}_roots", F.array()), prior, smooth)
        return bind_once(
            reference, lambda expected: jensen_shannon(F.col(name), expected)
        )

    word_distance = compute_distance(
        "common_words", F.array_append(word_prior, 1 - _array_sum(word_prior))
    )
    return {
        "characters_distance": compute_distance(
            "characters", char_priors[F.col("script")]
        ),
        "common_words_distance": F.when(has_word_list, word_distance),
    }


def _find_common_words(
    docs: DataFrame, rules: QualityRules, is_trusted: bool
) -> DataFrame:
    """Return (lang, n_docs, words) with each language's top words by document frequency.

    Ties are common when there are few documents, and are broken by total term frequency. Unless
    the corpus is trusted, a label counts as a language only if its word frequencies decay roughly
    according to Zipf's law.
    """
    labelled = docs.select(_language_label(docs), sanitize_text().alias("text"))
    frequency_window = Window.partitionBy("lang").orderBy(
        F.desc("n_docs"), F.desc("n_uses"), "word"
    )
    term_freq = F.when(F.col("word").isNotNull(), F.col("n_uses"))
    coverage = F.sum(term_freq) / F.max("n_uses") / sum(_zipf_shares(rules))
    return (
        labelled.mapInArrow(
            partial(_count_words, is_trusted=is_trusted), _WORD_COUNTS_SCHEMA
        )
        .groupBy("lang", "word")
        .agg(F.sum("n_docs").alias("n_docs"), F.sum("n_uses").alias("n_uses"))
        .where("word IS DISTINCT FROM ''")
        .withColumn("rank", F.row_number().over(frequency_window))
        .where(F.col("rank") <= 1 + rules.words_per_language)
        .groupBy("lang")
        .agg(
            F.max("n_docs").alias("n_docs"),
            F.sort_array(F.collect_list(F.struct("rank", "word")))["word"].alias(
                "words"
            ),
            (
                coverage.between(*_COVERAGE)
                & (F.max(term_freq) >= 2 * F.min(term_freq))
            ).alias("falls_off"),
        )
        .where(F.col("falls_off") | is_trusted)
        .select("lang", "n_docs", F.array_compact("words").alias("words"))
    )


def _count_words(
    batches: Iterator[pa.RecordBatch], is_trusted: bool
) -> Iterator[pa.RecordBatch]:
    """Yield document and term frequencies for each label's examples; a null word holds totals."""
    for batch in batches:
        for rows in iter_slices(batch["text"], _COUNTED_BYTES):
            words = split_words(batch["text"][rows]).folded()
            characters = prose.Characters.of(batch["text"][rows])
            is_example = is_trusted or prose.is_prose(characters, words)
            is_counted = (is_example & (characters.script != prose.UNSPACED))[words.row]
            row_ids = words.row[is_counted]
            word_codes = words.code[is_counted]
            if len(row_ids):
                labels = batch["lang"][rows].dictionary_encode(null_encoding="encode")
                yield _build_word_count_batch(
                    labels, row_ids, word_codes, words.distinct
                )
                yield _build_word_count_batch(
                    labels, row_ids, np.zeros_like(word_codes), pa.nulls(1, pa.string())
                )


def _build_word_count_batch(
    labels: pa.DictionaryArray,
    row_ids: np.ndarray,
    word_codes: np.ndarray,
    vocabulary: pa.Array,
) -> pa.RecordBatch:
    row_word_keys, counts = np.unique(
        row_ids.astype(np.int64) << 32 | word_codes, return_counts=True
    )
    label_idx = labels.indices.to_numpy().astype(np.int64)[row_word_keys >> 32]
    pairs = pa.array(
        label_idx * len(vocabulary) + row_word_keys.astype(np.int32)
    ).dictionary_encode()
    label_idx, word_idx = np.divmod(pairs.dictionary.to_numpy(), len(vocabulary))
    return pa.record_batch(
        {
            "lang": labels.dictionary.take(label_idx),
            "word": vocabulary.take(word_idx),
            "n_docs": np.bincount(pairs.indices),
            "n_uses": np.bincount(pairs.indices, counts).astype(np.int64),
        }
    )


def _build_reference_histograms(examples: DataFrame, rules: QualityRules) -> DataFrame:
    """Sum the square roots of the histogram proportions for each language.

    Only distinct texts that pass the base rules are included. The reference is the square of these
    sums. Unlike the arithmetic mean, it is robust to a character class that dominates only a
    minority of documents. Texts without common words match no language and are excluded.
    """
    has_min_coverage = 100 * F.col("n_common") >= _ADOPTED_PERCENT * F.col("n_words")
    matches_language = (F.col("n_common") > 0) & (
        F.expr("lang <=> language") | has_min_coverage
    )
    bins = (
        examples.where(
            (matches_language | (F.col("script") == prose.UNSPACED))
            & ~_fails_base_rules(rules)
        )
        .select("doc.digest", _reference_key(), *_HISTOGRAMS)
        .distinct()
        .unpivot("reference", list(_HISTOGRAMS), "histogram", "counts")
        .withColumn("total", _array_sum(F.col("counts")))
        .select(
            "reference",
            "histogram",
            "total",
            F.posexplode("counts").alias("bin", "count"),
        )
    )
    scaled_sqrt = F.round(_UNIT * F.sqrt(F.try_divide("count", "total"))).cast("long")
    weights_by_bin = F.sort_array(F.collect_list(F.struct("bin", "weight")))["weight"]
    return (
        bins.groupBy("reference", "histogram", "bin")
        .agg(F.sum(scaled_sqrt).alias("weight"))
        .groupBy("reference", "histogram")
        .agg(weights_by_bin.alias("roots"))
        .groupBy("reference")
        .agg(
            *(
                F.max(F.when(F.col("histogram") == name, F.col("roots"))).alias(
                    f"{name}_roots"
                )
                for name in _HISTOGRAMS
            )
        )
    )
