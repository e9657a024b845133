"""Tests for the quality rules: text statistics, distances and filter decisions."""

from random import Random

import pytest
from pyspark.sql import functions as F

from spend_outcomes.llm import queries
from spend_outcomes.llm.filters.divergence import (
    QualityRules,
    jensen_shannon,
    evaluate_quality,
    keep_good_documents,
)
from spend_outcomes.operators.counting import create_small_dataframe
from tests.llm import brute_force, plain_quality
from tests.llm.corpus import make_corpus, collect_sorted, generate_prose
from tests.support.sessions import NO_BROADCAST_CONF, configured


def create_docs_df(spark, labelled_texts):
    rows = [(doc_id, *pair) for doc_id, pair in enumerate(labelled_texts)]
    return create_small_dataframe(spark, rows, "doc_id long, lang string, text string")


def run_quality_rules(spark, labelled_texts):
    return collect_sorted(evaluate_quality(create_docs_df(spark, labelled_texts)))


def assert_counts(rows, texts):
    for row, text in zip(rows, texts, strict=True):
        expected = brute_force.text_counts(text)
        assert {name: row[name] for name in expected} == expected
        assert not (row.base_failed and row.kept)


def assert_matches_reference(rows, labelled_texts):
    for row, expected in zip(rows, plain_quality.verdicts(labelled_texts), strict=True):
        actual = (
            row.language,
            row.characters_distance,
            row.common_words_distance,
            row.kept,
        )
        assert actual == pytest.approx(expected, abs=1e-5)


def generate_spam(seed):
    """Generate synthetic spam: all caps, stuffed with few or many keywords, or long words only."""
    rng = Random(seed)
    keywords = [f"deal{chr(97 + n % 26)}{chr(97 + n // 26)}" for n in range(200)]
    long_words = [
        word for word in generate_prose(seed, 300).lower().split() if len(word) > 5
    ]
    if seed % 4 == 0:
        return "!!! ".join(long_words).upper()
    keyword_samples = (rng.choices(keywords[:size], k=200) for size in (25, 200))
    words = [*keyword_samples, long_words][seed % 4 - 1]
    return ". ".join(
        " ".join(words[i : i + 9]).capitalize() for i in range(0, len(words), 9)
    )


def test_counts_match_brute_force_on_edge_case_texts(spark):
    rng = Random(13)
    fragments = [
        "a ",
        "a ",
        "b ",
        "A\n",
        "\n",
        " \r\n",
        "\v",
        "é\xa0",
        "😀#",
        "<|>",
        "\x1c",
    ]
    boundary_text = "v w x y z " + " ".join(map(str, range(40))) + " v w x y z"
    texts = [
        None,
        "",
        " \n \n",
        "a a a a a",
        "a a a a a a",
        boundary_text,
        boundary_text.replace(" 7", ""),
    ]
    texts += [
        "".join(rng.choices(fragments, k=rng.randint(0, 120))) for _ in range(200)
    ]
    rows = run_quality_rules(spark, [(None, text) for text in texts])
    assert_counts(rows, texts)
    assert [row.base_failed for row in rows[5:7]] == [False, True]


def test_jensen_shannon_returns_expected_values(spark):
    pairs = [
        ([1, 2, 0], [3, 0, 5]),
        ([1, 0], [0, 9]),
        ([2, 4], [1, 2]),
        ([0, 0], [1, 1]),
        ([1], None),
    ]
    df = create_small_dataframe(spark, pairs, "p array<long>, q array<long>")
    actual = [
        row[0] for row in df.select(jensen_shannon(F.col("p"), F.col("q"))).collect()
    ]
    assert actual == pytest.approx(
        [brute_force.jensen_shannon(*pairs[0]), 1, 0, None, None]
    )


def test_drops_spam_and_keeps_prose_despite_heavily_duplicated_spam(spark):
    words = generate_prose(99, 400).split()
    # Deliberately corrupted test data.
    spam = [
        " ".join(words).upper(),
        "### ".join(words),
        " ".join(word for word in words if len(word) > 5),
        " ".join(map(str, range(400))),
    ]
    clean = [
        (label, generate_prose(n, 12 + 5 * n, label))
        for label in ("en", "de")
        for n in range(60)
    ]
    mislabelled = [
        ("en", generate_prose(200, 300, "de")),
        (None, generate_prose(201, 300, "de")),
    ]
    rows = run_quality_rules(
        spark, [*mislabelled, *clean, *(("en", text) for text in spam + spam[:1] * 60)]
    )
    assert [row.kept for row in rows] == [True] * 122 + [False] * 64
    assert not any(row.base_failed for row in rows)
    assert [row.language for row in rows[:2]] == ["de", "de"]


@pytest.mark.parametrize("n_rare", [2, 8])
def test_keeps_rare_language_in_skewed_corpus(spark, n_rare):
    rare = [("de", generate_prose(n, 300, "de")) for n in range(n_rare)]
    dominant = [("en", generate_prose(n, 40)) for n in range(9000)] + [
        (None, generate_prose(n, 300)) for n in range(150)
    ]
    dominant += [("en", generate_prose(n, 300)) for n in range(9000, 12_000)]
    # Deliberately corrupted test data: no common words, except one from the rare language.
    long_word_texts = [
        " ".join(w for w in generate_prose(n, 400).split() if len(w) > 5)
        for n in range(80)
    ]
    spam = [("en", text + " die" * (n % 2)) for n, text in enumerate(long_word_texts)]
    docs = create_docs_df(spark, rare + spam + dominant)
    rows = collect_sorted(evaluate_quality(docs))
    assert [row.kept for row in rows[: n_rare + 80]] == [True] * n_rare + [False] * 80
    for row in rows[:n_rare]:
        assert row.characters_distance is not None
        assert row.language == "de" and row.common_words_distance is not None
    retained_rows = collect_sorted(keep_good_documents(docs).select("doc_id"))
    assert [row.doc_id for row in retained_rows] == [
        row.doc_id for row in rows if row.kept
    ]


@pytest.mark.parametrize("n_stray", [4, 5, 500])
def test_spam_with_spurious_language_label_is_not_used_as_baseline(spark, n_stray):
    texts = [("en", generate_prose(n, 200)) for n in range(300)] + [
        ("en", generate_spam(n)) for n in range(20)
    ]
    texts += [(f"x{n % 4}", generate_spam(n)) for n in range(20, 20 + 4 * n_stray)]
    rows = run_quality_rules(spark, texts)
    assert [row.kept for row in rows] == [True] * 300 + [False] * (20 + 4 * n_stray)
    assert_matches_reference(rows, texts)


def test_keeps_prose_in_scripts_without_case_or_spaces(spark):
    def map_to_script(text, base_codepoint):
        return "".join(
            chr(base_codepoint + ord(c.lower()) % 26) if c.isalpha() else c
            for c in text
        )

    hebrew = [("he", map_to_script(generate_prose(n, 300), ord("א"))) for n in range(3)]
    cjk_texts = [
        map_to_script(generate_prose(n, 900), ord("一")).replace(". ", "。")
        for n in range(3)
    ]
    chinese = [
        ("zh", text.replace(" ", "，", 200).replace(" ", "")) for text in cjk_texts
    ]
    rows = run_quality_rules(
        spark, [*hebrew, *chinese, *(("en", generate_prose(n)) for n in range(50))]
    )
    assert all(row.kept for row in rows)
    actual = [(row.language, row.common_words_distance is None) for row in rows[:6]]
    assert actual == [("he", False)] * 3 + [("zh", True)] * 3


def test_unlabelled_corpus_uses_itself_or_trusted_texts_as_baseline(spark):
    docs = make_corpus(
        spark,
        [
            *(generate_prose(n, 300) for n in range(20)),
            generate_prose(20, 300, "de").upper(),
        ],
    )
    assert [row.kept for row in collect_sorted(evaluate_quality(docs))] == [
        True
    ] * 20 + [False]
    uppercase_df = make_corpus(
        spark, [generate_prose(n, 300, "de").upper() for n in range(30, 70)]
    )
    assert [
        row.doc_id for row in keep_good_documents(docs, trusted=uppercase_df).collect()
    ] == [20]


def test_results_are_unchanged_when_languages_span_multiple_broadcasts(spark):
    lang_by_label = {"en": "en", "EN": "en", "": "de", "de": "de", None: "en"}
    texts = [
        (label, generate_prose(n, 200, lang_by_label[label]))
        for label in lang_by_label
        for n in range(6)
    ]
    # Deliberately corrupted test data.
    texts += [(label, " ".join(map(str, range(400)))) for label in ("de", "xx", None)]
    docs = create_docs_df(
        spark, [*texts, ("xx", generate_prose(7, 200, "de")), ("en", None)]
    )
    docs = docs.union(docs)
    batched_rules = QualityRules(languages_per_scan=2)
    rows = collect_sorted(evaluate_quality(docs))
    with configured(spark, NO_BROADCAST_CONF):
        assert collect_sorted(evaluate_quality(docs, batched_rules)) == rows
        retained_rows = collect_sorted(keep_good_documents(docs, batched_rules))
    assert [row.doc_id for row in retained_rows] == [
        row.doc_id for row in rows if row.kept
    ]
    assert len(retained_rows) == 62


def test_sample_corpus_matches_reference_and_quality_labels(spark, sample_dir):
    rows = collect_sorted(queries.quality_rules(spark, sample_dir))
    docs = collect_sorted(queries.read_table(spark, sample_dir, "documents"))
    assert_counts(rows, [doc.text for doc in docs])
    assert_matches_reference(rows, [(doc.lang, doc.text) for doc in docs])
    retained_rows = collect_sorted(
        keep_good_documents(queries.read_documents(spark, sample_dir))
    )
    assert retained_rows == [doc for doc, row in zip(docs, rows) if row.kept]
    labels = {
        row.doc_id: row.quality
        for row in queries.read_table(spark, sample_dir, "labels").collect()
    }
    bad_passed, good_passed = (
        [
            row.kept
            for row in rows
            if labels.get(row.doc_id) == label and not row.base_failed
        ]
        for label in (0, 1)
    )
    assert sum(good_passed) > 0.99 * len(good_passed) and sum(bad_passed) < 0.25 * len(
        bad_passed
    )
