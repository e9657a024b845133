"""Helpers for building small synthetic test corpora."""

from random import Random

from spend_outcomes.operators.counting import create_small_dataframe

FUNCTION_WORDS = {
    "en": "the of and to a in is that it for".split(),
    "de": "der die und den von zu das mit sich des".split(),
}
_SYLLABLES = "ba ke lo mi nu ra sté ti vo zü ghe pli dor wen".split()


def generate_prose(seed, n_words=120, language="en"):
    """Generate synthetic prose with realistic function word frequencies and some line breaks."""
    rng = Random(seed)
    stopwords = FUNCTION_WORDS[language]
    words, starts_sentence = [], True
    for _ in range(n_words):
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        if rng.random() < 0.25:
            (word,) = rng.choices(
                stopwords, [1 / rank for rank in range(1, len(stopwords) + 1)]
            )
        (separator,) = rng.choices([" ", ". ", ".\n"], [45, 4, 1])
        words.append((word.capitalize() if starts_sentence else word) + separator)
        starts_sentence = separator != " "
    return "".join(words).strip()


def make_corpus(spark, texts, ids=None):
    """Create a (doc_id, text) DataFrame, with IDs starting at 0 unless ``ids`` is given."""
    ids = range(len(texts)) if ids is None else ids
    return create_small_dataframe(spark, zip(ids, texts), "doc_id long, text string")


def make_labels(spark, labels):
    return create_small_dataframe(spark, enumerate(labels), "doc_id long, label int")


def collect_sorted(df):
    """Collect the rows and sort them by ``doc_id``, nulls last."""
    return sorted(df.collect(), key=lambda row: (row.doc_id is None, row.doc_id))
