"""Pure-Python reference implementation of the quality rules for text in cased scripts."""

import string
import unicodedata
from collections import Counter, defaultdict
from math import sqrt

from tests.llm.brute_force import WORD, jensen_shannon, text_counts

EXPECTED_CHAR_DISTRIBUTION = [0.155, 0.785, 0.025, 0.004, 0.03, 0.001]
ZIPF_FREQUENCIES = [0.08 / rank for rank in range(1, 11)]


def count_char_classes(text):
    counts = [0] * 6
    for char, count in Counter(text).items():
        category = unicodedata.category(char)
        is_punct = char in ".,;:!?'\"()-" or category[0] in "PZ" and ord(char) > 127
        is_lower = category[0] in "LM" and category != "Lu"
        matches = [
            not WORD.match(char),
            is_lower,
            category == "Lu",
            category[0] == "N",
            is_punct,
        ]
        counts[[*matches, True].index(True)] += count
    return counts


def count_words(text):
    return Counter(
        w.strip(string.punctuation + "¡¿«»‘’“”„…").lower() for w in WORD.findall(text)
    )


def is_prose(text):
    words = count_words(text)
    if (
        not words
        or jensen_shannon(count_char_classes(text), EXPECTED_CHAR_DISTRIBUTION) > 0.15
    ):
        return False
    max_freq = max(words.values())
    return (
        len(words) >= words.total() ** 0.8
        and sum(2 * n > max_freq for n in words.values()) < 10
    )


def top_words_by_language(rows):
    """Map each label recognized as a language to its example count and ten most common words."""
    languages = {}
    for label in {label for label, _ in rows}:
        examples = [
            count_words(text)
            for row_label, text in rows
            if row_label == label and is_prose(text)
        ]
        doc_freq = Counter(word for words in examples for word in words if word)
        term_freq = Counter(word for words in examples for word in words.elements())
        top_words = sorted(
            doc_freq, key=lambda word: (-doc_freq[word], -term_freq[word], word)
        )[:10]
        counts = [term_freq[word] for word in top_words]
        if counts and max(counts) >= 2 * min(counts):
            if 1 / 6 <= sum(counts) / term_freq.total() / sum(ZIPF_FREQUENCIES) <= 2.5:
                languages[label] = len(examples), top_words
    return languages


def verdicts(rows):
    """Yield (language, char distance, word distance, passes) for each (label, text) with words."""
    languages = top_words_by_language(rows)
    profiles = []
    examples = defaultdict(dict)
    for label, text in rows:
        words = count_words(text)

        def language_sort_key(name):
            n_examples, top_words = languages[name]
            coverage = (
                sum(words[word] for word in top_words) * n_examples / (n_examples + 1)
            )
            return -coverage, name != label, name is None, -n_examples, name

        language = min(languages, key=language_sort_key)
        top_counts = [words[word] for word in languages[language][1]]
        histograms = count_char_classes(text), [
            *top_counts,
            words.total() - sum(top_counts),
        ]
        is_match = sum(top_counts) and (
            language == label or 10 * sum(top_counts) >= words.total()
        )
        passes = not text_counts(text)["base_failed"]
        if is_match and passes and is_prose(text):
            examples[language][text] = histograms
        profiles.append((language, histograms, passes))

    def build_reference(language, index, prior):
        probs = [
            [n / sum(hists[index]) for n in hists[index]]
            for hists in examples[language].values()
        ]
        return [sum(map(sqrt, column)) ** 2 for column in zip(prior, prior, *probs)]

    priors = EXPECTED_CHAR_DISTRIBUTION, [*ZIPF_FREQUENCIES, 1 - sum(ZIPF_FREQUENCIES)]
    references = {
        name: [build_reference(name, *prior) for prior in enumerate(priors)]
        for name in languages
    }
    for language, histograms, passes in profiles:
        characters, words = map(jensen_shannon, histograms, references[language])
        n_characters, n_words = map(sum, histograms)
        passes &= n_characters < 100 or characters <= sqrt(0.15**2 + 20 / n_characters)
        passes &= n_words < 30 or words <= sqrt(0.22**2 + 3 / n_words)
        yield language, characters, words, passes
