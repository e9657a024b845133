"""Language-agnostic prose detection, used to keep junk text out of the reference statistics."""

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from spend_outcomes.llm.common.arrays import classify_code_points, to_code_points
from spend_outcomes.llm.common.words import Words

CHARACTER_CLASSES = ("space", "letter", "capital", "digit", "punctuation", "symbol")

# Script types, and the approximate character class distribution of prose in each.
CASED, UNCASED, UNSPACED = range(3)
USUAL_CHARACTERS = (
    (0.155, 0.785, 0.025, 0.004, 0.03, 0.001),
    (0.17, 0.793, 0.002, 0.004, 0.03, 0.001),
    (0.025, 0.905, 0.003, 0.006, 0.06, 0.001),
)

# By Zipf's law, the relative frequency of the word of rank r is about this value divided by r.
COMMONEST_WORD_SHARE = 0.08

# A text contributes to the reference statistics only if its character distribution is within
# MAX_DISTANCE (Jensen-Shannon) of the expected one, its vocabulary size is at least its word count
# raised to VOCABULARY_POWER (Heaps's law), and fewer than LEADING_WORDS words occur more than half
# as often as its most frequent word.
MAX_DISTANCE = 0.15
VOCABULARY_POWER = 0.8
LEADING_WORDS = 10

_WHITESPACE = " \t\n\v\f\r"
_SENTENCE_PUNCTUATION = ".,;:!?'\"()-"

# Unicode name prefixes for the letters of scripts written without spaces between words.
_UNSPACED_SCRIPTS = (
    "CJK",
    "HIRAGANA",
    "KATAKANA",
    "THAI",
    "LAO",
    "KHMER",
    "MYANMAR",
    "TIBETAN",
)

_FINE_CLASSES = (*CHARACTER_CLASSES, "uncased", "unspaced")


class Characters(NamedTuple):
    """The character class counts and dominant script type of each text."""

    counts: np.ndarray
    script: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Characters":
        """Count characters by class for a batch of texts."""
        code_points, text_offsets = to_code_points(texts)
        n_classes = len(_FINE_CLASSES)
        flat_indices = np.repeat(
            np.arange(len(texts)) * n_classes, np.diff(text_offsets)
        ) + classify_code_points(code_points, _classify_character)
        fine_counts = np.bincount(
            flat_indices, minlength=len(texts) * n_classes
        ).reshape(-1, n_classes)
        space, lower, upper, *others, uncased, unspaced = fine_counts.T
        counts = np.column_stack([space, lower + uncased + unspaced, upper, *others])
        return cls(counts, np.argmax([lower + upper, uncased, unspaced], axis=0))


def is_prose(characters: Characters, words: Words) -> np.ndarray:
    """Flag texts that are clearly prose. Many good texts, especially short ones, are missed."""
    n_rows = len(characters.script)
    observed = characters.counts / np.maximum(
        characters.counts.sum(axis=1, keepdims=True), 1
    )
    expected = np.array(USUAL_CHARACTERS)[characters.script]
    divergence = (
        _entropy((observed + expected) / 2)
        - (_entropy(observed) + _entropy(expected)) / 2
    )

    row_word_keys, counts = np.unique(
        words.row.astype(np.int64) << 32 | words.code, return_counts=True
    )
    row = row_word_keys >> 32
    max_counts = np.zeros(n_rows, np.int64)
    np.maximum.at(max_counts, row, counts)
    n_words, n_distinct, n_frequent = (
        np.bincount(row, weights, n_rows)
        for weights in (counts, None, 2 * counts > max_counts[row])
    )
    has_typical_words = (n_distinct >= n_words**VOCABULARY_POWER) & (
        n_frequent < LEADING_WORDS
    )
    has_typical_chars = (divergence <= MAX_DISTANCE**2) & (n_words > 0)
    return has_typical_chars & (has_typical_words | (characters.script == UNSPACED))


def _entropy(probs: np.ndarray) -> np.ndarray:
    return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=1)


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if character in _WHITESPACE:
        name = "space"
    elif category[0] in "LM" and unicodedata.name(character, "").startswith(
        _UNSPACED_SCRIPTS
    ):
        name = "unspaced"
    elif category[0] in "LM":
        name = {"Lu": "capital", "Ll": "letter"}.get(category, "uncased")
    elif category[0] == "N":
        name = "digit"
    elif (
        character in _SENTENCE_PUNCTUATION
        or category[0] in "PZ"
        and not character.isascii()
    ):
        name = "punctuation"
    else:
        name = "symbol"
    return _FINE_CLASSES.index(name)
