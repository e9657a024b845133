"""Per-text counts and histograms, computed one batch at a time."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spend_outcomes.llm.common.arrays import offsets, concat_ranges
from spend_outcomes.llm.common.words import Words, split_words
from spend_outcomes.llm.filters.prose import UNSPACED, Characters, is_prose

PROFILE_TYPE = (
    "struct<n_words: long, word_chars: long, n_symbols: long, n_dup_lines: long, "
    "n_repeat_words: long, characters: array<long>, script: long, is_prose: boolean, "
    "common_words: array<long>, n_common: long, language: string, language_docs: long, "
    "is_own_label: boolean>"
)

_COUNTED_SYMBOLS = "[#*$%&|<>]"
_REPEAT_WINDOW = 5


def profile_texts(
    texts: pa.Array, labels: pa.Array, word_lists: "WordLists"
) -> pa.Array:
    """Return a ``PROFILE_TYPE`` struct per text, given its label and per-language common words.

    A text's ``language`` is the one whose common words cover most of it. Ties go to the labelled
    language, then to the first listed. A list learned from n texts overfits them, so its coverage
    is scaled by n/(n+1). For scripts without spaces, the label is used as the language.
    ``common_words`` holds the count of each listed word, followed by the count of all other words.
    """
    n_rows = len(texts)
    words = split_words(texts)
    characters = Characters.of(texts)
    n_words = np.bincount(words.row, minlength=n_rows)
    normalized_words = words.folded()
    language_fields = word_lists.match(normalized_words, n_words, labels)
    language_fields["language"] = pc.if_else(
        characters.script == UNSPACED, labels, language_fields["language"]
    )
    fields = {
        "n_words": n_words,
        "word_chars": characters.counts[:, 1:].sum(axis=1),
        "n_symbols": pc.count_substring_regex(texts, _COUNTED_SYMBOLS).cast(pa.int64()),
        "n_dup_lines": [
            _count_duplicate_lines(text) for text in texts.cast(pa.binary()).to_pylist()
        ],
        "n_repeat_words": np.bincount(
            words.row[_is_in_repeated_window(words)], minlength=n_rows
        ),
        "characters": list(characters.counts),
        "script": characters.script,
        "is_prose": is_prose(characters, normalized_words),
        **language_fields,
    }
    return pa.record_batch(fields).to_struct_array()


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _is_in_repeated_window(words: Words) -> np.ndarray:
    """Flag words that belong to an n-gram repeated within the same text.

    N-grams are extended one word at a time, pruning those that are unique in their text.
    """
    starts = np.flatnonzero(
        words.row[: 1 - _REPEAT_WINDOW] == words.row[_REPEAT_WINDOW - 1 :]
    )
    ngram_ids = words.row[starts]
    for offset in range(_REPEAT_WINDOW):
        extended_keys = (
            ngram_ids.astype(np.int64) * len(words.distinct)
            + words.code[starts + offset]
        )
        ngram_ids = pa.array(extended_keys).dictionary_encode().indices.to_numpy()
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    is_covered = np.zeros(len(words.row), bool)
    is_covered[starts[:, None] + np.arange(_REPEAT_WINDOW)] = True
    return is_covered


class WordLists:
    """An inverted index from common words to languages, built from (lang, n_docs, words) rows."""

    def __init__(self, languages: list[tuple[str | None, int, list[str]]]):
        names, doc_counts, vocabularies = zip(*languages)
        self._names = pa.array(names, pa.string())
        self._sizes = np.array(doc_counts)
        word_lists = pa.array(vocabularies, pa.list_(pa.string()))
        encoded_words = word_lists.flatten().dictionary_encode()
        self._known = encoded_words.dictionary
        self._entries = encoded_words.indices.to_numpy()
        self._bounds = word_lists.offsets.to_numpy()
        self._users = word_lists.value_parent_indices().to_numpy()[
            np.argsort(self._entries)
        ]
        self._n_users = np.bincount(self._entries)
        self._first_user = offsets(self._n_users)

    def match(self, words: Words, n_words: np.ndarray, labels: pa.Array) -> dict:
        """Detect each text's language and return the ``PROFILE_TYPE`` fields that depend on it."""
        unknown_code = len(self._known)
        codes = (
            pc.index_in(words.distinct, self._known)
            .fill_null(unknown_code)
            .to_numpy()[words.code]
        )
        label_ids = (
            pc.index_in(labels, self._names, skip_nulls=True).fill_null(-1).to_numpy()
        )

        language_ids, histograms = [], []
        for label_id, (start, stop) in zip(label_ids, pairwise(offsets(n_words))):
            counts = np.bincount(codes[start:stop], minlength=unknown_code)
            matched_codes = np.flatnonzero(counts[:unknown_code])
            n_languages = self._n_users[matched_codes]
            candidate_ids = self._users[
                concat_ranges(self._first_user[matched_codes], n_languages)
            ]
            coverage = np.bincount(
                candidate_ids,
                np.repeat(counts[matched_codes], n_languages),
                len(self._names),
            )
            coverage = coverage * self._sizes / (self._sizes + 1)
            language_id = coverage.argmax()
            if label_id >= 0 and coverage[label_id] == coverage[language_id]:
                language_id = label_id
            common_counts = counts[
                self._entries[self._bounds[language_id] : self._bounds[language_id + 1]]
            ]
            language_ids.append(language_id)
            histograms.append(
                np.append(common_counts, stop - start - common_counts.sum())
            )
        language_ids = np.array(language_ids, np.int64)
        return {
            "common_words": histograms,
            "n_common": n_words - [histogram[-1] for histogram in histograms],
            "language": self._names.take(language_ids),
            "language_docs": self._sizes[language_ids],
            "is_own_label": language_ids == label_ids,
            "is_label_unlisted": pc.and_(labels.is_valid(), pa.array(label_ids < 0)),
        }
