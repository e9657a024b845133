"""Tokenize a batch of texts into dictionary-encoded words."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_WORD_STRIP_CHARS = string.punctuation + "¡¿«»‘’“”„…"


class Words(NamedTuple):
    """A batch's flattened words: each word's source ``row`` and its ``code`` in ``distinct``."""

    row: np.ndarray
    code: np.ndarray
    distinct: pa.Array

    def folded(self) -> "Words":
        """Normalize words by lowercasing them and stripping surrounding punctuation."""
        normalized = pc.utf8_lower(
            pc.utf8_trim(self.distinct, _WORD_STRIP_CHARS)
        ).dictionary_encode()
        return Words(
            self.row, normalized.indices.to_numpy()[self.code], normalized.dictionary
        )


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace."""
    token_lists = pc.ascii_split_whitespace(texts)
    is_word = pc.not_equal(token_lists.flatten(), "")
    words = token_lists.flatten().filter(is_word).dictionary_encode()
    row_indices = token_lists.value_parent_indices().filter(is_word).to_numpy()
    return Words(row_indices, words.indices.to_numpy(), words.dictionary)
