"""Byte-level BPE encoding and decoding of a corpus, using a broadcast tokenization automaton."""

import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spend_outcomes.errors import ConfigurationError
from spend_outcomes.llm.common.arrays import offsets, sanitize_text, iter_slices
from spend_outcomes.llm.tokens.automaton import Automaton, compile_merges
from spend_outcomes.llm.tokens.vocabulary import parse_vocabulary, build_word_pattern

# The automaton is broadcast to every executor, and its size scales with the tokenizer file.
MAX_FILE_BYTES = 32 << 20

_WORD_CACHE_SIZE = 1 << 18
_NON_BMP_PATTERN = "[\U00010000-\U0010ffff]"


class BytePairTokenizer:
    """A BPE tokenizer that matches the ``tokenizers`` library, without adding or skipping tokens."""

    def __init__(self, spark: SparkSession, path: str):
        """Compile the tokenizer file at ``path``, which only needs to exist on the driver."""
        file = Path(path)
        if file.stat().st_size > MAX_FILE_BYTES:
            raise ConfigurationError(f"{path} is larger than {MAX_FILE_BYTES} bytes")
        automaton, self._added = _compile_tokenizer(file.read_bytes())
        self._tables = spark.sparkContext.broadcast(tuple(automaton))
        labels = dict(enumerate(automaton.labels))
        labels.update({token: text.encode() for text, token in self._added.items()})
        self._labels = pa.array(
            [labels.get(token, b"") for token in range(max(labels) + 1)]
        )

    def encode(self, text_col: str = "text") -> Column:
        """Encode a text column as token ids. Null and empty texts produce empty arrays."""
        return self._encoded(text_col, lambda texts, ids: ids, "array<int>")

    def decode(self, ids_col: str | Column = "token_ids") -> Column:
        """Decode a column of token ids to text.

        Null arrays decode to empty strings, null and unknown ids are skipped, and invalid UTF-8
        bytes become replacement characters.
        """
        labels = self._labels

        @F.arrow_udf("binary")
        def decode_batch(id_lists: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    _decode_token_ids(labels, id_lists[rows])
                    for rows in iter_slices(id_lists)
                ]
            )

        return F.make_valid_utf8(decode_batch(ids_col).cast("string"))

    def tokenize(self, docs: DataFrame, verify: bool = False) -> DataFrame:
        """Add ``token_ids`` and ``n_tokens`` to every row, including duplicates, without a shuffle.

        With ``verify``, the same pass decodes the ids and records in ``round_trips`` whether the
        result matches the text. Other columns pass through, and empty input gives an empty result.
        """
        labels = self._labels

        def check_round_trip(texts: pa.Array, ids: pa.Array) -> pa.Array:
            is_equal = pc.equal(_decode_token_ids(labels, ids), texts.cast(pa.binary()))
            return pa.StructArray.from_arrays([ids, is_equal], ["ids", "is_equal"])

        if verify:
            result = self._encoded(
                "text", check_round_trip, "struct<ids: array<int>, is_equal: boolean>"
            )
            encoded = docs.withColumns(
                {"token_ids": result["ids"], "round_trips": result["is_equal"]}
            )
        else:
            encoded = docs.withColumn("token_ids", self.encode())
        return encoded.withColumn("n_tokens", F.size("token_ids").cast("long"))

    def _encoded(
        self,
        text_col: str,
        postprocess: Callable[[pa.Array, pa.Array], pa.Array],
        result_type: str,
    ) -> Column:
        """Encode a text column in chunks and apply ``postprocess(texts, ids)`` to each chunk."""
        tables = self._tables
        added_tokens = self._added
        patterns = (build_word_pattern(1), build_word_pattern())

        @F.arrow_udf(result_type)
        def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encode_texts = _make_encoder(
                Automaton(*tables.value), added_tokens, patterns
            )
            chunks = (texts[rows] for texts in batches for rows in iter_slices(texts))
            return (postprocess(texts, encode_texts(texts)) for texts in chunks)

        return encode_batches(sanitize_text(text_col))


def pack_token_ids(ids_col: str | Column = "token_ids") -> Column:
    """Pack token id arrays as little-endian 32-bit integers, the format that training jobs load."""

    @F.arrow_udf("binary")
    def pack_batch(id_lists: pa.Array) -> pa.Array:
        data = id_lists.flatten().to_numpy().astype("<u4")
        buffers = [None, pa.py_buffer(4 * _bounds(id_lists)), pa.py_buffer(data)]
        return pa.Array.from_buffers(pa.binary(), len(id_lists), buffers)

    return pack_batch(ids_col)


def _decode_token_ids(labels: pa.Array, id_lists: pa.Array) -> pa.Array:
    tokens = id_lists.flatten()
    is_known = pc.and_(pc.greater_equal(tokens, 0), pc.less(tokens, len(labels)))
    token_bytes = labels.take(pc.if_else(is_known, tokens, None)).fill_null(b"")
    return pc.binary_join(pa.ListArray.from_arrays(_bounds(id_lists), token_bytes), b"")


def _bounds(id_lists: pa.Array) -> np.ndarray:
    return offsets(id_lists.value_lengths().fill_null(0).to_numpy()).astype(np.int32)


@lru_cache(maxsize=1)
def _compile_tokenizer(content: bytes) -> tuple[Automaton, dict[str, int]]:
    vocabulary = parse_vocabulary(content)
    return compile_merges(vocabulary.ids, vocabulary.merges), vocabulary.added


def _make_encoder(
    automaton: Automaton, added_tokens: dict[str, int], patterns: tuple[str, str]
) -> Callable[[pa.Array], pa.Array]:
    """Build a per-task function that encodes texts as token ids, with an LRU cache of words."""
    splitters = [re.compile(pattern).findall for pattern in patterns]
    longest_first = sorted(added_tokens, key=len, reverse=True)
    split_on_added_tokens = re.compile(
        f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
    ).split

    @lru_cache(maxsize=_WORD_CACHE_SIZE)
    def encode_word(word: str) -> bytes:
        return automaton.encode(word.encode()).tobytes()

    def encode_text(text: str, has_non_bmp: bool) -> bytes:
        split_words = splitters[has_non_bmp]
        return b"".join(
            (
                array("i", [added_tokens[part]])
                if position % 2
                else b"".join(map(encode_word, split_words(part)))
            )
            for position, part in enumerate(split_on_added_tokens(text))
        )

    def encode_texts(texts: pa.Array) -> pa.Array:
        non_bmp_flags = pc.match_substring_regex(texts, _NON_BMP_PATTERN).to_pylist()
        ids, list_offsets = array("i"), [0]
        for text, has_non_bmp in zip(texts, non_bmp_flags):
            ids.frombytes(encode_text(text.as_py(), has_non_bmp))
            list_offsets.append(len(ids))
        return pa.ListArray.from_arrays(list_offsets, np.frombuffer(ids, np.int32))

    return encode_texts
