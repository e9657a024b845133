"""Posting lists for one shard of documents, and their BM25 impact scores."""

from collections.abc import Iterator
from dataclasses import dataclass
from math import floor, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext

from spend_outcomes.llm.common.arrays import offsets, iter_slices
from spend_outcomes.llm.common.words import Words, split_words

# A posting list is keyed by term and stores packed shard-local document numbers and term
# frequencies. A pair intersection is keyed by its two terms and has a ``joint_maximum`` score.
POSTINGS_SCHEMA = (
    "shard long, key string, n_docs long, docs binary, counts binary, n_terms long"
)
PAIR_POSTINGS_SCHEMA = "shard long, key string, docs binary, joint_maximum long"

# Key of the row that stores a shard's document ids, with the document lengths in ``counts``.
DIRECTORY_KEY = ""

DOC_NUMBER_DTYPE = np.dtype("<u2")
_COUNT_DTYPE = np.dtype("<u4")
_DOC_ID_DTYPE = np.dtype("<i8")
_MAX_SHARD_DOCS = 1 << 16

# Non-alphanumeric ASCII characters are term delimiters. Only A to Z are lowercased.
_NORMALIZATION_TABLE = bytes(
    code if code > 127 or chr(code).isalnum() else 32 for code in range(256)
).lower()


@dataclass(frozen=True)
class BM25Scorer:
    """BM25 in integer arithmetic, so scores and ties do not depend on summation order.

    ``n_docs`` is the number of documents with at least one term, and ``n_terms`` is their total
    term count. The parameters k1 and b are given in tenths and hundredths, respectively.
    """

    n_docs: int
    n_terms: int
    k1_tenths: int = 8
    b_percent: int = 90

    def weight(self, doc_freq: int) -> int:
        """Return the IDF weight for a document frequency, scaled by 1000."""
        return floor(1000 * log((2 * self.n_docs + 2) / (2 * doc_freq + 1)))

    def damping(self, doc_lengths: np.ndarray) -> np.ndarray:
        """Return the length normalization ``k1 * (1 - b + b * dl / avgdl)``, scaled by 1000."""
        scaled_lengths = (
            doc_lengths.astype(object) * (self.b_percent * self.n_docs) // self.n_terms
        )
        return self.k1_tenths * (100 - self.b_percent + scaled_lengths.astype(np.int64))


class Postings(NamedTuple):
    """A posting list: ascending document numbers, their impact scores and the maximum impact."""

    docs: np.ndarray
    impacts: np.ndarray
    maximum: int

    def impacts_of(self, docs: np.ndarray) -> np.ndarray:
        """Return each document's impact score, or 0 if it is not in the posting list."""
        positions = self.docs[:-1].searchsorted(docs)
        return self.impacts[positions] * (self.docs[positions] == docs)


class Intersection(NamedTuple):
    """The documents that contain both terms of a pair, and the maximum combined impact."""

    docs: np.ndarray
    maximum: int


class Shard:
    """A shard's posting lists, decoded for scoring. ``weights`` must cover all of their terms."""

    def __init__(self, postings: pa.Table, scorer: BM25Scorer, weights: dict[str, int]):
        rows = {row["key"]: row for row in postings.to_pylist()}
        directory = rows.pop(DIRECTORY_KEY)
        self.number = directory["shard"]
        self.ids = np.frombuffer(directory["docs"], _DOC_ID_DTYPE)
        self.terms: dict[str, Postings] = {}
        self.pairs: dict[str, Intersection] = {}
        length_norms = scorer.damping(np.frombuffer(directory["counts"], _COUNT_DTYPE))
        for key, row in rows.items():
            docs = np.frombuffer(row["docs"], DOC_NUMBER_DTYPE)
            if key in weights:
                term_freqs = np.frombuffer(row["counts"], _COUNT_DTYPE).astype(np.int64)
                impacts = weights[key] * (
                    10**9 * term_freqs // (1000 * term_freqs + length_norms[docs])
                )
                self.terms[key] = Postings(docs, impacts, int(impacts.max()))
            else:
                self.pairs[key] = Intersection(docs, row["joint_maximum"])

    def intersect(self, frequent_term: str, rare_term: str) -> Intersection:
        """Intersect the posting lists of two terms in this shard."""
        docs, rare_impacts, _ = self.terms[rare_term]
        frequent_impacts = self.terms[frequent_term].impacts_of(docs)
        matches = frequent_impacts.nonzero()
        return Intersection(
            docs[matches],
            int((rare_impacts + frequent_impacts)[matches].max(initial=0)),
        )


def pair_key(frequent_term: str, rare_term: str) -> str:
    """Return the key of a pair intersection, which cannot collide with a term key."""
    return f"{frequent_term} {rare_term}"


def split_terms(texts: pa.Array) -> Words:
    """Split texts into terms: runs of ASCII letters, digits and non-ASCII characters."""
    normalized = [
        text.translate(_NORMALIZATION_TABLE)
        for text in texts.cast(pa.binary()).to_pylist()
    ]
    return split_words(pa.array(normalized, pa.binary()).view(pa.string()))


def invert(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split a partition's (id, text) rows into shards and yield ``POSTINGS_SCHEMA`` batches."""
    shard_id = TaskContext.get().partitionId() << 32
    chunks = []
    n_bytes = 0
    n_docs = 0
    for batch in batches:
        for start in range(0, len(batch), _MAX_SHARD_DOCS // 2):
            rows = batch.slice(start, _MAX_SHARD_DOCS // 2)
            for row_slice in iter_slices(rows["text"], min(shard_bytes, 1 << 20)):
                chunks.append(_Counted.of(rows[row_slice]))
                n_bytes = n_bytes + rows[row_slice].nbytes
                n_docs = n_docs + len(chunks[-1].ids)
                if n_bytes >= shard_bytes or n_docs > _MAX_SHARD_DOCS // 2:
                    yield from _build_posting_lists(shard_id, chunks)
                    shard_id = shard_id + 1
                    chunks = []
                    n_bytes = 0
                    n_docs = 0
    yield from _build_posting_lists(shard_id, chunks)


class _Counted(NamedTuple):
    """Vocabulary and term frequencies for a chunk of documents, excluding those with no terms."""

    ids: np.ndarray
    lengths: np.ndarray
    vocabulary: pa.Array
    term: np.ndarray
    doc: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> "_Counted":
        words = split_terms(batch["text"])
        doc_lengths = np.bincount(words.row, minlength=len(batch))
        has_terms = doc_lengths > 0
        doc_numbers = (np.cumsum(has_terms) - 1)[words.row]
        doc_term_keys, counts = np.unique(
            doc_numbers << 32 | words.code, return_counts=True
        )
        entries = (
            doc_term_keys.astype(np.int32),
            (doc_term_keys >> 32).astype(DOC_NUMBER_DTYPE),
            counts.astype(_COUNT_DTYPE),
        )
        return cls(
            batch["id"].to_numpy()[has_terms],
            doc_lengths[has_terms],
            words.distinct,
            *entries,
        )


def _build_posting_lists(
    shard_id: int, chunks: list[_Counted]
) -> Iterator[pa.RecordBatch]:
    """Merge per-chunk term frequencies into a document directory and one posting list per term."""
    doc_offsets = offsets([len(chunk.ids) for chunk in chunks]).tolist()
    if not doc_offsets[-1]:
        return
    ids = np.concatenate([chunk.ids for chunk in chunks]).astype(_DOC_ID_DTYPE)
    doc_lengths = np.concatenate([chunk.lengths for chunk in chunks]).astype(
        _COUNT_DTYPE
    )
    yield _pack_postings(
        shard_id, pa.array([DIRECTORY_KEY]), np.array([len(ids)]), ids, doc_lengths
    )

    vocabulary = pa.concat_arrays(
        [chunk.vocabulary for chunk in chunks]
    ).dictionary_encode()
    term_id_maps = np.split(
        vocabulary.indices.to_numpy(),
        np.cumsum([len(chunk.vocabulary) for chunk in chunks]),
    )
    term_ids = np.concatenate(
        [id_map[chunk.term] for id_map, chunk in zip(term_id_maps, chunks)]
    )
    order = np.argsort(term_ids, kind="stable")
    docs = np.concatenate(
        [chunk.doc + offset for offset, chunk in zip(doc_offsets, chunks)]
    )[order]
    counts = np.concatenate([chunk.counts for chunk in chunks])[order]
    yield _pack_postings(
        shard_id, vocabulary.dictionary, np.bincount(term_ids), docs, counts
    )


def _pack_postings(
    shard_id: int,
    keys: pa.Array,
    list_sizes: np.ndarray,
    docs: np.ndarray,
    counts: np.ndarray,
) -> pa.RecordBatch:
    list_offsets = offsets(list_sizes)

    def to_binary_array(values: np.ndarray) -> pa.Array:
        buffers = map(
            pa.py_buffer, [(list_offsets * values.itemsize).astype(np.int32), values]
        )
        return pa.Array.from_buffers(pa.binary(), len(keys), [None, *buffers])

    return pa.record_batch(
        {
            "shard": np.full(len(keys), shard_id),
            "key": keys,
            "n_docs": list_sizes,
            "docs": to_binary_array(docs),
            "counts": to_binary_array(counts),
            "n_terms": np.add.reduceat(counts, list_offsets[:-1], dtype=np.int64),
        }
    )
