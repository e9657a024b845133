"""Score text quality by comparing compressed sizes under two Zstandard dictionaries.

One dictionary is trained on text labelled good and the other on text labelled bad. The difference
in compressed size, per byte of text, is calibrated into a probability.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spend_outcomes.llm.common.arrays import sanitize_text
from spend_outcomes.llm.filters.factorization import sigmoid
from spend_outcomes.llm.filters.labels import sample_labelled_documents
from spend_outcomes.storage.scratch import materialize, scratch_scope

_NEWTON_STEPS = 50

# Compressed sizes are whole bytes, so the margin is noisy for very short texts. Smooth every
# margin with a prior equivalent to this many extra bytes at the median margin.
_PRIOR_BYTES = 64


@dataclass(frozen=True)
class CompressionSettings:
    """Training limits and compression parameters.

    Each dictionary is trained in memory on at most ``sample_blocks`` blocks of ``block_bytes``.
    Texts are compressed in blocks of the same size; otherwise back-references within a long text
    would soon outweigh the dictionary.
    """

    sample_rows: int = 20_000
    sample_blocks: int = 8192
    block_bytes: int = 512
    dictionary_bytes: int = 1 << 19
    level: int = 3


@dataclass(frozen=True)
class CompressionModel:
    """Compression dictionaries for labels 0 and 1, and a linear mapping from margin to log-odds."""

    dictionaries: tuple[bytes, bytes]
    usual_margin: float
    intercept: float
    slope: float
    settings: CompressionSettings

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``margin`` and ``score``, the probability that the whole text is good.

        The margin is the bytes saved by the good dictionary relative to the bad one, per input
        byte. Null and empty texts get ``usual_margin``. Every row, including duplicates, is scored
        without a shuffle. Other columns pass through, and empty input produces empty output.
        """
        bytes_saved = _compression_saving(self.dictionaries, self.settings)
        with_margin = docs.withColumn(
            "margin",
            _smoothed_margin(bytes_saved, _text_byte_length(), self.usual_margin),
        )
        logit = self.intercept + self.slope * F.col("margin")
        return with_margin.withColumn("score", 1 / (1 + F.exp(-logit)))


def fit_compression(
    docs: DataFrame,
    labels: DataFrame,
    settings: CompressionSettings = CompressionSettings(),
) -> CompressionModel:
    """Fit a model on at most ``sample_rows`` documents sampled from ``labels`` (doc_id, label).

    Half of the texts train the dictionaries. The held-out half, which shares no text with the
    first, calibrates the margin by Platt scaling. With no labelled text, every score is 0.5.
    """
    with scratch_scope(docs.sparkSession):
        sample = materialize(
            sample_labelled_documents(docs, labels, settings.sample_rows).distinct()
        )
        is_holdout = F.pmod(F.xxhash64("text"), F.lit(2)) == 0
        dictionaries = tuple(
            _build_dictionary(
                sample.where(~is_holdout & (F.col("label") == label)), settings
            )
            for label in (0, 1)
        )
        columns = (
            _compression_saving(dictionaries, settings),
            _text_byte_length(),
            "label",
        )
        holdout = sample.where(is_holdout).select(*columns).toArrow()
    bytes_saved, sizes, holdout_labels = (
        column.to_numpy() for column in holdout.columns
    )
    median_margin = (
        float(np.median(bytes_saved / np.maximum(sizes, 1)))
        if len(holdout_labels)
        else 0.0
    )
    coefs = _calibrate(
        _smoothed_margin(bytes_saved, sizes, median_margin), holdout_labels
    )
    return CompressionModel(dictionaries, median_margin, *coefs, settings)


def _text_byte_length() -> Column:
    return F.zeroifnull(F.octet_length("text"))


def _smoothed_margin(
    bytes_saved: Column | np.ndarray, size: Column | np.ndarray, prior_margin: float
):
    return (bytes_saved + prior_margin * _PRIOR_BYTES) / (size + _PRIOR_BYTES)


def _build_dictionary(texts: DataFrame, settings: CompressionSettings) -> bytes:
    """Train a dictionary on a hash-based sample of all blocks in the texts."""
    block_size = F.lit(settings.block_bytes)
    text_bytes = F.col("bytes")
    text_blocks = F.transform(
        F.sequence(F.lit(1), F.length(text_bytes), block_size),
        lambda pos: text_bytes.substr(pos, block_size),
    )
    hashed_blocks = (
        texts.select(F.col("text").cast("binary").alias("bytes"))
        .where(F.length(text_bytes) > 0)
        .select(F.explode(text_blocks).alias("block"))
        .withColumn("draw", F.xxhash64("block"))
    )
    # Take the top-k over hashes only, so no task has to send its own full set of blocks.
    sampled_hashes = (
        hashed_blocks.select("draw")
        .distinct()
        .orderBy("draw")
        .limit(settings.sample_blocks)
    )
    table = (
        hashed_blocks.join(F.broadcast(sampled_hashes), "draw")
        .distinct()
        .toArrow()
        .sort_by("draw")
    )
    blocks = table["block"].to_pylist()
    try:
        dictionary = zstandard.train_dictionary(
            settings.dictionary_bytes, blocks, k=200, d=6, level=settings.level
        )
    except zstandard.ZstdError:
        # Training fails with too few blocks, so fall back to using them as a raw dictionary.
        return b"".join(blocks)[: settings.dictionary_bytes]
    return dictionary.as_bytes()


def _compression_saving(
    dictionaries: tuple[bytes, bytes], settings: CompressionSettings
) -> Column:
    @F.arrow_udf("long")
    def compute_bytes_saved(texts: pa.Array) -> pa.Array:
        bad_sizes, good_sizes = (
            _compressed_sizes(texts, dictionary, settings)
            for dictionary in dictionaries
        )
        return pa.array(bad_sizes - good_sizes)

    return compute_bytes_saved(sanitize_text().cast("binary"))


def _compressed_sizes(
    texts: pa.Array, dictionary: bytes, settings: CompressionSettings
) -> np.ndarray:
    compress = zstandard.ZstdCompressor(
        settings.level,
        zstandard.ZstdCompressionDict(dictionary),
        write_content_size=False,
        write_dict_id=False,
    ).compress

    def compressed_size(text: bytes) -> int:
        block_size = settings.block_bytes
        return sum(
            len(compress(text[pos : pos + block_size]))
            for pos in range(0, len(text), block_size)
        )

    return np.array([compressed_size(text.as_py()) for text in texts])


def _calibrate(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a logistic regression to smoothed 0/1 targets using Newton's method (Platt, 1999)."""
    n_good = labels.sum()
    n_bad = len(labels) - labels.sum()
    targets = np.where(labels == 1, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))
    design, coefs = np.column_stack([np.ones(len(margins)), margins]), np.zeros(2)

    def loss(candidate: np.ndarray) -> float:
        logits = design @ candidate
        return (np.logaddexp(0, logits) - targets * logits).sum()

    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(design @ coefs)
        hessian = design.T @ (design * (probs * (1 - probs))[:, None])
        step = np.linalg.pinv(hessian) @ design.T @ (targets - probs)
        coefs = min((coefs + step / 4**exponent for exponent in range(6)), key=loss)
    return float(coefs[0]), float(coefs[1])
