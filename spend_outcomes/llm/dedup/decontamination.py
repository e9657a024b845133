"""Detect benchmark contamination in documents, so that a model is not tested on its training data.

Item-sized windows slide over every text, one word at a time. A multi-index Hamming lookup finds
candidate windows whose SimHash is within the radius of an item's. Passages around each candidate
are verified by exact weighted shingle similarity. The corpus is only scanned, never shuffled.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from math import log1p

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spend_outcomes.llm.common.arrays import apply_text_udf
from spend_outcomes.llm.common.documents import (
    document_key,
    doc_id_from_key,
    bind_once,
    exclude_documents,
)
from spend_outcomes.llm.common.hashing import hash_words, mix64
from spend_outcomes.llm.dedup.hamming_index import (
    HammingIndex,
    build_index,
    bytes_per_fingerprint,
)
from spend_outcomes.llm.dedup.windows import (
    shingle_hashes,
    window_cosines,
    window_fingerprints,
)
from spend_outcomes.operators.counting import union_all
from spend_outcomes.operators.joins import join_group_aggregates
from spend_outcomes.operators.ordering import (
    with_ordered_id,
    with_cumulative_aggregates,
)
from spend_outcomes.storage.scratch import materialize, materialize_with_metric

# Candidate windows up to this many words apart are merged and verified together.
_NEARBY_WORDS = 256

_REPORT_FIELDS = ("item_id", "first_word", "n_words", "similarity")
_SHINGLED_ITEM_TYPE = (
    "struct<width: long, head: long, tail: long, shingles: array<long>>"
)
_LEAKS_TYPE = (
    "array<struct<item_id: long, digest: long, is_line: boolean, first_word: long, n_words: long, "
    "similarity: double>>"
)
_LEAK_ARROW_TYPE = pa.struct(
    {
        "item_id": pa.int64(),
        "digest": pa.int64(),
        "is_line": pa.bool_(),
        "first_word": pa.int64(),
        "n_words": pa.int64(),
        "similarity": pa.float64(),
    }
)


@dataclass(frozen=True)
class LeakSettings:
    """Match thresholds, candidate search parameters and broadcast size for leak detection.

    SimHashes are computed over n-grams of ``fingerprint_words`` words. One edited word changes five
    shingles but only two bigrams, so bigrams keep a similar passage well within the ``radius``.

    If ``min_line_words`` is set, each item line with at least that many words is also matched
    separately, to detect items whose other lines were deleted. A line with less than half the
    weight of that many words unique to one item is treated as boilerplate and not matched alone.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    fingerprint_words: int = 2
    radius: int = 11
    block_bytes: int = 64 << 20
    min_line_words: int | None = None

    def __post_init__(self):
        if not 1 <= self.fingerprint_words <= self.shingle_words:
            raise ValueError("fingerprint_words must be from 1 to shingle_words")
        if not 0 < self.min_similarity <= 1:
            raise ValueError("min_similarity must be above 0 and at most 1")
        if self.min_line_words is not None and self.min_line_words < self.shingle_words:
            raise ValueError("min_line_words must be at least shingle_words")


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Return (doc_id, contaminated, leaks) for every row; ``benchmark`` has (item_id, text).

    ``leaks`` lists the best match per detected item as (item_id, first_word, n_words, similarity).
    Words are lowercased alphanumeric tokens, and an item shorter than a shingle counts as one
    shingle. The score is the cosine similarity between the shingle counts of the item and of a
    passage of equal length. Shingles are IDF-weighted across items, which downweights shared
    question templates. A verbatim copy is always detected. A single-line match is reported only
    if the full item does not match.

    Null and empty texts or items match nothing, and ties resolve to the first match. Null ids are
    reported as null, and duplicate rows get identical results. Other columns are ignored, and empty
    input returns no rows. A benchmark larger than ``block_bytes`` requires multiple scans.
    """
    scans = _scan_benchmark_blocks(docs, benchmark, settings)
    return (
        union_all(scans)
        .groupBy("doc")
        .agg(
            _best_match_per_item(F.flatten(F.collect_set("leaks"))).alias("leaks"),
            F.expr(f"count(*) div {len(scans)} AS copies"),
        )
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
        .select(
            doc_id_from_key(F.col("doc")).alias("doc_id"),
            (F.size("leaks") > 0).alias("contaminated"),
            "leaks",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Drop the rows that ``contamination_report`` flags, preserving all columns."""
    contaminated = union_all(_scan_benchmark_blocks(docs, benchmark, settings)).where(
        F.size("leaks") > 0
    )
    return exclude_documents(docs, materialize(contaminated.select("doc")))


def window_size(length: int) -> int:
    """Round an item's length down to three significant bits, reducing it by less than 20%.

    Items of similar length then share a window size: there are four sizes per power of two.
    """
    dropped_bits = max(length.bit_length() - 3, 0)
    return length >> dropped_bits << dropped_bits


def _best_match_per_item(matches: Column) -> Column:
    """Keep each item's full match, falling back to its most similar, then longest, line match."""

    def with_sort_key(match: Column) -> Column:
        report_fields = (match[name].alias(name) for name in _REPORT_FIELDS)
        return F.struct(
            F.struct(match["item_id"], match["digest"]).alias("item"),
            F.struct(match["is_line"], -match["similarity"], -match["n_words"]).alias(
                "rank"
            ),
            F.struct(*report_fields).alias("leak"),
        )

    def keep_first_per_item(rows: Column) -> Column:
        return F.filter(
            rows, lambda row, i: ~row["item"].eqNullSafe(F.get(rows, i - 1)["item"])
        )

    return F.sort_array(
        bind_once(
            F.sort_array(F.transform(matches, with_sort_key)), keep_first_per_item
        )["leak"]
    )


def _scan_benchmark_blocks(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings
) -> list[DataFrame]:
    """Scan all documents once per benchmark block, materializing (doc, leaks) for each scan."""
    items, n_items = _build_weighted_items(benchmark, settings)
    item_bytes = 16 * F.size("shingles") + 2 * bytes_per_fingerprint(settings.radius)
    items = with_cumulative_aggregates(
        with_ordered_id(items, [F.size("shingles"), "item", "line"]),
        {"end": (F.sum, item_bytes)},
    )
    items, block_ids = materialize_with_metric(
        items.withColumn("block", F.expr(f"end div {settings.block_bytes}")),
        F.collect_set("block"),
    )
    scans = []
    for block_id in block_ids or [0]:
        block_items = items.where(F.col("block") == block_id).toArrow()
        block_broadcast = docs.sparkSession.sparkContext.broadcast(
            (block_items, _build_indexes(block_items, settings))
        )
        search = partial(
            _find_leaks,
            shared=block_broadcast,
            n_items=n_items,
            least=settings.min_similarity,
        )
        leaks = apply_text_udf(search, _LEAKS_TYPE).alias("leaks")
        scans.append(materialize(docs.select(document_key().alias("doc"), leaks)))
        block_broadcast.destroy()
    return scans


def _build_weighted_items(
    benchmark: DataFrame, settings: LeakSettings
) -> tuple[DataFrame, int]:
    """Return the ``_shingle_items`` output with per-shingle IDF ``weights``, and the item count.

    ``line`` is 0 for a full item, and the 1-based line number for lines matched separately.
    """
    shingled = apply_text_udf(
        partial(_shingle_items, settings=settings), _SHINGLED_ITEM_TYPE
    )
    item_key = F.struct(
        F.col("item_id").cast("long").alias("id"), F.xxhash64("text").alias("digest")
    )
    item_cols = ["item", "line", "width", "head", "tail"]
    segments = F.array("text")
    is_full_item = F.col("line") == 0
    min_line_shingles = 0
    if settings.min_line_words:
        lines = F.split("text", "\n")
        segments = F.when(F.size(lines) > 1, F.concat(segments, lines)).otherwise(
            segments
        )
        min_line_shingles = settings.min_line_words - settings.shingle_words + 1
    occurrences, n_items = materialize_with_metric(
        benchmark.select("item_id", "text")
        .distinct()
        .select(item_key.alias("item"), F.posexplode(segments).alias("line", "text"))
        .select("item", "line", F.inline(F.array(shingled)))
        .where(is_full_item | (F.size("shingles") >= min_line_shingles))
        .select(*item_cols, F.posexplode("shingles").alias("at", "shingle")),
        F.count_if(is_full_item & (F.col("at") == 0)),
    )
    idf_weights = materialize(
        occurrences.groupBy("shingle").agg(
            F.count("*").alias("uses"),
            F.log1p(n_items / F.count_distinct("item")).alias("weight"),
        )
    )
    items = (
        join_group_aggregates(occurrences, idf_weights, ["shingle"], "uses")
        .groupBy(item_cols)
        .agg(
            F.sort_array(F.collect_list(F.struct("at", "shingle", "weight"))).alias(
                "own"
            )
        )
        .selectExpr(*item_cols, "own.shingle AS shingles", "own.weight AS weights")
    )
    squared_norm = F.aggregate(
        "weights", F.lit(0.0), lambda acc, weight: acc + weight**2
    )
    return (
        items.where(
            is_full_item | (2 * squared_norm >= min_line_shingles * log1p(n_items) ** 2)
        ),
        n_items,
    )


def _shingle_items(texts: pa.Array, settings: LeakSettings) -> pa.Array:
    """Compute each item's shingle width, first and last window SimHashes, and shingle hashes."""
    words, bounds = hash_words(texts)
    rows = []
    for start, stop in pairwise(bounds.tolist()):
        item_words = words[start:stop]
        if not len(item_words):
            rows.append(None)
            continue
        width, (ngram_size, size) = min(
            len(item_words), settings.shingle_words
        ), _get_window_shape(len(item_words), settings)
        fingerprints = window_fingerprints(
            shingle_hashes(item_words, ngram_size), [size]
        )[size].view(np.int64)
        rows.append(
            (
                width,
                fingerprints[0],
                fingerprints[-1],
                shingle_hashes(item_words, width).view(np.int64),
            )
        )
    int_fields = dict.fromkeys(["width", "head", "tail"], pa.int64())
    return pa.array(rows, pa.struct({**int_fields, "shingles": pa.list_(pa.int64())}))


def _get_window_shape(n_words: int, settings: LeakSettings) -> tuple[int, int]:
    """Return (words per n-gram, n-grams per window) for an item of ``n_words`` words."""
    ngram_size = min(n_words, settings.fingerprint_words)
    return ngram_size, window_size(n_words - ngram_size + 1)


def _build_indexes(
    items: pa.Table, settings: LeakSettings
) -> dict[int, dict[int, tuple]]:
    """Index each item's first and last window, keyed by n-gram size and window size.

    Each index is paired with an array that maps its fingerprints to (item, offset within the item).
    """
    windows = defaultdict(list)
    for item_idx, item in enumerate(
        items.select(["width", "head", "tail"]).to_pylist()
    ):
        n_words = len(items["shingles"][item_idx]) + item["width"] - 1
        ngram_size, size = _get_window_shape(n_words, settings)
        fingerprint_by_offset = {
            0: item["head"],
            n_words - ngram_size + 1 - size: item["tail"],
        }
        windows[ngram_size, size] += [
            (fingerprint, (item_idx, offset))
            for offset, fingerprint in fingerprint_by_offset.items()
        ]
    indexes = defaultdict(dict)
    for (ngram_size, size), entries in windows.items():
        fingerprints, locations = map(np.array, zip(*entries))
        indexes[ngram_size][size] = (
            tuple(build_index(fingerprints.view(np.uint64), settings.radius)),
            locations,
        )
    return indexes


def _find_candidate_windows(
    words: np.ndarray, bounds: np.ndarray, indexes: dict[int, dict[int, tuple]]
) -> Iterator[np.ndarray]:
    """Yield arrays of (item index, text index, implied start word) for windows within the radius.

    A window can cross text boundaries, and is assigned to the text that contains its midpoint.
    """
    for ngram_size, indexes_by_size in indexes.items():
        for size, fingerprints in window_fingerprints(
            shingle_hashes(words, ngram_size), indexes_by_size
        ).items():
            index, locations = indexes_by_size[size]
            positions, entry_idx = HammingIndex(*index).search(fingerprints)
            if len(positions):
                item_idx, offset = locations[entry_idx].T
                text_idx = np.searchsorted(bounds, positions + size // 2, "right") - 1
                yield np.unique(
                    np.column_stack(
                        [item_idx, text_idx, positions - offset - bounds[text_idx]]
                    ),
                    axis=0,
                )


def _merge_nearby_windows(windows: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    """Merge sorted, nearby candidate windows into (item, text, first start, last start) ranges."""
    deltas = np.diff(windows, axis=0)
    is_boundary = deltas[:, :2].any(axis=1) | (deltas[:, 2] > _NEARBY_WORDS)
    for group in np.split(windows, np.flatnonzero(is_boundary) + 1):
        yield *group[0].tolist(), int(group[-1, 2])


def _find_leaks(
    texts: pa.Array, shared: Broadcast, n_items: int, least: float
) -> pa.Array:
    """Return each text's best match per item, with ``least`` as the minimum similarity.

    An item is compared with every passage that starts within half its length of a candidate window.
    """
    items, indexes = shared.value
    words, bounds = hash_words(texts)
    best_matches = [{} for _ in range(len(texts))]
    for windows in _find_candidate_windows(words, bounds, indexes):
        for item_idx, text_idx, first_start, last_start in _merge_nearby_windows(
            windows
        ):
            item_shingles, weights = (
                items[name][item_idx].values.to_numpy()
                for name in ("shingles", "weights")
            )
            text_words = words[bounds[text_idx] : bounds[text_idx + 1]]
            width = items["width"][item_idx].as_py()
            n_words = len(item_shingles) + width - 1
            first_start = first_start - n_words // 2
            stop = last_start + n_words // 2 + n_words
            text_shingles = shingle_hashes(
                _slice_with_padding(text_words, first_start, stop), width
            ).view(np.int64)
            cosines = window_cosines(
                text_shingles, item_shingles, weights, log1p(n_items)
            )
            similarity = cosines.max()
            start = first_start + cosines.argmax()
            if (
                similarity >= least
                and similarity > best_matches[text_idx].get(item_idx, (0,))[-1]
            ):
                start, stop = np.clip([start, start + n_words], 0, len(text_words))
                item_fields = (
                    *items["item"][item_idx].as_py().values(),
                    items["line"][item_idx].as_py() > 0,
                )
                best_matches[text_idx][item_idx] = (
                    *item_fields,
                    start,
                    stop - start,
                    similarity,
                )
    return pa.array(
        [list(matches.values()) for matches in best_matches], pa.list_(_LEAK_ARROW_TYPE)
    )


def _slice_with_padding(words: np.ndarray, start: int, stop: int) -> np.ndarray:
    """Return ``words[start:stop]``, padding each out-of-bounds position with a unique hash.

    Without padding, a partial match would score higher at a text boundary than in the middle.
    """
    positions = np.arange(start, stop)
    padded = mix64(positions.view(np.uint64))
    in_bounds = (positions >= 0) & (positions < len(words))
    padded[in_bounds] = words[positions[in_bounds]]
    return padded
