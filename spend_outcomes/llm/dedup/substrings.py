"""Exact substring deduplication: remove every long byte string that repeats in the corpus.

Texts are split into pieces keyed by anchor, so all occurrences of a substring map to the same
shard. Bytes are shuffled to a shard only for pieces that could match a different piece. Each shard
builds a suffix array and uses longest common prefixes (LCP) to find the exact repeats.
"""

from collections.abc import Callable
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spend_outcomes.llm.common.arrays import offsets
from spend_outcomes.llm.common.documents import (
    document_key,
    complement_spans,
    bind_once,
    join_document_results,
)
from spend_outcomes.llm.dedup.anchors import split_into_pieces
from spend_outcomes.llm.dedup.induced_sorting import (
    compute_permuted_lcp,
    build_suffix_array,
)
from spend_outcomes.operators.counting import union_all
from spend_outcomes.operators.joins import join_group_aggregates
from spend_outcomes.storage.scratch import materialize, materialize_with_metric

MIN_BYTES = 400
SHARD_BYTES = 1 << 19

# Suffix sorting costs far more per byte than Spark's partition sizing assumes.
_SHARDS_PER_TASK = 2

_WINDOWS_PER_SEGMENT = 1 << 17

# Inclusive range of UTF-8 continuation bytes.
_UTF8_CONTINUATION_RANGE = b"\x80", b"\xbf"


def remove_repeated_strings(
    docs: DataFrame, min_bytes: int = MIN_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Add ``kept_bytes``: each text with the spans from ``find_repeated_spans`` removed.

    Also adds ``n_bytes``, ``n_removed`` and ``removed_spans``, a list of (start, length) in bytes.
    A span may end mid-character, so ``kept_bytes`` may not be valid UTF-8; ``kept_text`` drops
    these partial characters. Null and empty texts have zero bytes, and a null text stays null. Rows
    with the same ``doc_id`` and ``text`` count as one document rather than as repeats, even if the
    id is null. Other columns pass through, and empty input produces empty output.
    """
    spans_by_doc = (
        find_repeated_spans(docs, min_bytes, shard_bytes)
        .groupBy("doc")
        .agg(
            F.sort_array(F.collect_list(F.struct("start", "length"))).alias("spans"),
            F.sum("length").alias("n_removed"),
        )
    )

    def build_output_columns(result: Column) -> dict[str, Column]:
        spans = F.coalesce(result["spans"], F.array())
        n_bytes = F.zeroifnull(F.octet_length("text"))
        kept_spans = complement_spans(spans, n_bytes)
        cleaned_text = F.when(
            F.size(spans) > 0, _concat_segments(kept_spans, _slice_at_char_boundaries)
        )
        return {
            "n_bytes": n_bytes.cast("long"),
            "n_removed": F.zeroifnull(result["n_removed"]),
            "removed_spans": spans,
            "kept_bytes": _concat_segments(kept_spans, _slice_bytes).cast("binary"),
            "kept_text": cleaned_text.otherwise(F.col("text")),
        }

    return join_document_results(docs, materialize(spans_by_doc), build_output_columns)


def find_repeated_spans(
    docs: DataFrame, min_bytes: int = MIN_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return (doc, start, length) for each maximal byte span covered by repeated substrings.

    A substring of ``min_bytes`` UTF-8 bytes is repeated if it also occurs at another position, in
    the same document or a different one. All occurrences count, including overlapping ones, and
    matches never cross document boundaries. ``shard_bytes`` sets the average suffix array size and
    does not affect the result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    texts = docs.select(document_key().alias("doc"), _text_bytes().alias("bytes"))
    segments = _split_into_segments(texts, min_bytes)
    span_dfs = []
    slack = min_bytes * 3 // 4
    while True:
        pieces = materialize(split_into_pieces(segments, min_bytes, min_bytes - slack))
        distinct_pieces = _deduplicate_pieces(pieces)
        # An anchor that spans the whole window cannot be lengthened to reduce skew.
        is_skewed = (F.col("anchor_bytes") > shard_bytes) & F.lit(slack > 0)
        candidates, (bytes_to_sort, n_skewed) = materialize_with_metric(
            _with_bytes(
                distinct_pieces.where("needs_sorting").withColumn(
                    "is_crowded", is_skewed
                ),
                texts,
            ),
            F.expr("array(sum(IF(is_crowded, 0, length)), count_if(is_crowded))"),
        )
        duplicates = distinct_pieces.where("is_copied").select("content", "copies")
        span_dfs.append(
            join_group_aggregates(pieces, duplicates, ["content"], "copies")
        )
        n_shards = ceil((bytes_to_sort or 1) / shard_bytes)
        span_dfs.append(
            _search_shards(candidates.where("NOT is_crowded"), n_shards, min_bytes)
        )
        if not n_skewed:
            return _merge_spans(
                union_all(df.select("doc", "start", "length") for df in span_dfs)
            )
        # Many distinct pieces share an anchor. Re-split them with longer anchors to reduce skew.
        segments = candidates.where("is_crowded")
        slack = slack // 8


def _text_bytes() -> Column:
    return F.coalesce("text", F.lit("")).cast("binary")


def _concat_segments(
    spans: Column, slice_fn: Callable[[Column, Column, Column], Column]
) -> Column:
    """Slice the text bytes with ``slice_fn`` at each (start, length) and concatenate the results."""

    def slice_spans(whole: Column) -> Column:
        return F.transform(
            spans, lambda span: slice_fn(whole, span.start, span.start + span["length"])
        )

    return F.array_join(bind_once(_text_bytes(), slice_spans), "")


def _slice_bytes(whole: Column, start: Column, stop: Column) -> Column:
    return whole.substr(start + 1, stop - start).cast("string")


def _slice_at_char_boundaries(whole: Column, start: Column, stop: Column) -> Column:
    def find_boundary(offset: Column, step: int) -> Column:
        """Return the nearest UTF-8 character boundary from ``offset`` in direction ``step``."""
        candidates = F.sequence(offset, offset + 3 * step)
        boundaries = F.filter(
            candidates,
            lambda pos: ~whole.substr(pos + 1, F.lit(1)).between(
                *_UTF8_CONTINUATION_RANGE
            ),
        )
        return F.coalesce(F.get(boundaries, 0), offset)

    return _slice_bytes(whole, find_boundary(start, 1), find_boundary(stop, -1))


def _split_into_segments(texts: DataFrame, window: int) -> DataFrame:
    """Split each text into overlapping segments to bound memory use in Python workers."""
    text_bytes = F.col("bytes")
    starts = F.sequence(
        F.lit(0), F.length(text_bytes) - window, F.lit(_WINDOWS_PER_SEGMENT)
    )
    segment = text_bytes.substr(
        F.col("start") + 1, F.lit(_WINDOWS_PER_SEGMENT + window - 1)
    )
    return (
        texts.where(F.length(text_bytes) >= window)
        .withColumn("start", F.explode(starts))
        .withColumn("bytes", segment)
    )


def _deduplicate_pieces(pieces: DataFrame) -> DataFrame:
    """Return the first occurrence of each distinct piece that could contain a repeated window.

    A piece with a duplicate elsewhere is repeated in full. It is still flagged ``needs_sorting`` if
    its anchor has non-duplicated pieces, since those may share some of its windows.
    """
    anchors = materialize(
        pieces.groupBy("anchor")
        .agg(F.count("*").alias("uses"), F.max("is_periodic").alias("any_periodic"))
        .where("uses > 1 OR any_periodic")
        .drop("any_periodic")
    )
    location = F.struct("doc", "start")
    distinct_pieces = materialize(
        join_group_aggregates(pieces, anchors, ["anchor"], "uses")
        .groupBy("anchor", "content", "length", "is_periodic")
        .agg(
            F.min(location).alias("first"),
            (F.min(location) != F.max(location)).alias("is_copied"),
            F.count("*").alias("copies"),
        )
    )
    anchor_stats = materialize(
        distinct_pieces.groupBy("anchor").agg(
            F.count("*").alias("n_kinds"),
            F.sum("length").alias("anchor_bytes"),
            F.every("is_copied").alias("all_copied"),
        )
    )
    return join_group_aggregates(
        distinct_pieces, anchor_stats, ["anchor"], "n_kinds"
    ).selectExpr(
        "first.*",
        "* EXCEPT (first)",
        "(n_kinds > 1 OR is_periodic) AND NOT all_copied AS needs_sorting",
    )


def _with_bytes(pieces: DataFrame, texts: DataFrame) -> DataFrame:
    """Extract each piece's bytes from its document, reading each document only once."""
    fields = ["start", "length", "anchor", "is_crowded"]
    pieces_by_doc = pieces.groupBy("doc").agg(
        F.collect_list(F.struct(*fields)).alias("pieces")
    )
    pieces_with_bytes = F.transform(
        "pieces",
        lambda piece: piece.withField(
            "bytes", F.col("bytes").substr(piece["start"] + 1, piece["length"])
        ),
    )
    return texts.join(materialize(pieces_by_doc), "doc").select(
        "doc", F.inline(pieces_with_bytes)
    )


def _search_shards(pieces: DataFrame, n_shards: int, window: int) -> DataFrame:
    def search(shard: pa.Table) -> pa.Table:
        return _find_repeats_in_shard(shard, window)

    shard_id = F.pmod(F.xxhash64("anchor"), F.lit(n_shards)).alias("shard")
    return materialize(
        pieces.select(shard_id, "doc", "start", "bytes")
        .repartition(ceil(n_shards / _SHARDS_PER_TASK), "shard")
        .distinct()
        .groupBy("shard")
        .applyInArrow(
            search, "doc struct<id: long, digest: long>, start int, length int"
        )
    )


def _find_repeats_in_shard(shard: pa.Table, window: int) -> pa.Table:
    """Return the spans of windows that are a common prefix of adjacent suffix array entries."""
    pieces = shard["bytes"].to_pylist()
    bounds = offsets([len(piece) + 1 for piece in pieces])
    # Reserve two sentinels: 1 terminates each piece and 0 terminates the shard.
    text = np.frombuffer(b" ".join([*pieces, b" "]), np.uint8) + np.uint16(2)
    text[bounds[1:] - 1], text[-1] = 1, 0

    suffix_array = build_suffix_array(text)
    matches_previous = compute_permuted_lcp(text, suffix_array)[suffix_array] >= window
    is_repeated = np.zeros(len(text), bool)
    is_repeated[suffix_array] = matches_previous | np.roll(matches_previous, -1)
    remaining_bytes = np.repeat(bounds[1:] - 1, np.diff(bounds)) - np.arange(bounds[-1])

    run_bounds = np.flatnonzero(
        np.diff(is_repeated[:-1] & (remaining_bytes >= window), prepend=False)
    )
    starts, stops = run_bounds[0::2], run_bounds[1::2]
    piece_idx = np.searchsorted(bounds, starts, "right") - 1
    return pa.table(
        {
            "doc": shard["doc"].take(piece_idx),
            "start": (
                shard["start"].to_numpy()[piece_idx] + starts - bounds[piece_idx]
            ).astype(np.int32),
            "length": (stops - starts + window - 1).astype(np.int32),
        }
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each document."""
    doc_window = Window.partitionBy("doc").orderBy("start", "length")
    end = F.col("start") + F.col("length")
    prev_max_end = F.max(end).over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged_start = F.when(
        F.col("start") > F.coalesce(prev_max_end, F.lit(-1)), F.col("start")
    )
    return (
        spans.withColumn("opening", merged_start)
        .select(
            "doc", F.max("opening").over(doc_window).alias("start"), end.alias("end")
        )
        .groupBy("doc", "start")
        .agg((F.max("end") - F.col("start")).alias("length"))
    )
