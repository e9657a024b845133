"""Split texts into pieces so that identical byte windows fall in pieces with the same anchor.

A window's anchor is its minimizer: the smallest hash among its ``gram``-byte substrings (Roberts et
al., 2004). A piece is a run of consecutive windows sharing an anchor, so adjacent pieces overlap.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from spend_outcomes.llm.common.arrays import offsets, concat_ranges, iter_slices
from spend_outcomes.llm.common.hashing import substring_hashes

# Periodic text has the same anchor throughout, so cap the piece size to fit within a shard.
_WINDOWS_PER_PIECE = 4096
_SLICE_BYTES = 1 << 16

_PIECES_SCHEMA = (
    "doc struct<id: long, digest: long>, start int, length int, "
    "anchor long, content binary, is_periodic boolean"
)


def split_into_pieces(segments: DataFrame, window: int, gram: int) -> DataFrame:
    """Split (doc, start, bytes) rows into (doc, start, length, anchor, content, is_periodic).

    Every window of a segment belongs to exactly one piece. ``content`` is a 128-bit digest of the
    piece. ``is_periodic`` is true if the piece contains its anchor more than once; otherwise all
    of its windows are distinct.
    """
    split_fn = partial(_split_batches, window=window, gram=gram)
    return segments.select("doc", "start", "bytes").mapInArrow(split_fn, _PIECES_SCHEMA)


def _split_batches(
    batches: Iterator[pa.RecordBatch], window: int, gram: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        slices = iter_slices(batch["bytes"], _SLICE_BYTES)
        yield pa.concat_batches([_cut(batch[rows], window, gram) for rows in slices])


def _cut(batch: pa.RecordBatch, window: int, gram: int) -> pa.RecordBatch:
    """Split segments into pieces; each segment must be at least ``window`` bytes long."""
    texts = batch["bytes"].to_pylist()
    data = b"".join(texts)
    bounds = offsets([len(text) for text in texts])
    gram_hashes = substring_hashes(
        np.frombuffer(data, np.uint8), slice(-gram), slice(gram, None)
    )
    anchors = _sliding_minimum(gram_hashes, window - gram + 1)

    last_window_starts = bounds[1:] - window
    anchor_changes = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
    splits = np.unique(
        np.concatenate([anchor_changes, bounds[:-1], last_window_starts + 1])
    )
    n_pieces = -(-np.diff(splits) // _WINDOWS_PER_PIECE)
    starts = (
        np.repeat(splits[:-1], n_pieces)
        + concat_ranges(np.zeros_like(n_pieces), n_pieces) * _WINDOWS_PER_PIECE
    )
    stops = np.append(starts[1:], splits[-1]) + window - 1
    row = np.searchsorted(bounds, starts, "right") - 1
    in_bounds = starts <= last_window_starts[row]
    starts, stops, row = starts[in_bounds], stops[in_bounds], row[in_bounds]

    n_grams = stops - starts - gram + 1
    is_anchor = gram_hashes[concat_ranges(starts, n_grams)] == np.repeat(
        anchors[starts], n_grams
    )
    n_anchors = np.diff(np.searchsorted(np.flatnonzero(is_anchor), offsets(n_grams)))
    digests = [
        xxhash.xxh3_128_digest(data[a:b])
        for a, b in zip(starts.tolist(), stops.tolist())
    ]
    return pa.record_batch(
        {
            "doc": batch["doc"].take(row),
            "start": (batch["start"].to_numpy()[row] + starts - bounds[row]).astype(
                np.int32
            ),
            "length": (stops - starts).astype(np.int32),
            "anchor": anchors[starts].view(np.int64),
            "content": pa.array(digests, pa.binary()),
            "is_periodic": n_anchors > 1,
        }
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values
