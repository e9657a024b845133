"""Range-partition a table into chunks with roughly equal row counts, even with skewed keys.

Key histograms are pushed down to the source, so each query returns only a few hundred values.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise
from typing import NamedTuple

MATCH_ALL_PREDICATE = "1 = 1"

# Number of equal-width bins per histogram query. Bins that are too coarse are refined recursively.
_NUM_BINS = 128

# Stop refining a bin once it holds at most this fraction of the target chunk size.
_MAX_BIN_SHARE = 0.25

# Maximum distance from a split point to an ideal boundary, as a fraction of the target chunk size.
_SKEW_TOLERANCE = 0.4


@dataclass(frozen=True)
class KeyStats:
    """Row count and min/max key of a table or histogram bin."""

    rows: int
    low: int | None
    high: int | None


class SplitPoint(NamedTuple):
    """A range boundary: a SQL condition matching the keys before it, and the preceding row count.

    Null keys sort first.
    """

    condition: str
    rows_before: int


def find_integer_split_points(
    column: str,
    key_stats: KeyStats,
    num_chunks: int,
    compute_histogram: Callable[[str, str], list[KeyStats]],
) -> list[SplitPoint]:
    """Return candidate split points for ``num_chunks`` chunks, as even as duplicate keys allow.

    ``compute_histogram`` takes a SQL expression and a predicate, and returns key statistics for
    the matching rows, grouped by the expression. Each bin is narrowed to its actual min/max key,
    so an outlier key costs one extra query but does not take up a chunk.
    """
    target_size = key_stats.rows / num_chunks

    def split_range(range_stats: KeyStats, rows_before: int) -> Iterator[SplitPoint]:
        contains_boundary = rows_before // target_size + 1 < min(
            (rows_before + range_stats.rows) / target_size, num_chunks
        )
        if (
            range_stats.low == range_stats.high
            or range_stats.rows <= _MAX_BIN_SHARE * target_size
            or not contains_boundary
        ):
            return
        width = range_stats.high - range_stats.low + 1
        edges = sorted(
            {range_stats.low + width * index // _NUM_BINS for index in range(_NUM_BINS)}
        )
        range_predicate = (
            f"{column} >= {range_stats.low} AND {column} <= {range_stats.high}"
        )
        bins = sorted(
            compute_histogram(_bin_sql(column, edges), range_predicate),
            key=lambda bin_stats: bin_stats.low,
        )
        rows_before += max(
            range_stats.rows - sum(bin_stats.rows for bin_stats in bins), 0
        )
        for bin_stats in bins:
            yield SplitPoint(f"{column} < {bin_stats.low}", rows_before)
            yield from split_range(bin_stats, rows_before)
            rows_before += bin_stats.rows

    return list(split_range(key_stats, 0)) if key_stats.rows else []


def build_range_predicates(
    column: str, split_points: Sequence[SplitPoint], row_count: int, num_chunks: int
) -> list[tuple[str, int]]:
    """Return (predicate, chunk count) pairs such that every row matches exactly one predicate.

    A range spans multiple chunks only when it contains a hot key.
    """
    # Keep the offsets monotonic, since concurrent writes can make the counts inconsistent.
    offsets = accumulate(
        [0, *(point.rows_before for point in split_points), row_count], max
    )
    ranges = []
    for group, num_splits in group_into_balanced_chunks(
        [end - start for start, end in pairwise(offsets)], num_chunks
    ):
        upper_bound = (
            split_points[group.stop - 1].condition
            if group.stop <= len(split_points)
            else MATCH_ALL_PREDICATE
        )
        if group.start:
            ranges.append(
                (
                    f"NOT ({split_points[group.start - 1].condition}) AND {upper_bound}",
                    num_splits,
                )
            )
        else:
            ranges.append((f"({upper_bound} OR {column} IS NULL)", num_splits))
    return ranges


def group_into_balanced_chunks(
    sizes: Sequence[int], num_chunks: int
) -> list[tuple[slice, int]]:
    """Group consecutive items into slices, each with the number of equal-sized chunks it spans."""
    total = sum(sizes)
    num_chunks = max(min(num_chunks, total), 1)
    best_splits = {}
    for index, cumulative_size in enumerate(accumulate(sizes[:-1]), start=1):
        chunk_position = cumulative_size * num_chunks / max(total, 1)
        boundary, deviation = round(chunk_position), abs(
            chunk_position - round(chunk_position)
        )
        if 0 < boundary < num_chunks and deviation <= _SKEW_TOLERANCE:
            best_splits[boundary] = min(
                best_splits.get(boundary, (1, 0)), (deviation, index)
            )
    inner_boundaries = (
        (boundary, index) for boundary, (_, index) in best_splits.items()
    )
    boundary_pairs = pairwise([(0, 0), *inner_boundaries, (num_chunks, len(sizes))])
    return [
        (slice(start, stop), stop_chunk - start_chunk)
        for (start_chunk, start), (stop_chunk, stop) in boundary_pairs
    ]


def _bin_sql(column: str, edges: Sequence[int], start_index: int = 0) -> str:
    """Return SQL for a key's bin index, using a binary search to avoid database rounding errors."""
    if len(edges) == 1:
        return str(start_index)
    middle = len(edges) // 2
    lower_sql = _bin_sql(column, edges[:middle], start_index)
    upper_sql = _bin_sql(column, edges[middle:], start_index + middle)
    return f"CASE WHEN {column} < {edges[middle]} THEN {lower_sql} ELSE {upper_sql} END"
