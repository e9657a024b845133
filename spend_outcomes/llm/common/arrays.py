"""Helpers for running NumPy and Arrow code on whole texts in size-bounded batches."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Intermediate arrays use tens of bytes per byte of text; small slices keep them in the CPU cache.
_SLICE_BYTES = 1 << 19


def sanitize_text(col_name: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with replacement characters."""
    return F.coalesce(F.make_valid_utf8(col_name), F.lit(""))


def iter_slices(array: pa.Array, target_size: int = _SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of texts or lists of up to ``target_size`` bytes or items, plus one more row."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(array.type) else pc.binary_length
    )
    lengths = length_fn(array).fill_null(0).to_numpy()
    slice_ids = (np.cumsum(lengths) - lengths) // target_size
    bounds = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(array)]
    return (slice(start, stop) for start, stop in pairwise(bounds))


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = _SLICE_BYTES,
) -> Column:
    """Apply ``func`` to the ``text`` column as an Arrow UDF; it must return one value per text."""

    @F.arrow_udf(return_type)
    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[rows]) for rows in iter_slices(texts, slice_bytes)]
        )

    return apply_to_slices(sanitize_text())


def offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with these sizes, plus the end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for every start and size."""
    bounds = offsets(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of all code points and the offset of each text within it."""
    strings = texts.to_pylist()
    code_points = np.frombuffer("".join(strings).encode("utf-32-le"), "<u4")
    return code_points, offsets(np.fromiter(map(len, strings), np.int64))


def classify_code_points(
    code_points: np.ndarray, classify: Callable[[str], int]
) -> np.ndarray:
    """Map code points to uint8 class IDs, calling ``classify`` once per distinct character."""
    lookup = np.zeros(int(code_points.max(initial=0)) + 1, np.uint8)
    lookup[code_points] = 1
    distinct_points = np.flatnonzero(lookup)
    lookup[distinct_points] = [
        classify(chr(code_point)) for code_point in distinct_points
    ]
    return lookup.take(code_points)
