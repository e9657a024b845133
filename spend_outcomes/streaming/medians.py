"""Exact streaming medians per key, backed by Spark's state store.

Each key's state holds the value counts of every column. For most keys these fit in a single state
value. Larger histograms move to map state, split into pages that each cover a bounded value range,
so no state value grows with a key's data. A micro-batch reads state only for the keys it contains,
and only the pages that it updates or needs for a median.
"""

import sys
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.streaming.stateful_processor import MapState, TimerValues

PAGE_ENTRIES = 4096

# Number of value counts a task buffers and merges in memory before flushing.
_HELD_ENTRIES = 1 << 20

# Encode (column index, value) as a complex number, because NumPy sorts those lexicographically.
ENTRY_DTYPE = np.dtype([("value", "<c16"), ("count", "<i8")])

# Each key stores either inline value counts or a page directory.
_SUMMARY_SCHEMA = "row_count long, entries binary, directory binary"

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def running_medians(stream: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Return ``row_count`` and exact running medians for each non-null key, in update mode.

    Nulls are skipped per column. Each task pre-aggregates chunks of about two million values
    before the shuffle, so a hot key receives only one row per chunk.
    """
    rows = stream.where(stream[key].isNotNull()).select(key, *columns)
    value_counts = rows.mapInArrow(
        _count_values, "key string, row_count long, entries binary"
    )
    schema = ", ".join(
        [f"{key} string", "row_count long", *(f"{name} double" for name in columns)]
    )
    processor = _MedianProcessor(key, columns, PAGE_ENTRIES)
    return value_counts.groupBy("key").transformWithState(
        processor, schema, "Update", "None"
    )


class PagedCounts:
    """Paged value counts for one key. ``directory`` holds each page's minimum and column totals."""

    def __init__(
        self, pages: MapState, directory: bytes | None, n_columns: int, page_size: int
    ):
        dtype = np.dtype(
            [("low", "<c16"), ("page", "<i8"), ("totals", "<i8", (n_columns,))]
        )
        self.directory = (
            np.frombuffer(directory, dtype) if directory else np.zeros(1, dtype)
        )
        self._pages = pages
        self._page_entries = page_size
        self._width = n_columns
        self._last = (
            (None, None)
            if self.directory["totals"].any()
            else (0, np.empty(0, ENTRY_DTYPE))
        )

    def add(self, entries: np.ndarray) -> None:
        """Merge counts into their pages, splitting any page that exceeds the size limit."""
        page_indices = self.directory["low"][1:].searchsorted(entries["value"], "right")
        order = page_indices.argsort()
        affected_indices, starts = np.unique(page_indices[order], return_index=True)
        new_rows, n_pages = [], len(self.directory)
        for page_index, new_entries in zip(
            affected_indices, np.split(entries[order], starts[1:])
        ):
            page_id = int(self.directory["page"][page_index])
            merged = _merge_entries(np.concatenate([self._read(page_id), new_entries]))
            parts = np.array_split(merged, -(-len(merged) // self._page_entries))
            new_rows += map(
                self._write, [page_id, *range(n_pages, n_pages + len(parts))], parts
            )
            n_pages += len(parts) - 1
        unchanged_rows = np.delete(self.directory, affected_indices)
        directory = np.concatenate(
            [unchanged_rows, np.array(new_rows, unchanged_rows.dtype)]
        )
        self.directory = directory[directory["low"].argsort()]

    def medians(self) -> list[float | None]:
        """Return each column's median (the mean of the two middle values), or None if empty."""
        return _compute_medians(self.directory["totals"].sum(0), self._values_at)

    def _values_at(self, ranks: np.ndarray) -> np.ndarray:
        sizes = self.directory["totals"].sum(1)
        ends = sizes.cumsum()
        values = np.zeros(ranks.shape)
        page_indices = ends.searchsorted(ranks, "right")
        for index in set(page_indices.flat):
            entries = self._read(int(self.directory["page"][index]))
            in_page = page_indices == index
            values[in_page] = _values_at(
                entries, ranks[in_page] - ends[index] + sizes[index]
            )
        return values

    def _read(self, page_id: int) -> np.ndarray:
        if self._last[0] != page_id:
            self._last = page_id, np.frombuffer(
                self._pages.getValue((page_id,))[0], ENTRY_DTYPE
            )
        return self._last[1]

    def _write(self, page_id: int, entries: np.ndarray) -> tuple:
        """Write a page to the state store and return its directory row."""
        self._pages.updateValue((page_id,), (entries.tobytes(),))
        self._last = page_id, entries
        return entries["value"][0], page_id, _column_totals(entries, self._width)


class _MedianProcessor(StatefulProcessor):
    def __init__(self, key: str, columns: Sequence[str], page_size: int):
        self._result = Row(key, "row_count", *columns)
        self._width = len(columns)
        self._page_entries = page_size

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._summary = handle.getValueState("summary", _SUMMARY_SCHEMA)
        self._pages = handle.getMapState("pages", "page long", "entries binary")

    def handleInputRows(
        self, key: tuple, rows: Iterator[Row], timerValues: TimerValues
    ) -> Iterator[Row]:
        row_count, inline_entries, directory = self._summary.get() or (0, b"", b"")
        buffer = bytearray(inline_entries)
        for row in rows:
            row_count += row.row_count
            buffer += row.entries
            if len(buffer) > _HELD_ENTRIES * ENTRY_DTYPE.itemsize:
                counts = self._paged(directory, np.frombuffer(buffer, ENTRY_DTYPE))
                directory = counts.directory.tobytes()
                buffer = bytearray()
        entries = _merge_entries(np.frombuffer(buffer, ENTRY_DTYPE))
        if directory or len(entries) > self._page_entries:
            counts = self._paged(directory, entries)
            self._summary.update((row_count, b"", counts.directory.tobytes()))
            medians = counts.medians()
        else:
            self._summary.update((row_count, entries.tobytes(), b""))
            medians = _compute_medians(
                _column_totals(entries, self._width), partial(_values_at, entries)
            )
        yield self._result(*key, row_count, *medians)

    def _paged(self, directory: bytes, new_entries: np.ndarray) -> PagedCounts:
        counts = PagedCounts(self._pages, directory, self._width, self._page_entries)
        counts.add(new_entries)
        return counts


def _compute_medians(
    totals: np.ndarray, values_at: Callable[[np.ndarray], np.ndarray]
) -> list:
    """Compute each column's median from global ranks into the values sorted by (column, value)."""
    ranks = totals.cumsum() - totals + [(totals - 1) // 2, totals // 2]
    lower, upper = values_at(ranks[:, totals > 0])
    medians = iter((lower + (upper - lower) / 2).tolist())
    return [next(medians) if total else None for total in totals.tolist()]


def _values_at(entries: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    return entries["value"].imag[entries["count"].cumsum().searchsorted(ranks, "right")]


def _column_totals(entries: np.ndarray, n_columns: int) -> np.ndarray:
    column_indices = entries["value"].real.astype(np.intp)
    return np.bincount(column_indices, entries["count"], n_columns).astype(np.int64)


def _merge_entries(entries: np.ndarray) -> np.ndarray:
    values, inverse = np.unique(entries["value"], return_inverse=True)
    merged = np.empty(len(values), ENTRY_DTYPE)
    merged["value"], merged["count"] = values, np.bincount(inverse, entries["count"])
    return merged


def _count_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate (key, *columns) batches into row counts and serialized value counts per key."""
    buffer, n_cells = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        n_cells += batch.num_rows * batch.num_columns
        if n_cells > 2 * _HELD_ENTRIES:
            yield _pack_value_counts(pa.Table.from_batches(buffer))
            buffer, n_cells = [], 0
    if buffer:
        yield _pack_value_counts(pa.Table.from_batches(buffer))


def _pack_value_counts(rows: pa.Table) -> pa.RecordBatch:
    """Dictionary-encode keys and values, then count (key, value) pairs with one integer sort."""
    keys, *columns = (
        column.combine_chunks().dictionary_encode(null_encoding="encode")
        for column in rows.columns
    )
    key_codes = keys.indices.to_numpy().astype(np.int64)
    n_keys = len(keys.dictionary)
    sizes = [len(column.dictionary) for column in columns]
    values = np.empty(sum(sizes), ENTRY_DTYPE["value"])
    values.real = np.repeat(np.arange(len(columns)), sizes)
    values.imag = pa.chunked_array([column.dictionary for column in columns]).to_numpy()
    offsets = np.cumsum(sizes) - sizes
    codes = (
        np.stack([column.indices.to_numpy() for column in columns]) + offsets[:, None]
    )
    valid = ~np.isnan(values)
    pairs, counts = np.unique(
        (key_codes * len(values) + codes)[valid[codes]], return_counts=True
    )
    key_indices, value_indices = np.divmod(pairs, len(values))
    entries = np.empty(len(pairs), ENTRY_DTYPE)
    entries["value"], entries["count"] = values[value_indices], counts
    entries_by_key = np.split(entries, key_indices.searchsorted(np.arange(1, n_keys)))
    return pa.record_batch(
        {
            "key": keys.dictionary,
            "row_count": np.bincount(key_codes),
            "entries": [key_entries.tobytes() for key_entries in entries_by_key],
        }
    )
