"""Tests that streaming results match batch results across micro-batches, restarts and replays."""

from collections import Counter
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from statistics import median
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import StreamingQueryException
from pyspark.sql import Row

from spend_outcomes.errors import ConfigurationError, SourceError
from spend_outcomes.plans.spending_reports import spending_composition
from spend_outcomes.session import ROCKSDB_PROVIDER, STATE_STORE_PROVIDER_KEY
from spend_outcomes.sources import files, open_sources
from spend_outcomes.sources.schemas import CANDIDATES, PROFILES, REVISIONS, SPENDING
from spend_outcomes.storage.keyed import CHANGES_PER_COMPACTION
from spend_outcomes.streaming import candidates, medians, spending
from spend_outcomes.streaming.runner import StreamJob
from tests.support.compare import (
    assert_matches_reference_sql,
    assert_same_rows,
    to_sorted_rows,
)
from tests.support.odd_tables import (
    HOT_CODE,
    generate_edge_case_tables,
    write_file,
    write_tables,
)
from tests.support.sessions import configured, run_concurrently

STREAMS = {
    candidates.stream_cohort_medians: CANDIDATES,
    candidates.stream_daily_candidate_intake: CANDIDATES,
    spending.stream_spending_long: SPENDING,
    spending.stream_spending_composition: SPENDING,
    spending.stream_spending_revisions: REVISIONS,
}
ONE_FILE_PER_TRIGGER_CONF = {"spark.spendOutcomes.filesPerTrigger": "1"}


def write_initial_batch(source_dir, table_name):
    """Write all tables, keeping a third of `table_name`; return a function that writes the rest."""
    tables = generate_edge_case_tables()
    write_tables(source_dir, tables | {table_name: tables[table_name][::3]})
    return lambda: [
        write_file(source_dir, table_name, f"late-{n}", tables[table_name][n::3])
        for n in (1, 2)
    ]


@contextmanager
def stopped_before_the_commit(from_version=1):
    """Inject and expect a stream failure between a batch's write and its checkpoint commit."""
    original_for_each_batch = StreamJob.for_each_batch

    def failing_for_each_batch(job, stream_df, handler, *mode):
        def process_then_fail(batch_df, version):
            handler(batch_df, version)
            if version >= from_version:
                raise InterruptedError("stopped on purpose")

        original_for_each_batch(job, stream_df, process_then_fail, *mode)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(StreamJob, "for_each_batch", failing_for_each_batch)
        with pytest.raises(StreamingQueryException, match="on purpose"):
            yield


@pytest.fixture(scope="module", params=["sample_dir", "empty_dir"])
def results(request, spark):
    source_dir = request.getfixturevalue(request.param)
    return source_dir, run_concurrently(lambda query: query(spark, source_dir), STREAMS)


@pytest.mark.parametrize("query", STREAMS)
def test_single_batch_matches_reference(results, query):
    source_dir, futures = results
    assert_matches_reference_sql(futures[query].result(), query.__name__, source_dir)


@pytest.mark.parametrize("query", STREAMS)
def test_matches_reference_after_late_files_failure_and_replay(
    spark, tmp_path, workspace, query
):
    source_dir = tmp_path / "sources"
    write_late_files = write_initial_batch(source_dir, STREAMS[query])
    query(spark, str(source_dir), workspace.root)
    write_late_files()
    with configured(spark, ONE_FILE_PER_TRIGGER_CONF):
        with stopped_before_the_commit():
            query(spark, str(source_dir), workspace.root)
        resumed_df = query(spark, str(source_dir), workspace.root)
    assert_matches_reference_sql(resumed_df, query.__name__, str(source_dir))


@pytest.mark.slow
@pytest.mark.parametrize(
    "query", [candidates.stream_cohort_medians, spending.stream_spending_composition]
)
def test_many_batches_match_reference_after_replay_across_compaction(
    spark, tmp_path, workspace, query
):
    source_dir = tmp_path / "sources"
    table_name = STREAMS[query]
    tables = generate_edge_case_tables()
    write_tables(source_dir, tables | {table_name: tables[table_name][::18]})
    for file_index in range(1, 18):
        write_file(
            source_dir,
            table_name,
            f"late-{file_index}",
            tables[table_name][file_index::18],
        )
    shuffle_conf = {"spark.sql.shuffle.partitions": "2"}
    with configured(spark, ONE_FILE_PER_TRIGGER_CONF | shuffle_conf):
        with stopped_before_the_commit(from_version=CHANGES_PER_COMPACTION):
            query(spark, str(source_dir), workspace.root)
        resumed_df = query(spark, str(source_dir), workspace.root)
    assert_matches_reference_sql(resumed_df, query.__name__, str(source_dir))
    assert list(Path(workspace.root).glob("streams/*/checkpoint/state/0/*/20.*"))


class CountingMapState(dict):
    """Fake per-key MapState that counts page reads."""

    reads = 0
    updateValue = dict.__setitem__

    def getValue(self, page_key):
        self.reads += 1
        return self[page_key]


def build_count_entries(rows):
    cells = (cell for row in rows for cell in enumerate(row) if cell[1] is not None)
    return np.array([(complex(*cell), 1) for cell in cells], medians.ENTRY_DTYPE)


VALUE_STRATEGY = (
    st.none() | st.sampled_from([-0.0, 0.0, 1.5]) | st.floats(-1e300, 1e300)
)


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.tuples(VALUE_STRATEGY, VALUE_STRATEGY), max_size=20), max_size=6
    ),
    st.integers(1, 9),
)
def test_paged_counts_give_exact_medians_after_every_batch(batches, page_entries):
    pages, directory, seen_rows = CountingMapState(), None, []
    for batch in batches:
        counts = medians.PagedCounts(pages, directory, 2, page_entries)
        counts.add(build_count_entries(batch))
        directory, seen_rows = counts.directory.tobytes(), seen_rows + batch
        columns = (
            [row[n] for row in seen_rows if row[n] is not None] for n in range(2)
        )
        assert counts.medians() == pytest.approx(
            [median(values) if values else None for values in columns]
        )
    assert all(
        len(page) <= page_entries * medians.ENTRY_DTYPE.itemsize
        for (page,) in pages.values()
    )


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.sampled_from(["", "a", "b"]), VALUE_STRATEGY, VALUE_STRATEGY)
    ),
    st.integers(1, 30),
)
def test_row_and_value_counts_are_independent_of_buffer_size(
    rows, max_buffered_entries
):
    schema = pa.schema(
        {"key": pa.string(), "first": pa.float64(), "second": pa.float64()}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    batches = [*table.to_batches(3), pa.RecordBatch.from_pylist([], schema)]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(medians, "_HELD_ENTRIES", max_buffered_entries)
        partial_counts = [
            row for batch in medians._count_values(batches) for row in batch.to_pylist()
        ]
    row_counts, value_counts = Counter(), Counter()
    for row in partial_counts:
        row_counts[row["key"]] += row["row_count"]
        for value, count in np.frombuffer(row["entries"], medians.ENTRY_DTYPE).tolist():
            value_counts[row["key"], value] += count
    assert row_counts == Counter(key for key, *_ in rows)
    assert value_counts == Counter(
        (key, cell)
        for key, *values in rows
        for cell in build_count_entries([values])["value"]
    )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.tuples(VALUE_STRATEGY, VALUE_STRATEGY), min_size=1, max_size=8),
        max_size=6,
    ),
    st.integers(1, 12),
)
def test_state_is_paged_only_when_distinct_values_exceed_page_size(
    batches, page_entries
):
    pages, summaries, seen_rows = CountingMapState(), [None], []
    summary_state = SimpleNamespace(get=lambda: summaries[-1], update=summaries.append)
    processor = medians._MedianProcessor("key", ["first", "second"], page_entries)
    processor.init(
        SimpleNamespace(
            getValueState=lambda *_: summary_state, getMapState=lambda *_: pages
        )
    )
    for batch in batches:
        seen_rows += batch
        rows = (
            Row(row_count=1, entries=build_count_entries([row]).tobytes())
            for row in batch
        )
        (result,) = processor.handleInputRows(("a",), rows, None)
        columns = (
            [row[n] for row in seen_rows if row[n] is not None] for n in range(2)
        )
        assert result[:2] == ("a", len(seen_rows))
        assert result[2:] == pytest.approx(
            [median(values) if values else None for values in columns]
        )
        assert bool(pages) == (
            len(set(build_count_entries(seen_rows)["value"])) > page_entries
        )
        assert len(summaries[-1][1]) <= page_entries * medians.ENTRY_DTYPE.itemsize


def test_small_batch_reads_few_pages_for_large_municipality():
    pages = CountingMapState()
    counts = medians.PagedCounts(pages, None, 1, 100)
    counts.add(build_count_entries(zip(range(100_000))))
    restored_counts = medians.PagedCounts(pages, counts.directory.tobytes(), 1, 100)
    restored_counts.add(build_count_entries([(7.5,)]))
    assert (restored_counts.medians(), len(pages), pages.reads) == ([49_999], 1001, 2)


def test_multi_page_medians_in_session_without_rocksdb(
    spark, tmp_path, workspace, monkeypatch
):
    monkeypatch.setattr(medians, "PAGE_ENTRIES", 5)
    monkeypatch.setattr(medians, "_HELD_ENTRIES", 50)
    source_dir = write_tables(tmp_path / "sources", generate_edge_case_tables())
    hdfs_provider = ROCKSDB_PROVIDER.replace("RocksDB", "HDFSBacked")
    session_conf = {
        STATE_STORE_PROVIDER_KEY: hdfs_provider,
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with configured(spark, session_conf):
        candidates.stream_cohort_medians(spark, source_dir, workspace.root)
        late_rows = [(1, HOT_CODE, 17, *[1.0] * 6, datetime.now(UTC))]
        write_file(tmp_path / "sources", CANDIDATES, "late", late_rows)
        result_df = candidates.stream_cohort_medians(spark, source_dir, workspace.root)
        assert spark.conf.get(STATE_STORE_PROVIDER_KEY) == hdfs_provider
    assert_matches_reference_sql(result_df, "stream_cohort_medians", source_dir)
    changes_path = workspace.path("streams/cohort-medians/table/changes/batch_number=2")
    assert to_sorted_rows(spark.read.parquet(changes_path), "entity_id") == [
        (HOT_CODE,)
    ]


def test_large_amounts_and_reversals_cancel_regardless_of_batch_boundaries(
    spark, tmp_path
):
    tables = generate_edge_case_tables()
    amounts = [1e20, 1.7e308, -1e20, -1.7e308]

    def stream_in_two_batches(split_index):
        source_dir = tmp_path / str(split_index)
        rows = [("110", "Saúde", amount) for amount in amounts]
        write_tables(
            source_dir, tables | {SPENDING: tables[SPENDING] + rows[:split_index]}
        )
        spending.stream_spending_composition(
            spark, str(source_dir), f"{source_dir}/out"
        )
        write_file(source_dir, SPENDING, "late", rows[split_index:])
        return spending.stream_spending_composition(
            spark, str(source_dir), f"{source_dir}/out"
        )

    with configured(spark, {"spark.sql.shuffle.partitions": "2"}):
        futures = run_concurrently(stream_in_two_batches, range(len(amounts)))
    zero_rows = [("110", "Saúde", 0.0)] * len(amounts)
    reference_dir = write_tables(
        tmp_path / "zeros", tables | {SPENDING: tables[SPENDING] + zero_rows}
    )
    for future in futures.values():
        assert_matches_reference_sql(
            future.result(), "stream_spending_composition", reference_dir
        )
    batch_result_df = spending_composition(spark, str(tmp_path / "1")).where(
        "size_band = 'ALL'"
    )
    assert_same_rows(batch_result_df.drop("size_band"), futures[1].result())


def test_changed_mean_is_emitted_once_and_only_later_batches_shuffle(
    spark, tmp_path, workspace, monkeypatch
):
    original_swapped_means = spending._swapped_means
    calls = []

    def spy_swapped_means(batch_df, **kwargs):
        means_df = original_swapped_means(batch_df, **kwargs)
        has_shuffle = (
            "Exchange" in means_df._jdf.queryExecution().executedPlan().toString()
        )
        calls.append((batch_df.count(), has_shuffle, to_sorted_rows(means_df)))
        return means_df

    monkeypatch.setattr(spending, "_swapped_means", spy_swapped_means)
    source_dir = tmp_path / "sources"
    valid_row = ("110", "Saúde", 2.0)
    invalid_rows = [(None, "Saúde", 1.0), ("110", None, 1.0), ("110", "Saúde", None)]
    write_tables(
        source_dir,
        generate_edge_case_tables() | {SPENDING: [valid_row, valid_row, *invalid_rows]},
    )
    spending.stream_spending_composition(spark, str(source_dir), workspace.root)
    write_file(
        source_dir,
        SPENDING,
        "late",
        [("110", "Saúde", 8.0), ("110", "", 0.0), *invalid_rows],
    )
    result_df = spending.stream_spending_composition(
        spark, str(source_dir), workspace.root
    )
    assert calls == [
        (3, False, [("110", "Saúde", 2.0, None)]),
        (4, True, [("110", "", 0.0, None), ("110", "Saúde", 4.0, 2.0)]),
    ]
    assert_matches_reference_sql(
        result_df, "stream_spending_composition", str(source_dir)
    )


def test_each_batch_validates_only_its_own_files(
    spark, tmp_path, workspace, monkeypatch
):
    validated_files = []
    monkeypatch.setattr(
        files, "require_columns", lambda *args: validated_files.append(args[2])
    )
    for file_indices in (range(2), range(2, 11)):
        for file_index in file_indices:
            write_file(tmp_path / "a folder", SPENDING, f"part-{file_index:02}", [])
        with configured(spark, ONE_FILE_PER_TRIGGER_CONF):
            sources = open_sources(spark, f"{tmp_path}/a folder")
            job = StreamJob(workspace, "idle", sources, SPENDING)
            job.for_each_batch(job.arrivals, lambda batch_df, version: None)
    assert sorted(Path(url).stem for (url,) in validated_files) == [
        f"part-{n:02}" for n in range(11)
    ]


def test_stream_fails_when_new_file_lacks_required_column(spark, tmp_path, workspace):
    source_dir = write_tables(tmp_path / "sources", generate_edge_case_tables())
    job = StreamJob(workspace, "copy", open_sources(spark, source_dir), SPENDING)
    invalid_table = pa.table({"category": ["Saúde"], "amount": [1.0]})
    pq.write_table(invalid_table, f"{source_dir}/{SPENDING}.parquet/part-9.parquet")
    with pytest.raises(SourceError, match=r"lacks .* entity_id in .*part-9"):
        job.append(job.arrivals, lambda batch_df: batch_df)


def test_stream_fails_when_output_exists_without_checkpoint(spark, odd_dir, workspace):
    Path(workspace.path("streams", "daily-intake", "table")).mkdir(parents=True)
    with pytest.raises(ConfigurationError, match="checkpoint is gone"):
        candidates.stream_daily_candidate_intake(spark, odd_dir, workspace.root)


def test_stream_can_start_before_first_file_arrives(spark, tmp_path, workspace):
    source_dir = tmp_path / "sources"
    (source_dir / f"{REVISIONS}.parquet").mkdir(parents=True)
    assert spending.stream_spending_revisions(
        spark, str(source_dir), workspace.root
    ).isEmpty()
    write_tables(source_dir, generate_edge_case_tables())
    latest_df = spending.stream_spending_revisions(
        spark, str(source_dir), workspace.root
    )
    assert_matches_reference_sql(
        latest_df, "stream_spending_revisions", str(source_dir)
    )
