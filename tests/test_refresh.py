"""Tests that incremental updates match a full rebuild and are idempotent."""

import pytest

from spend_outcomes.operators.filters import filter_cohort
from spend_outcomes.plans import refresh
from spend_outcomes.plans.ingestion import Ingestion, open_long_table
from spend_outcomes.sources import open_sources
from spend_outcomes.sources.schemas import CANDIDATES, REVISIONS
from spend_outcomes.storage.keyed import KeyedTable
from tests.support.compare import (
    assert_matches_reference_sql,
    assert_same_rows,
    to_sorted_rows,
)
from tests.support.sessions import (
    NO_BROADCAST_CONF,
    SMALL_GROUPS_CONF,
    configured,
    run_concurrently,
)

QUERIES = [
    refresh.merge_spending_revisions,
    refresh.refresh_long_after_revisions,
    refresh.refresh_medians_with_new_candidates,
]


@pytest.fixture(scope="module", params=["sample_dir", "empty_dir"])
def results(request, spark):
    source_dir = request.getfixturevalue(request.param)
    return source_dir, run_concurrently(lambda query: query(spark, source_dir), QUERIES)


@pytest.mark.parametrize("query", QUERIES)
def test_matches_reference_sql(results, query):
    source_dir, futures = results
    assert_matches_reference_sql(futures[query].result(), query.__name__, source_dir)


@pytest.mark.parametrize("query", QUERIES)
def test_matches_reference_sql_without_broadcast(spark, odd_dir, query):
    with configured(spark, SMALL_GROUPS_CONF | NO_BROADCAST_CONF):
        assert_matches_reference_sql(query(spark, odd_dir), query.__name__, odd_dir)


def test_spending_revision_upsert_is_idempotent(spark, odd_dir, workspace):
    merged_df = refresh.merge_spending_revisions(spark, odd_dir, workspace.root)
    assert_matches_reference_sql(merged_df, "merge_spending_revisions", odd_dir)
    spending_table = KeyedTable.open(
        spark, workspace.path(refresh.REVISED_SPENDING_PATH), "revise-spending"
    )
    refresh.upsert_spending_revisions(
        spending_table, open_sources(spark, odd_dir).read(REVISIONS)
    )
    assert_same_rows(spending_table.read(), merged_df)


def test_snapshot_refresh_matches_full_rebuild_and_is_idempotent(
    spark, odd_dir, workspace
):
    changes_df = refresh.refresh_long_after_revisions(spark, odd_dir, workspace.root)
    assert_matches_reference_sql(changes_df, "refresh_long_after_revisions", odd_dir)
    ingestion = Ingestion(open_sources(spark, odd_dir))
    rebuilt = ingestion.enrich(
        refresh.merge_spending_revisions(spark, odd_dir)
    ).toArrow()
    assert_same_rows(open_long_table(workspace).read(), rebuilt)
    refresh.upsert_long_table_revisions(
        open_long_table(workspace), ingestion, ingestion.sources.read(REVISIONS)
    )
    assert_same_rows(open_long_table(workspace).read(), rebuilt)


def test_only_municipalities_with_new_results_are_upserted(spark, odd_dir, workspace):
    report_df = refresh.refresh_medians_with_new_candidates(
        spark, odd_dir, workspace.root
    )
    assert_matches_reference_sql(
        report_df, "refresh_medians_with_new_candidates", odd_dir
    )
    path = workspace.path(refresh.COHORT_MEDIANS_PATH)
    upserted_df = spark.read.parquet(f"{path}/changes")
    assert set(to_sorted_rows(report_df, "action")) == {
        ("inserted",),
        ("updated",),
        ("untouched",),
    }
    assert to_sorted_rows(upserted_df, "entity_id") == to_sorted_rows(
        report_df.where("new_rows > 0"), "entity_id"
    )

    medians_table = KeyedTable.open(spark, path, "medians")
    cohort_df = filter_cohort(open_sources(spark, odd_dir).read(CANDIDATES))
    new_candidates_df = cohort_df.where(cohort_df.recorded_at >= refresh.DEFAULT_CUTOFF)
    refresh.refresh_medians(medians_table, cohort_df, new_candidates_df)
    assert_matches_reference_sql(medians_table.read(), "cohort_medians", odd_dir)
