"""Tests for physical plan properties that determine performance at scale."""

import re

import pytest
from spend_outcomes.operators.filters import filter_cohort
from spend_outcomes.operators.joins import join_lookup
from spend_outcomes.operators.quantiles import group_medians, quartiles
from spend_outcomes.plans import (
    association_reports,
    audits,
    ingestion,
    plots,
    spending_reports,
)
from spend_outcomes.sources import open_sources
from spend_outcomes.sources.schemas import CANDIDATES
from tests.support.compare import assert_matches_reference_sql
from tests.support.sessions import configured


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df):
        with configured(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
            df.explain()
        return capsys.readouterr().out

    return explain


def count_shuffles(plan):
    return len(re.findall(r"\bExchange ", plan))


def test_cohort_medians_prune_columns_push_down_filters_and_shuffle_once(
    spark, odd, plan_of
):
    cohort_df = filter_cohort(open_sources(spark, odd.folder).read(CANDIDATES))
    plan = plan_of(group_medians(cohort_df, "entity_id", ["score_math"]))
    assert "ReadSchema: struct<entity_id:string,age:int,score_math:double>" in plan
    assert "GreaterThanOrEqual(age,15), LessThanOrEqual(age,19)" in plan
    assert count_shuffles(plan) == 1


def test_segment_filters_are_pushed_down_to_snapshot_scan(spark, odd, plan_of):
    plan = plan_of(ingestion.segment_extract(spark, odd.folder))
    for pushed_filter in ("EqualTo(state,QA)", "EqualTo(size_band,", "In(category"):
        assert pushed_filter in plan
    assert count_shuffles(plan) == 0


def test_lookup_is_broadcast_only_within_threshold(spark, odd, plan_of):
    def explain_join():
        return plan_of(join_lookup(odd.study.long, odd.study.profile, ["entity_id"]))

    assert "BroadcastHashJoin" in explain_join()
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "100"}):
        assert "Broadcast" not in explain_join()


def test_quartiles_of_small_groups_shuffle_once(odd, plan_of):
    assert (
        count_shuffles(plan_of(quartiles(odd.study.usable, ["category"], "per_capita")))
        == 1
    )


def test_rankings_apply_window_group_limit_before_both_shuffles(spark, odd, plan_of):
    plan = plan_of(spending_reports.top_municipalities_by_spending(spark, odd.study))
    assert len(re.findall(r"WindowGroupLimit .* 10, Partial", plan)) == 2


def test_coverage_audit_uses_one_shuffle_and_no_join(spark, odd, plan_of):
    plan = plan_of(audits.join_coverage_audit(spark, odd.folder))
    assert count_shuffles(plan) == 1 and "Join" not in plan


def test_scatter_points_use_one_shuffle_and_one_join(
    spark, odd, workspace, plan_of, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        plots, "write_table", lambda df, path: plans.append(plan_of(df))
    )
    plots.publish_scatter_points(spark, odd.folder, workspace.root)
    (plan,) = plans
    assert count_shuffles(plan) == 1 and plan.count("Join") == 1


def test_cell_level_reports_share_one_scan_of_spending_rows(spark, odd, monkeypatch):
    association_reports.spending_score_trendline(spark, odd.study)
    for attr_name in ("long", "usable", "cells"):
        monkeypatch.setattr(odd.study, attr_name, None)
    for name in ("top_municipalities_by_spending", "top_spending_shares"):
        report_df = getattr(spending_reports, name)(spark, odd.study)
        assert_matches_reference_sql(report_df, name, odd.folder)
