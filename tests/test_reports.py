"""The tables and reports against their SQL statements."""

from functools import reduce
from math import ceil, floor
from operator import and_

import pyarrow.compute as pc
import pytest
from pyspark.sql import DataFrameWriter

from spend_outcomes.domain import SCORES
from spend_outcomes.errors import MissingOutputError
from spend_outcomes.operators.segments import ALL
from spend_outcomes.operators.sketches import approx_quartiles_by_segment
from spend_outcomes.plans import (
    association_reports,
    audits,
    dashboard,
    features,
    ingestion,
    plots,
    score_reports,
    spending_reports,
)
from spend_outcomes.sources.schemas import SPENDING
from spend_outcomes.streaming.spending import stream_spending_composition
from tests.support.compare import (
    assert_close,
    assert_matches_reference_sql,
    assert_same_rows,
    run_reference_sql,
)
from tests.support.odd_tables import HOT_CODE, generate_edge_case_tables, write_tables
from tests.support.sessions import NO_BROADCAST_CONF, SMALL_GROUPS_CONF, configured

SOURCE_QUERIES = [
    ingestion.build_municipality_profile,
    ingestion.build_spending_long,
    audits.stage_row_counts,
    audits.source_defect_counts,
    audits.join_coverage_audit,
    audits.repeated_spending_cells,
    score_reports.cohort_medians_by_segment,
    plots.publish_scatter_points,
    plots.box_plot_outlier_points,
]


def parametrize_queries(queries):
    return pytest.mark.parametrize("query", queries, ids=lambda query: query.__name__)


@parametrize_queries(
    [
        ingestion.build_spending_long,
        spending_reports.spending_box_stats,
        score_reports.cohort_medians_by_segment,
    ]
)
def test_with_every_group_cut_and_every_join_salted(spark, odd_dir, query):
    with configured(spark, SMALL_GROUPS_CONF | NO_BROADCAST_CONF):
        assert_matches_reference_sql(query(spark, odd_dir), query.__name__, odd_dir)


def test_the_scatter_of_a_segment_has_that_segments_line(spark, sample):
    chosen = {"category": "Saúde", "state": "QA", "size_band": "9 a 25 mil"}
    points = association_reports.spending_score_scatter(
        spark, sample.study, **chosen
    ).toPandas()
    lines = association_reports.spending_score_trendline(spark, sample.study).toPandas()
    line = lines.set_index(list(chosen)).loc[tuple(chosen.values())]
    assert len(points) == line.pair_count
    assert_close(points.trend_score, line.intercept + line.slope * points.per_capita)


def test_the_scatter_of_an_unreported_category_is_empty(spark, odd):
    assert association_reports.spending_score_scatter(
        spark, odd.study, "Urbanismo"
    ).isEmpty()


def test_the_dashboard_replaces_its_reports(spark, sample_dir, odd_dir, workspace):
    dashboard.publish_dashboard_reports(spark, sample_dir, workspace.root)
    summary = dashboard.publish_dashboard_reports(
        spark, odd_dir, workspace.root
    ).collect()
    assert len(summary) == 13
    for name, *counts in summary:
        stored = spark.read.parquet(workspace.path("reports", name))
        assert_matches_reference_sql(stored, name, odd_dir)
        segments = (
            run_reference_sql(name, odd_dir)
            .to_pandas()
            .groupby(["state", "size_band"])
            .size()
        )
        assert counts == [segments.sum(), len(segments), segments["ALL", "ALL"]]
    options = spark.read.parquet(workspace.path("reports", "segment_options"))
    assert_matches_reference_sql(options, "segment_options", odd_dir)
    assert (
        dashboard.read_report(workspace, "subject_median_ranking", state="QA").count()
        == 5
    )


def test_the_dashboard_does_not_scan_the_lines_again_for_its_lists(
    spark, tmp_path, workspace, monkeypatch
):
    # Made up for the test: no line of municipality 110 is usable, and one line comes twice.
    unusable = [
        ("110", None, 1.0),
        ("110", "No amount", None),
        (None, "No municipality", 1.0),
    ]
    tables = generate_edge_case_tables()
    repeated = [(HOT_CODE, "", 0.0)] * 2
    lines = (
        [line for line in tables[SPENDING] if line[0] != "110"] + unusable + repeated
    )
    folder = write_tables(tmp_path / "sources", tables | {SPENDING: lines})
    parquet, inputs = DataFrameWriter.parquet, []

    def watched(writer, path):
        inputs.append(" ".join(writer._df.inputFiles()))
        parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", watched)
    dashboard.publish_dashboard_reports(spark, folder, workspace.root)
    for name in (
        report.__name__ for report in (*dashboard.REPORTS, audits.segment_options)
    ):
        stored = spark.read.parquet(workspace.path("reports", name))
        assert_matches_reference_sql(stored, name, folder)
    assert sum(ingestion.LONG_SNAPSHOT_PATH in files for files in inputs) == 7


def test_long_form_reports_take_more_categories_than_a_pivot_could(
    spark, tmp_path, workspace
):
    lines = [(HOT_CODE, f"label {number}", 1.0 + number) for number in range(15_000)]
    folder = write_tables(
        tmp_path / "sources", generate_edge_case_tables() | {SPENDING: lines}
    )
    summary = dashboard.publish_dashboard_reports(
        spark, folder, workspace.root
    ).collect()
    nationwide = {row.report: row.unfiltered_rows for row in summary}
    assert nationwide["spending_score_trendline"] == 15_000
    assert nationwide["top_spending_shares"] == 5
    assert audits.category_coverage(spark, folder).count() == 15_000
    assert (
        stream_spending_composition(spark, folder).where("state = 'ALL'").count()
        == 15_000
    )


def test_a_chosen_plot_is_its_part_of_all_plots(spark, odd, workspace):
    plots.publish_scatter_points(spark, odd.folder, workspace.root)
    every_box = run_reference_sql("box_plot_outlier_points", odd.folder)
    for state, variable in ((ALL, "Saúde"), ("QA", "Saúde"), ("QA", "score_math")):
        wanted = {"variable": variable, "state": state, "size_band": ALL}
        expected = every_box.filter(
            reduce(and_, (pc.field(k) == v for k, v in wanted.items()))
        )
        assert_same_rows(plots.outlier_points(workspace, **wanted), expected)
    for state in (None, "QA"):
        direct = association_reports.spending_score_scatter(
            spark, odd.study, "Saúde", state
        )
        assert_same_rows(
            plots.read_scatter(workspace, "Saúde", state).select(direct.columns), direct
        )


def test_scatter_points_are_the_same_from_many_maps_and_tasks(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(plots, "_CATEGORIES_PER_MAP", 2)
    monkeypatch.setattr(plots, "_POINTS_PER_TASK", 300)
    points = plots.publish_scatter_points(spark, odd_dir)
    assert_matches_reference_sql(points, "publish_scatter_points", odd_dir)


def test_the_dashboard_names_the_job_that_makes_a_missing_snapshot(workspace):
    with pytest.raises(MissingOutputError, match="'ingest' job"):
        dashboard.publish_reports(workspace)


def assert_rank_within_one_percent(estimate, values, share):
    ordered, count = sorted(values), len(values)
    lowest = ordered[max(1, floor((share - 0.01) * count)) - 1]
    highest = ordered[min(count, ceil((share + 0.01) * count) + 1) - 1]
    assert lowest <= estimate <= highest


def test_estimated_medians_are_within_a_percent_of_rank(spark, sample_dir):
    rows = ingestion.approx_cohort_medians(spark, sample_dir).collect()
    estimates = {row.entity_id: row for row in rows}
    cohorts = run_reference_sql("cohort", sample_dir).to_pandas().groupby("entity_id")
    assert estimates.keys() == cohorts.groups.keys()
    for code, cohort in cohorts:
        assert estimates[code].cohort_rows == len(cohort)
        for score in SCORES:
            if cohort[score].isna().all():
                assert estimates[code][score] is None
            else:
                assert_rank_within_one_percent(
                    estimates[code][score], cohort[score].dropna(), 0.5
                )


def test_estimated_quartiles_are_within_a_percent_of_rank(spark, sample_dir, sample):
    estimates = spending_reports.approx_spending_quartiles(
        spark, sample.study
    ).collect()
    lines = run_reference_sql("usable_by_segment", sample_dir).to_pandas()
    groups = (
        lines.groupby(["state", "size_band", "category"]).per_capita.agg(list).to_dict()
    )
    assert len(estimates) == len(groups)
    for row in estimates:
        values = groups[row.state, row.size_band, row.category]
        assert row.value_count == len(values)
        assert (row.minimum, row.maximum) == (min(values), max(values))
        for estimate, share in ((row.q1, 0.25), (row.median, 0.5), (row.q3, 0.75)):
            assert_rank_within_one_percent(estimate, values, share)


def test_merged_sketches_of_many_values_stay_within_a_percent_of_rank(spark):
    count = 300_000
    lines = spark.range(count).selectExpr(
        "string(id DIV 40000) AS state",
        "string(id % 3) AS size_band",
        "double(id) AS x",
    )
    estimates = approx_quartiles_by_segment(lines, [], "x")
    row = estimates.where("state = 'ALL' AND size_band = 'ALL'").first()
    for estimate, share in ((row.q1, 0.25), (row.median, 0.5), (row.q3, 0.75)):
        assert_rank_within_one_percent(estimate, range(count), share)
