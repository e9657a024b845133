"""The exploration job: store every table that a dashboard shows, for every segment."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spend_outcomes.concurrency import map_concurrently
from spend_outcomes.operators.counting import create_small_dataframe, union_all
from spend_outcomes.operators.filters import filter_segment
from spend_outcomes.operators.segments import ALL, SEGMENT_COLUMNS
from spend_outcomes.plans import (
    association_reports,
    audits,
    score_reports,
    spending_reports,
)
from spend_outcomes.plans.ingestion import Ingestion, Snapshots
from spend_outcomes.plans.study import DashboardStudy, Study
from spend_outcomes.sources import open_sources
from spend_outcomes.storage.scratch import scratch_scope
from spend_outcomes.storage.tables import read_table, write_table
from spend_outcomes.storage.workspace import Workspace

REPORTS_FOLDER = "reports"

# Each report is stored under the name of its function.
REPORTS = (
    spending_reports.spending_box_stats,
    spending_reports.spending_summary_by_segment,
    spending_reports.spending_histogram,
    spending_reports.top_municipalities_by_spending,
    spending_reports.top_spending_shares,
    score_reports.score_center_by_segment,
    score_reports.score_histogram,
    score_reports.score_box_stats,
    score_reports.subject_median_ranking,
    score_reports.top_municipalities_by_score,
    association_reports.spending_score_correlation,
    association_reports.spending_score_trendline,
    association_reports.default_correlation_matrix,
)


def publish_reports(workspace: Workspace) -> DataFrame:
    """Store the reports and the filter choices from the snapshots; count what was stored."""
    spark = workspace.spark
    study = DashboardStudy(Snapshots.load(workspace))

    def store(report: Callable[[SparkSession, Study], DataFrame]) -> DataFrame:
        return write_table(
            report(spark, study), workspace.path(REPORTS_FOLDER, report.__name__)
        )

    with scratch_scope(spark):
        *stored, _ = map_concurrently(spark, store, (*REPORTS, audits.segment_options))
    return _summary(
        spark, {report.__name__: rows for report, rows in zip(REPORTS, stored)}
    )


def read_report(
    workspace: Workspace, name: str, state: str = ALL, size_band: str = ALL
) -> DataFrame:
    """Read one segment's rows of a stored report."""
    rows = read_table(
        workspace.spark, workspace.path(REPORTS_FOLDER, name), "dashboard"
    )
    return filter_segment(rows, state, size_band)


def publish_dashboard_reports(
    spark: SparkSession, source: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Store the snapshots and then all reports; return each report's rows and segments."""
    workspace = Workspace.at(spark, out_dir)
    Snapshots.publish(Ingestion(open_sources(spark, source)), workspace)
    return publish_reports(workspace)


def _summary(spark: SparkSession, reports: dict[str, DataFrame]) -> DataFrame:
    """Count each report's rows. A row with only its name stands in for an empty report."""
    names = create_small_dataframe(spark, zip(reports), "report string")
    tagged = (
        rows.select(F.lit(name).alias("report"), *SEGMENT_COLUMNS)
        for name, rows in reports.items()
    )
    return (
        union_all([names, *tagged])
        .groupBy("report")
        .agg(
            F.count("state").alias("row_count"),
            F.count_distinct(*SEGMENT_COLUMNS).alias("segment_count"),
            F.expr(
                f"count_if(state = '{ALL}' AND size_band = '{ALL}') AS unfiltered_rows"
            ),
        )
    )
