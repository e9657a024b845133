"""Point-level data for the dashboard's plots: scatter points and box-plot outliers."""

from dataclasses import replace
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spend_outcomes.domain import CELL, ENTITY, SCORES, TARGET
from spend_outcomes.operators.counting import union_all
from spend_outcomes.operators.filters import (
    drop_missing,
    filter_categories,
    filter_segment,
)
from spend_outcomes.operators.joins import join_lookup, build_report_grid
from spend_outcomes.operators.segments import ALL, SEGMENT_COLUMNS
from spend_outcomes.plans.dashboard import REPORTS_FOLDER
from spend_outcomes.plans.ingestion import Ingestion, Snapshots
from spend_outcomes.plans.study import Study
from spend_outcomes.sources import open_sources
from spend_outcomes.storage.scratch import materialize, scratch_scope
from spend_outcomes.storage.tables import read_table, write_table
from spend_outcomes.storage.workspace import Workspace

SCATTER_POINTS_PATH = f"{REPORTS_FOLDER}/scatter_points"

# Trend column names, keyed by the segment columns that each trend line is grouped by.
_TREND_COLUMNS = {
    (): "trend_nationwide",
    ("state",): "trend_state",
    ("size_band",): "trend_band",
    SEGMENT_COLUMNS: "trend_state_band",
}
_POINT_COLUMNS = (*CELL, "entity_name", *SEGMENT_COLUMNS, "per_capita", TARGET)

# A task can sort this many points in memory.
_POINTS_PER_TASK = 400_000

# Spark map lookups are linear scans, so a municipality's categories are bucketed into smaller maps.
_CATEGORIES_PER_MAP = 128


def write_scatter_points(workspace: Workspace) -> DataFrame:
    """Write one scatter point per scored municipality and category, computed from the snapshots.

    Unreported spending is filled with zero. Each point includes its fitted values on the
    nationwide, state, size band and state-and-band trend lines. A fitted value is null if the
    segment label or the trend line is missing.
    """
    study = Study(Snapshots.load(workspace))
    with scratch_scope(workspace.spark):
        cells = drop_missing(study.detailed_cells, TARGET).withColumn(
            "labels", F.struct(*SEGMENT_COLUMNS)
        )
        nationwide_trends = filter_segment(study.trend_lines, ALL, ALL)
        category_count, point_count = nationwide_trends.agg(
            F.count("*"), F.sum("pair_count")
        ).first()
        bucket = F.pmod(
            F.hash("category"), F.lit(1 + category_count // _CATEGORIES_PER_MAP)
        )
        num_partitions = ceil((point_count or 1) / _POINTS_PER_TASK)
        # Shuffle only the reported cells; the full set of points is generated in the write tasks.
        spending_maps = _collect_spending_by_municipality(
            cells.repartition(num_partitions, ENTITY).withColumn("shelf", bucket)
        )
        trend_exprs = (
            F.expr(f"{name}.intercept + {name}.slope * per_capita AS {name}")
            for name in _TREND_COLUMNS.values()
        )
        points = (
            join_lookup(
                spending_maps, _trend_lines_by_segment(study, cells), ["labels"]
            )
            .withColumn("per_capita", F.col("reported")[bucket][F.col("category")])
            .fillna(0.0, ["per_capita"])
            .select(*_POINT_COLUMNS, *trend_exprs)
        )
        # Sort by category and segment so that reading a single plot skips most data pages.
        sorted_points = points.sortWithinPartitions("category", *SEGMENT_COLUMNS)
        return write_table(sorted_points, workspace.path(SCATTER_POINTS_PATH))


def read_scatter(
    workspace: Workspace,
    category: str,
    state: str | None = None,
    size_band: str | None = None,
) -> DataFrame:
    """Read one plot's stored points with their ``trend_score``; None or ALL disables a filter."""
    filters = _active_filters(state, size_band)
    points = read_table(
        workspace.spark, workspace.path(SCATTER_POINTS_PATH), "scatter-points"
    )
    return filter_segment(filter_categories(points, [category]), **filters).select(
        *_POINT_COLUMNS, F.col(_TREND_COLUMNS[tuple(filters)]).alias("trend_score")
    )


def outlier_points(
    workspace: Workspace,
    variable: str | None = None,
    state: str | None = None,
    size_band: str | None = None,
) -> DataFrame:
    """Return the snapshot values outside the fences of the score and spending box plots.

    Each row is one municipality's value in one box plot, with the number of its spending rows that
    have that value. The arguments filter the plots by score or category, state and size band. None
    selects all plots, while ALL selects those rolled up over that segment column.
    """
    snapshots = Snapshots.load(workspace)
    segment_df = filter_segment(snapshots.long, **_active_filters(state, size_band))
    category_df = filter_categories(
        segment_df, None if variable is None else [variable]
    )
    spending_outliers = Study(
        replace(snapshots, long=category_df)
    ).spending_distribution.outliers()
    outlier_dfs = [
        _outliers_to_points(
            spending_outliers, "spending", "category", "per_capita", "1L"
        )
    ]
    if variable is None or variable in SCORES:
        score_outliers = Study(
            replace(snapshots, long=segment_df)
        ).score_distribution.outliers()
        outlier_dfs.append(
            _outliers_to_points(
                score_outliers, "score", "score_name", "score", "weight"
            )
        )
    points = filter_segment(union_all(outlier_dfs), state, size_band)
    if variable is not None:
        points = points.where(F.col("variable") == variable)
    return points.groupBy(
        *SEGMENT_COLUMNS, "kind", "variable", ENTITY, "value", "side"
    ).agg(F.sum("weight").alias("point_count"))


def publish_scatter_points(
    spark: SparkSession, source: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Write the snapshots, then write and return the points and trends of every scatter plot."""
    return write_scatter_points(_ingest_to_workspace(spark, source, out_dir))


def box_plot_outlier_points(
    spark: SparkSession,
    source: str | None = None,
    out_dir: str | None = None,
    **choice: str,
) -> DataFrame:
    """Write the snapshots and return their ``outlier_points``, optionally filtered by ``choice``."""
    return outlier_points(_ingest_to_workspace(spark, source, out_dir), **choice)


def _ingest_to_workspace(
    spark: SparkSession, source: str | None, out_dir: str | None
) -> Workspace:
    workspace = Workspace.at(spark, out_dir)
    Snapshots.publish(Ingestion(open_sources(spark, source)), workspace)
    return workspace


def _outliers_to_points(
    outliers: DataFrame, kind: str, variable: str, value: str, weight: str
) -> DataFrame:
    column_exprs = {
        "kind": f"'{kind}'",
        "variable": variable,
        "value": value,
        "weight": weight,
    }
    return outliers.withColumns(
        {name: F.expr(sql) for name, sql in column_exprs.items()}
    )


def _active_filters(state: str | None, size_band: str | None) -> dict[str, str]:
    filters = zip(SEGMENT_COLUMNS, (state, size_band))
    return {column: label for column, label in filters if label not in (None, ALL)}


def _collect_spending_by_municipality(cells: DataFrame) -> DataFrame:
    """Collect each municipality's ``reported`` spending into maps by bucket (``shelf``) and category."""

    def collect_map(key_col: str, value_col: str) -> Column:
        return F.map_from_entries(F.collect_list(F.struct(key_col, value_col))).alias(
            "reported"
        )

    municipality_columns = (ENTITY, "entity_name", TARGET, *SEGMENT_COLUMNS)
    return (
        cells.groupBy(*municipality_columns, "shelf")
        .agg(collect_map("category", "per_capita"))
        .groupBy(*municipality_columns)
        .agg(collect_map("shelf", "reported"))
        .select(
            ENTITY,
            "entity_name",
            TARGET,
            F.struct(*SEGMENT_COLUMNS).alias("labels"),
            "reported",
        )
    )


def _trend_lines_by_segment(study: Study, scored: DataFrame) -> DataFrame:
    """Return the four trend lines per category for each distinct ``labels`` pair in ``scored``."""
    categories = filter_segment(study.trend_lines, ALL, ALL).select("category")
    grid = build_report_grid(scored.select("labels", "labels.*").distinct(), categories)
    for segment_keys, name in _TREND_COLUMNS.items():
        trend_lines = study.trend_lines.withColumn(name, F.struct("slope", "intercept"))
        for column in SEGMENT_COLUMNS:
            trend_lines = trend_lines.where(
                (F.col(column) != ALL) == (column in segment_keys)
            )
        grid = grid.join(
            trend_lines.select(*segment_keys, "category", name),
            [*segment_keys, "category"],
            "left",
        )
    return materialize(grid)
