"""CLI command handlers. Each handler's name and docstring appear in the ``--help`` output."""

from argparse import Namespace
from inspect import signature

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spend_outcomes.domain import DEFAULT_CATEGORIES, EDUCATION
from spend_outcomes.errors import ConfigurationError
from spend_outcomes.operators.counting import row_counts
from spend_outcomes.operators.segments import ALL
from spend_outcomes.plans import (
    association_reports,
    audits,
    extraction,
    features,
    ingestion,
    modelling,
    monitoring,
    pivots,
    plots,
    refresh,
    score_reports,
    scoring,
    spending_reports,
)
from spend_outcomes.plans.dashboard import REPORTS, publish_reports, read_report
from spend_outcomes.plans.ingestion import Ingestion, Snapshots
from spend_outcomes.plans.study import Study
from spend_outcomes.sources import open_sources
from spend_outcomes.sources.schemas import CANDIDATES, PROFILES, REVISIONS
from spend_outcomes.storage.keyed import KeyedTable
from spend_outcomes.storage.workspace import Workspace
from spend_outcomes.streaming import candidates, profiles, spending

STREAMS = {
    "cohort-medians": candidates.stream_cohort_medians,
    "daily-intake": candidates.stream_daily_candidate_intake,
    "spending-long": spending.stream_spending_long,
    "spending-composition": spending.stream_spending_composition,
    "spending-revisions": spending.stream_spending_revisions,
    "profile-scoring": profiles.stream_profile_scoring,
}

# Analyses that require the raw sources.
AUDITS = {
    query.__name__: query
    for query in (
        audits.stage_row_counts,
        audits.source_defect_counts,
        audits.join_coverage_audit,
        audits.repeated_spending_cells,
        ingestion.approx_cohort_medians,
        score_reports.cohort_medians_by_segment,
    )
}

# Analyses that require only the snapshots.
ANALYSES = {
    query.__name__: query
    for query in (
        *REPORTS,
        pivots.build_training_table,
        pivots.build_ranking_table,
        pivots.pivot_default_categories,
        audits.segment_options,
        audits.segment_sizes,
        audits.category_coverage,
        spending_reports.approx_spending_quartiles,
        spending_reports.spending_outliers,
        spending_reports.default_category_statistics,
        spending_reports.category_median_baseline,
        spending_reports.municipality_total_spending,
        spending_reports.spending_composition,
        association_reports.spending_score_scatter,
        association_reports.segment_linear_models,
        association_reports.controlled_spending_association,
        features.scaled_feature_summary,
        features.full_correlation_matrix,
        features.feature_vif,
        features.prune_collinear_features,
        features.fit_quantile_landmarks,
        features.quantile_normalize_features,
        features.approx_quantile_normalize,
        modelling.stratified_split,
        modelling.split_balance,
        modelling.fit_linear_model,
        modelling.fit_boosted_trees,
        modelling.fit_random_forest,
        modelling.train_only_linear_model,
        modelling.linear_coefficients_by_score,
        modelling.regression_metrics_by_segment,
        modelling.residual_ranking,
    )
}


def extract(workspace: Workspace, options: Namespace) -> DataFrame:
    """Copy the five sources into OUT/sources."""
    return extraction.extract_source_tables(
        workspace.spark, options.source, workspace.root
    )


def extract_candidates(workspace: Workspace, options: Namespace) -> DataFrame:
    """Copy the candidates into OUT/sources in batches, resuming an interrupted run."""
    candidates_df = extraction.extract_candidates_in_batches(
        workspace.spark, options.source, workspace.root, options.fetch_size
    )
    return row_counts({CANDIDATES: candidates_df}, "table_name")


def study(workspace: Workspace, options: Namespace) -> DataFrame:
    """Run ingest, process and model in order."""
    return modelling.run_full_study(workspace.spark, options.source, workspace.root)


def ingest(workspace: Workspace, options: Namespace) -> DataFrame:
    """Write the long-format spending table and the municipality profile."""
    snapshots = Snapshots.publish(
        Ingestion(open_sources(workspace.spark, options.source)), workspace
    )
    return row_counts(
        {"long": snapshots.long, "profile": snapshots.profile}, "snapshot"
    )


def process(workspace: Workspace, options: Namespace) -> DataFrame:
    """Prune and scale the features, and save the scaler."""
    return features.process_features(workspace, _load_study(workspace)).to_columns()


def model(workspace: Workspace, options: Namespace) -> DataFrame:
    """Fit three model families on the scaled features and save the best."""
    return modelling.choose_model(workspace)


def predict(workspace: Workspace, options: Namespace) -> DataFrame:
    """Predict every municipality's score with the saved best model."""
    return modelling.predict_municipalities(workspace, _load_study(workspace))


def refit(workspace: Workspace, options: Namespace) -> DataFrame:
    """Fit the scoring random forest on all municipalities, save it, and rank its features."""
    scorer, _ = scoring.refit(workspace, _load_study(workspace))
    return scoring.rank_importances(workspace.spark, scorer.forest)


def model_report(workspace: Workspace, options: Namespace) -> DataFrame:
    """Write the random forest's importances, default inputs and prediction without refitting."""
    return scoring.report_on_model(workspace).orderBy("rank")


def score(workspace: Workspace, options: Namespace) -> DataFrame:
    """Score the submitted spending profiles with the saved random forest."""
    profiles_df = open_sources(workspace.spark, options.source).read(PROFILES)
    return scoring.score_profiles(workspace, profiles_df)


def drift(workspace: Workspace, options: Namespace) -> DataFrame:
    """Write the per-feature drift between the submitted profiles and the municipalities."""
    profiles_df = open_sources(workspace.spark, options.source).read(PROFILES)
    return monitoring.report_drift(workspace, profiles_df).orderBy(
        F.desc("distance"), "feature"
    )


def simulate(workspace: Workspace, options: Namespace) -> DataFrame:
    """Predict every municipality's score with more or less spending in a category."""
    scorer = scoring.Scorer.load(workspace)
    baseline = features.get_all_municipality_features(
        _load_study(workspace), scorer.scaler.features
    )
    return scorer.simulate(
        baseline, options.category or list(DEFAULT_CATEGORIES), options.change
    )


def dashboard(workspace: Workspace, options: Namespace) -> DataFrame:
    """Write every dashboard report for every segment."""
    return publish_reports(workspace)


def show(workspace: Workspace, options: Namespace) -> DataFrame:
    """Show one segment of a stored dashboard report."""
    segment = (
        ALL if label is None else label for label in (options.state, options.size_band)
    )
    return read_report(workspace, options.report, *segment)


def scatter_points(workspace: Workspace, options: Namespace) -> DataFrame:
    """Write the scatter plot points and trends for every category and segment."""
    return plots.write_scatter_points(workspace)


def scatter(workspace: Workspace, options: Namespace) -> DataFrame:
    """Show the stored points and trend for one segment and category (default: education)."""
    return plots.read_scatter(
        workspace, **({"category": EDUCATION} | _get_filters(options))
    )


def outliers(workspace: Workspace, options: Namespace) -> DataFrame:
    """List box plot outliers, optionally filtered by variable and segment."""
    return plots.outlier_points(
        workspace, options.variable, options.state, options.size_band
    )


def lines(workspace: Workspace, options: Namespace) -> DataFrame:
    """List the stored spending line items for a segment."""
    return ingestion.extract_segment(
        workspace, options.state, options.size_band, options.category
    )


def wide(workspace: Workspace, options: Namespace) -> DataFrame:
    """Pivot to one row per municipality and one column per category."""
    return pivots.wide_ranking_table(workspace.spark, _load_study(workspace))


def analyze(workspace: Workspace, options: Namespace) -> DataFrame:
    """Run one analysis on the stored snapshots, optionally for one category and segment."""
    analysis = ANALYSES[options.analysis]
    filters = _get_filters(options)
    kwargs = {
        name: filters.pop(name)
        for name in signature(analysis).parameters
        if name in filters
    }
    result_df = analysis(workspace.spark, _load_study(workspace), **kwargs)
    for column, value in filters.items():
        if column not in result_df.columns:
            raise ConfigurationError(
                f"{options.analysis} cannot be narrowed to one {column}"
            )
        result_df = result_df.where(F.col(column) == value)
    return result_df


def audit(workspace: Workspace, options: Namespace) -> DataFrame:
    """Run one analysis on the raw sources."""
    return AUDITS[options.audit](workspace.spark, options.source)


def revise_spending(workspace: Workspace, options: Namespace) -> DataFrame:
    """Write the spending table with its corrections and deletions applied."""
    return refresh.merge_spending_revisions(
        workspace.spark, options.source, workspace.root
    )


def revise_long(workspace: Workspace, options: Namespace) -> DataFrame:
    """Merge the spending revisions into the stored long-format table."""
    sources = open_sources(workspace.spark, options.source)
    table = ingestion.open_long_table(workspace)
    return refresh.upsert_long_table_revisions(
        table, Ingestion(sources), sources.read(REVISIONS)
    )


def medians(workspace: Workspace, options: Namespace) -> DataFrame:
    """Write the cohort medians or, with --since, upsert those that have newer results."""
    cohort = open_sources(workspace.spark, options.source).cohort(
        refresh.TIMESTAMPED_SCORE_COLUMNS
    )
    if options.since is None:
        return refresh.write_medians(workspace, cohort).read()
    table = KeyedTable.open(
        workspace.spark, workspace.path(refresh.COHORT_MEDIANS_PATH), "medians"
    )
    refresh.refresh_medians(
        table, cohort, cohort.where(F.col("recorded_at") >= options.since)
    )
    return table.read()


def stream(workspace: Workspace, options: Namespace) -> DataFrame:
    """Run a streaming query, resuming from its last checkpoint."""
    return STREAMS[options.stream](workspace.spark, options.source, workspace.root)


def _get_filters(options: Namespace) -> dict[str, str]:
    """Return the category, state and size band filters set on the command line."""
    category, *extra_categories = options.category or [None]
    if extra_categories:
        raise ConfigurationError("choose one category")
    filters = {
        "category": category,
        "state": options.state,
        "size_band": options.size_band,
    }
    return {name: value for name, value in filters.items() if value is not None}


def _load_study(workspace: Workspace) -> Study:
    return Study(Snapshots.load(workspace))
