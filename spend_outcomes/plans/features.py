"""Feature processing stage: prune collinear features and scale the remaining ones."""

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spend_outcomes.domain import (
    ENTITY,
    FEATURE_SUFFIX,
    PROTECTED_FEATURES,
    SCALED_PREFIX,
    TARGET,
)
from spend_outcomes.functions.numeric import double_array_sql
from spend_outcomes.learning import collinearity
from spend_outcomes.learning.landmark_scaler import (
    LandmarkScaler,
    QuantileMap,
    estimated_landmarks,
    exact_landmarks,
)
from spend_outcomes.learning.rank_scaler import RankScaler
from spend_outcomes.operators.counting import create_small_dataframe
from spend_outcomes.operators.matrix import (
    COLUMN,
    VALUES,
    Matrix,
    column_stats,
    label_at,
)
from spend_outcomes.plans.ingestion import Ingestion, Snapshots
from spend_outcomes.plans.study import Study, StudySource, open_target_study
from spend_outcomes.sources import open_sources
from spend_outcomes.storage.tables import read_table, write_table
from spend_outcomes.storage.workspace import Workspace

logger = logging.getLogger(__name__)

TRAINING_SCALER_PATH = "models/training_scaler"
SCORING_SCALER_PATH = "models/scoring_scaler"

# Stored inside the scaler's directory so that a new scaler is never paired with stale scaled rows.
SCALED_ROWS_PATH = f"{TRAINING_SCALER_PATH}/scaled_rows"


def prune_and_scale(training: Matrix) -> tuple[RankScaler, Matrix]:
    """Prune collinear features, fit a scaler on the rest, and return it with the scaled rows."""
    selected_features = collinearity.prune_collinear(training).kept
    scaler, scaled = RankScaler.fit_transform(training.select(selected_features))
    logger.info(
        "Scaled %d municipalities; %d features before pruning and %d after",
        scaler.training.row_count,
        len(training.labels),
        len(selected_features),
    )
    return scaler, scaled


def process_features(workspace: Workspace, study: Study) -> Matrix:
    """Save the fitted scaler and the scaled training rows, and return those rows."""
    scaler, scaled = prune_and_scale(study.training)
    scaler.save(workspace.spark, workspace.path(TRAINING_SCALER_PATH))
    return scaled.with_rows(write_table(scaled.rows, workspace.path(SCALED_ROWS_PATH)))


def ingest_and_process(workspace: Workspace, source: str | None) -> Study:
    """Run ingestion and feature processing, and return a study backed by the stored snapshots."""
    study = Study(
        Snapshots.publish(Ingestion(open_sources(workspace.spark, source)), workspace)
    )
    process_features(workspace, study)
    return study


def load_training_scaler(workspace: Workspace) -> RankScaler:
    """Load the scaler saved by the processing stage."""
    return RankScaler.load(
        workspace.spark, workspace.path(TRAINING_SCALER_PATH), "process"
    )


def load_scaled_rows(workspace: Workspace, scaler: RankScaler) -> Matrix:
    """Load the training rows transformed by the saved scaler."""
    scaled_df = read_table(workspace.spark, workspace.path(SCALED_ROWS_PATH), "process")
    return Matrix(scaled_df, tuple(scaler.features)).renamed(prefix=SCALED_PREFIX)


def get_all_municipality_features(
    study: Study, features: Collection[str] | None = None
) -> Matrix:
    """Return the selected features for every municipality, with or without a score.

    If ``features`` is not given, they are selected by pruning the training table.
    """
    if features is None:
        features = collinearity.prune_collinear(study.training).kept
    return study.reported.renamed(suffix=FEATURE_SUFFIX).select(features).fill_zero()


def prepare_features(
    spark: SparkSession, source: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Write the snapshots, run processing, and return the scaled features in long format."""
    workspace = Workspace.at(spark, out_dir)
    study = Study(Snapshots.publish(Ingestion(open_sources(spark, source)), workspace))
    scaled = process_features(workspace, study)
    return scaled.cells("feature", "scaled_value").select(
        ENTITY, "feature", "scaled_value", TARGET
    )


def scaled_feature_summary(
    spark: SparkSession, source: StudySource = None
) -> DataFrame:
    """Return summary statistics per scaled feature, to validate scaling and show its limitations.

    Every non-constant feature has mean 0 and standard deviation 1. However, non-reporting
    municipalities tie at the minimum, so a feature with a large ``share_at_minimum`` remains far
    from normally distributed.
    """
    _, scaled = prune_and_scale(open_target_study(spark, source).training)
    minimum_sql = (
        f"{double_array_sql(stats.low for stats in column_stats(scaled))}[{COLUMN}]"
    )
    return (
        scaled.indexed_cells("value")
        .groupBy(label_at(scaled.labels).alias("feature"))
        .agg(
            F.count("*").alias("municipality_count"),
            F.avg("value").alias("mean"),
            F.stddev_pop("value").alias("std_dev"),
            F.min("value").alias("minimum"),
            F.max("value").alias("maximum"),
            F.expr(f"count_if(value = {minimum_sql}) / count(*) AS share_at_minimum"),
        )
    )


def full_correlation_matrix(
    spark: SparkSession, source: StudySource = None
) -> DataFrame:
    """Return the correlation matrix of the overall score and all features before pruning."""
    variables = open_target_study(spark, source).training.append(TARGET)
    pair_count, correlations = collinearity.compute_correlation_matrix(variables)
    correlations_df = create_small_dataframe(
        spark,
        zip(variables.labels, correlations),
        f"name string, {VALUES} array<double>",
    )
    return (
        variables.with_rows(correlations_df)
        .cells("variable_b", "r")
        .selectExpr(
            "name AS variable_a",
            "variable_b",
            f"{pair_count}L AS pair_count",
            "nanvl(r, NULL) AS r",
        )
    )


def feature_vif(spark: SparkSession, source: StudySource = None) -> DataFrame:
    """Return each feature's variance inflation factor, uncentered (as in pruning) and centered."""
    uncentered_vifs, centered_vifs = collinearity.compute_feature_vifs(
        open_target_study(spark, source).training
    )
    rows = [
        (feature, uncentered_vifs[feature], centered_vifs[feature])
        for feature in uncentered_vifs
    ]
    return create_small_dataframe(
        spark, rows, "feature string, vif double, centered_vif double"
    )


def prune_collinear_features(
    spark: SparkSession,
    source: StudySource = None,
    threshold: float = collinearity.VIF_THRESHOLD,
    protected: Collection[str] = PROTECTED_FEATURES,
) -> DataFrame:
    """Report whether each feature is kept, the round it was dropped in, and its deciding VIF."""
    training = open_target_study(spark, source).training
    result = collinearity.prune_collinear(training, threshold, protected)
    rows = [(feature, True, None, vif) for feature, vif in result.kept.items()] + [
        (feature, False, dropped_round, vif)
        for dropped_round, (feature, vif) in enumerate(result.dropped.items(), start=1)
    ]
    schema = "feature string, kept boolean, dropped_round int, vif double"
    return create_small_dataframe(spark, rows, schema)


def fit_quantile_landmarks(
    spark: SparkSession, source: StudySource = None
) -> DataFrame:
    """Return up to 1,000 exact quantiles of each selected feature over all municipalities."""
    matrix = get_all_municipality_features(open_target_study(spark, source))
    return (
        exact_landmarks(matrix)
        .withColumn("feature", label_at(matrix.labels))
        .selectExpr("feature", "landmark", "probability", "quantile AS per_capita")
    )


def quantile_normalize_features(
    spark: SparkSession, source: StudySource = None, out_dir: str | None = None
) -> DataFrame:
    """Fit and save the scoring scaler, and return each step's output for every municipality."""
    matrix = get_all_municipality_features(open_target_study(spark, source))
    scaler = LandmarkScaler.fit(matrix)
    scaler.save(spark, Workspace.at(spark, out_dir).path(SCORING_SCALER_PATH))
    return scaler.trace(matrix, "per_capita").select(
        ENTITY, "feature", "per_capita", "probability", "normal_score", "scaled_value"
    )


def approx_quantile_normalize(
    spark: SparkSession, source: StudySource = None
) -> DataFrame:
    """Map all features, before pruning, to a standard normal via quantile sketches (no sort)."""
    training = open_target_study(spark, source).training
    quantile_map = QuantileMap.of(training.labels, estimated_landmarks(training))
    return quantile_map.trace(training, "per_capita").select(
        ENTITY, "feature", "per_capita", "probability", "normal_score"
    )
