"""Correlation and regression reports on spending and the overall score.

Unreported spending is treated as zero.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spend_outcomes.domain import DEFAULT_CATEGORIES, EDUCATION, ENTITY, HEALTH, TARGET
from spend_outcomes.operators.association import (
    correlation_matrix,
    fit_linear_regression,
    fit_two_predictor_regression,
)
from spend_outcomes.operators.controls import fit_controlled_slopes
from spend_outcomes.operators.filters import (
    drop_missing,
    filter_categories,
    filter_segment,
)
from spend_outcomes.operators.matrix import pivot_mean
from spend_outcomes.operators.segments import SEGMENT_COLUMNS, explode_segments
from spend_outcomes.plans.study import StudySource, open_target_study
from spend_outcomes.storage.scratch import materialize


def spending_score_correlation(
    spark: SparkSession, source: StudySource = None
) -> DataFrame:
    """Return Pearson's r between each category and the score, for every segment."""
    trend_lines = open_target_study(spark, source).trend_lines
    return trend_lines.select(*SEGMENT_COLUMNS, "category", "pair_count", "r")


def spending_score_trendline(
    spark: SparkSession, source: StudySource = None
) -> DataFrame:
    """Return the least-squares regression of the score on each category, for every segment."""
    trend_lines = open_target_study(spark, source).trend_lines
    return trend_lines.select(
        *SEGMENT_COLUMNS, "category", "pair_count", "slope", "intercept", "r2"
    )


def spending_score_scatter(
    spark: SparkSession,
    source: StudySource = None,
    category: str = EDUCATION,
    state: str | None = None,
    size_band: str | None = None,
) -> DataFrame:
    """Return each scored municipality's spending in one category, its score and its fitted score.

    The result is empty if no municipality in the country reports the category.
    """
    study = open_target_study(spark, source)
    pivoted = pivot_mean(
        study.mean_lines, [ENTITY, TARGET], "category", "per_capita", [category]
    )
    municipalities_df = materialize(
        study.with_details(
            pivoted.to_columns(["per_capita"]), "entity_name", *SEGMENT_COLUMNS
        )
    )
    is_reported = not drop_missing(municipalities_df, "per_capita").isEmpty()
    scored_df = drop_missing(municipalities_df, TARGET).where(F.lit(is_reported))
    points_df = filter_segment(scored_df, state, size_band).fillna(0.0, ["per_capita"])
    regression = fit_linear_regression(points_df, [], "per_capita", TARGET).first()
    trend = F.lit(regression.intercept) + F.lit(regression.slope) * F.col("per_capita")
    return points_df.select(
        ENTITY, "entity_name", "state", "per_capita", TARGET, trend.alias("trend_score")
    )


def default_correlation_matrix(
    spark: SparkSession,
    source: StudySource = None,
    categories: Sequence[str] = tuple(DEFAULT_CATEGORIES),
) -> DataFrame:
    """Return the correlation matrix of the score and the given categories, for every segment.

    The observations are a segment's scored municipalities that report any of the categories.
    """
    spending_df = explode_segments(
        filter_categories(open_target_study(spark, source).usable, categories)
    )
    pivoted = pivot_mean(
        spending_df,
        [*SEGMENT_COLUMNS, ENTITY, TARGET],
        "category",
        "per_capita",
        categories,
    )
    return correlation_matrix(pivoted, SEGMENT_COLUMNS, TARGET)


def segment_linear_models(spark: SparkSession, source: StudySource = None) -> DataFrame:
    """Regress the score on education and health spending together, in every segment."""
    study = open_target_study(spark, source)
    scored_df = drop_missing(study.usable, TARGET)
    pivoted = pivot_mean(
        scored_df, [ENTITY, TARGET], "category", "per_capita", [EDUCATION, HEALTH]
    )
    input_df = study.with_details(
        pivoted.fill_zero().to_columns(["education", "health"]), *SEGMENT_COLUMNS
    )
    models_df = fit_two_predictor_regression(
        explode_segments(input_df), SEGMENT_COLUMNS, "education", "health", TARGET
    )
    return models_df.withColumnRenamed("pair_count", "municipality_count")


def controlled_spending_association(
    spark: SparkSession, source: StudySource = None
) -> DataFrame:
    """Regress the score on each feature, controlling for segment and other spending.

    Rich regions both spend more and score higher, which confounds a simple correlation.
    Each combination of state and size band therefore has its own intercept (fixed effect).
    """
    study = open_target_study(spark, source)
    training_with_segments = study.training.with_rows(
        study.with_details(study.training.rows, *SEGMENT_COLUMNS)
    )
    column_renames = {"label": "feature", "row_count": "municipality_count"}
    return fit_controlled_slopes(
        training_with_segments, SEGMENT_COLUMNS, TARGET
    ).withColumnsRenamed(column_renames)
