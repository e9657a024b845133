"""Pivot tables of per-capita spending by municipality and category."""

from pyspark.sql import DataFrame, SparkSession

from spend_outcomes.domain import (
    DEFAULT_CATEGORIES,
    ENTITY,
    FEATURE_SUFFIX,
    SCORES,
    SUBJECTS,
    TARGET,
)
from spend_outcomes.operators.filters import drop_missing, filter_categories
from spend_outcomes.operators.matrix import Matrix, pivot_mean
from spend_outcomes.operators.segments import SEGMENT_COLUMNS
from spend_outcomes.plans.study import StudySource, open_study, open_target_study


def build_training_table(spark: SparkSession, source: StudySource = None) -> DataFrame:
    """Return the training data in long format: one row per scored municipality and feature."""
    cells = open_target_study(spark, source).training.cells("feature", "per_capita")
    return cells.select(ENTITY, "feature", "per_capita", TARGET)


def build_ranking_table(spark: SparkSession, source: StudySource = None) -> DataFrame:
    """Return the base table for rankings and shares in long format, with municipality details.

    Unlike the training table, it keeps blank categories and municipalities without scores.
    """
    cells = _build_detailed_ranking(spark, source).cells("category", "per_capita")
    return cells.select(
        ENTITY, "category", "per_capita", "entity_name", *SEGMENT_COLUMNS, *SCORES
    )


def wide_ranking_table(spark: SparkSession, source: StudySource = None) -> DataFrame:
    """Return the ranking table for export, with one "<category>_per_capita" column per category."""
    return (
        _build_detailed_ranking(spark, source)
        .renamed(suffix=FEATURE_SUFFIX)
        .to_columns()
    )


def pivot_default_categories(
    spark: SparkSession, source: StudySource = None
) -> DataFrame:
    """Pivot the default categories to columns for scored municipalities that report at least one."""
    spending = filter_categories(
        open_target_study(spark, source).mean_lines, DEFAULT_CATEGORIES
    )
    pivoted = pivot_mean(
        drop_missing(spending, TARGET),
        [ENTITY, TARGET],
        "category",
        "per_capita",
        tuple(DEFAULT_CATEGORIES),
    )
    column_names = [name + FEATURE_SUFFIX for name in DEFAULT_CATEGORIES.values()]
    return pivoted.fill_zero().to_columns(column_names)


def _build_detailed_ranking(spark: SparkSession, source: StudySource) -> Matrix:
    study = open_study(spark, source)
    ranking = study.ranking
    return ranking.with_rows(
        study.with_details(ranking.rows, *SUBJECTS, "entity_name", *SEGMENT_COLUMNS)
    )
