"""Exam score reports by segment.

Distributions are computed over the long table, so each municipality is weighted by its number of
spending rows. Rankings count each municipality once.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spend_outcomes.domain import ENTITY, SCORES, SUBJECTS
from spend_outcomes.operators.distributions import HISTOGRAM_BINS, Distribution
from spend_outcomes.operators.filters import drop_missing
from spend_outcomes.operators.joins import join_lookup
from spend_outcomes.operators.quantiles import medians_from_counts
from spend_outcomes.operators.ranking import top_and_bottom_k_by_segment, with_rank
from spend_outcomes.operators.segments import SEGMENT_COLUMNS, explode_segments
from spend_outcomes.plans.ingestion import Ingestion
from spend_outcomes.plans.study import StudySource, open_study
from spend_outcomes.sources import open_sources
from spend_outcomes.storage.scratch import materialize

# Scores that are equal when rounded to this many decimal places are ranked as ties.
TIE_DECIMALS = 6


def score_center_by_segment(
    spark: SparkSession, source: StudySource = None
) -> DataFrame:
    """Return the mean and median of each score per segment."""
    stats = open_study(spark, source).score_distribution.center()
    return stats.withColumnsRenamed({"mean": "mean_score", "median": "median_score"})


def score_histogram(
    spark: SparkSession, source: StudySource = None, bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Return the histogram of each score."""
    return open_study(spark, source).score_distribution.histogram(bins)


def score_box_stats(spark: SparkSession, source: StudySource = None) -> DataFrame:
    """Return the box-plot statistics of each score."""
    box_stats = open_study(spark, source).score_distribution.box_stats()
    return box_stats.drop("notch_low", "notch_high")


def subject_median_ranking(
    spark: SparkSession, source: StudySource = None
) -> DataFrame:
    """Rank the five subjects by their median across municipalities, and flag the highest."""
    municipalities = open_study(spark, source, SUBJECTS).municipalities
    scores = municipalities.unpivot(
        list(SEGMENT_COLUMNS), list(SUBJECTS), "subject", "score"
    )
    medians = Distribution(
        explode_segments(scores), [*SEGMENT_COLUMNS, "subject"], "score"
    ).center()
    order_by = [
        F.round("median", TIE_DECIMALS).desc_nulls_last(),
        F.array_position(F.lit(list(SUBJECTS)), F.col("subject")),
    ]
    return with_rank(medians, SEGMENT_COLUMNS, order_by).selectExpr(
        *SEGMENT_COLUMNS,
        "subject",
        "median AS median_score",
        "rank",
        "rank = 1 AND median IS NOT NULL AS is_best",
    )


def top_municipalities_by_score(
    spark: SparkSession, source: StudySource = None, k: int = 10
) -> DataFrame:
    """Return the top and bottom ``k`` municipalities for each score."""
    scores = open_study(spark, source).municipalities.unpivot(
        [ENTITY, "entity_name", *SEGMENT_COLUMNS], list(SCORES), "score_name", "score"
    )
    return top_and_bottom_k_by_segment(
        scores, ["score_name"], F.round("score", TIE_DECIMALS), k
    ).select(
        *SEGMENT_COLUMNS,
        "score_name",
        "direction",
        "rank",
        ENTITY,
        "entity_name",
        "score",
    )


def cohort_medians_by_segment(
    spark: SparkSession, source: str | None = None
) -> DataFrame:
    """Return exact median scores per segment, computed over candidates rather than municipalities.

    A single pass pre-aggregates the candidates into score value counts per state and size band,
    and row counts per municipality. Only those counts are exploded into the rollup segments.
    """
    sources = open_sources(spark, source)
    cohort = drop_missing(sources.cohort([ENTITY, *SCORES]), ENTITY)
    is_row_count = F.col("measure") == "row"
    counts = materialize(
        join_lookup(cohort, Ingestion(sources).segments, [ENTITY], "left")
        .withColumn("row", F.lit(0.0))
        .unpivot([ENTITY, *SEGMENT_COLUMNS], [*SCORES, "row"], "measure", "value")
        .where("value IS NOT NULL")
        .groupBy(
            *SEGMENT_COLUMNS,
            "measure",
            "value",
            F.when(is_row_count, F.col(ENTITY)).alias(ENTITY),
        )
        .agg(F.count("*").alias("weight"))
    )
    row_counts = explode_segments(counts.where(is_row_count))
    score_counts = explode_segments(counts.where(~is_row_count))
    return (
        row_counts.groupBy(*SEGMENT_COLUMNS)
        .agg(
            F.sum("weight").alias("cohort_rows"),
            F.count("*").alias("municipality_count"),
        )
        .join(
            medians_from_counts(score_counts, SEGMENT_COLUMNS, SCORES),
            list(SEGMENT_COLUMNS),
            "left",
        )
    )
