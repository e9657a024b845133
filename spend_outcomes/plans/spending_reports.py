"""Per-capita spending reports.

Distributions are computed over reported rows, so they exclude unreported spending. Rankings and
shares are computed over municipalities, after averaging rows with the same municipality and category.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spend_outcomes.domain import DEFAULT_CATEGORIES, ENTITY
from spend_outcomes.operators import shares
from spend_outcomes.operators.distributions import HISTOGRAM_BINS, Distribution
from spend_outcomes.operators.filters import (
    drop_missing,
    filter_categories,
    filter_positive,
)
from spend_outcomes.operators.ranking import top_and_bottom_k_by_segment
from spend_outcomes.operators.segments import SEGMENT_COLUMNS
from spend_outcomes.operators.sketches import approx_quartiles_by_segment
from spend_outcomes.plans.study import StudySource, open_study

# Maps each row label in ``default_category_statistics`` to its source column in ``describe``.
_STATISTIC_COLUMNS = {
    "count": "value_count",
    "mean": "mean",
    "std": "std_dev",
    "min": "minimum",
    "25%": "q1",
    "50%": "median",
    "75%": "q3",
    "max": "maximum",
}


def spending_summary_by_segment(
    spark: SparkSession, source: StudySource = None
) -> DataFrame:
    """Return count, mean, standard deviation, min, max and quartiles per segment and category."""
    return open_study(spark, source, scores=()).spending_distribution.describe()


def approx_spending_quartiles(
    spark: SparkSession, source: StudySource = None
) -> DataFrame:
    """Estimate the quartiles per segment and category in one pass, with rank error within 1%."""
    spending = open_study(spark, source, scores=()).usable
    return approx_quartiles_by_segment(spending, ["category"], "per_capita")


def spending_histogram(
    spark: SparkSession, source: StudySource = None, bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Return the histogram per segment and category."""
    return open_study(spark, source, scores=()).spending_distribution.histogram(bins)


def spending_box_stats(spark: SparkSession, source: StudySource = None) -> DataFrame:
    """Return the notched box-plot statistics per segment and category."""
    return open_study(spark, source, scores=()).spending_distribution.box_stats()


def spending_outliers(spark: SparkSession, source: StudySource = None) -> DataFrame:
    """Return the spending rows outside the nationwide box-plot fences of their category."""
    spending = open_study(spark, source, scores=()).usable.select(
        ENTITY, "entity_name", "state", "category", "per_capita"
    )
    return _nationwide_distribution(spending).outliers()


def default_category_statistics(
    spark: SparkSession, source: StudySource = None
) -> DataFrame:
    """Return eight nationwide statistics as rows, with the default categories as columns."""
    spending = filter_categories(
        open_study(spark, source, scores=()).usable, DEFAULT_CATEGORIES
    )
    stats_array = F.expr(f"array({', '.join(_STATISTIC_COLUMNS.values())})")
    pivoted = (
        _nationwide_distribution(spending)
        .describe()
        .agg(
            *(
                F.max(F.when(F.col("category") == category, stats_array)).alias(name)
                for category, name in DEFAULT_CATEGORIES.items()
            )
        )
    )
    statistic_labels = F.posexplode(F.lit(list(_STATISTIC_COLUMNS))).alias(
        "place", "statistic"
    )
    return pivoted.select("*", statistic_labels).selectExpr(
        "statistic",
        *(
            f"coalesce({name}[place], IF(statistic = 'count', 0D, NULL)) AS {name}"
            for name in DEFAULT_CATEGORIES.values()
        ),
    )


def category_median_baseline(
    spark: SparkSession, source: StudySource = None
) -> DataFrame:
    """Return each category's median over its reported rows, used to impute omitted inputs."""
    spending = drop_missing(open_study(spark, source, scores=()).long, "category")
    stats = _nationwide_distribution(spending).center()
    return stats.selectExpr("category", "value_count", "median AS median_per_capita")


def top_municipalities_by_spending(
    spark: SparkSession, source: StudySource = None, k: int = 10
) -> DataFrame:
    """Return the top and bottom ``k`` municipalities with positive spending per segment and category."""
    cells = filter_positive(
        open_study(spark, source, scores=()).detailed_cells, "per_capita"
    )
    return top_and_bottom_k_by_segment(
        cells, ["category"], F.col("per_capita"), k
    ).select(
        *SEGMENT_COLUMNS,
        "category",
        "direction",
        "rank",
        ENTITY,
        "entity_name",
        "per_capita",
    )


def municipality_total_spending(
    spark: SparkSession, source: StudySource = None
) -> DataFrame:
    """Return each municipality's total per-capita spending across all categories."""
    study = open_study(spark, source, scores=())
    totals = study.cells.groupBy(ENTITY).agg(
        F.sum("per_capita").alias("total_per_capita")
    )
    return study.with_details(totals, "entity_name", *SEGMENT_COLUMNS).select(
        ENTITY, "entity_name", *SEGMENT_COLUMNS, "total_per_capita"
    )


def spending_composition(spark: SparkSession, source: StudySource = None) -> DataFrame:
    """Return each category's percentage of a segment's spending, weighting municipalities equally."""
    return shares.compute_category_shares(
        open_study(spark, source, scores=()).detailed_cells
    )


def top_spending_shares(
    spark: SparkSession, source: StudySource = None, k: int = 5
) -> DataFrame:
    """Return the ``k`` categories with the largest share in each segment."""
    return shares.top_shares(spending_composition(spark, source), k)


def _nationwide_distribution(spending: DataFrame) -> Distribution:
    return Distribution(spending, ["category"], "per_capita")
