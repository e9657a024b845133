"""Spending shares by category."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spend_outcomes.functions.numeric import percentage
from spend_outcomes.operators.joins import build_report_grid
from spend_outcomes.operators.ranking import top_k
from spend_outcomes.operators.segments import SEGMENT_COLUMNS, explode_segments
from spend_outcomes.storage.scratch import materialize


def compute_category_shares(
    cells: DataFrame, segment_cols: tuple[str, ...] = SEGMENT_COLUMNS
) -> DataFrame:
    """Return each category's ``total_per_capita`` and ``share_pct`` in every segment.

    ``cells`` has one ``per_capita`` value per municipality and reported category. Every segment
    lists all categories, with zero for those that have no spending.
    """
    per_capita_sum = F.sum("per_capita").alias("per_capita")
    category_totals = materialize(
        explode_segments(
            cells.groupBy(*segment_cols, "category").agg(per_capita_sum), segment_cols
        )
        .groupBy(*segment_cols, "category")
        .agg(per_capita_sum)
    )
    segment_totals = category_totals.groupBy(*segment_cols).agg(
        F.sum("per_capita").alias("whole")
    )
    category_spend = F.coalesce("per_capita", F.lit(0.0))
    return (
        build_report_grid(segment_totals, category_totals.select("category").distinct())
        .join(category_totals, [*segment_cols, "category"], "left")
        .select(
            *segment_cols,
            "category",
            category_spend.alias("total_per_capita"),
            percentage(category_spend, F.col("whole")).alias("share_pct"),
        )
    )


def top_shares(shares: DataFrame, k: int) -> DataFrame:
    """Return each segment's ``k`` largest shares, with each one's percentage of the top-k total."""
    top_k_df = top_k(
        shares, SEGMENT_COLUMNS, [F.desc_nulls_last("share_pct"), "category"], k
    )
    top_k_total = F.sum("share_pct").over(Window.partitionBy(*SEGMENT_COLUMNS))
    return top_k_df.select(
        *SEGMENT_COLUMNS,
        "rank",
        "category",
        "share_pct",
        percentage(F.col("share_pct"), top_k_total).alias("share_of_top_pct"),
    )
