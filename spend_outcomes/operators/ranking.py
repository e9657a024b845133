"""Deduplication and top-k ranking, with tie-breaking that is independent of input order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spend_outcomes.domain import ENTITY
from spend_outcomes.operators.segments import SEGMENT_COLUMNS, explode_segments


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep the first row per key, ordered by the other columns ascending with nulls last."""
    non_key_cols = [name for name in df.columns if name != key]
    order_sql = ", ".join(f"{name} IS NULL, {name}" for name in non_key_cols)
    first_row = F.expr(
        f"min_by(struct({', '.join(non_key_cols)}), struct({order_sql})) AS first_row"
    )
    return df.groupBy(key).agg(first_row).selectExpr(key, "first_row.*")


def with_rank(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add ``rank``, the 1-based row number within each group. Intended for small groups."""
    return df.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )


def top_k(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Keep and rank the first ``k`` rows of each group.

    Spark also applies the limit before the shuffle, so each task emits at most ``k`` rows per
    group regardless of group size.
    """
    return with_rank(df, keys, order_by).where(F.col("rank") <= k)


def top_and_bottom_k_by_segment(
    df: DataFrame, keys: Sequence[str], value: Column, k: int
) -> DataFrame:
    """Rank the ``k`` highest and ``k`` lowest municipalities of every segment and group.

    Nulls sort last in both directions and ties go to the lower code. A row in the top ``k`` of a
    rollup is also in the top ``k`` of its own state and size band, so only those rows are re-ranked.
    """
    group_keys = [*SEGMENT_COLUMNS, *keys, "direction"]
    order_by = [F.asc_nulls_last("sort_key"), ENTITY]
    exploded = df.withColumn(
        "direction", F.expr("explode(array('highest', 'lowest'))")
    ).withColumn(
        "sort_key", F.when(F.col("direction") == "highest", -value).otherwise(value)
    )
    partial_top_k = top_k(exploded, group_keys, order_by, k)
    return top_k(explode_segments(partial_top_k), group_keys, order_by, k).drop(
        "sort_key"
    )
