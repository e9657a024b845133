"""Row filters. Labels are matched exactly, and nulls never pass an active filter."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spend_outcomes.domain import COHORT_AGES, ENTITY


def in_cohort(age_range: tuple[int, int] = COHORT_AGES) -> Column:
    """Return a predicate for candidates within the age range whose exam municipality is not null."""
    return F.col("age").between(*age_range) & F.col(ENTITY).isNotNull()


def filter_cohort(
    candidates: DataFrame, age_range: tuple[int, int] = COHORT_AGES
) -> DataFrame:
    """Keep the candidates in the cohort; both age bounds are inclusive."""
    return candidates.where(in_cohort(age_range))


def filter_categories(rows: DataFrame, categories: Iterable[str] | None) -> DataFrame:
    """Keep the rows in the given categories; None disables the filter."""
    return (
        rows
        if categories is None
        else rows.where(F.col("category").isin(list(categories)))
    )


def filter_segment(
    rows: DataFrame, state: str | None = None, size_band: str | None = None
) -> DataFrame:
    """Filter by state and size band; None disables the corresponding filter."""
    for column, label in (("state", state), ("size_band", size_band)):
        if label is not None:
            rows = rows.where(F.col(column) == label)
    return rows


def filter_positive(rows: DataFrame, column: str) -> DataFrame:
    """Keep the rows where ``column`` is greater than zero."""
    return rows.where(F.col(column) > 0)


def drop_missing(rows: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``, in a form that allows predicate pushdown."""
    return rows.where(" AND ".join(f"{column} IS NOT NULL" for column in columns))
