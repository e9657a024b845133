"""Descriptive statistics, histograms and box plots of grouped values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spend_outcomes.concurrency import synchronized_cached_property
from spend_outcomes.functions.numeric import EPSILON, double_sql
from spend_outcomes.operators.filters import drop_missing
from spend_outcomes.operators.joins import join_lookup
from spend_outcomes.operators.quantiles import quartiles
from spend_outcomes.operators.segments import explode_segments
from spend_outcomes.storage.scratch import materialize

HISTOGRAM_BINS = 30

# IQR multipliers for Tukey's fences and for the half-width of the median's notch.
FENCE_IQR_MULTIPLIER = 1.5
NOTCH_WIDTH = 1.57

_EPSILON_SQL = double_sql(EPSILON)


class Distribution:
    """The distribution of one column within each group.

    Per-group moments and quartiles are materialized once and shared by all methods, so reusing an
    instance takes fewer scans of the input than computing each summary separately.

    Args:
        rows: Input, scanned several times. The keys must not be null; null values are skipped.
        weight: SQL expression for each row's frequency weight.
        segment: Additional grouping columns, each of which is also rolled up to "ALL".
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        value: str,
        weight: str = "1L",
        segment: tuple[str, ...] = (),
    ):
        self._single_rows, self._segment = rows, segment
        self._rows = explode_segments(rows, segment)
        self._keys = [*segment, *keys]
        self._value, self._weight = value, weight

    def groups(self) -> DataFrame:
        """Return the keys of every group, reusing the cached moments to avoid another scan."""
        return self._moments.select(*self._keys)

    def center(self) -> DataFrame:
        """Return ``value_count``, ``mean`` and ``median`` per group, including all-null groups."""
        return self._figures("left").select(
            *self._keys, "value_count", "mean", "median"
        )

    def describe(self) -> DataFrame:
        """Return the unweighted count, mean, sample standard deviation, min, max and quartiles."""
        if self._weight != "1L":
            raise ValueError("the deviation is defined only for unweighted values")
        return self._figures("inner").selectExpr(
            *self._keys,
            "value_count",
            "mean",
            "IF(minimum = maximum AND value_count > 1, 0D, std_dev) AS std_dev",
            "minimum",
            "q1",
            "median",
            "q3",
            "maximum",
        )

    def histogram(self, bins: int = HISTOGRAM_BINS) -> DataFrame:
        """Count each group's values in equal-width bins from its minimum to its maximum.

        Bins are closed on the left, and the last is closed on both sides. Empty bins are omitted.
        A constant group has only bin 0.
        """
        ranges = self._moments.selectExpr(
            *self._keys, "minimum", "maximum - minimum AS span"
        )
        bin_width = f"(span / {bins})"
        bin_index = f"least({bins - 1}, floor(({self._value} - minimum) / {bin_width} + {_EPSILON_SQL}))"
        return (
            self._values_with(ranges)
            .withColumn(
                "bin", F.expr(f"IF(span < {_EPSILON_SQL}, 0, int({bin_index}))")
            )
            .groupBy(*ranges.columns, "bin")
            .agg(F.expr(f"sum({self._weight}) AS value_count"))
            .selectExpr(
                *self._keys,
                "bin",
                f"minimum + bin * {bin_width} AS lower_edge",
                f"minimum + (bin + 1) * {bin_width} AS upper_edge",
                "value_count",
            )
        )

    def box_stats(self) -> DataFrame:
        """Return each group's quartiles, whiskers, outlier count and median notch bounds."""
        half_width = f"{double_sql(NOTCH_WIDTH)} * (q3 - q1) / sqrt(value_count)"
        return (
            self._against_fences()
            .groupBy(self._quartiles.columns)
            .agg(
                F.expr(f"min(IF(side IS NULL, {self._value}, NULL)) AS lower_whisker"),
                F.expr(f"max(IF(side IS NULL, {self._value}, NULL)) AS upper_whisker"),
                F.expr(f"sum(IF(side IS NULL, 0, {self._weight})) AS outlier_count"),
            )
            .selectExpr(
                "*",
                f"median - {half_width} AS notch_low",
                f"median + {half_width} AS notch_high",
            )
        )

    def outliers(self) -> DataFrame:
        """Return the rows outside their group's fences, with the ``side`` and ``fence`` crossed."""
        return drop_missing(self._against_fences(), "side").selectExpr(
            *self._rows.columns,
            "side",
            "IF(side = 'low', low_fence, high_fence) AS fence",
        )

    @synchronized_cached_property
    def _moments(self) -> DataFrame:
        """Aggregate once at the finest segment grain, then roll up to the coarser segments."""
        value, weight = self._value, self._weight
        partial_moments = self._single_rows.groupBy(self._keys).agg(
            F.count(value).alias("n"),
            F.expr(f"sum(IF({value} IS NULL, 0, {weight})) AS weight"),
            F.expr(f"sum({value} * {weight}) AS total"),
            F.avg(value).alias("center"),
            F.var_pop(value).alias("variance"),
            F.min(value).alias("minimum"),
            F.max(value).alias("maximum"),
        )
        window = Window.partitionBy(self._keys)
        n = F.col("n")
        mean = F.col("center")
        delta = mean - F.try_divide(F.sum(n * mean).over(window), F.sum(n).over(window))
        return materialize(
            explode_segments(partial_moments, self._segment)
            .withColumn("squares", n * (F.col("variance") + delta * delta))
            .groupBy(self._keys)
            .agg(
                F.sum(n).alias("row_count"),
                F.sum("weight").alias("value_count"),
                F.expr("try_divide(sum(total), sum(weight)) AS mean"),
                F.expr("sqrt(try_divide(sum(squares), sum(n) - 1)) AS std_dev"),
                F.min("minimum").alias("minimum"),
                F.max("maximum").alias("maximum"),
            )
        )

    @synchronized_cached_property
    def _quartiles(self) -> DataFrame:
        return materialize(
            quartiles(
                self._rows, self._keys, self._value, self._weight, groups=self._moments
            )
        )

    def _figures(self, how: str) -> DataFrame:
        return self._moments.join(self._quartiles.drop("value_count"), self._keys, how)

    def _values_with(self, group_stats: DataFrame) -> DataFrame:
        return join_lookup(
            drop_missing(self._rows, self._value), group_stats, self._keys
        )

    def _against_fences(self) -> DataFrame:
        """Join each value to its group's quartiles and fences, and flag outliers in ``side``."""
        fence_offset = f"{double_sql(FENCE_IQR_MULTIPLIER)} * (q3 - q1)"
        fences = self._quartiles.selectExpr(
            "*",
            f"q1 - {fence_offset} AS low_fence",
            f"q3 + {fence_offset} AS high_fence",
        )
        side_sql = f"""CASE WHEN {self._value} < low_fence - {_EPSILON_SQL} THEN 'low'
            WHEN {self._value} > high_fence + {_EPSILON_SQL} THEN 'high' END"""
        return self._values_with(fences).withColumn("side", F.expr(side_sql))
