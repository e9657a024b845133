"""Exact medians and quantiles of groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spend_outcomes.operators.filters import drop_missing
from spend_outcomes.operators.joins import join_lookup
from spend_outcomes.operators.slices import split_into_slices
from spend_outcomes.settings import get_max_rows_per_group
from spend_outcomes.storage.scratch import materialize


def quantile_grid(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    num_intervals: int,
    weight_expr: str = "1L",
    *,
    largest_group: int | None = None,
    groups: DataFrame | None = None,
) -> DataFrame:
    """Return each group's exact quantiles at 0, 1/num_intervals, ... 1, ignoring nulls.

    Quantile i is linearly interpolated at position i(n-1)/num_intervals of the n sorted values.
    For oversized groups, only the slices around those positions are shuffled.

    Returns:
        The keys, ``value_count`` (n), ``landmark`` (the quantile index i) and ``quantile``.
    """

    def first_index_sql(start: str) -> str:
        return f"IF({start} = 0, 0, ({start} - 1) * {num_intervals} DIV (group_weight - 1) + 1)"

    def last_index_sql(end: str) -> str:
        return f"IF({end} = group_weight, {num_intervals}, ({end} * {num_intervals} - 1) DIV (group_weight - 1))"

    slices = split_into_slices(
        drop_missing(df, value_col).selectExpr(
            *keys, f"{value_col} AS value", f"{weight_expr} AS weight"
        ),
        keys,
        "value",
        "weight",
        wanted=lambda start, end: f"{first_index_sql(start)} <= {last_index_sql(end)}",
        largest_group=largest_group,
        groups=groups,
    )
    values_df = slices.rows
    if slices.table is not None:
        # Collapse each slice of tied values into one weighted row, regardless of its size.
        ties_df = drop_missing(slices.table, "tie_weight").selectExpr(
            "*", "slice_low AS value", "tie_weight AS weight"
        )
        values_df = values_df.where("tie_weight IS NULL").unionByName(
            ties_df.select(values_df.columns)
        )
    window_sum_prefix = f"""sum(weight) OVER (PARTITION BY {", ".join(slices.partition)} ORDER BY value
        ROWS BETWEEN UNBOUNDED PRECEDING AND"""
    neighbours_df = (
        values_df.selectExpr(
            *keys,
            "value",
            "weight",
            f"slice_start + {window_sum_prefix} CURRENT ROW) AS up_to",
            f"coalesce(group_weight, {window_sum_prefix} UNBOUNDED FOLLOWING)) AS group_weight",
        )
        .selectExpr(
            "*",
            f"{first_index_sql('(up_to - weight)')} AS first_landmark",
            f"{last_index_sql('up_to')} AS last_landmark",
        )
        .where("first_landmark <= last_landmark")
        .selectExpr(
            *keys,
            "value",
            "group_weight AS value_count",
            "explode(sequence(int(first_landmark), int(last_landmark))) AS landmark",
        )
    )
    fraction_expr = (
        f"(pmod(landmark * (value_count - 1), {num_intervals}) / {num_intervals})"
    )
    return neighbours_df.groupBy(*keys, "value_count", "landmark").agg(
        F.expr(f"min(value) + (max(value) - min(value)) * {fraction_expr} AS quantile")
    )


def quartiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_expr: str = "1L",
    *,
    groups: DataFrame | None = None,
) -> DataFrame:
    """Return ``value_count`` and exact ``q1``, ``median`` and ``q3``, omitting all-null groups."""
    grid_df = quantile_grid(df, keys, value_col, 4, weight_expr, groups=groups)
    return _pivot_quantiles(grid_df, keys, ("q1", "median", "q3"))


def medians(
    df: DataFrame, keys: Sequence[str], value_col: str, weight_expr: str = "1L"
) -> DataFrame:
    """Return ``value_count`` and the exact ``median`` per group, omitting all-null groups."""
    return _pivot_quantiles(
        quantile_grid(df, keys, value_col, 2, weight_expr), keys, ("median",)
    )


def group_medians(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Return ``row_count`` and the exact median of each of ``columns`` for every non-null key.

    Designed for skewed data with many small groups and a few very large ones, identified by an
    initial row count. Small groups need a single shuffle; large groups are pre-aggregated
    map-side into value counts.
    """
    df = drop_missing(df, key).selectExpr(key, *columns)
    group_sizes_df = df.groupBy(key).agg(F.expr("count(*) AS row_count"))
    if not columns:
        return group_sizes_df
    skewed_keys_df = materialize(
        group_sizes_df.where(f"row_count > {get_max_rows_per_group(df.sparkSession)}")
    )
    if skewed_keys_df.isEmpty():
        return _small_group_medians(df, key, columns)
    non_skewed_df, skewed_df = (
        join_lookup(df, skewed_keys_df.select(key), [key], how)
        for how in ("anti", "semi")
    )
    counts_df = materialize(value_counts(skewed_df, [key], columns))
    return _small_group_medians(non_skewed_df, key, columns).unionByName(
        skewed_keys_df.join(medians_from_counts(counts_df, [key], columns), key, "left")
    )


def value_counts(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the frequency (``weight``) of each non-null ``value`` per group and ``measure``."""
    unpivoted_df = df.unpivot(list(keys), list(columns), "measure", "value")
    return (
        drop_missing(unpivoted_df, "value")
        .groupBy(*keys, "measure", "value")
        .agg(F.expr("count(*) AS weight"))
    )


def medians_from_counts(
    counts_df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute the exact median per group and column from the output of ``value_counts``."""
    return (
        medians(counts_df, [*keys, "measure"], "value", "weight")
        .groupBy(*keys)
        .agg(
            *(
                F.expr(f"max(IF(measure = '{name}', median, NULL)) AS {name}")
                for name in columns
            )
        )
    )


def impute_median(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Add ``output_col``, a copy of ``input_col`` with nulls replaced by its exact median."""
    counts_df = materialize(value_counts(df, [], [input_col]))
    (median,) = medians_from_counts(counts_df, [], [input_col]).first()
    return df.withColumn(output_col, F.coalesce(input_col, F.lit(median)))


def _pivot_quantiles(
    grid_df: DataFrame, keys: Sequence[str], output_cols: Sequence[str]
) -> DataFrame:
    """Pivot a grid's interior quantiles (excluding the min and max) into ``output_cols``."""
    agg_exprs = [
        F.expr(f"max(IF(landmark = {index}, quantile, NULL)) AS {name}")
        for index, name in enumerate(output_cols, start=1)
    ]
    return grid_df.groupBy(*keys, "value_count").agg(*agg_exprs)


def _small_group_medians(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Compute row counts and exact medians by sorting each group in memory.

    The caller must ensure that no group exceeds ``rowsPerGroup``. Rows are repartitioned first
    because map-side aggregation does not reduce the shuffle size for ``collect_list``.
    """
    sorted_arrays_df = (
        df.repartition(key)
        .groupBy(key)
        .agg(
            F.expr("count(*) AS row_count"),
            *(
                F.expr(f"sort_array(collect_list({name})) AS {name}")
                for name in columns
            ),
        )
    )
    return sorted_arrays_df.selectExpr(key, "row_count", *map(_median_sql, columns))


def _median_sql(name: str) -> str:
    lower, upper = (
        f"get({name}, int((size({name}) - {offset}) DIV 2))" for offset in (1, 0)
    )
    return f"{lower} + ({upper} - {lower}) / 2 AS {name}"
