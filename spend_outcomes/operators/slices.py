"""Sort groups of any size by range-partitioning the oversized ones into slices.

Exact ranks and quantiles need each group sorted, but a skewed group may hold most of the table.
A group above the ``rowsPerGroup`` setting is therefore aggregated into a histogram, whose
cumulative sum gives each bin's offset in the sorted group. Bins that are still too large are split
into finer bins. These passes shuffle only counts. Each slice can then be sorted in its own task.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spend_outcomes.operators.filters import drop_missing
from spend_outcomes.operators.joins import join_lookup
from spend_outcomes.settings import get_max_rows_per_group
from spend_outcomes.storage.scratch import materialize

# A slice gets this many bins for each task's worth of rows, capped at _MAX_BINS.
_BINS_PER_TASK = 64
_MAX_BINS = 4096

# Exceeds the number of passes needed for the widest range of finite doubles.
_MAX_PASSES = 200

# Default values of the slice columns for groups that are not split.
_SINGLE_SLICE_EXPRS = {
    "slice_low": "0D",
    "slice_start": "0L",
    "tie_weight": "bigint(NULL)",
    "group_weight": "bigint(NULL)",
}

_PRECOMPUTED_STATS_EXPRS = (
    "row_count AS slice_rows",
    "value_count AS slice_weight",
    "minimum AS slice_low",
    "maximum AS slice_high",
    "IF(minimum = maximum, value_count, NULL) AS tie_weight",
)


@dataclass(frozen=True)
class Slices:
    """Input rows with their slice assignments.

    Attributes:
        rows: The input columns plus ``slice_low``, which identifies a slice within its group;
            ``slice_start``, the total weight of the group's preceding slices; ``tie_weight``, the
            weight of a slice that has one distinct value and so cannot be split; and
            ``group_weight``, which is null where the slice is the whole group.
        partition: The columns that identify a slice.
        table: The keys and slice columns of the groups that were split, or None if none were.
    """

    rows: DataFrame
    partition: list[str]
    table: DataFrame | None = None


def split_into_slices(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_sql: str = "1L",
    *,
    wanted: Callable[[str, str], str] | None = None,
    largest_group: int | None = None,
    groups: DataFrame | None = None,
) -> Slices:
    """Split the oversized groups of ``df`` into slices that cover contiguous value ranges.

    Args:
        df: Scanned several times, so it should be materialized or cheap to recompute. Keys
            must not be null and values must be finite.
        weight_sql: SQL expression for the number of observations a row represents.
        wanted: Given SQL for a slice's start (inclusive) and end (exclusive) positions, returns a
            predicate that is true if the caller needs that slice. By default all are kept.
        largest_group: A known upper bound on rows per group, which can skip the counting pass.
        groups: Precomputed ``row_count``, weighted ``value_count``, ``minimum`` and ``maximum``
            for each group, used instead of the counting pass.
    """
    keys = list(keys)
    max_rows = get_max_rows_per_group(df.sparkSession)
    default_exprs = [
        f"{literal} AS {name}" for name, literal in _SINGLE_SLICE_EXPRS.items()
    ]
    unsplit = Slices(df.selectExpr("*", *default_exprs), keys)
    if largest_group is not None and largest_group <= max_rows:
        return unsplit

    # When bins are filtered, split smaller slices too: the same pass prunes their unneeded rows.
    split_threshold = max(max_rows // _BINS_PER_TASK, 1) if wanted else max_rows
    if groups is None:
        group_stats = materialize(
            df.groupBy(keys)
            .agg(*_slice_stats_exprs(value_col, weight_sql))
            .where(f"slice_rows > {split_threshold}")
        )
    else:
        group_stats = groups.where(f"row_count > {split_threshold}").selectExpr(
            *keys, *_PRECOMPUTED_STATS_EXPRS
        )
    if group_stats.where(f"slice_rows > {max_rows}").isEmpty():
        return unsplit

    slices = group_stats.selectExpr(
        "*", "0L AS slice_start", "slice_weight AS group_weight"
    )
    sliced_df = join_lookup(
        df, _with_bin_scale(slices, split_threshold, max_rows), keys, "left"
    )
    for _ in range(_MAX_PASSES):
        if slices.where(f"slice_rows > {max_rows} AND tie_weight IS NULL").isEmpty():
            break
        normalized_sql = f"(IF(logarithmic, {_signed_log_sql(value_col)}, {value_col}) - scale_start) / scale_length"
        binned_df = sliced_df.selectExpr(
            *df.columns,
            "group_weight AS parent_group_weight",
            "slice_low AS parent_low",
            "slice_start AS parent_start",
            f"IF(bars = 1, 0, floor({normalized_sql} * bars)) AS bar",
        )
        slices = _bins_to_slices(
            drop_missing(binned_df, "parent_low"), keys, value_col, weight_sql
        )
        if wanted:
            slices = slices.where(wanted("slice_start", "(slice_start + slice_weight)"))
        slices = materialize(slices)
        bin_scales = _with_bin_scale(slices, split_threshold, max_rows)
        sliced_df = join_lookup(
            binned_df, bin_scales, [*keys, "parent_low", "bar"], "left"
        ).where("parent_low IS NULL OR slice_low IS NOT NULL")

    coalesce_exprs = [
        f"coalesce({name}, {literal}) AS {name}"
        for name, literal in _SINGLE_SLICE_EXPRS.items()
    ]
    return Slices(
        sliced_df.selectExpr(*df.columns, *coalesce_exprs), [*keys, "slice_low"], slices
    )


def with_ranks(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_sql: str = "1L",
    *,
    largest_group: int | None = None,
) -> DataFrame:
    """Add ``below`` and ``ties``: the total weight of smaller and of equal values in the group."""
    slices = split_into_slices(
        df, keys, value_col, weight_sql, largest_group=largest_group
    )
    sliced_df = slices.rows
    partition_cols = slices.partition
    if slices.table is not None:
        # Salt single-value slices to avoid skew; their rank is already known without the window.
        sliced_df = sliced_df.withColumn(
            "salt", F.expr("nvl2(tie_weight, spark_partition_id(), 0)")
        )
        partition_cols = [*partition_cols, "salt"]
    window_sql = (
        f"PARTITION BY {', '.join(partition_cols)} ORDER BY {value_col} RANGE BETWEEN"
    )
    ties_sql = f"sum({weight_sql}) OVER ({window_sql} CURRENT ROW AND CURRENT ROW)"
    cumulative_sql = (
        f"sum({weight_sql}) OVER ({window_sql} UNBOUNDED PRECEDING AND CURRENT ROW)"
    )
    return sliced_df.selectExpr(
        "*", f"{ties_sql} AS equal", f"{cumulative_sql} AS up_to"
    ).selectExpr(
        *df.columns,
        "slice_start + nvl2(tie_weight, 0, up_to - equal) AS below",
        "coalesce(tie_weight, equal) AS ties",
    )


def with_positions(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    tiebreak_col: str,
    *,
    largest_group: int | None = None,
) -> DataFrame:
    """Add ``position``, a zero-based row number per group, ordered by a value with few ties."""
    slices = split_into_slices(df, keys, value_col, largest_group=largest_group)
    row_number = F.row_number().over(
        Window.partitionBy(slices.partition).orderBy(value_col, tiebreak_col)
    )
    return slices.rows.select(
        *df.columns, (F.col("slice_start") + row_number - 1).alias("position")
    )


def _slice_stats_exprs(value_col: str, weight_sql: str) -> list[Column]:
    return [
        F.expr("count(*) AS slice_rows"),
        F.expr(f"sum({weight_sql}) AS slice_weight"),
        F.expr(f"min({value_col}) AS slice_low"),
        F.expr(f"max({value_col}) AS slice_high"),
        F.expr(
            f"IF(min({value_col}) = max({value_col}), sum({weight_sql}), NULL) AS tie_weight"
        ),
    ]


def _with_bin_scale(
    slices: DataFrame, split_threshold: int, max_rows: int
) -> DataFrame:
    """Add each slice's bin count and scale; slices within the split threshold get a single bin.

    A slice that spans orders of magnitude gets log-spaced bins, so that a heavy tail does
    not push nearly every row into the first bin.
    """
    log_low = _signed_log_sql("slice_low")
    log_high = _signed_log_sql("slice_high")
    use_log_scale = f"{log_high} - {log_low} > 1"
    bin_count = f"least(ceil(slice_rows / {max_rows}) * {_BINS_PER_TASK}, {_MAX_BINS})"
    return slices.selectExpr(
        "*",
        f"{use_log_scale} AS logarithmic",
        f"IF({use_log_scale}, {log_low}, slice_low) AS scale_start",
        f"IF({use_log_scale}, {log_high} - {log_low}, slice_high - slice_low) AS scale_length",
        f"IF(slice_rows > {split_threshold} AND tie_weight IS NULL, {bin_count}, 1) AS bars",
    )


def _signed_log_sql(value_col: str) -> str:
    return f"sign({value_col}) * log1p(abs({value_col}))"


def _bins_to_slices(
    binned_df: DataFrame, keys: list[str], value_col: str, weight_sql: str
) -> DataFrame:
    """Aggregate each bin into a slice and compute its start offset within the group."""
    window = Window.partitionBy(*keys, "parent_low").orderBy("bar")
    start_offset = (
        F.col("parent_start")
        + F.sum("slice_weight").over(window)
        - F.col("slice_weight")
    )
    return (
        binned_df.groupBy(
            *keys, "parent_group_weight", "parent_low", "parent_start", "bar"
        )
        .agg(*_slice_stats_exprs(value_col, weight_sql))
        .withColumn("slice_start", start_offset)
        .withColumnRenamed("parent_group_weight", "group_weight")
        .drop("parent_start")
    )
