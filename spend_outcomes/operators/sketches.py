"""Approximate quantiles, computed in one pass with a bounded-size sketch per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spend_outcomes.operators.filters import drop_missing
from spend_outcomes.operators.segments import SEGMENT_COLUMNS, explode_segments

# The relative rank error of ``percentile_approx`` is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 1000

# Size of the mergeable KLL sketch, giving a rank error of around 0.1 percent.
_KLL_SIZE = 2000


def approx_group_medians(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Return ``row_count`` and the approximate median of several columns for every non-null key."""
    return (
        drop_missing(df, key)
        .groupBy(key)
        .agg(
            F.expr("count(*) AS row_count"),
            *(
                F.percentile_approx(name, 0.5, SKETCH_ACCURACY).alias(name)
                for name in columns
            ),
        )
    )


def approx_quartiles_by_segment(
    df: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    """Return the exact count, min and max and the approximate quartiles per segment and group.

    Sketches are built once per state and size band, then merged for the rolled-up segments.
    """
    group_keys = [*SEGMENT_COLUMNS, *keys]
    sketches = (
        drop_missing(df, value)
        .groupBy(group_keys)
        .agg(
            F.count("*").alias("value_count"),
            F.min(value).alias("minimum"),
            F.kll_sketch_agg_double(value, _KLL_SIZE).alias("sketch"),
            F.max(value).alias("maximum"),
        )
    )
    merged_sketch = F.kll_merge_agg_double("sketch", _KLL_SIZE)
    return (
        explode_segments(sketches)
        .groupBy(group_keys)
        .agg(
            F.sum("value_count").alias("value_count"),
            F.min("minimum").alias("minimum"),
            *(
                F.kll_sketch_get_quantile_double(
                    merged_sketch, F.lit(probability)
                ).alias(name)
                for name, probability in (("q1", 0.25), ("median", 0.5), ("q3", 0.75))
            ),
            F.max("maximum").alias("maximum"),
        )
    )
