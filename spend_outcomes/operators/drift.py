"""Per-column distribution drift between two matrices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spend_outcomes.functions.numeric import EPSILON
from spend_outcomes.operators.counting import union_all
from spend_outcomes.operators.joins import join_lookup
from spend_outcomes.operators.matrix import COLUMN, Matrix, label_at
from spend_outcomes.operators.ordering import (
    with_ordered_id,
    with_cumulative_aggregates,
)
from spend_outcomes.storage.scratch import materialize

_SIDES = ("known", "new")


def distribution_drift(baseline: Matrix, new: Matrix) -> DataFrame:
    """Compare the exact distribution of each column in ``new`` with that in ``baseline``.

    Returns:
        The column's ``label``, ``known_count``, ``new_count``, the ``outside_count`` of new values
        outside the baseline range, and the Kolmogorov-Smirnov ``distance``, which is null if either
        input is empty. Values that differ only by rounding error are treated as equal.
    """
    cells = union_all(
        matrix.indexed_cells("value").select(COLUMN, "value", F.lit(True).alias(side))
        for side, matrix in zip(_SIDES, (baseline, new.select(baseline.labels)))
    )
    counts = materialize(
        cells.groupBy(COLUMN, "value").agg(
            *(F.count(side).alias(side) for side in _SIDES)
        )
    )
    value = F.col("value")
    baseline_value = F.when(F.col("known") > 0, F.col("value"))
    stats = materialize(
        counts.groupBy(COLUMN).agg(
            *(F.sum(side).alias(f"{side}_count") for side in _SIDES),
            F.min(baseline_value).alias("low"),
            F.max(baseline_value).alias("high"),
        )
    )
    # Probe rows evaluate both empirical CDFs just above each value, to tolerate rounding error.
    probes = counts.select(
        COLUMN, (value + EPSILON).alias("value"), F.lit(True).alias("is_probe")
    )
    sorted_df = with_ordered_id(
        union_all([counts, probes]), [COLUMN, "value", "is_probe"]
    )
    aggregates = {f"{side}_so_far": (F.sum, F.col(side)) for side in _SIDES}
    baseline_cdf, new_cdf = (
        F.try_divide(f"{side}_so_far", f"{side}_count") for side in _SIDES
    )
    is_out_of_range = F.greatest(F.col("low") - value, value - F.col("high")) > EPSILON
    return (
        with_cumulative_aggregates(
            join_lookup(sorted_df, stats, [COLUMN]), aggregates, within=[COLUMN]
        )
        .groupBy(COLUMN, "known_count", "new_count")
        .agg(
            F.zeroifnull(F.sum(F.when(is_out_of_range, F.col("new")))).alias(
                "outside_count"
            ),
            F.max(F.when(F.col("is_probe"), F.abs(baseline_cdf - new_cdf))).alias(
                "distance"
            ),
        )
        .select(label_at(baseline.labels).alias("label"), "*")
        .drop(COLUMN)
    )
