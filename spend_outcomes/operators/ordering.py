"""Ordered row IDs and cumulative aggregates, without a global window over all rows."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spend_outcomes.settings import get_max_rows_per_group
from spend_outcomes.storage.scratch import materialize

# An aggregate function that can merge its own partial results (e.g. sum, min, max), and its input.
CumulativeAggregate = tuple[Callable[[Column], Column], Column]


def with_ordered_id(
    df: DataFrame, order_by: Sequence[str | Column], id_col: str = "place"
) -> DataFrame:
    """Materialize ``df`` with an ID that increases in sort order, with gaps between partitions.

    Only identical rows may tie on ``order_by``, so that a retried task assigns the same IDs.
    """
    return materialize(
        df.orderBy(*order_by).withColumn(id_col, F.monotonically_increasing_id())
    )


def with_cumulative_aggregates(
    df: DataFrame,
    aggregates: Mapping[str, CumulativeAggregate],
    id_col: str = "place",
    within: Sequence[str] = (),
    inclusive: bool = True,
) -> DataFrame:
    """Add cumulative aggregates within each group, ordered by ``id_col``; ``df`` is scanned twice.

    ``id_col`` must hold integers that are unique within the group. It splits the group into blocks
    of at most ``rowsPerGroup`` rows, each starting with a seed row that aggregates earlier blocks.
    """
    block_keys = [*within, "_block"]
    values = df.withColumns(
        {
            "_block": F.expr(f"{id_col} div {get_max_rows_per_group(df.sparkSession)}"),
            **{name: value for name, (_, value) in aggregates.items()},
        }
    )

    def aggregate_over(window) -> dict[str, Column]:
        return {
            name: agg_func(F.col(name)).over(window)
            for name, (agg_func, _) in aggregates.items()
        }

    start = Window.unboundedPreceding
    prior_blocks_window = (
        Window.partitionBy(*within).orderBy("_block").rowsBetween(start, -1)
    )
    running_window = (
        Window.partitionBy(*block_keys)
        .orderBy(id_col)
        .rowsBetween(start, 0 if inclusive else -1)
    )
    seed_rows = (
        values.groupBy(*block_keys)
        .agg(
            *(
                agg_func(F.col(name)).alias(name)
                for name, (agg_func, _) in aggregates.items()
            )
        )
        .withColumns(aggregate_over(prior_blocks_window))
    )
    return (
        values.unionByName(seed_rows, allowMissingColumns=True)
        .withColumns(aggregate_over(running_window))
        .where(F.col(id_col).isNotNull())
        .drop("_block")
    )
