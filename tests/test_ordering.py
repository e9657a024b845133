"""Tests for cumulative aggregates over a total ordering and joins to group aggregates."""

from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from spend_outcomes.operators.joins import join_group_aggregates, build_report_grid
from spend_outcomes.operators.ordering import (
    with_ordered_id,
    with_cumulative_aggregates,
)
from spend_outcomes.storage.scratch import materialize
from tests.support.compare import to_sorted_rows
from tests.support.sessions import NO_BROADCAST_CONF, SMALL_GROUPS_CONF, configured


@pytest.fixture(autouse=True)
def many_small_tasks(spark):
    with configured(
        spark,
        SMALL_GROUPS_CONF | NO_BROADCAST_CONF | {"spark.sql.adaptive.enabled": "false"},
    ):
        yield


def test_cumulative_sum_spans_blocks_and_partitions(spark):
    ordered_df = with_ordered_id(spark.range(500), [F.desc("id")])
    totals = (
        with_cumulative_aggregates(ordered_df, {"total": (F.sum, F.col("id"))})
        .orderBy("place")
        .collect()
    )
    assert [row.total for row in totals] == list(accumulate(reversed(range(500))))


def test_exclusive_cumulative_max_returns_previous_position_per_group(spark):
    df = spark.range(200).selectExpr("id AS place", "id % 3 AS lane")
    result_df = with_cumulative_aggregates(
        df, {"previous": (F.max, F.col("place"))}, within=["lane"], inclusive=False
    )
    assert to_sorted_rows(result_df, "place", "previous") == list(
        enumerate([None] * 3 + list(range(197)))
    )


def test_join_group_aggregates_spreads_hot_key_across_partitions(spark):
    df = spark.range(600).selectExpr("id", "least(id, 100) AS key")
    counts_df = materialize(df.groupBy("key").count().where("key >= 99"))
    joined_df = join_group_aggregates(df, counts_df, ["key"], "count", "left")
    assert to_sorted_rows(joined_df, "id", "count") == list(
        enumerate([None] * 99 + [1] + [500] * 500)
    )
    assert (
        joined_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 250
    )


def test_report_grid_without_broadcast_contains_each_cell_once(spark):
    grid_df = build_report_grid(spark.range(30), spark.range(4).toDF("column"))
    assert to_sorted_rows(grid_df) == [
        (row, column) for row in range(30) for column in range(4)
    ]
