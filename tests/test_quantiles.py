"""Tests for exact ranks and quantiles, with and without splitting groups into slices."""

import numpy as np
import pandas as pd
import pytest

from spend_outcomes.operators import quantiles, slices
from spend_outcomes.storage.scratch import materialize
from tests.support.compare import to_sorted_rows
from tests.support.sessions import NO_BROADCAST_CONF, SMALL_GROUPS_CONF, configured

STRATEGY_CONFS = {
    "whole": {},
    "sliced": SMALL_GROUPS_CONF,
    "sliced and salted": SMALL_GROUPS_CONF | NO_BROADCAST_CONF,
}


@pytest.fixture(params=STRATEGY_CONFS)
def route(request, spark):
    with configured(spark, STRATEGY_CONFS[request.param]):
        yield


@pytest.fixture(scope="module")
def values():
    rng = np.random.default_rng(1)
    groups = {
        "heavy tail": rng.lognormal(0, 6, 400) * rng.choice([-1, 1], 400),
        "mostly zero": np.r_[np.zeros(150), -np.zeros(50), rng.normal(size=60)],
        "constant": np.full(90, 7.5),
        "huddled": np.r_[1 + rng.permutation(100) * 1e-6, -1e300, 1e300],
        "few ties": rng.integers(0, 5, 120).astype(float),
        "pair": [1.0, 2.0],
        "single": [3.0],
    }
    pdf = pd.concat(pd.DataFrame({"key": key, "x": x}) for key, x in groups.items())
    return pdf.assign(id=range(len(pdf)), copies=rng.integers(1, 9, len(pdf)))


@pytest.fixture(scope="module")
def rows(spark, values):
    return materialize(spark.createDataFrame(values).repartition(4))


@pytest.mark.parametrize("steps", [4, 37])
def test_weighted_quantiles_match_quantiles_of_repeated_values(
    route, rows, values, steps
):
    grid = quantiles.quantile_grid(rows, ["key"], "x", steps, "copies").toPandas()
    for key, group in values.groupby("key"):
        actual = grid[grid.key == key].sort_values("landmark")
        sorted_values = np.sort(np.repeat(group.x, group.copies))
        positions = np.arange(steps + 1) * (len(sorted_values) - 1) / steps
        assert actual.value_count.tolist() == [len(sorted_values)] * (steps + 1)
        np.testing.assert_allclose(
            actual["quantile"],
            np.interp(positions, np.arange(len(sorted_values)), sorted_values),
            rtol=1e-11,
        )


def test_ranks_count_smaller_and_tied_values(route, rows, values):
    ranked = slices.with_ranks(rows, ["key"], "x").toPandas().sort_values("id")
    min_ranks, max_ranks = (
        values.groupby("key").x.rank(method=method) for method in ("min", "max")
    )
    assert ranked.below.tolist() == (min_ranks - 1).tolist()
    assert ranked.ties.tolist() == (max_ranks - min_ranks + 1).tolist()


def test_positions_are_consecutive_within_each_group(spark, rows, values):
    with configured(spark, SMALL_GROUPS_CONF):
        numbered = (
            slices.with_positions(rows, ["key"], "x", "id").toPandas().sort_values("id")
        )
    assert (
        numbered.position.tolist()
        == (values.groupby("key").x.rank(method="first") - 1).tolist()
    )


def test_slices_with_multiple_distinct_values_respect_size_limit(spark, rows, values):
    with configured(spark, SMALL_GROUPS_CONF):
        sliced = slices.split_into_slices(rows, ["key"], "x")
    slice_stats = (
        sliced.rows.toPandas().groupby(sliced.partition).x.agg(["size", "nunique"])
    )
    assert slice_stats["size"].sum() == len(values)
    assert slice_stats.query("nunique > 1")["size"].max() <= 20


def test_group_medians_skip_nulls_per_column_and_drop_null_keys(route, rows, values):
    df = rows.selectExpr(
        "nullif(key, 'pair') AS key",
        "x",
        "IF(key = 'constant' OR id % 3 = 0, NULL, -x) AS y",
    )
    actual = quantiles.group_medians(df, "key", ["x", "y"]).toPandas()
    expected = (
        df.toPandas()
        .groupby("key")
        .agg(row_count=("x", "size"), x=("x", "median"), y=("y", "median"))
    )
    pd.testing.assert_frame_equal(
        actual.set_index("key").sort_index(), expected, rtol=1e-12
    )


def test_quartiles_interpolate(spark):
    df = spark.range(1, 5).selectExpr("'k' AS key", "double(id) AS x")
    assert to_sorted_rows(quantiles.quartiles(df, ["key"], "x")) == [
        ("k", 4, 1.75, 2.5, 3.25)
    ]


def test_nulls_are_imputed_with_interpolated_median(spark):
    df = spark.range(5).selectExpr("double(nullif(id, 0)) AS x")
    assert to_sorted_rows(quantiles.impute_median(df, "x", "filled"))[0] == (None, 2.5)
