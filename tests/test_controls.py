"""Test controlled slopes against least squares with group fixed effects (dummy variables)."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from spend_outcomes.operators.controls import fit_controlled_slopes
from tests.support.compare import to_sorted_rows
from tests.support.matrices import create_matrix
from tests.support.sessions import NO_BROADCAST_CONF, SMALL_GROUPS_CONF, configured

A, B, NOISE = np.random.default_rng(5).normal(size=(3, 120))
GROUP_IDS = np.arange(120) % 4


def compute_slopes(spark, y, **columns):
    matrix = create_matrix(spark, y, **columns)
    grouped_matrix = matrix.with_rows(
        matrix.rows.withColumn("band", F.expr("nullif(entity_id % 4, 0)"))
    )
    return {
        row[0]: row[1:]
        for row in to_sorted_rows(fit_controlled_slopes(grouped_matrix, ["band"], "y"))
    }


def compute_expected_slope_stats(x, covariate, y):
    controls = np.column_stack(
        [np.eye(4)[GROUP_IDS], covariate / np.abs(covariate).max()]
    )
    x, y = (
        values - controls @ np.linalg.lstsq(controls, values)[0] for values in (x, y)
    )
    slope = x @ y / (x @ x)
    std_error = np.sqrt(((y - slope * x) ** 2).sum() / (114 * x @ x))
    partial_r = x @ y / np.sqrt((x @ x) * (y @ y))
    return pytest.approx((120, 4, slope, std_error, partial_r), rel=1e-9, abs=0)


def test_slopes_are_robust_to_group_confounding_and_large_magnitudes(spark):
    a, b = A + 3 * GROUP_IDS, 1e17 * B
    y = 2 * A - 50 * GROUP_IDS + NOISE
    with configured(spark, SMALL_GROUPS_CONF | NO_BROADCAST_CONF):
        actual = compute_slopes(spark, y, a=a, b=b)
    assert actual == {
        "a": compute_expected_slope_stats(a, b, y),
        "b": compute_expected_slope_stats(b, a, y),
    }
    assert np.corrcoef(a, y)[0, 1] < 0 < actual["a"][2]


def test_column_collinear_with_groups_has_null_slope_and_is_excluded_from_controls(
    spark,
):
    actual = compute_slopes(spark, A + NOISE, a=A, flat=0.1 * GROUP_IDS + 0.7)
    assert actual == {
        "a": compute_expected_slope_stats(A, GROUP_IDS, A + NOISE),
        "flat": (120, 4, None, None, None),
    }


def test_insufficient_rows_return_null_statistics(spark):
    assert compute_slopes(spark, NOISE[:6], a=A[:6]) == {"a": (6, 4, None, None, None)}
