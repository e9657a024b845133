"""Tests for exact summation of doubles using integer digit decomposition."""

import sys
from fractions import Fraction
from random import Random

import pytest

from spend_outcomes.functions.exact import (
    split_into_digits,
    sum_digits,
    digits_to_double,
)
from spend_outcomes.operators.counting import create_small_dataframe
from tests.support.compare import to_sorted_rows


def test_means_are_exact_regardless_of_row_order_and_magnitude(spark):
    rng, max_double = Random(1), sys.float_info.max
    groups = [[max_double] * 9, [-max_double] * 9, [0.0] * 9]
    for _ in range(100):
        large_values = [
            rng.uniform(-1, 1) * 10.0 ** rng.randint(0, 308) for _ in range(3)
        ]
        groups.append(
            [
                *large_values,
                *(rng.uniform(-1e6, 1e6) for _ in large_values),
                *(-x for x in large_values),
            ]
        )
    rows = [
        (group_id, value) for group_id, group in enumerate(groups) for value in group
    ]

    def compute_means(input_rows):
        digits_df = create_small_dataframe(
            spark, input_rows, "key int, x double"
        ).select("key", *split_into_digits("x"))
        return to_sorted_rows(
            digits_df.groupBy("key")
            .agg(*sum_digits())
            .select("key", digits_to_double("9"))
        )

    actual = compute_means(rows)
    assert actual == compute_means(rng.sample(rows, len(rows)))
    expected = [float(sum(map(Fraction, group)) / 9) for group in groups]
    assert [mean for _, mean in actual] == pytest.approx(expected, rel=1e-15)
