"""Tests for relational operators and column functions using hand-computed cases."""

import sys
from datetime import date
from statistics import NormalDist

import numpy as np
import pytest
from pyspark.sql import functions as F

from spend_outcomes.errors import ConfigurationError
from spend_outcomes.functions.normal import (
    make_normal_score_function,
    with_normal_score,
)
from spend_outcomes.functions.text import has_text, label_has_text
from spend_outcomes.functions.time import utc_day
from spend_outcomes.operators import association, filters, matrix, ranking, shares
from spend_outcomes.operators.counting import create_small_dataframe
from spend_outcomes.operators.distributions import Distribution
from spend_outcomes.operators.joins import join_lookup
from spend_outcomes.operators.segments import explode_segments
from spend_outcomes.storage.scratch import materialize
from tests.support.compare import assert_same_rows, to_sorted_rows
from tests.support.sessions import NO_BROADCAST_CONF, SMALL_GROUPS_CONF, configured


def create_distribution(spark, *values):
    df = create_small_dataframe(
        spark, [("k", value) for value in values], "key string, x double"
    )
    return Distribution(df, ["key"], "x")


@pytest.fixture(scope="module")
def facts(spark):
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id END AS key"
    return spark.range(0, 900, numPartitions=8).selectExpr(key_expr, "id")


@pytest.fixture(scope="module")
def lookup(spark):
    rows = [(0, "a"), (0, "b"), (2, "c"), (None, "d"), (-1, "e")]
    # Key 0 is hot on both sides. Key 5 is hot only in the lookup and spans too few files to use all its salts.
    hot_keys_df = spark.range(0, 400, numPartitions=4).selectExpr(
        "IF(id < 50, 0, 5)", "string(id)"
    )
    return materialize(
        create_small_dataframe(spark, rows, "key long, label string").union(hot_keys_df)
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, facts, lookup, how):
    with configured(spark, SMALL_GROUPS_CONF | NO_BROADCAST_CONF):
        assert_same_rows(
            join_lookup(facts, lookup, ["key"], how), facts.join(lookup, "key", how)
        )


def test_salted_join_spreads_hot_and_null_keys_across_partitions(spark, facts, lookup):
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with configured(spark, SMALL_GROUPS_CONF | NO_BROADCAST_CONF | no_coalesce_conf):
        joined_df = join_lookup(facts, lookup, ["key"], "left")
        key_partitions = set(
            to_sorted_rows(joined_df.select("key", F.spark_partition_id()))
        )
    for hot_key, min_partitions in ((0, 4), (None, 4), (5, 2)):
        assert sum(key == hot_key for key, _ in key_partitions) >= min_partitions


def test_cohort_filter_includes_age_bounds_and_requires_municipality(spark):
    rows = [("a", 14), ("a", 15), ("a", 19), ("a", 20), ("a", None), (None, 17)]
    cohort_df = filters.filter_cohort(
        create_small_dataframe(spark, rows, "entity_id string, age int")
    )
    assert to_sorted_rows(cohort_df) == [("a", 15), ("a", 19)]


def test_segment_filters_are_optional(spark):
    rows = [("A", "s"), ("A", None), ("a", "s")]
    df = create_small_dataframe(spark, rows, "state string, size_band string")
    assert filters.filter_segment(df).count() == 3
    assert filters.filter_segment(df, state="A").count() == 2
    assert to_sorted_rows(filters.filter_segment(df, "A", "s")) == [("A", "s")]


def test_null_and_all_labels_count_only_in_rollup_segments(spark):
    df = create_small_dataframe(
        spark, [("A", None), ("ALL", "s")], "state string, size_band string"
    )
    segments = to_sorted_rows(explode_segments(df))
    assert segments == [("A", "ALL"), ("ALL", "ALL"), ("ALL", "ALL"), ("ALL", "s")]


def test_unicode_whitespace_is_blank_in_spark_and_python(spark):
    whitespace = [
        chr(codepoint)
        for codepoint in range(sys.maxunicode + 1)
        if chr(codepoint).isspace()
    ]
    separators = list("\x1c\x1d\x1e\x1f")
    labels = ["", " x ", "\N{ZERO WIDTH SPACE}", *whitespace]
    df = create_small_dataframe(
        spark, [(label,) for label in [None, *labels]], "label string"
    )
    non_blank = sorted(label for (label,) in df.where(has_text("label")).collect())
    assert non_blank == sorted(filter(label_has_text, labels))
    assert non_blank == [*separators, " x ", "\N{ZERO WIDTH SPACE}"]


def test_utc_day_ignores_session_time_zone(spark):
    timestamps_df = spark.range(-1, 1).selectExpr("timestamp_micros(id) AS at")
    assert to_sorted_rows(timestamps_df.select(utc_day("at"))) == [
        (date(1969, 12, 31),),
        (date(1970, 1, 1),),
    ]


def test_normal_scores_match_standard_library(spark):
    probabilities = [
        0.0,
        1e-9,
        1e-7,
        1e-4,
        0.075,
        *np.linspace(0.01, 0.99, 99).tolist(),
        1.0,
    ]
    expected = [
        NormalDist().inv_cdf(min(max(p, 1e-7), 1 - 1e-7)) for p in probabilities
    ]
    df = create_small_dataframe(spark, [(p,) for p in probabilities], "p double")
    spark_scores = [row.z for row in with_normal_score(df, "p", "z").collect()]
    np.testing.assert_allclose(spark_scores, expected, rtol=0, atol=1e-9)
    np.testing.assert_allclose(
        make_normal_score_function()(np.array(probabilities)), spark_scores, atol=1e-14
    )


def test_deduplicate_by_key_sorts_nulls_last(spark):
    rows = [
        ("k", None, 1),
        ("k", "b", None),
        ("k", "b", 5),
        ("k", "c", 0),
        ("n", None, None),
    ]
    deduped_df = ranking.deduplicate_by_key(
        create_small_dataframe(spark, rows, "key string, a string, b int"), "key"
    )
    assert to_sorted_rows(deduped_df) == [("k", "b", 5), ("n", None, None)]


def test_top_and_bottom_k_break_ties_by_entity_id_and_sort_nulls_last(spark):
    rows = [
        (entity_id, None, None, x)
        for entity_id, x in zip("0123", [1.0, None, 3.0, 3.0])
    ]
    df = create_small_dataframe(
        spark, rows, "entity_id string, state string, size_band string, x double"
    )
    ranked_df = ranking.top_and_bottom_k_by_segment(df, [], F.col("x"), k=4)
    order = "".join(
        entity_id
        for *_, entity_id in to_sorted_rows(ranked_df, "direction", "rank", "entity_id")
    )
    assert order == "2301" + "0231"


@pytest.mark.parametrize("few_labels", [48, 1])
def test_pivot_averages_values_and_preserves_label_case_and_special_characters(
    spark, monkeypatch, few_labels
):
    monkeypatch.setattr(matrix, "_FEW_LABELS", few_labels)
    rows = [("k", "a.b", 10.0), ("k", "a.b", 30.0), ("k", "A.B", 1.0), ("m", "`", 2.0)]
    long_df = create_small_dataframe(spark, rows, "key string, label string, x double")
    labels = matrix.distinct_labels(long_df, "label")
    pivoted = matrix.pivot_mean(long_df, ["key"], "label", "x", labels)
    assert pivoted.labels == ("A.B", "`", "a.b")
    assert to_sorted_rows(pivoted.rows) == [
        ("k", [1.0, None, 20.0]),
        ("m", [None, 2.0, None]),
    ]
    wide_df = (
        pivoted.select(["a.b", "`", "absent"])
        .fill_zero()
        .renamed("p_", "_s")
        .to_columns()
    )
    assert wide_df.columns == ["key", "p_a.b_s", "p_`_s", "p_absent_s"]
    assert to_sorted_rows(wide_df) == [("k", 20.0, 0.0, 0.0), ("m", 0.0, 2.0, 0.0)]


def test_distinct_labels_raises_instead_of_truncating_above_pivot_limit(spark):
    with configured(spark, {"spark.sql.pivotMaxValues": "3"}):
        with pytest.raises(ConfigurationError, match="pivotMaxValues"):
            matrix.distinct_labels(spark.range(4), "id")


def test_histogram_bins_are_left_closed_and_last_bin_includes_upper_edge(spark):
    histogram_df = create_distribution(spark, 0, 1, 1.5, 4, None).histogram(bins=4)
    assert to_sorted_rows(histogram_df, "bin", "lower_edge", "value_count") == [
        (0, 0, 1),
        (1, 1, 2),
        (3, 3, 1),
    ]


def test_value_on_box_plot_fence_is_not_an_outlier(spark):
    stats = create_distribution(spark, -2, 2, 3, 4, 7).box_stats().first()
    assert (stats.lower_whisker, stats.upper_whisker, stats.outlier_count) == (2, 7, 1)


def test_linear_regression_returns_nulls_for_constant_variable(spark):
    points_df = spark.range(3).selectExpr("0.1D AS flat", "double(id) AS rising")
    assert to_sorted_rows(
        association.fit_linear_regression(points_df, [], "flat", "rising")
    ) == [(3, *[None] * 4)]
    fit = association.fit_linear_regression(points_df, [], "rising", "flat").first()
    assert (fit.r, fit.slope, fit.intercept, fit.r2) == (
        None,
        0,
        pytest.approx(0.1),
        None,
    )


def test_two_predictor_regression_returns_nulls_for_collinear_predictors(spark):
    points_df = spark.range(9).selectExpr(
        "double(id) AS a", "id * 0.3D AS b", "sqrt(id) AS y"
    )
    assert to_sorted_rows(
        association.fit_two_predictor_regression(points_df, [], "a", "b", "y")
    ) == [(9, *[None] * 4)]


def test_category_shares_are_null_when_total_is_zero(spark):
    rows = [("A", "x", 5.0), ("A", "y", -5.0), ("B", "x", 2.0)]
    cells_df = create_small_dataframe(
        spark, rows, "state string, category string, per_capita double"
    )
    assert to_sorted_rows(shares.compute_category_shares(cells_df, ("state",))) == [
        ("A", "x", 5, None),
        ("A", "y", -5, None),
        ("ALL", "x", 7, 350),
        ("ALL", "y", -5, -250),
        ("B", "x", 2, 100),
        ("B", "y", 0, 0),
    ]
