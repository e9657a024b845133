"""Test feature processing against the brute-force reference implementations."""

import numpy as np
import pandas as pd
import pytest

from spend_outcomes.plans import features
from spend_outcomes.plans.ingestion import Snapshots
from tests.support import brute_force
from tests.support.compare import assert_close, assert_matches_reference_sql


def test_vif_matches_reference(spark, case):
    actual = features.feature_vif(spark, case.study).toPandas().set_index("feature")
    assert_close(actual.vif, pd.Series(brute_force.vif(case.raw)))
    assert_close(
        actual.centered_vif, pd.Series(brute_force.vif(case.raw - case.raw.mean()))
    )


def test_pruning_reports_last_computed_vif_per_feature(spark, case):
    actual = (
        features.prune_collinear_features(spark, case.study)
        .toPandas()
        .set_index("feature")
    )
    assert_close(actual[actual.kept].vif, pd.Series(brute_force.vif(case.kept)))
    dropped = actual[~actual.kept].sort_values("dropped_round")
    assert list(dropped.dropped_round) == list(
        range(1, case.raw.shape[1] - case.kept.shape[1] + 1)
    )
    for step, name in enumerate(dropped.index):
        remaining = case.raw.drop(columns=dropped.index[:step])
        assert dropped.vif[name] == pytest.approx(brute_force.vif(remaining)[name])


def test_prepare_features_scales_by_rank_and_saves_snapshots_and_scaler(
    spark, case, workspace
):
    cells = features.prepare_features(spark, case.folder, workspace.root).toPandas()
    assert_close(brute_force.pivot_cells(cells, "scaled_value"), case.scaled)
    assert_close(cells.groupby("entity_id").score_overall.max(), case.target)
    assert sorted(features.load_training_scaler(workspace).features) == list(case.kept)
    assert_matches_reference_sql(
        Snapshots.load(workspace).long, "build_spending_long", case.folder
    )


def test_scaled_feature_summary_matches_reference(spark, case):
    actual = (
        features.scaled_feature_summary(spark, case.study)
        .toPandas()
        .set_index("feature")
    )
    expected = {
        "municipality_count": case.scaled.count(),
        "mean": case.scaled.mean(),
        "std_dev": case.scaled.std(ddof=0),
        "minimum": case.scaled.min(),
        "maximum": case.scaled.max(),
        "share_at_minimum": (case.scaled == case.scaled.min()).mean(),
    }
    assert_close(actual, pd.DataFrame(expected))


def test_small_table_uses_all_values_as_landmarks(spark, case):
    actual = features.fit_quantile_landmarks(spark, case.study).toPandas()
    expected = pd.DataFrame(
        np.sort(case.everyone, axis=0), columns=case.everyone.columns
    )
    assert_close(brute_force.pivot_cells(actual, "per_capita", "landmark"), expected)
    assert_close(actual.probability, actual.landmark / (len(expected) - 1))


def test_normalization_returns_intermediate_values_for_all_municipalities(spark, case):
    cells = features.quantile_normalize_features(spark, case.study).toPandas()
    assert_close(brute_force.pivot_cells(cells, "per_capita"), case.everyone)
    assert_close(cells.normal_score, cells.probability.map(brute_force.normal_score))
    expected = brute_force.scale_features(case.everyone, case.everyone)
    assert_close(brute_force.pivot_cells(cells, "scaled_value"), expected)


def test_scaler_interpolates_with_fewer_landmarks_than_rows(case):
    matrix = features.get_all_municipality_features(case.study, list(case.kept))
    scaled = features.LandmarkScaler.fit(matrix, max_landmarks=17).transform(matrix)
    expected = brute_force.scale_features(
        case.everyone, case.everyone, landmarks=17
    ).add_prefix("scaled_")
    assert_close(
        brute_force.pivot_cells(scaled.cells("feature", "value").toPandas(), "value"),
        expected,
    )


def test_approx_probabilities_are_close_to_exact_percentile_ranks(spark, case):
    cells = features.approx_quantile_normalize(spark, case.study).toPandas()
    actual = brute_force.pivot_cells(cells, "probability")
    raw = case.raw
    is_min = raw == raw.min()
    is_max = (raw == raw.max()) & (raw > raw.min())
    expected = ((raw.rank() - 1) / (len(raw) - 1)).mask(is_min, 0).mask(is_max, 1)
    assert_close(actual[is_min | is_max], expected[is_min | is_max], tolerance=0)
    assert (actual - expected).abs().max(axis=None) <= 0.005 + 1 / (len(raw) - 1)
    probabilities_by_feature = (
        cells.sort_values("per_capita").groupby("feature").probability
    )
    assert probabilities_by_feature.is_monotonic_increasing.all()
    assert_close(cells.normal_score, cells.probability.map(brute_force.normal_score))


@pytest.mark.parametrize(
    "query",
    [
        features.feature_vif,
        features.prune_collinear_features,
        features.scaled_feature_summary,
        features.fit_quantile_landmarks,
        features.quantile_normalize_features,
        features.approx_quantile_normalize,
    ],
)
def test_empty_input_returns_no_features(spark, empty_study, query):
    assert query(spark, empty_study).collect() == []
