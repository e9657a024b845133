"""Tests for distribution drift between submitted profiles and the municipality baseline."""

import numpy as np
import pytest

from spend_outcomes.errors import MissingOutputError
from spend_outcomes.operators.drift import distribution_drift
from spend_outcomes.plans import monitoring
from spend_outcomes.sources import open_sources
from spend_outcomes.sources.schemas import PROFILES
from tests.support import brute_force
from tests.support.compare import to_sorted_rows
from tests.support.matrices import create_matrix
from tests.support.profiles import run_profile_completion
from tests.support.sessions import NO_BROADCAST_CONF, SMALL_GROUPS_CONF, configured


def compute_expected_drift(label, baseline, current):
    out_of_range = (current < baseline.min() - 1e-9) | (current > baseline.max() + 1e-9)
    cdf_diffs = (
        (baseline <= x + 1e-9).mean() - (current <= x + 1e-9).mean()
        for x in (*baseline, *current)
    )
    return pytest.approx(
        (
            label,
            len(baseline),
            len(current),
            out_of_range.sum(),
            max(map(abs, cdf_diffs)),
        )
    )


def test_drift_handles_ties_noise_and_out_of_range_values_in_sliced_columns(spark):
    values = np.random.default_rng(6).integers(0, 40, 200) / 10
    baseline = dict.fromkeys(["apart", "noisy", "wider"], values)
    current = {
        "apart": values + 9,
        "noisy": values + 1e-10 * np.sin(np.arange(200)),
        "wider": 2 * values,
    }
    with configured(spark, SMALL_GROUPS_CONF | NO_BROADCAST_CONF):
        actual = to_sorted_rows(
            distribution_drift(
                create_matrix(spark, **baseline), create_matrix(spark, **current)
            )
        )
    assert actual == [
        compute_expected_drift(label, baseline[label], current[label])
        for label in baseline
    ]
    assert [row[3:] for row in actual[:2]] == [(200, 1), (0, 0)]


def test_drift_report_matches_brute_force_and_overwrites_previous_report(
    spark, odd, workspace
):
    submitted_df = open_sources(spark, odd.folder).read(PROFILES)
    with pytest.raises(MissingOutputError, match="'ingest' job"):
        monitoring.report_drift(workspace, submitted_df)
    actual = to_sorted_rows(
        monitoring.publish_profile_drift(spark, odd.folder, workspace.root)
    )
    (cells, _), baseline = run_profile_completion(spark, odd), odd.everyone
    profiles = brute_force.pivot_cells(cells, "per_capita", "profile_id")
    assert actual == [
        compute_expected_drift(feature, baseline[feature], profiles[feature])
        for feature in sorted(baseline)
    ]

    monitoring.report_drift(workspace, submitted_df.limit(0))
    stored_rows = to_sorted_rows(
        spark.read.parquet(workspace.path(monitoring.PROFILE_DRIFT_PATH))
    )
    assert stored_rows == [
        (feature, len(baseline), 0, 0, None) for feature in sorted(baseline)
    ]
