"""Tests for ingestion and snapshots, including a hand-calculated example."""

from datetime import UTC, datetime

import pytest

from spend_outcomes.plans import audits, ingestion, pivots, score_reports
from spend_outcomes.plans.study import open_study
from spend_outcomes.sources.schemas import (
    CANDIDATES,
    MUNICIPALITIES,
    POPULATION,
    SPENDING,
)
from tests.support.compare import assert_matches_reference_sql, to_sorted_rows
from tests.support.odd_tables import generate_edge_case_tables, write_tables
from tests.support.sessions import NO_BROADCAST_CONF, SMALL_GROUPS_CONF, configured

# Synthetic data: A has a duplicate spending key, B has a blank category, C has no score,
# D has no population, E is not registered and F has no candidates in the cohort age range.
CANDIDATES_BY_MUNICIPALITY = {
    "A": [(15, 500), (19, 600), (14, 900), (20, 900)],
    "B": [(17, 400), (18, None)],
    "C": [(16, None)],
    "D": [(17, 450)],
    "E": [(17, 700)],
    "F": [(None, 650)],
}
SAMPLE_TABLES = {
    CANDIDATES: [
        (1, code, age, *[score] * 6, datetime(2024, 1, 1, tzinfo=UTC))
        for code, candidates in CANDIDATES_BY_MUNICIPALITY.items()
        for age, score in candidates
    ],
    MUNICIPALITIES: [(code, None, None, None) for code in "ABCDF"],
    POPULATION: [
        ("A", 100, None),
        ("B", 50, None),
        *((code, 10, None) for code in "CEF"),
    ],
    SPENDING: [
        *(("A", "edu", 1000), ("A", "edu", 3000), ("A", "health", 500)),
        *(("B", "edu", 500), ("B", " ", 50), ("C", "edu", 70)),
        *((code, "edu", 10) for code in "DEF"),
    ],
}


def test_ingestion_matches_hand_calculated_values(spark, tmp_path):
    source_dir = write_tables(tmp_path, SAMPLE_TABLES)
    study = open_study(spark, source_dir)
    medians = dict(to_sorted_rows(study.profile, "entity_id", "score_overall"))
    assert medians == {"A": 550, "B": 400, "C": None, "D": 450, "E": 700}
    assert to_sorted_rows(study.long, "entity_id", "per_capita") == list(
        zip("AAABBCD", [5, 10, 30, 1, 10, 7, None])
    )
    assert to_sorted_rows(pivots.build_training_table(spark, study)) == [
        ("A", "edu_per_capita", 20, 550),
        ("A", "health_per_capita", 5, 550),
        ("B", "edu_per_capita", 10, 400),
        ("B", "health_per_capita", 0, 400),
    ]
    wide_df = pivots.wide_ranking_table(spark, study)
    assert to_sorted_rows(wide_df, "entity_id", " _per_capita") == [
        ("A", 0),
        ("B", 1),
        ("C", 0),
    ]
    score_stats = score_reports.score_center_by_segment(spark, study).first()
    assert score_stats[3:] == (6, pytest.approx(483.333333), 500)
    assert dict(
        to_sorted_rows(
            audits.join_coverage_audit(spark, source_dir), "entity_id", "outcome"
        )
    ) == {
        "A": "trained",
        "B": "trained",
        "C": "no_target",
        "D": "no_population",
        "E": "not_registered",
        "F": "no_cohort",
    }


def test_handles_skewed_join_keys_in_lookup_tables(spark, tmp_path):
    tables = generate_edge_case_tables()
    tables[MUNICIPALITIES] += [("300", "30", f"Spelling {n}", n % 5) for n in range(50)]
    tables[POPULATION] += [
        (code, 900 + n, None) for n in range(50) for code in ("300", "310")
    ]
    source_dir = write_tables(tmp_path, tables)
    with configured(spark, SMALL_GROUPS_CONF | NO_BROADCAST_CONF):
        study = open_study(spark, source_dir)
        assert_matches_reference_sql(study.long, "build_spending_long", source_dir)
        assert_matches_reference_sql(
            study.profile, "build_municipality_profile", source_dir
        )
        training_df = pivots.build_training_table(spark, study)
        assert_matches_reference_sql(training_df, "build_training_table", source_dir)


def test_cell_means_avoid_join_fanout_on_duplicate_lookup_keys(spark, tmp_path):
    tables = SAMPLE_TABLES | {
        MUNICIPALITIES: [
            (code, None, f"Spelling {n}", None) for code in "ABC" for n in range(500)
        ],
        POPULATION: [
            *(("A", population, None) for population in (100, 25, 25, 0, None) * 100),
            *(("B", 50, None), ("B", -50, None), ("C", 0, None)),
        ],
    }
    study = open_study(spark, write_tables(tmp_path, tables))
    assert study.mean_lines.count() == 5
    means = {(code, category): mean for code, category, mean in study.cells.collect()}
    expected = {("A", "edu"): 60, ("A", "health"): 15, ("B", "edu"): 0, ("B", " "): 0}
    assert means == pytest.approx(expected)


def test_export_disambiguates_column_names_differing_only_in_case(
    spark, odd, workspace
):
    pivots.wide_ranking_table(spark, odd.study).write.parquet(workspace.root)
    columns = spark.read.parquet(workspace.root).columns
    assert {"EDUCAÇÃO_per_capita", "Educação_per_capita (2)"} <= set(columns)


def test_snapshots_overwrite_previous_versions_and_round_trip(
    spark, sample_dir, odd_dir, workspace
):
    for source_dir in (sample_dir, odd_dir):
        summary_df = ingestion.publish_analysis_snapshots(
            spark, source_dir, workspace.root
        )
        assert_matches_reference_sql(
            summary_df, "publish_analysis_snapshots", source_dir
        )
    snapshots = ingestion.Snapshots.load(workspace)
    assert_matches_reference_sql(snapshots.long, "build_spending_long", odd_dir)
    assert_matches_reference_sql(
        snapshots.profile, "build_municipality_profile", odd_dir
    )


def test_segment_extract_applies_optional_filters(spark, odd, workspace):
    extract_df = ingestion.segment_extract(spark, odd.folder, workspace.root)
    assert_matches_reference_sql(extract_df, "segment_extract", odd.folder)
    assert not extract_df.isEmpty()
    assert ingestion.extract_segment(workspace).count() == odd.study.long.count()
    assert ingestion.extract_segment(workspace, state="qa").isEmpty()
    blank_band_df = ingestion.extract_segment(
        workspace, size_band="", categories=["Cultura "]
    )
    assert set(to_sorted_rows(blank_band_df, "size_band", "category")) == {
        ("", "Cultura ")
    }
