"""Test reports against hand-calculated values for four synthetic municipalities.

Per capita, a to d spend 1, 2, 3 and 4 on education and 2, NaN (missing), 0 and 2 on health. Their
overall score is 500 + 10 * education + 5 * health. Only d has a blank category, at 6 per capita.
"""

from collections import Counter
from datetime import UTC, date, datetime
from math import nan, sqrt

import pytest

from spend_outcomes.domain import EDUCATION, HEALTH, TARGET
from spend_outcomes.plans import (
    association_reports,
    audits,
    features,
    refresh,
    score_reports,
)
from spend_outcomes.plans import spending_reports as reports
from spend_outcomes.sources import schemas
from spend_outcomes.streaming.candidates import stream_daily_candidate_intake
from spend_outcomes.streaming.spending import stream_spending_revisions
from tests.support.odd_tables import write_tables
from tests.support.sessions import run_concurrently

LATE = datetime(2024, 1, 1, 23, 59, tzinfo=UTC)
NEXT_DAY = datetime(2024, 1, 2, tzinfo=UTC)

TABLES = {
    schemas.CANDIDATES: [
        (1, "a", 15, 400, 600, 500, 450, None, 520, LATE),
        (2, "b", 19, 410, 610, 500, 550, None, 520, LATE),
        (3, "c", 17, 430, 620, 500, nan, None, 530, NEXT_DAY),
        (4, "d", 17, 900, 630, 500, None, None, 550, NEXT_DAY),
        (5, "d", 18, None, None, None, None, None, nan, NEXT_DAY),
        (6, "a", 20, 0, 0, 0, 0, 0, 0, LATE),
        (7, None, None, 0, 0, 0, 0, 0, 0, LATE),
    ],
    schemas.SPENDING: [
        ("a", EDUCATION, 5),
        ("a", EDUCATION, 15),
        ("b", EDUCATION, 20),
        ("c", EDUCATION, 30),
        ("d", EDUCATION, 40),
        ("a", HEALTH, 20),
        ("b", HEALTH, nan),
        ("c", HEALTH, 0),
        ("d", HEALTH, 20),
        ("d", " ", 60),
    ],
    schemas.MUNICIPALITIES: [
        (code, code, code.upper(), state_id)
        for code, state_id in zip("abcd", (1, 1, 2, 9))
    ],
    schemas.POPULATION: [
        *((code, 10, "small") for code in "abc"),
        ("d", 10, None),
        (None, 0, None),
    ],
    schemas.STATES: [(1, "QA"), (2, "QB"), (3, "QC"), (3, "QC")],
    schemas.REVISIONS: [
        (2, "a", EDUCATION, 7, False, LATE, None),
        *[(1, "a", EDUCATION, 8, False, NEXT_DAY, None)] * 2,
        (3, "d", " ", 1, False, LATE, None),
        (4, "d", " ", 2, True, LATE, None),
        (5, None, HEALTH, 3, False, LATE, None),
    ],
}


def compute_expected_correlations(education_name, health_name):
    names = (education_name, health_name, TARGET)
    education_corr = 50 / sqrt(5 * 600)
    health_corr = 20 / sqrt(4 * 600)
    corr_matrix = [
        [1, 0, education_corr],
        [0, 1, health_corr],
        [education_corr, health_corr, 1],
    ]
    return [
        (names[i], names[j], 4, corr_matrix[i][j]) for i in range(3) for j in range(3)
    ]


EXPECTED_NATIONWIDE_ROWS = {
    score_reports.subject_median_ranking: [
        ("score_humanities", 615, 1, True),
        ("score_language", 500, 2, False),
        ("score_math", 500, 3, False),
        ("score_science", 420, 4, False),
        ("score_essay", None, 5, False),
    ],
    association_reports.default_correlation_matrix: compute_expected_correlations(
        EDUCATION, HEALTH
    ),
    association_reports.segment_linear_models: [(4, 500, 10, 5, 1)],
    association_reports.spending_score_trendline: [
        (EDUCATION, 4, 10, 505, 5 / 6),
        (HEALTH, 4, 5, 525, 1 / 6),
        (" ", 4, 40 / 9, 1570 / 3, 8 / 9),
    ],
    reports.top_spending_shares: [
        (1, EDUCATION, 50, 50),
        (2, " ", 30, 30),
        (3, HEALTH, 20, 20),
    ],
}
EXPECTED_FULL_RESULTS = {
    features.full_correlation_matrix: compute_expected_correlations(
        f"{EDUCATION}_per_capita", f"{HEALTH}_per_capita"
    ),
    audits.category_coverage: [
        (EDUCATION, 4, 0, 2.5, 2.5, True),
        (HEALTH, 3, 1, 4 / 3, 1, True),
        (" ", 1, 3, 6, 1.5, False),
    ],
    audits.source_defect_counts: [
        (table, defect, count)
        for table, counts in {
            schemas.CANDIDATES: {"null_key": 1, "null_age": 1, "missing_score": 1},
            schemas.SPENDING: {"null_key": 0, "blank_category": 1, "missing_amount": 1},
            schemas.MUNICIPALITIES: {
                "null_key": 0,
                "repeated_key": 0,
                "unknown_state": 1,
            },
            schemas.POPULATION: {
                "null_key": 1,
                "repeated_key": 0,
                "unusable_population": 1,
            },
            schemas.STATES: {"null_key": 0, "repeated_key": 2},
        }.items()
        for defect, count in counts.items()
    ],
    audits.repeated_spending_cells: [("a", EDUCATION, 2, 2, 10, 20)],
    audits.segment_sizes: [
        ("ALL", "ALL", 4, 10, 4),
        ("ALL", "small", 3, 7, 3),
        *(("QA", band, 2, 5, 2) for band in ("ALL", "small")),
        *(("QB", band, 1, 2, 1) for band in ("ALL", "small")),
    ],
    audits.segment_options: [
        ("state", "QA", 1),
        ("state", "QB", 2),
        ("size_band", "small", 1),
        ("category", " ", 1),
        ("category", EDUCATION, 2),
        ("category", HEALTH, 3),
    ],
    reports.default_category_statistics: [
        (statistic, education, health, *[0 if statistic == "count" else None] * 5)
        for statistic, education, health in zip(
            ("count", "mean", "std", "min", "25%", "50%", "75%", "max"),
            (5, 2.2, sqrt(7.3 / 4), 0.5, 1.5, 2, 3, 4),
            (3, 4 / 3, sqrt(4 / 3), 0, 1, 2, 2, 2),
        )
    ],
    reports.municipality_total_spending: [
        ("a", "A", "QA", "small", 3),
        ("b", "B", "QA", "small", 2),
        ("c", "C", "QB", "small", 3),
        ("d", "D", None, None, 12),
    ],
    refresh.merge_spending_revisions: [
        ("a", EDUCATION, 8, 1),
        *((code, EDUCATION, amount, None) for code, amount in zip("bcd", (20, 30, 40))),
        *(
            (code, HEALTH, amount, None)
            for code, amount in zip("abcd", (20, None, 0, 20))
        ),
    ],
    stream_spending_revisions: [
        ("a", EDUCATION, 1, NEXT_DAY, False, 8, 2),
        ("d", " ", 4, LATE, True, None, 2),
    ],
    stream_daily_candidate_intake: [
        (date(2024, 1, 1), 4, 2, 2, 520),
        (date(2024, 1, 2), 3, 3, 2, 540),
    ],
}
EXPECTED = EXPECTED_NATIONWIDE_ROWS | EXPECTED_FULL_RESULTS


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    source_dir = write_tables(tmp_path_factory.mktemp("four"), TABLES)
    return run_concurrently(lambda query: query(spark, source_dir), EXPECTED)


def count_rounded_rows(rows):
    return Counter(
        tuple(round(x, 8) if isinstance(x, float) else x for x in row) for row in rows
    )


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_matches_hand_calculated_values(results, query):
    rows = [tuple(row.values()) for row in results[query].result().to_pylist()]
    if query in EXPECTED_NATIONWIDE_ROWS:
        rows = [row[2:] for row in rows if row[:2] == ("ALL", "ALL")]
    assert count_rounded_rows(rows) == count_rounded_rows(EXPECTED[query])
