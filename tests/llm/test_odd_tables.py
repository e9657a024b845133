"""Operator and stage edge cases: nulls, long texts, duplicates, column conflicts, empty input."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from spend_outcomes.llm.dedup.decontamination import contamination_report
from spend_outcomes.llm.dedup.simhash import cluster_near_duplicates
from spend_outcomes.llm.dedup.substrings import remove_repeated_strings
from spend_outcomes.llm.filters.compression import fit_compression
from spend_outcomes.llm.filters.divergence import evaluate_quality
from spend_outcomes.llm.filters.toxicity import fit_toxicity
from spend_outcomes.llm.privacy.surrogates import replace_personal_data
from spend_outcomes.llm.queries import read_table
from spend_outcomes.operators.counting import create_small_dataframe
from tests.llm.corpus import make_labels, generate_prose
from tests.support.sessions import run_concurrently

BENCHMARK_ITEM_TEXT = generate_prose(50, 30)
# The email address is synthetic.
DUPLICATE_TEXT = generate_prose(1) + " kim@example.com"
EDGE_CASE_ROWS = {
    "null text": (0, None),
    "empty": (1, ""),
    "repeated row": (2, DUPLICATE_TEXT),
    "same row again": (2, DUPLICATE_TEXT),
    "tied id": (2, generate_prose(3)),
    "original": (4, generate_prose(4)),
    "copy without id": (None, generate_prose(4)),
    "all null": (None, None),
    "very long": (
        5,
        f"{generate_prose(5, 120_000)} {BENCHMARK_ITEM_TEXT} kim@example.com",
    ),
}
CONFLICTING_COLUMNS = (
    "doc key start length count node bytes label value kind leaks at rank a.b".split()
)
STAGES = dict(corpus_pipeline.STAGES)
OPERATORS = {
    "quality": lambda spark, docs, folder: evaluate_quality(docs),
    "classes": lambda spark, docs, folder: cluster_near_duplicates(docs),
    "leaks": lambda spark, docs, folder: contamination_report(
        docs, read_table(spark, folder, "benchmark")
    ),
    "strings": lambda spark, docs, folder: remove_repeated_strings(docs),
    "surrogates": lambda spark, docs, folder: replace_personal_data(docs),
    "toxicity": lambda spark, docs, folder: fit_and_score(fit_toxicity, docs),
    "compression": lambda spark, docs, folder: fit_and_score(fit_compression, docs),
}
STEPS = STAGES | OPERATORS


def fit_and_score(fit_fn, docs):
    return fit_fn(docs, make_labels(docs.sparkSession, [0, 1] * 3)).score(docs)


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(*row, None, None, case) for case, row in EDGE_CASE_ROWS.items()]
    df = create_small_dataframe(
        spark, rows, "doc_id long, text string, lang string, n_chars long, case string"
    )
    output_columns = ("score", "replaced", "n_bytes", "n_lines", "token_ids")
    return df.withColumns(
        {name: F.lit("mine") for name in (*CONFLICTING_COLUMNS, *output_columns)}
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("benchmark")
    items = [(None, BENCHMARK_ITEM_TEXT), (None, BENCHMARK_ITEM_TEXT), (1, None)]
    benchmark_df = create_small_dataframe(spark, items, "item_id long, text string")
    benchmark_df.write.parquet(f"{path}/benchmark.parquet")
    return str(path)


@pytest.fixture(scope="module")
def results(spark, docs, folder):
    return run_concurrently(lambda name: STEPS[name](spark, docs, folder), STEPS)


@pytest.fixture(scope="module")
def empty_results(spark, docs, folder):
    return run_concurrently(
        lambda name: STEPS[name](spark, docs.limit(0), folder), STEPS
    )


def get_column_by_case(results, step_name, column):
    table = results[step_name].result()
    return dict(zip(table["case"].to_pylist(), table[column].to_pylist()))


def get_column_values(results, step_name, column):
    table = (
        results[step_name]
        .result()
        .sort_by([("doc_id", "ascending"), (column, "ascending")])
    )
    return table[column].to_pylist()


@pytest.mark.parametrize("name", STEPS)
def test_empty_input_returns_empty_output_with_same_columns(
    results, empty_results, name
):
    empty_table = empty_results[name].result()
    assert (
        empty_table.num_rows == 0
        and empty_table.column_names == results[name].result().column_names
    )


@pytest.mark.parametrize(
    "name", [*STAGES, "strings", "surrogates", "toxicity", "compression"]
)
def test_other_columns_pass_through(results, name):
    table = results[name].result()
    assert len(set(table.column_names)) == table.num_columns
    assert all(
        set(table[column].to_pylist()) == {"mine"} for column in CONFLICTING_COLUMNS
    )


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("quality_rules", {"null text", "empty", "all null"}),
        ("line_dedup", set()),
        (
            "simhash_near_dedup",
            {"empty", "all null", "same row again", "copy without id"},
        ),
        ("benchmark_decontamination", {"very long"}),
    ],
)
def test_stage_drops_expected_rows(results, docs, name, dropped):
    table = results[name].result()
    assert table.column_names == docs.columns
    assert sorted(table["case"].to_pylist()) == sorted(EDGE_CASE_ROWS.keys() - dropped)


def test_dedup_treats_identical_rows_as_one_document_and_orders_null_ids_last(results):
    texts, char_counts = (
        get_column_by_case(results, "line_dedup", column)
        for column in ("text", "n_chars")
    )
    assert texts == {case: text for case, (_, text) in EDGE_CASE_ROWS.items()} | {
        "copy without id": ""
    }
    assert char_counts == {
        case: None if text is None else len(text) for case, text in texts.items()
    }
    removed_counts = get_column_by_case(results, "strings", "n_removed")
    assert removed_counts.keys() == EDGE_CASE_ROWS.keys()
    assert {case for case in EDGE_CASE_ROWS if removed_counts[case]} == {
        "original",
        "copy without id",
    }


def test_reports_have_one_row_per_input_row(results):
    assert get_column_values(results, "classes", "component_id") == [
        0,
        0,
        2,
        2,
        2,
        4,
        5,
        0,
        4,
    ]
    assert get_column_values(results, "quality", "kept") == [
        False,
        False,
        *[True] * 5,
        False,
        True,
    ]
    assert get_column_values(results, "leaks", "contaminated") == [
        *[False] * 6,
        True,
        False,
        False,
    ]


def test_every_row_is_scored_encoded_and_pseudonymized(results):
    for name in ("toxicity", "compression"):
        scores = get_column_by_case(results, name, "score")
        assert all(0 <= scores[case] <= 1 for case in EDGE_CASE_ROWS)
        assert scores["null text"] == scores["empty"]
    assert get_column_by_case(results, "bpe_encoding", "round_trips") == dict.fromkeys(
        EDGE_CASE_ROWS, True
    )
    texts = get_column_by_case(results, "surrogates", "text")
    changed_cases = {
        case for case, (_, text) in EDGE_CASE_ROWS.items() if texts[case] != text
    }
    assert changed_cases == {"repeated row", "same row again", "very long"}
    assert len({texts[case].split()[-1] for case in changed_cases}) == 1
