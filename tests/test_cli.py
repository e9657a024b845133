"""Tests for the command-line interface."""

import pytest

from spend_outcomes import commands
from spend_outcomes.cli import main
from tests.support.compare import assert_matches_reference_sql


@pytest.fixture
def run(workspace, capsys):
    def run_command(*args):
        assert main([*args, "--out", workspace.root]) == 0
        return capsys.readouterr().out

    return run_command


def test_save_option_writes_result(spark, run, odd_dir, tmp_path):
    output_path = str(tmp_path / "result")
    run("medians", "--source", odd_dir)
    run("medians", "--source", odd_dir, "--since", "2024-02-28", "--save", output_path)
    assert_matches_reference_sql(
        spark.read.parquet(output_path), "cohort_medians", odd_dir
    )


def test_missing_input_reports_error_without_traceback(workspace, capsys):
    assert main(["process", "--out", workspace.root]) == 1
    assert "the 'ingest' job makes it" in capsys.readouterr().err


def test_help_lists_all_streams(capsys):
    with pytest.raises(SystemExit):
        main(["stream", "--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in commands.STREAMS)
