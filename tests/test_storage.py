"""Tests for table storage, upserts and the scratch directory."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from spend_outcomes.errors import ConfigurationError, MissingOutputError
from spend_outcomes.operators.counting import create_small_dataframe
from spend_outcomes.storage import keyed
from spend_outcomes.storage.keyed import KeyedTable
from spend_outcomes.storage.scratch import checkpoint_root, materialize, scratch_scope
from spend_outcomes.storage.tables import read_table, write_table
from tests.support.compare import to_sorted_rows


def pairs(spark, *rows):
    return create_small_dataframe(spark, rows, "key string, x int")


def create_failing_df(spark):
    return spark.range(9).selectExpr(
        "'a' AS key", "int(IF(id = 8, raise_error('stop'), id)) AS x"
    )


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "table")


@pytest.fixture
def table(spark, path):
    return KeyedTable.create(
        pairs(spark, ("a", 1), ("a", 2), ("b", 3), (None, 4)), path, ["key"]
    )


def test_failed_write_is_treated_as_missing_table(spark, path):
    with pytest.raises(PySparkException):
        write_table(create_failing_df(spark), path)
    with pytest.raises(MissingOutputError, match="'ingest' job"):
        read_table(spark, path, "ingest")


def test_upsert_updates_inserts_and_deletes_all_rows_for_a_key(spark, table):
    original_df = table.read()
    table.upsert(
        pairs(spark, ("a", 5), ("c", 6), ("c", 6)), removed=pairs(spark, ("b", 0))
    )
    assert to_sorted_rows(table.read()) == [(None, 4), ("a", 5), ("c", 6), ("c", 6)]
    table.upsert(pairs(spark, ("b", 7)), removed=pairs(spark, ("b", 0), ("c", 0)))
    assert to_sorted_rows(table.read()) == [(None, 4), ("a", 5), ("b", 7)]
    assert to_sorted_rows(original_df) == [(None, 4), ("a", 1), ("a", 2), ("b", 3)]


def test_upsert_is_atomic_and_idempotent(spark, table, path):
    original_rows = to_sorted_rows(table.read())
    with pytest.raises(PySparkException):
        table.upsert(create_failing_df(spark), version=1)
    assert (
        to_sorted_rows(KeyedTable.open(spark, path, "ingest").read()) == original_rows
    )
    for _ in range(2):
        table.upsert(pairs(spark, ("z", 9)), version=1)
    assert to_sorted_rows(table.read()) == [*original_rows, ("z", 9)]


def test_upserts_are_compacted_into_full_snapshot(spark, table, path, monkeypatch):
    monkeypatch.setattr(keyed, "CHANGES_PER_COMPACTION", 2)
    for version in (1, 2, 2, 3):
        table.upsert(pairs(spark, ("a", version), (str(version), 0)), version=version)
    assert to_sorted_rows(table.read()) == [
        (None, 4),
        ("1", 0),
        ("2", 0),
        ("3", 0),
        ("a", 3),
        ("b", 3),
    ]
    input_dirs = {Path(file).parts[-3:-1] for file in table.read().inputFiles()}
    assert input_dirs == {("full", "batch_number=2"), ("changes", "batch_number=3")}


def test_expire_removes_only_superseded_versions_written_by_same_instance(
    spark, table, path, monkeypatch
):
    monkeypatch.setattr(keyed, "CHANGES_PER_COMPACTION", 2)
    reopened = KeyedTable.open(spark, path, "ingest")
    for version in range(1, 6):
        reopened.upsert(pairs(spark, ("a", version)))
        reopened.expire()
    assert to_sorted_rows(reopened.read()) == [(None, 4), ("a", 5), ("b", 3)]
    remaining_dirs = {
        str(batch_dir.relative_to(path))
        for batch_dir in Path(path).glob("*/batch_number=*")
    }
    assert remaining_dirs == {
        "full/batch_number=0",
        "full/batch_number=4",
        "changes/batch_number=5",
    }


def test_create_overwrites_existing_table(spark, table, path):
    table.upsert(pairs(spark, ("c", 6)))
    assert to_sorted_rows(
        KeyedTable.create(pairs(spark, ("d", 8)), path, ["key"]).read()
    ) == [("d", 8)]


def test_materialize_uses_checkpoint_dir_and_scope_cleans_up_only_its_own_files(spark):
    def get_first_input_file(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    unscoped_file = get_first_input_file(materialize(spark.range(1)))
    with scratch_scope(spark):
        scoped_file = get_first_input_file(materialize(spark.range(1)))
        assert scoped_file.exists()
    assert unscoped_file.exists() and not scoped_file.exists()
    assert unscoped_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))
