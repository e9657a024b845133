"""Shared fixtures for the Spark session and source datasets."""

import os
from pathlib import Path

import pytest

from spend_outcomes.plans.ingestion import Ingestion, Snapshots
from spend_outcomes.plans.study import Study
from spend_outcomes.sources import open_sources
from spend_outcomes.storage.workspace import Workspace
from tests.support.cases import Case
from tests.support.odd_tables import generate_edge_case_tables, write_tables
from tests.support.sessions import start_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return start_session(str(tmp_path_factory.mktemp("checkpoints")))


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to the sample dataset of about 1,000 municipalities."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Write an edge-case dataset of 90 municipalities with every kind of data quality issue."""
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def sample(spark, sample_dir):
    return Case(sample_dir, _build_snapshot_study(spark, sample_dir))


@pytest.fixture(scope="session")
def odd(spark, odd_dir):
    return Case(odd_dir, _build_snapshot_study(spark, odd_dir))


@pytest.fixture(params=["odd", "sample"])
def case(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def empty_study(spark, empty_dir):
    return _build_snapshot_study(spark, empty_dir)


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace.at(spark, str(tmp_path / "out"))


def _build_snapshot_study(spark, source_dir):
    ingestion = Ingestion(open_sources(spark, source_dir))
    return Study(Snapshots.publish(ingestion, Workspace.at(spark, None)))
