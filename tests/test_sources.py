"""Tests for reading and landing source data from files and databases."""

from collections import Counter
from decimal import Decimal
from math import nan
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spend_outcomes.errors import ConfigurationError, SourceError
from spend_outcomes.plans import extraction
from spend_outcomes.plans.ingestion import build_spending_long
from spend_outcomes.sources import open_sources
from spend_outcomes.sources.files import FileSources
from spend_outcomes.sources.footers import require_columns
from spend_outcomes.sources.ranges import (
    KeyStats,
    build_range_predicates,
    find_integer_split_points,
)
from spend_outcomes.sources.schemas import CANDIDATES, SPENDING, STATES, STUDY_TABLES
from tests.support.compare import to_sorted_rows
from tests.support.odd_tables import generate_edge_case_tables, write_file, write_tables
from tests.support.sessions import configured

BATCHED_QUERY_NAME = "extract_candidates_in_batches"

SKEWED_IDS = {
    "stray": [*range(1, 100_001), 10**15],
    "hot": [-(2**63), *range(2000), *[700] * 1500, *[None] * 1000, 2**63 - 1],
}


@pytest.fixture(scope="module")
def database(spark, odd_dir, tmp_path_factory):
    """Load the edge-case tables into Spark's bundled in-memory Derby, which needs no server or port."""
    log_path = tmp_path_factory.mktemp("derby") / "derby.log"
    spark.sparkContext.setSystemProperty("derby.stream.error.file", str(log_path))
    url = "jdbc:derby:memory:sources"
    for table in STUDY_TABLES:
        df = open_sources(spark, odd_dir).read(table)
        _load_derby_table(spark, f"{url};create=true", table, df)
    return url


def _load_derby_table(spark, url, table, df):
    """Write a DataFrame to Derby and create a view that casts its strings to VARCHAR.

    Spark writes strings to Derby as CLOB, which does not support comparisons.
    """
    df.coalesce(1).write.jdbc(url, f"raw_{table}")
    columns = ", ".join(
        f'CAST("{name}" AS VARCHAR(99)) AS {name}' if dtype == "string" else f'"{name}"'
        for name, dtype in df.dtypes
    )
    connection = spark._jvm.java.sql.DriverManager.getConnection(url)
    view_ddl = f"CREATE VIEW {table} AS SELECT {columns} FROM raw_{table}"
    connection.createStatement().execute(view_ddl)
    connection.close()


class FlakySources(FileSources):
    """File source that records its reads and fails partway through the first file `failures` times."""

    def __init__(self, spark, source_dir, failures):
        super().__init__(spark, source_dir)
        self.failures, self.files_read = failures, []

    def scan_portion(self, table, batch, fetch_size):
        df = super().scan_portion(table, batch, fetch_size)
        self.files_read += [Path(file).stem for file in batch.files]
        if Path(batch.files[0]).stem != "part-0" or not self.failures:
            return df
        self.failures -= 1
        return df.where(F.assert_true(F.monotonically_increasing_id() < 100).isNull())


@pytest.fixture(autouse=True)
def small_jobs_without_pauses(spark, monkeypatch):
    monkeypatch.setattr(extraction, "RETRY_PAUSE_SECONDS", 0)
    with configured(spark, {"spark.spendOutcomes.batchesPerJob": "1"}):
        yield


def test_scan_renames_and_casts_declared_columns_and_keeps_extra_columns(
    spark, tmp_path
):
    columns = {
        "note.x": [nan],
        "CODE": [12],
        "Category": ["a"],
        "amount": [Decimal("1.50")],
    }
    pq.write_table(pa.table(columns), tmp_path / "ledger.parquet")
    source_conf = {
        "spark.spendOutcomes.source": str(tmp_path),
        "spark.spendOutcomes.table.budget_spending": "ledger",
        "spark.spendOutcomes.column.budget_spending.entity_id": "code",
    }
    with configured(spark, source_conf):
        scanned_df = open_sources(spark).scan(SPENDING)
    assert scanned_df.columns == ["entity_id", "category", "amount", "note.x"]
    assert to_sorted_rows(scanned_df) == [("12", "a", 1.5, None)]


def test_errors_name_missing_location_table_or_column(spark, tmp_path):
    with pytest.raises(ConfigurationError, match="spark.spendOutcomes.source"):
        open_sources(spark)
    with pytest.raises(SourceError, match="budget_spending was not found"):
        open_sources(spark, str(tmp_path)).read(SPENDING)
    pq.write_table(pa.table({"category": ["a"]}), tmp_path / "budget_spending.parquet")
    with pytest.raises(
        SourceError, match=r"budget_spending lacks .* entity_id, amount"
    ):
        open_sources(spark, str(tmp_path)).stream(SPENDING)


def write_candidates(source_dir, name, ids):
    rows = [
        (candidate_id, str(i % 97), *[None] * 8) for i, candidate_id in enumerate(ids)
    ]
    write_file(source_dir, CANDIDATES, name, rows)


def assert_balanced_sizes(sizes, total_rows, num_partitions):
    assert (len(sizes), sum(sizes)) == (num_partitions, total_rows) and max(
        sizes
    ) <= 1.8 * total_rows / num_partitions


@settings(deadline=None, max_examples=40)
@given(
    st.lists(
        st.integers(0, 300) | st.integers(-(2**63), 2**63 - 1), min_size=40, unique=True
    ),
    st.integers(1, 8),
)
def test_ranges_are_balanced_for_any_key_distribution(keys, num_ranges):
    table = duckdb.from_arrow(pa.table({"k": keys}))

    def compute_bin_stats(bin_sql, predicate):
        bins = table.filter(predicate).aggregate("count(*), min(k), max(k)", bin_sql)
        return [KeyStats(*row) for row in bins.fetchall()]

    split_points = find_integer_split_points(
        "k", KeyStats(len(keys), min(keys), max(keys)), num_ranges, compute_bin_stats
    )
    ranges = build_range_predicates("k", split_points, len(keys), num_ranges)
    assert_balanced_sizes(
        [len(table.filter(predicate)) for predicate, _ in ranges], len(keys), num_ranges
    )


@pytest.mark.parametrize("case", SKEWED_IDS)
def test_batches_and_jdbc_partitions_stay_balanced_with_outlier_hot_and_null_ids(
    spark, database, tmp_path, case
):
    ids = SKEWED_IDS[case]
    write_candidates(tmp_path, "lone", ids)
    _load_derby_table(
        spark, database, case, open_sources(spark, str(tmp_path)).read(CANDIDATES)
    )
    table_conf = {"spark.spendOutcomes.table.exam_candidates": case}
    for source, source_conf in ((str(tmp_path), {}), (database, table_conf)):
        with configured(spark, source_conf | {"spark.spendOutcomes.connections": "2"}):
            extracted_df = extraction.extract_candidates_in_batches(
                spark, source, None, len(ids) // 8 + 1
            )
        batch_col = F.regexp_extract(F.input_file_name(), "batch_number=[0-9]+", 0)
        assert_balanced_sizes(
            extracted_df.groupBy(batch_col).count().toPandas()["count"], len(ids), 8
        )
        assert Counter(extracted_df.toArrow()["candidate_id"].to_pylist()) == Counter(
            ids
        )
    with configured(spark, table_conf):
        by_partition = (
            open_sources(spark, database)
            .scan(CANDIDATES)
            .groupBy(F.spark_partition_id())
        )
    assert_balanced_sizes(by_partition.count().toPandas()["count"], len(ids), 8)


def test_large_file_is_split_and_small_files_are_read_once(spark, tmp_path):
    for name, ids in {
        "a": range(50),
        "b": range(50),
        "c": range(300),
        "d": range(100),
    }.items():
        write_candidates(tmp_path, name, ids)
    sources = open_sources(spark, str(tmp_path))
    batches = sources.divide(CANDIDATES, sources.extent(CANDIDATES), 5)
    file_names = ["".join(Path(file).stem for file in batch.files) for batch in batches]
    assert file_names == ["ab", "c", "c", "c", "d"]
    assert_balanced_sizes(
        [sources.scan_portion(CANDIDATES, batch, 1).count() for batch in batches],
        500,
        5,
    )


def test_required_columns_are_validated_in_every_file(spark, tmp_path):
    source_dir = write_tables(tmp_path / "a folder é", generate_edge_case_tables())
    invalid_table = pa.table({"category": ["Saúde"], "amount": [1.0]})
    pq.write_table(invalid_table, f"{source_dir}/{SPENDING}.parquet/part-9.parquet")
    # The viewfs mount simulates a file system that only Spark can read.
    with configured(spark, {"fs.viewfs.mounttable.tests.link./in": tmp_path.as_uri()}):
        viewfs_df = spark.read.parquet(
            f"viewfs://tests/in/a folder é/{SPENDING}.parquet"
        )
        with pytest.raises(SourceError, match=r"lacks .* entity_id in viewfs:.*part-9"):
            require_columns(
                spark, SPENDING, viewfs_df.inputFiles(), ["entity_id", "amount"]
            )
    with pytest.raises(
        SourceError, match=r"budget_spending lacks .* entity_id in .*part-9"
    ):
        build_spending_long(spark, source_dir)


def test_required_column_can_be_a_partition_column(spark, odd_dir, tmp_path):
    states_df = open_sources(spark, odd_dir).read(STATES)
    states_df.write.partitionBy("state").parquet(str(tmp_path / f"{STATES}.parquet"))
    assert open_sources(spark, str(tmp_path)).read(STATES).count() == states_df.count()


def test_extraction_raises_when_source_changes_during_read(
    spark, odd_dir, workspace, monkeypatch
):
    monkeypatch.setattr(
        FileSources, "extent", lambda self, table: KeyStats(rows=5, low=0, high=4)
    )
    with pytest.raises(SourceError, match="changed while it was read"):
        extraction.extract_candidates_in_batches(spark, odd_dir, workspace.root)


@pytest.mark.parametrize("table", [CANDIDATES, SPENDING])
def test_jdbc_scan_uses_one_partition_per_connection(spark, database, table):
    with configured(spark, {"spark.spendOutcomes.connections": "5"}):
        df = open_sources(spark, database).scan(table)
    assert df.select(F.spark_partition_id()).distinct().count() == 5


def test_jdbc_cohort_scan_pushes_down_filters_and_prunes_columns(
    spark, database, monkeypatch, capsys
):
    monkeypatch.setattr("spend_outcomes.sources.database.materialize", lambda df: df)
    open_sources(spark, database).cohort(["entity_id", "score_math"]).explain(
        "formatted"
    )
    plan = capsys.readouterr().out.lower()
    assert "*greaterthanorequal(age,15), *lessthanorequal(age,19)" in plan
    assert "readschema: struct<entity_id:string,score_math:double>" in plan


def test_jdbc_partitions_are_balanced_for_keys_with_common_prefix(spark, database):
    spending_df = spark.range(400).selectExpr(
        "nullif(concat('11\\'', id * id), '11\\'0') AS entity_id",
        "'a' AS category",
        "1D AS amount",
    )
    _load_derby_table(spark, database, "clustered", spending_df)
    with configured(spark, {"spark.spendOutcomes.table.budget_spending": "clustered"}):
        scanned_df = open_sources(spark, database).scan(SPENDING)
    sizes = scanned_df.groupBy(F.spark_partition_id()).count().toPandas()["count"]
    assert (len(sizes), sizes.sum()) == (8, 400) and sizes.max() <= 51


def test_credentials_use_spark_conf_with_environment_fallback(
    spark, database, monkeypatch
):
    # Both usernames are dummy test values.
    current_user_query = (
        "(SELECT 1 AS state_id, CURRENT_USER AS state FROM sysibm.sysdummy1) me"
    )
    monkeypatch.setenv("SPEND_OUTCOMES_DB_USER", "ANALYST")
    conf_by_user = {
        "ANALYST": {},
        "LOADER": {"spark.spendOutcomes.jdbc.user": "LOADER"},
    }
    for user, user_conf in conf_by_user.items():
        with configured(
            spark,
            {"spark.spendOutcomes.table.federal_states": current_user_query}
            | user_conf,
        ):
            assert to_sorted_rows(
                open_sources(spark, database).read("federal_states")
            ) == [(1, user)]
