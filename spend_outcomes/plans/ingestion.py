"""Ingest the five source tables into the municipality profile and the long spending table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spend_outcomes.concurrency import map_concurrently, synchronized_cached_property
from spend_outcomes.domain import CELL, DEFAULT_CATEGORIES, ENTITY, SCORES, TARGET
from spend_outcomes.functions.numeric import per_capita
from spend_outcomes.operators.filters import (
    drop_missing,
    filter_categories,
    filter_segment,
)
from spend_outcomes.operators.joins import materialize_if_shuffled, join_lookup
from spend_outcomes.operators.quantiles import group_medians
from spend_outcomes.operators.ranking import deduplicate_by_key
from spend_outcomes.operators.segments import SEGMENT_COLUMNS
from spend_outcomes.operators.sketches import approx_group_medians
from spend_outcomes.sources import open_sources
from spend_outcomes.sources.base import Sources
from spend_outcomes.sources.schemas import (
    CANDIDATES,
    MUNICIPALITIES,
    POPULATION,
    SPENDING,
    STATES,
    STUDY_TABLES,
)
from spend_outcomes.storage.keyed import KeyedTable
from spend_outcomes.storage.scratch import materialize
from spend_outcomes.storage.tables import read_table, write_table
from spend_outcomes.storage.workspace import Workspace

LONG_SNAPSHOT_PATH = "snapshots/long"
PROFILE_SNAPSHOT_PATH = "snapshots/profile"

ATTRIBUTE_COLUMNS = (
    "entity_code",
    "entity_name",
    "state_id",
    "population",
    "size_band",
    "state",
)


class Ingestion:
    """Tables derived from the sources, each built lazily on first access.

    Args:
        scores: Score columns to compute medians for. Other score columns are not read.
    """

    def __init__(self, sources: Sources, scores: Sequence[str] = SCORES):
        self.sources = sources
        self.scores = tuple(scores)

    @synchronized_cached_property
    def medians(self) -> DataFrame:
        """The cohort's ``row_count`` and exact median scores per municipality."""
        self.sources.require(CANDIDATES, MUNICIPALITIES, POPULATION, STATES)
        cohort = self.sources.cohort([ENTITY, *self.scores])
        return materialize(group_medians(cohort, ENTITY, self.scores))

    @synchronized_cached_property
    def profile(self) -> DataFrame:
        """One row per municipality with a cohort, including those missing from the lookup tables.

        Each lookup is deduplicated to its first row per key before the join, which selects the
        first match without join fan-out.
        """
        medians, (municipalities, population) = self.medians, self._first_rows()
        joined = medians.join(municipalities, ENTITY, "left").join(
            population, ENTITY, "left"
        )
        return joined.selectExpr(ENTITY, *self.scores, *ATTRIBUTE_COLUMNS)

    @synchronized_cached_property
    def segments(self) -> DataFrame:
        """The state and size band of each municipality in the lookups, resolved as in ``profile``."""
        self.sources.require(MUNICIPALITIES, POPULATION, STATES)
        municipalities, population = self._first_rows()
        return materialize(
            municipalities.join(population, ENTITY, "full").select(
                ENTITY, *SEGMENT_COLUMNS
            )
        )

    @synchronized_cached_property
    def attributes(self) -> DataFrame:
        """Registered municipalities with a cohort, joined to the lookups without deduplication."""
        medians, read = self.medians, self.sources.read
        registered = join_lookup(medians, read(MUNICIPALITIES), [ENTITY])
        with_population = join_lookup(registered, read(POPULATION), [ENTITY], "left")
        with_state = join_lookup(with_population, read(STATES), ["state_id"], "left")
        return materialize(
            with_state.selectExpr(ENTITY, *self.scores, *ATTRIBUTE_COLUMNS)
        )

    @synchronized_cached_property
    def long(self) -> DataFrame:
        """Spending rows enriched with municipality medians, attributes and ``per_capita``."""
        self.sources.require(*STUDY_TABLES)
        return self.enrich(self.sources.read(SPENDING))

    @synchronized_cached_property
    def mean_lines(self) -> DataFrame:
        """Each usable spending row once, with its medians and its mean ``per_capita`` in ``long``.

        Duplicate lookup keys fan out all of a municipality's rows equally, so these rows give the
        same mean per municipality and category as the long table without the fan-out.
        """
        self.sources.require(*STUDY_TABLES)
        medians, read = self.medians, self.sources.read
        # Scales amount / max(population) to the mean of amount / population over all population rows.
        factor_sql = "IF(min(population) = max(population), 1D, max(population) * avg(1 / population))"
        population_stats = (
            read(POPULATION)
            .where("population != 0")
            .groupBy(ENTITY)
            .agg(
                F.expr(f"{factor_sql} AS factor"), F.max("population").alias("largest")
            )
        )
        registered = read(MUNICIPALITIES).select(ENTITY).distinct()
        lookup = materialize(
            medians.join(registered, ENTITY).join(population_stats, ENTITY)
        )
        spending = drop_missing(
            read(SPENDING).select(*CELL, "amount"), "category", "amount"
        )
        mean_per_capita = (per_capita("amount", "largest") * F.col("factor")).alias(
            "per_capita"
        )
        enriched = join_lookup(spending, lookup, [ENTITY]).select(
            *CELL, *self.scores, mean_per_capita
        )
        return materialize_if_shuffled(enriched, lookup)

    def enrich(self, spending: DataFrame) -> DataFrame:
        """Join spending rows to ``attributes`` and add ``per_capita``, producing long-table rows."""
        enriched = join_lookup(
            spending.select(*CELL, "amount"), self.attributes, [ENTITY]
        )
        return enriched.withColumn("per_capita", per_capita("amount", "population"))

    def _first_rows(self) -> tuple[DataFrame, DataFrame]:
        """Return the first row per key of the municipality (with state) and population lookups."""
        read = self.sources.read
        municipalities = deduplicate_by_key(read(MUNICIPALITIES), ENTITY)
        with_state = join_lookup(
            municipalities,
            deduplicate_by_key(read(STATES), "state_id"),
            ["state_id"],
            "left",
        )
        return with_state, deduplicate_by_key(read(POPULATION), ENTITY)


@dataclass(frozen=True)
class Snapshots:
    """The stored long and profile tables that all downstream jobs read."""

    long: DataFrame
    profile: DataFrame

    @classmethod
    def publish(cls, ingestion: Ingestion, workspace: Workspace) -> Snapshots:
        """Write both snapshots, overwriting any existing ones, and read them back."""
        long_df = ingestion.long
        profile_df = ingestion.profile
        write_tasks = (
            lambda: write_long_table(long_df, workspace),
            lambda: write_table(profile_df, workspace.path(PROFILE_SNAPSHOT_PATH)),
        )
        map_concurrently(workspace.spark, lambda task: task(), write_tasks)
        return cls.load(workspace)

    @classmethod
    def load(cls, workspace: Workspace) -> Snapshots:
        """Load both snapshots without reading the sources."""
        return cls(
            open_long_table(workspace).read(),
            read_table(
                workspace.spark, workspace.path(PROFILE_SNAPSHOT_PATH), "ingest"
            ),
        )


def write_long_table(long_df: DataFrame, workspace: Workspace) -> KeyedTable:
    """Write the long table, sorting each file by segment so that segment filters can skip pages."""
    sorted_df = long_df.sortWithinPartitions(*SEGMENT_COLUMNS, ENTITY)
    return KeyedTable.create(sorted_df, workspace.path(LONG_SNAPSHOT_PATH), CELL)


def open_long_table(workspace: Workspace) -> KeyedTable:
    """Open the stored long table."""
    return KeyedTable.open(
        workspace.spark, workspace.path(LONG_SNAPSHOT_PATH), "ingest"
    )


def build_municipality_profile(
    spark: SparkSession, source: str | None = None
) -> DataFrame:
    """Return the cohort's median scores per municipality, with its name, population and state."""
    return Ingestion(open_sources(spark, source)).profile


def build_spending_long(spark: SparkSession, source: str | None = None) -> DataFrame:
    """Return the enriched spending rows of all registered municipalities with a cohort.

    Nothing is deduplicated: duplicate rows are kept, and duplicate lookup keys cause join fan-out.
    """
    return Ingestion(open_sources(spark, source)).long


def approx_cohort_medians(spark: SparkSession, source: str | None = None) -> DataFrame:
    """Estimate each municipality's cohort medians in one pass, with rank error well below 1%."""
    cohort = open_sources(spark, source).cohort([ENTITY, *SCORES])
    estimates = approx_group_medians(cohort, ENTITY, SCORES)
    return estimates.withColumnRenamed("row_count", "cohort_rows")


def publish_analysis_snapshots(
    spark: SparkSession, source: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Write both snapshots and return a per-municipality summary of the written data."""
    ingestion = Ingestion(open_sources(spark, source))
    snapshots = Snapshots.publish(ingestion, Workspace.at(spark, out_dir))
    spending_summary = snapshots.long.groupBy(ENTITY).agg(
        F.count("*").alias("long_rows"),
        F.count_distinct("category").alias("category_count"),
        F.sum("per_capita").alias("per_capita_total"),
    )
    return (
        snapshots.profile.select(ENTITY, "entity_name", *SEGMENT_COLUMNS, TARGET)
        .join(spending_summary, ENTITY, "left")
        .fillna(0, ["long_rows", "category_count"])
    )


def extract_segment(
    workspace: Workspace,
    state: str | None = None,
    size_band: str | None = None,
    categories: Sequence[str] | None = None,
) -> DataFrame:
    """Read the matching spending rows from the stored long table; None disables a filter."""
    segment_df = filter_segment(open_long_table(workspace).read(), state, size_band)
    return filter_categories(segment_df, categories).select(
        ENTITY,
        "entity_name",
        *SEGMENT_COLUMNS,
        "category",
        "amount",
        "population",
        "per_capita",
        TARGET,
    )


def segment_extract(
    spark: SparkSession,
    source: str | None = None,
    out_dir: str | None = None,
    state: str | None = "QA",
    size_band: str | None = "9 a 25 mil",
    categories: Sequence[str] | None = tuple(DEFAULT_CATEGORIES),
) -> DataFrame:
    """Write the long table, then read it back filtered by state, size band and categories."""
    workspace = Workspace.at(spark, out_dir)
    write_long_table(build_spending_long(spark, source), workspace)
    return extract_segment(workspace, state, size_band, categories)
