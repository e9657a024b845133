"""Derived datasets shared by reports and models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spend_outcomes.concurrency import synchronized_cached_property
from spend_outcomes.domain import CELL, ENTITY, FEATURE_SUFFIX, SCORES, TARGET
from spend_outcomes.functions.numeric import stable_mean
from spend_outcomes.functions.text import label_has_text
from spend_outcomes.operators.association import fit_zero_filled_regressions
from spend_outcomes.operators.distributions import Distribution
from spend_outcomes.operators.filters import drop_missing
from spend_outcomes.operators.joins import materialize_if_shuffled
from spend_outcomes.operators.matrix import VALUES, Matrix, distinct_labels, pivot_mean
from spend_outcomes.operators.segments import SEGMENT_COLUMNS, explode_segments
from spend_outcomes.plans.ingestion import Ingestion, Snapshots
from spend_outcomes.sources import open_sources
from spend_outcomes.storage.scratch import materialize


class Study:
    """Tables derived from the long and profile tables, each built lazily and then reused."""

    def __init__(self, tables: Ingestion | Snapshots):
        self._tables = tables

    @synchronized_cached_property
    def long(self) -> DataFrame:
        """The long table, materialized if needed to make repeated scans cheap."""
        if isinstance(self._tables, Ingestion):
            return materialize_if_shuffled(self._tables.long, self._tables.attributes)
        return self._tables.long

    @property
    def profile(self) -> DataFrame:
        """One row per municipality with a cohort."""
        return self._tables.profile

    @synchronized_cached_property
    def usable(self) -> DataFrame:
        """The long-table rows that have both a ``category`` and a ``per_capita`` value."""
        return drop_missing(self.long, "category", "per_capita")

    @property
    def mean_lines(self) -> DataFrame:
        """Rows with the same keys and per-key means as ``usable``, avoiding fan-out where cheap."""
        return (
            self._tables.mean_lines
            if isinstance(self._tables, Ingestion)
            else self.usable
        )

    @synchronized_cached_property
    def cells(self) -> DataFrame:
        """The mean ``per_capita`` per municipality and reported category."""
        return self.mean_lines.groupBy(*CELL).agg(
            stable_mean("per_capita").alias("per_capita")
        )

    @synchronized_cached_property
    def detailed_cells(self) -> DataFrame:
        """Materialized ``cells`` with municipality name, segment and, if available, target score."""
        target_columns = [name for name in self.profile.columns if name == TARGET]
        return materialize(
            self.with_details(
                self.cells, "entity_name", *SEGMENT_COLUMNS, *target_columns
            )
        )

    @synchronized_cached_property
    def municipalities(self) -> DataFrame:
        """The profiles of municipalities with at least one usable row."""
        reporting_keys = self.mean_lines.select(ENTITY).distinct()
        return materialize(self.profile.join(reporting_keys, ENTITY, "semi"))

    @property
    def category_labels(self) -> DataFrame:
        """The ``category`` values of the usable rows, possibly with duplicates."""
        return self.usable.select("category")

    @synchronized_cached_property
    def line_counts(self) -> DataFrame:
        """Long-table row counts, as ``weight``, grouped by municipality, segment and scores."""
        grouped = self.long.groupBy(ENTITY, *SEGMENT_COLUMNS, *SCORES)
        return materialize(grouped.agg(F.count("*").alias("weight")))

    @synchronized_cached_property
    def spending_distribution(self) -> Distribution:
        """The distribution of ``per_capita`` over the usable rows, per segment and category."""
        spending = self.usable.select(
            ENTITY, *SEGMENT_COLUMNS, "category", "per_capita"
        )
        return Distribution(
            spending, ["category"], "per_capita", segment=SEGMENT_COLUMNS
        )

    @synchronized_cached_property
    def score_distribution(self) -> Distribution:
        """The distribution of scores over the long table, per segment and ``score_name``.

        Each municipality is represented by a single row, weighted by its number of spending rows.
        """
        scores = self.line_counts.unpivot(
            [ENTITY, *SEGMENT_COLUMNS, "weight"], list(SCORES), "score_name", "score"
        )
        return Distribution(scores, ["score_name"], "score", "weight", SEGMENT_COLUMNS)

    @synchronized_cached_property
    def reported(self) -> Matrix:
        """The municipality-by-category matrix with the target score; unreported spending is null."""
        spending = self.mean_lines
        categories = distinct_labels(spending, "category")
        pivoted = pivot_mean(
            spending, [ENTITY, TARGET], "category", "per_capita", categories
        )
        return pivoted.with_rows(materialize(pivoted.rows))

    @synchronized_cached_property
    def ranking(self) -> Matrix:
        """The spending matrix of all municipalities with a usable row; unreported spending is zero."""
        return self.reported.fill_zero()

    @synchronized_cached_property
    def training(self) -> Matrix:
        """The feature matrix of municipalities with a target, one feature per non-blank category."""
        features = self.reported.select(filter(label_has_text, self.reported.labels))
        observed = features.where(
            f"{TARGET} IS NOT NULL AND array_max({VALUES}) IS NOT NULL"
        )
        return observed.fill_zero().renamed(suffix=FEATURE_SUFFIX)

    @property
    def targets(self) -> DataFrame:
        """The segment and target score of each municipality that has a usable row."""
        return self.detailed_cells.select(ENTITY, *SEGMENT_COLUMNS, TARGET).distinct()

    @synchronized_cached_property
    def trend_lines(self) -> DataFrame:
        """The linear regression of the target on each category of the ranking table, per segment."""
        cells, targets = self.detailed_cells, self.targets
        return materialize(
            fit_zero_filled_regressions(
                explode_segments(targets),
                explode_segments(cells),
                SEGMENT_COLUMNS,
                "category",
                "per_capita",
                TARGET,
            )
        )

    def with_details(self, df: DataFrame, *columns: str) -> DataFrame:
        """Join profile columns to ``df``, which should have a bounded row count per municipality."""
        return df.join(self.profile.select(ENTITY, *columns), ENTITY)


class DashboardStudy(Study):
    """A study optimized for running all reports together.

    It derives municipalities and categories from aggregates that the reports already need. For a
    single report, ``Study`` is cheaper because it does not build other reports' aggregates.
    """

    @synchronized_cached_property
    def line_counts(self) -> DataFrame:
        """``Study.line_counts`` with an additional ``usable_rows`` count."""
        grouped = self.long.groupBy(ENTITY, *SEGMENT_COLUMNS, *SCORES)
        usable_count = F.expr(
            "count_if(category IS NOT NULL AND per_capita IS NOT NULL)"
        )
        return materialize(
            grouped.agg(F.count("*").alias("weight"), usable_count.alias("usable_rows"))
        )

    @synchronized_cached_property
    def municipalities(self) -> DataFrame:
        """The profiles of municipalities with at least one usable row according to ``line_counts``."""
        reporting_keys = self.line_counts.where("usable_rows > 0").select(ENTITY)
        return materialize(self.profile.join(reporting_keys, ENTITY, "semi"))

    @property
    def category_labels(self) -> DataFrame:
        """The ``category`` of each group of the spending distribution."""
        return self.spending_distribution.groups().select("category")

    @property
    def targets(self) -> DataFrame:
        """The segment and target score of each row in ``municipalities``."""
        return self.municipalities.select(ENTITY, *SEGMENT_COLUMNS, TARGET)


StudySource = str | Study | None


def open_study(
    spark: SparkSession, source: StudySource, scores: Sequence[str] = SCORES
) -> Study:
    """Create a study of ``scores`` from a source location, or return ``source`` if it is a study."""
    if isinstance(source, Study):
        return source
    return Study(Ingestion(open_sources(spark, source), scores))


def open_target_study(spark: SparkSession, source: StudySource) -> Study:
    """Open a study that needs only the target (overall) score."""
    return open_study(spark, source, [TARGET])
