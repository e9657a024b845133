"""Incrementally refresh stored tables. Every job in this module is safe to rerun."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spend_outcomes.domain import CELL, ENTITY, SCORES, TARGET
from spend_outcomes.operators.counting import union_all
from spend_outcomes.operators.joins import materialize_if_shuffled, join_lookup
from spend_outcomes.operators.quantiles import group_medians
from spend_outcomes.operators.revisions import get_latest_revisions
from spend_outcomes.plans.ingestion import Ingestion, write_long_table
from spend_outcomes.sources import open_sources
from spend_outcomes.sources.schemas import REVISIONS, SPENDING
from spend_outcomes.storage.keyed import KeyedTable
from spend_outcomes.storage.scratch import materialize
from spend_outcomes.storage.workspace import Workspace

REVISED_SPENDING_PATH = "tables/revised_spending"
COHORT_MEDIANS_PATH = "tables/cohort_medians"

# Candidate columns required for an incremental refresh.
TIMESTAMPED_SCORE_COLUMNS = (ENTITY, *SCORES, "recorded_at")

DEFAULT_CUTOFF = datetime(2024, 2, 28, tzinfo=UTC)


def upsert_spending_revisions(spending_table: KeyedTable, revisions: DataFrame) -> None:
    """Replace each revised key's rows with its latest revision, or delete them if it is withdrawn."""
    latest = materialize(get_latest_revisions(revisions))
    spending_table.upsert(
        latest.where("NOT withdrawn"), removed=latest.where("withdrawn")
    )
    spending_table.compact_if_costly()


def upsert_long_table_revisions(
    long_table: KeyedTable, ingestion: Ingestion, revisions: DataFrame
) -> DataFrame:
    """Upsert revisions into the long table and return before/after metrics for each revised key."""
    latest = materialize(get_latest_revisions(revisions))
    before_df = long_table.read()
    long_table.upsert(ingestion.enrich(latest.where("NOT withdrawn")), removed=latest)
    long_table.compact_if_costly()
    versions = {"before": before_df, "after": long_table.read()}
    combined_df = union_all(
        df.select(*CELL, "per_capita", F.lit(version).alias("moment"))
        for version, df in versions.items()
    )
    agg_exprs = [
        f"count_if(moment = '{version}') AS rows_{version}" for version in versions
    ] + [
        f"avg(per_capita) FILTER (WHERE moment = '{version}') AS per_capita_{version}"
        for version in versions
    ]
    revised_df = join_lookup(combined_df, latest.select(*CELL, "revision_id"), CELL)
    return revised_df.groupBy(*CELL, "revision_id").agg(*map(F.expr, agg_exprs))


def cohort_medians(cohort: DataFrame) -> DataFrame:
    """Return each municipality's ``cohort_rows`` and exact median scores."""
    return group_medians(cohort, ENTITY, SCORES).withColumnRenamed(
        "row_count", "cohort_rows"
    )


def write_medians(workspace: Workspace, cohort: DataFrame) -> KeyedTable:
    """Write a cohort's medians, overwriting any existing table."""
    return KeyedTable.create(
        cohort_medians(cohort), workspace.path(COHORT_MEDIANS_PATH), [ENTITY]
    )


def refresh_medians(
    medians_table: KeyedTable, cohort: DataFrame, new_candidates: DataFrame
) -> None:
    """Recompute and upsert medians only for the municipalities in ``new_candidates``.

    An exact median needs all of a municipality's scores, so ``cohort`` must contain both existing
    and new rows. Rows of unaffected municipalities are scanned but never sorted.
    """
    affected_keys = materialize(new_candidates.select(ENTITY).distinct())
    affected_rows = join_lookup(
        cohort.select(ENTITY, *SCORES), affected_keys, [ENTITY], "semi"
    )
    medians_table.upsert(
        cohort_medians(materialize_if_shuffled(affected_rows, affected_keys))
    )


def merge_spending_revisions(
    spark: SparkSession, source: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Write the spending table, apply corrections and withdrawals, and return the result."""
    sources = open_sources(spark, source)
    workspace = Workspace.at(spark, out_dir)
    original_df = sources.read(SPENDING).selectExpr("*", "bigint(NULL) AS revision_id")
    spending_table = KeyedTable.create(
        original_df, workspace.path(REVISED_SPENDING_PATH), CELL
    )
    upsert_spending_revisions(spending_table, sources.read(REVISIONS))
    return spending_table.read()


def refresh_long_after_revisions(
    spark: SparkSession, source: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Write the long table, upsert the revisions, and return before/after metrics per revised key."""
    sources = open_sources(spark, source)
    ingestion = Ingestion(sources)
    long_table = write_long_table(ingestion.long, Workspace.at(spark, out_dir))
    return upsert_long_table_revisions(long_table, ingestion, sources.read(REVISIONS))


def refresh_medians_with_new_candidates(
    spark: SparkSession,
    source: str | None = None,
    out_dir: str | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Write the medians as of ``cutoff``, refresh them with newer rows, and return a change report."""
    cohort = open_sources(spark, source).cohort(TIMESTAMPED_SCORE_COLUMNS)
    is_before_cutoff = F.col("recorded_at") < F.lit(cutoff)
    medians_table = write_medians(
        Workspace.at(spark, out_dir), cohort.where(is_before_cutoff)
    )
    before_df = medians_table.read().selectExpr(
        ENTITY, "cohort_rows AS old_rows", f"{TARGET} AS previous_{TARGET}"
    )
    refresh_medians(medians_table, cohort, cohort.where(~is_before_cutoff))
    return (
        medians_table.read()
        .join(before_df, ENTITY, "left")
        .fillna(0, ["old_rows"])
        .selectExpr(
            ENTITY,
            """CASE old_rows WHEN 0 THEN 'inserted' WHEN cohort_rows THEN 'untouched'
                ELSE 'updated' END AS action""",
            "old_rows",
            "cohort_rows - old_rows AS new_rows",
            f"previous_{TARGET}",
            *SCORES,
        )
    )
