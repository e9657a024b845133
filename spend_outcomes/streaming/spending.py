"""Streaming jobs for spending line items and their revisions. All other sources are static."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spend_outcomes.domain import CELL, ENTITY
from spend_outcomes.functions.exact import (
    DIGITS_SCHEMA,
    split_into_digits,
    sum_digits,
    digits_to_double,
)
from spend_outcomes.operators.copies import drop_copies
from spend_outcomes.operators.counting import union_all
from spend_outcomes.operators.filters import drop_missing
from spend_outcomes.operators.revisions import get_latest_revisions
from spend_outcomes.operators.segments import ALL
from spend_outcomes.operators.shares import compute_category_shares
from spend_outcomes.plans.ingestion import Ingestion
from spend_outcomes.sources import open_sources
from spend_outcomes.sources.schemas import REVISIONS, SPENDING
from spend_outcomes.storage.scratch import materialize
from spend_outcomes.storage.workspace import Workspace
from spend_outcomes.streaming.runner import StreamJob

_TOTALS_KEYS = ["state", "category"]
_TOTALS_SCHEMA = f"state string, category string, version bigint, {DIGITS_SCHEMA}"
_SHARES_SCHEMA = (
    "state string, category string, total_per_capita double, share_pct double"
)


def stream_spending_long(
    spark: SparkSession, source: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Enrich incoming line items, append them to a long-format table, and return the table."""
    sources = open_sources(spark, source)
    job = StreamJob(Workspace.at(spark, out_dir), "spending-long", sources, SPENDING)
    return job.append(job.arrivals, Ingestion(sources).enrich)


def stream_spending_composition(
    spark: SparkSession, source: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update each category's share of spending, per state and nationwide.

    An additional line item changes its cell's mean rather than adding to the total. A streaming
    aggregation tracks each cell's sum, and each micro-batch retracts the old means from the totals
    and adds the new ones. Sums are exact, so reversing even a very large amount leaves no rounding
    error, and a micro-batch reads only the cells it updates.
    """
    sources = open_sources(spark, source)
    ingestion = Ingestion(sources, scores=())
    populations = ingestion.attributes.select(ENTITY, "population").where(
        "population <> 0"
    )
    # Over a cell's long-format rows, avg(amount / population) equals avg(amount) times this factor.
    factors = populations.groupBy(ENTITY).agg(
        F.expr("avg(1 / population) AS per_inhabitant")
    )
    # Fill null states with ALL, which also counts only nationwide but is valid as a key.
    states = ingestion.profile.select(ENTITY, "state").fillna(ALL, "state")
    lookup = materialize(factors.join(states, ENTITY))
    job = StreamJob(
        Workspace.at(spark, out_dir), "spending-composition", sources, SPENDING
    )
    totals = job.keyed_table("totals", _TOTALS_SCHEMA, _TOTALS_KEYS)
    shares = job.keyed_table("table", _SHARES_SCHEMA, _TOTALS_KEYS)

    def upsert_batch(batch: DataFrame, version: int) -> None:
        signed_means = (
            _swapped_means(batch, is_first=version == 1)
            .join(lookup, ENTITY)
            .selectExpr(
                *_TOTALS_KEYS, "per_inhabitant", "stack(2, new_mean, -old_mean) AS mean"
            )
        )
        changes = drop_missing(signed_means, "mean").select(
            *_TOTALS_KEYS, *split_into_digits("mean * per_inhabitant")
        )
        deltas = materialize(changes.groupBy(_TOTALS_KEYS).agg(*sum_digits()))
        stored = totals.read()
        # Keep replays idempotent: this batch may already have been applied to the totals.
        if stored.where(F.col("version") == version).isEmpty():
            updated = (
                stored.drop("version")
                .union(deltas)
                .groupBy(_TOTALS_KEYS)
                .agg(*sum_digits())
            )
            totals.upsert(
                updated.selectExpr("*", f"{version}L AS version"), version=version
            )
        current_totals = totals.read().select(
            *_TOTALS_KEYS, digits_to_double().alias("per_capita")
        )
        shares.upsert(
            compute_category_shares(current_totals, ("state",)), version=version
        )

    job.for_each_batch(
        _cell_sums(drop_missing(job.arrivals, *CELL, "amount")), upsert_batch, "update"
    )
    return shares.read()


def stream_spending_revisions(
    spark: SparkSession, source: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Upsert the latest revision for each cell, tolerating late and duplicate deliveries."""
    workspace = Workspace.at(spark, out_dir)
    sources = open_sources(spark, source)
    job = StreamJob(workspace, "spending-revisions", sources, REVISIONS)
    latest = get_latest_revisions(
        drop_copies(job.arrivals.drop("reason"), "revision_id")
    )
    return job.keep_current(latest, CELL)


def _cell_sums(spending: DataFrame) -> DataFrame:
    """Emit each updated cell's running sum and ``new_mean``, plus the batch's negated line items.

    Summing a cell's output rows therefore gives its sum before the batch.
    """

    def select_signed_lines(sign: int) -> DataFrame:
        return spending.select(
            *CELL, F.lit(sign).alias("lines"), *split_into_digits(f"{sign} * amount")
        )

    sums = (
        select_signed_lines(1)
        .groupBy(*CELL)
        .agg(F.sum("lines").alias("lines"), *sum_digits())
    )
    return union_all(
        [
            sums.withColumn("new_mean", digits_to_double("lines")),
            select_signed_lines(-1),
        ]
    )


def _swapped_means(batch: DataFrame, is_first: bool) -> DataFrame:
    """Return each updated cell's ``new_mean`` and ``old_mean`` (null for a new cell).

    The first batch processes the backlog and has no previous sums, so it skips the aggregation.
    """
    if is_first:
        return drop_missing(batch, "new_mean").selectExpr(
            *CELL, "new_mean", "double(NULL) AS old_mean"
        )
    previous_sums = batch.groupBy(*CELL).agg(
        F.max("new_mean").alias("new_mean"),
        F.sum("lines").alias("lines"),
        *sum_digits(),
    )
    old_mean = F.when(F.col("lines") > 0, digits_to_double("lines"))
    return previous_sums.select(*CELL, "new_mean", old_mean.alias("old_mean"))
