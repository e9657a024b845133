"""Streaming jobs that aggregate exam results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spend_outcomes.domain import ENTITY, SCORES, TARGET
from spend_outcomes.functions.time import utc_day
from spend_outcomes.operators.filters import filter_cohort, in_cohort
from spend_outcomes.sources import open_sources
from spend_outcomes.sources.schemas import CANDIDATES
from spend_outcomes.storage.workspace import Workspace
from spend_outcomes.streaming.medians import running_medians
from spend_outcomes.streaming.runner import StreamJob


def stream_cohort_medians(
    spark: SparkSession, source: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update exact cohort medians per municipality and return the stored table."""
    workspace = Workspace.at(spark, out_dir)
    sources = open_sources(spark, source)
    job = StreamJob(workspace, "cohort-medians", sources, CANDIDATES)
    medians = running_medians(filter_cohort(job.arrivals), ENTITY, SCORES)
    return job.keep_current(
        medians.withColumnRenamed("row_count", "cohort_rows"), [ENTITY]
    )


def stream_daily_candidate_intake(
    spark: SparkSession, source: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update row counts and the mean cohort score per UTC day of ``recorded_at``."""
    workspace = Workspace.at(spark, out_dir)
    sources = open_sources(spark, source)
    job = StreamJob(workspace, "daily-intake", sources, CANDIDATES)
    cohort_score = F.when(in_cohort(), F.col(TARGET))
    daily_stats = job.arrivals.groupBy(
        utc_day("recorded_at").alias("recorded_day")
    ).agg(
        F.count("*").alias("candidate_rows"),
        F.count_if(in_cohort()).alias("cohort_rows"),
        F.count(cohort_score).alias("scored_rows"),
        F.avg(cohort_score).alias(f"mean_{TARGET}"),
    )
    return job.keep_current(daily_stats, ["recorded_day"])
