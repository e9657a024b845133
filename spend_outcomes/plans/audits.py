"""Data profiling and audits of the rows that each stage drops, ignores or duplicates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spend_outcomes.domain import CELL, ENTITY, TARGET
from spend_outcomes.functions.text import has_text
from spend_outcomes.operators.counting import row_counts, union_all
from spend_outcomes.operators.filters import drop_missing, in_cohort
from spend_outcomes.operators.ranking import with_rank
from spend_outcomes.operators.segments import SEGMENT_COLUMNS, explode_segments
from spend_outcomes.plans.ingestion import Ingestion
from spend_outcomes.plans.study import StudySource, open_study
from spend_outcomes.sources import open_sources
from spend_outcomes.sources.schemas import (
    CANDIDATES,
    MUNICIPALITIES,
    POPULATION,
    SPENDING,
    STATES,
)
from spend_outcomes.storage.scratch import materialize_with_metric


def segment_options(spark: SparkSession, source: StudySource = None) -> DataFrame:
    """Return the state, size band and category filter options with their sort order."""
    study = open_study(spark, source, scores=())
    labels_df = union_all(
        df.unpivot([], list(columns), "option_kind", "option_value")
        for df, columns in (
            (study.profile, SEGMENT_COLUMNS),
            (study.category_labels, ["category"]),
        )
    )
    options_df = drop_missing(labels_df, "option_value").distinct()
    ranked_df = with_rank(options_df, ["option_kind"], ["option_value"])
    return ranked_df.withColumnRenamed("rank", "sort_order")


def segment_sizes(spark: SparkSession, source: StudySource = None) -> DataFrame:
    """Count the profiles, spending lines and ranked municipalities in every segment."""
    study = open_study(spark, source, scores=())
    tables = {
        "profile_rows": study.profile,
        "long_rows": study.long,
        "ranking_municipalities": study.municipalities,
    }
    counts_df = union_all(
        df.groupBy(*SEGMENT_COLUMNS).agg(F.count("*").alias(name))
        for name, df in tables.items()
    )
    return (
        explode_segments(counts_df)
        .groupBy(*SEGMENT_COLUMNS)
        .agg(*map(_sum_or_zero, tables))
    )


def stage_row_counts(spark: SparkSession, source: str | None = None) -> DataFrame:
    """Count the rows or municipalities remaining after each stage up to the training table."""
    sources = open_sources(spark, source)
    ingestion = Ingestion(sources, [TARGET])
    is_usable = F.expr("category IS NOT NULL AND per_capita IS NOT NULL")
    is_trainable = is_usable & has_text("category") & F.col(TARGET).isNotNull()
    municipality_counts = ingestion.long.groupBy(ENTITY).agg(
        F.count("*").alias("long"),
        F.count_if(is_usable).alias("long_usable"),
        F.bool_or(is_trainable).alias("trained"),
    )
    stage_counts = (
        ingestion.medians.agg(
            _sum_or_zero("row_count", "cohort"), F.count("*").alias("profile")
        ),
        municipality_counts.agg(
            _sum_or_zero("long"),
            _sum_or_zero("long_usable"),
            F.expr("count_if(long_usable > 0) AS ranking"),
            F.count_if("trained").alias("training"),
        ),
    )
    raw_tables = {
        "candidates": sources.scan(CANDIDATES),
        "spending": sources.read(SPENDING),
    }
    return union_all(
        [
            row_counts(raw_tables, "stage"),
            *(_unpivot_counts(df, "stage") for df in stage_counts),
        ]
    )


def source_defect_counts(spark: SparkSession, source: str | None = None) -> DataFrame:
    """Count the source rows that ingestion would silently drop, ignore or duplicate."""
    sources = open_sources(spark, source)
    read = sources.read
    municipalities_per_state = read(MUNICIPALITIES).groupBy("state_id").count()
    defect_counts = (
        (
            CANDIDATES,
            sources.scan(CANDIDATES).agg(
                _count_nulls(ENTITY, "null_key"),
                _count_nulls("age", "null_age"),
                _count_nulls(TARGET, "missing_score"),
            ),
        ),
        (
            SPENDING,
            read(SPENDING).agg(
                _count_nulls(ENTITY, "null_key"),
                F.count_if(~has_text("category")).alias("blank_category"),
                _count_nulls("amount", "missing_amount"),
            ),
        ),
        (MUNICIPALITIES, _count_key_violations(read(MUNICIPALITIES), ENTITY)),
        (
            MUNICIPALITIES,
            municipalities_per_state.join(read(STATES), "state_id", "anti").agg(
                _sum_or_zero("count", "unknown_state")
            ),
        ),
        (POPULATION, _count_key_violations(read(POPULATION), ENTITY)),
        (
            POPULATION,
            read(POPULATION).agg(
                _count_nulls("nullif(population, 0)", "unusable_population")
            ),
        ),
        (STATES, _count_key_violations(read(STATES), "state_id")),
    )
    return union_all(
        _unpivot_counts(counts_df, "defect").select(
            F.lit(table).alias("table_name"), "*"
        )
        for table, counts_df in defect_counts
    )


def join_coverage_audit(spark: SparkSession, source: str | None = None) -> DataFrame:
    """Report which sources contain each municipality code, and why it is or is not in training.

    The four sources are unioned as flag columns and aggregated, which takes one shuffle and no join.
    """
    scan = open_sources(spark, source).scan
    flags_by_table = {
        CANDIDATES: {
            "in_cohort": in_cohort(),
            "scored": in_cohort() & F.col(TARGET).isNotNull(),
        },
        MUNICIPALITIES: {"in_register": F.lit(True)},
        POPULATION: {
            "in_population": F.lit(True),
            "inhabited": F.col("population") != 0,
        },
        SPENDING: {
            "in_spending": F.lit(True),
            "spends": F.col("amount").isNotNull() & has_text("category"),
        },
    }
    flags_df = union_all(
        drop_missing(scan(table), ENTITY).withColumns(columns).select(ENTITY, *columns)
        for table, columns in flags_by_table.items()
    )
    count_exprs = [
        f"count_if(in_{name}) AS {name}_rows"
        for name in ("cohort", "register", "population", "spending")
    ]
    outcome_expr = """CASE
        WHEN count_if(in_cohort) = 0 THEN 'no_cohort'
        WHEN count_if(in_register) = 0 THEN 'not_registered'
        WHEN count_if(spends) = 0 THEN 'no_spending'
        WHEN count_if(inhabited) = 0 THEN 'no_population'
        WHEN count_if(scored) = 0 THEN 'no_target'
        ELSE 'trained' END AS outcome"""
    return flags_df.groupBy(ENTITY).agg(*map(F.expr, [*count_exprs, outcome_expr]))


def repeated_spending_cells(
    spark: SparkSession, source: str | None = None
) -> DataFrame:
    """Find duplicate municipality-category pairs, which the pivot averages instead of summing."""
    spending_df = drop_missing(
        open_sources(spark, source).read(SPENDING), *CELL, "amount"
    )
    return (
        spending_df.groupBy(*CELL)
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("amount").alias("distinct_amounts"),
            F.avg("amount").alias("mean_amount"),
            F.sum("amount").alias("total_amount"),
        )
        .where("line_count > 1")
    )


def category_coverage(spark: SparkSession, source: StudySource = None) -> DataFrame:
    """Show how many municipalities report each category, and how zero-filling affects its mean."""
    cells_df, municipality_count = materialize_with_metric(
        open_study(spark, source, scores=()).cells, F.count_distinct(ENTITY)
    )
    return (
        cells_df.groupBy("category")
        .agg(
            F.count("*").alias("reporting"),
            (municipality_count - F.count("*")).alias("zero_filled"),
            F.avg("per_capita").alias("mean_reported"),
            (F.sum("per_capita") / municipality_count).alias("mean_filled"),
        )
        .withColumn("is_feature", has_text("category"))
    )


def _count_key_violations(lookup_df: DataFrame, key: str) -> DataFrame:
    return (
        lookup_df.groupBy(key)
        .count()
        .agg(
            _sum_or_zero(f"IF({key} IS NULL, count, 0)", "null_key"),
            _sum_or_zero(
                f"IF({key} IS NOT NULL AND count > 1, count, 0)", "repeated_key"
            ),
        )
    )


def _sum_or_zero(value: str, name: str | None = None) -> Column:
    return F.expr(f"coalesce(sum({value}), 0) AS {name or value}")


def _count_nulls(value: str, name: str) -> Column:
    return F.expr(f"count_if({value} IS NULL) AS {name}")


def _unpivot_counts(counts_df: DataFrame, label_col: str) -> DataFrame:
    return counts_df.unpivot([], counts_df.columns, label_col, "row_count")
