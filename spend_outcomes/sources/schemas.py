"""Declared schemas of the source tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from spend_outcomes.domain import SCORES
from spend_outcomes.errors import SourceError
from spend_outcomes.functions.numeric import finite_sql
from spend_outcomes.functions.text import quote_identifier

CANDIDATES = "exam_candidates"
SPENDING = "budget_spending"
MUNICIPALITIES = "municipalities"
POPULATION = "population_counts"
STATES = "federal_states"
REVISIONS = "spending_revisions"
PROFILES = "spending_profiles"

STUDY_TABLES = (CANDIDATES, SPENDING, MUNICIPALITIES, POPULATION, STATES)

# The first column of each table is its key, which is used to partition large reads.
SCHEMAS = {
    CANDIDATES: {
        "candidate_id": "bigint",
        "entity_id": "string",
        "age": "int",
        **dict.fromkeys(SCORES, "double"),
        "recorded_at": "timestamp",
    },
    SPENDING: {"entity_id": "string", "category": "string", "amount": "double"},
    MUNICIPALITIES: {
        "entity_id": "string",
        "entity_code": "string",
        "entity_name": "string",
        "state_id": "bigint",
    },
    POPULATION: {"entity_id": "string", "population": "bigint", "size_band": "string"},
    STATES: {"state_id": "bigint", "state": "string"},
    REVISIONS: {
        "revision_id": "bigint",
        "entity_id": "string",
        "category": "string",
        "amount": "double",
        "withdrawn": "boolean",
        "revised_at": "timestamp",
        "reason": "string",
    },
    PROFILES: {
        "profile_id": "bigint",
        "submitted_at": "timestamp",
        "remark": "string",
        "inputs": "array<struct<category:string,per_capita:double>>",
    },
}


def key_column(table: str) -> str:
    """Return the name of a table's key column."""
    return next(iter(SCHEMAS[table]))


def conform_to_schema(
    raw_df: DataFrame, table: str, column_mapping: Mapping[str, str]
) -> DataFrame:
    """Rename and cast the columns of ``raw_df`` to the declared schema, with extra columns last.

    ``column_mapping`` maps declared column names to source column names. Non-finite numbers become
    null, because Spark would otherwise sort NaN above every score and propagate it through sums.
    """
    remaining_columns = {name.lower(): (name, dtype) for name, dtype in raw_df.dtypes}
    missing = [
        name
        for name in column_mapping.values()
        if name.lower() not in remaining_columns
    ]
    if missing:
        raise SourceError(f"{table} lacks the required column(s) {', '.join(missing)}")
    declared_exprs = [
        _cast_sql(remaining_columns.pop(column_mapping[name].lower())[0], dtype, name)
        for name, dtype in SCHEMAS[table].items()
    ]
    extra_exprs = [
        (
            _cast_sql(name, "double", name)
            if dtype in ("float", "double")
            else quote_identifier(name)
        )
        for name, dtype in remaining_columns.values()
    ]
    return raw_df.selectExpr(*declared_exprs, *extra_exprs)


def _cast_sql(source_name: str, dtype: str, alias: str) -> str:
    column = quote_identifier(source_name)
    cast_expr = (
        finite_sql(column) if dtype == "double" else f"CAST({column} AS {dtype})"
    )
    return f"{cast_expr} AS {quote_identifier(alias)}"
