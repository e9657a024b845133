"""Document keys and helpers for joining per-document results back to the input rows."""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY_TYPE = "struct<id: long, digest: long>"

_NULL_ID_SENTINEL = 2**63 - 1


def document_key() -> Column:
    """Return a join and sort key for documents that handles null or duplicate ``doc_id`` values."""
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(_NULL_ID_SENTINEL))
    return F.struct(doc_id.alias("id"), F.xxhash64("text").alias("digest"))


def doc_id_from_key(key: Column) -> Column:
    """Extract the ``doc_id`` from a document key."""
    return F.nullif(key["id"], F.lit(_NULL_ID_SENTINEL))


def temp_column_name() -> str:
    """Return a unique column name that cannot collide with the caller's columns."""
    return f"_{uuid4().hex}"


def join_document_results(
    docs: DataFrame,
    results: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left-join ``results`` on the document key in its ``doc`` column and add derived columns.

    ``build_columns`` receives the matching row as a struct, which is null if there is no match.
    """
    temp_name = temp_column_name()
    result_col = F.col(temp_name)
    packed = results.select(F.struct("*").alias(temp_name))
    joined = docs.join(packed, document_key() == result_col["doc"], "left")
    return joined.withColumns(build_columns(result_col)).drop(temp_name)


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop documents whose key appears in the ``doc`` column of ``rejected``."""
    temp_name = temp_column_name()
    keys = rejected.select(F.col("doc").alias(temp_name))
    return docs.join(keys, document_key() == F.col(temp_name), "anti")


def complement_spans(spans: Column, size: Column) -> Column:
    """Return the gaps in ``0..size`` before, between and after ``spans``.

    Spans and gaps are structs of ``start`` and ``length``. Spans may overlap if both their starts
    and their ends are ascending; the gap between two overlapping spans is empty.
    """
    starts = F.array_prepend(
        F.transform(spans, lambda span: span["start"] + span["length"]), 0
    )
    stops = F.array_append(spans["start"], size)
    return F.zip_with(
        starts,
        stops,
        lambda start, stop: F.struct(
            start.alias("start"), F.greatest(stop - start, F.lit(0)).alias("length")
        ),
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, even if ``func`` references it inside array functions."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]
