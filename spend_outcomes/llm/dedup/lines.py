"""Deduplicate runs of lines, keeping the first occurrence, using only DataFrame operations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spend_outcomes.llm.common.documents import (
    document_key,
    complement_spans,
    doc_id_from_key,
    bind_once,
    join_document_results,
)
from spend_outcomes.llm.dedup.prefix_doubling import (
    rank_suffixes,
    build_suffix_array,
    suffix_key,
)
from spend_outcomes.operators.joins import join_group_aggregates
from spend_outcomes.operators.ordering import (
    with_ordered_id,
    with_cumulative_aggregates,
)
from spend_outcomes.storage.scratch import materialize

# Shorter runs, such as a heading or a closing brace, repeat by chance and are needed in context.
MIN_CHARS = 20


def delete_repeated_lines(
    docs: DataFrame, min_chars: int = MIN_CHARS, min_lines: int = 1, report: bool = True
) -> DataFrame:
    """Remove the runs found by ``find_repeated_runs`` from ``text``.

    If ``report`` is set, add ``n_lines``, ``n_removed_lines`` and ``removed_runs``, a list of
    (start, length, source_doc_id, source_start) in 0-based lines. The first occurrence of every
    line is kept. A document with all lines removed is kept with empty text, and null text stays
    null with zero lines. Rows with the same ``doc_id`` and ``text`` count as one document, not as
    duplicates; null ids sort last. Other columns pass through, and empty input returns no rows.
    """
    run = F.struct("start", "length", "source_doc_id", "source_start")
    runs_by_doc = (
        find_repeated_runs(docs, min_chars, min_lines)
        .groupBy("doc")
        .agg(F.sort_array(F.collect_list(run)).alias("runs"))
    )

    def build_output_columns(result: Column) -> dict[str, Column]:
        runs = result["runs"]
        lines = F.split("text", "\n")
        n_lines = F.zeroifnull(F.array_size(lines))
        retained_spans = complement_spans(runs, n_lines)
        retained_lines = bind_once(
            lines,
            lambda all_lines: F.transform(
                retained_spans,
                lambda span: F.slice(all_lines, span["start"] + 1, span["length"]),
            ),
        )
        n_retained = F.aggregate(
            retained_spans["length"], F.lit(0), lambda acc, length: acc + length
        )
        deduplicated_text = F.when(
            runs.isNotNull(), F.array_join(F.flatten(retained_lines), "\n")
        )
        report_cols = {
            "n_lines": n_lines.cast("long"),
            "n_removed_lines": F.zeroifnull(n_lines - n_retained).cast("long"),
            "removed_runs": F.coalesce(runs, F.array()),
        }
        return {
            "text": F.coalesce(deduplicated_text, "text"),
            **(report_cols if report else {}),
        }

    return join_document_results(docs, runs_by_doc, build_output_columns)


def find_repeated_runs(
    docs: DataFrame, min_chars: int = MIN_CHARS, min_lines: int = 1
) -> DataFrame:
    """Return duplicate runs of lines as (doc, start, length, source_doc_id, source_start).

    Lines are split on ``\\n`` and matched exactly by 128-bit digest. A run qualifies if it has at
    least ``min_lines`` lines and ``min_chars`` characters after trimming spaces from each line. The
    result covers every maximal qualifying run that also starts at an earlier position, in the same
    document or another. A run whose segments first occur in different locations is returned as
    those segments, which may overlap.
    """
    if min_lines < 1:
        raise ValueError("min_lines must be at least 1")
    meets_min_length = (F.col("length") >= min_lines) & (F.col("weight") >= min_chars)
    suffixes = materialize(rank_suffixes(_assign_line_ids(docs)))
    suffix_array = build_suffix_array(suffixes).where(meets_min_length)
    duplicate_suffixes = suffix_array.where("copies > 1").selectExpr(
        "name", "copies", "length", "first AS source"
    )
    suffix_matches = join_group_aggregates(
        suffixes.select("doc", "at", suffix_key()),
        duplicate_suffixes,
        ["name"],
        "copies",
    )
    prefix_lengths = _find_minimal_prefix_lengths(
        suffixes, meets_min_length, min_chars, min_lines
    )
    candidates = suffix_array.select("first", "place", "common_length").join(
        prefix_lengths, "first"
    )
    matches = suffix_matches.select("doc", "at", "length", "source").union(
        _match_lcp_intervals(candidates)
    )
    return _merge_maximal_matches(
        matches.where(F.struct("doc", "at") != F.col("source"))
    )


def _assign_line_ids(docs: DataFrame) -> DataFrame:
    """Assign ids to repeated lines. A unique line cannot be in a repeated run and ends a sequence."""
    lines = materialize(
        docs.select(document_key().alias("doc"), "text")
        .select("doc", F.posexplode(F.split("text", "\n")).alias("at", "line"))
        .selectExpr(
            "doc", "at", "unhex(md5(line)) AS digest", "length(trim(line)) AS weight"
        )
    )
    line_ids = with_ordered_id(
        lines.groupBy("digest").count().where("count > 1"), ["digest"], "rank"
    )
    repeated_lines = join_group_aggregates(lines, line_ids, ["digest"], "count").select(
        "doc", "at", "rank", "weight"
    )
    return repeated_lines.repartition("doc").distinct()


def _find_minimal_prefix_lengths(
    suffixes: DataFrame, meets_min_length: Column, min_chars: int, min_lines: int
) -> DataFrame:
    """Return the lengths of each suffix's minimal prefixes that meet the length thresholds.

    A prefix is minimal if dropping its last line, or its first, makes it too short. Every longer
    run is covered by the minimal prefixes it contains, and a sequence has at most two per line.
    """
    position_window = Window.partitionBy("doc").orderBy("at")
    char_offset_window = Window.partitionBy("doc").orderBy("before")
    last_required_line = F.max("at").over(
        char_offset_window.rangeBetween(Window.unboundedPreceding, min_chars - 1)
    )
    min_length = F.greatest(last_required_line - F.col("at") + 1, F.lit(min_lines))
    next_min_length = F.when(
        F.col("length") > 1, F.lead("needed").over(position_window)
    )
    return (
        suffixes.selectExpr(
            "doc", "at", "levels[0].weight AS own", "element_at(levels, -1) AS top"
        )
        .select(
            "doc",
            "at",
            "top.*",
            (F.sum("own").over(position_window) - F.col("own")).alias("before"),
        )
        .withColumn(
            "needed",
            F.when(meets_min_length, min_length).otherwise(F.col("length") + 1),
        )
        .withColumn("deepest", F.greatest("needed", next_min_length))
        .where(meets_min_length)
        .selectExpr("struct(doc, at) AS first", "needed", "deepest")
    )


def _match_lcp_intervals(suffixes: DataFrame) -> DataFrame:
    """Match each suffix to the earliest occurrence in each of its nested LCP intervals.

    A longest common prefix (LCP) interval of depth d is a range of the suffix array in which
    adjacent suffixes share at least their first d lines. It contains all occurrences of that prefix.
    """
    suffixes_by_depth = materialize(
        suffixes.selectExpr(
            "*", "explode(sequence(needed, deepest)) AS depth"
        ).selectExpr(
            "first",
            "place",
            "depth",
            "IF(common_length < depth, place, NULL) AS opening",
        )
    )
    interval_members = materialize(
        with_cumulative_aggregates(
            suffixes_by_depth, {"interval": (F.max, F.col("opening"))}, within=["depth"]
        )
    )
    interval_keys = ["depth", "interval"]
    sources = interval_members.groupBy(interval_keys).agg(
        F.min("first").alias("source"), F.count("*").alias("n")
    )
    matches = join_group_aggregates(
        interval_members, materialize(sources.where("n > 1")), interval_keys, "n"
    )
    return matches.selectExpr("first.*", "depth AS length", "source")


def _merge_maximal_matches(matches: DataFrame) -> DataFrame:
    """Drop matches contained in others, and merge those that are contiguous in the same source."""
    position_window = Window.partitionBy("doc").orderBy("at", F.desc("length"))
    end = F.col("at") + F.col("length")
    source_offset = F.expr("struct(source.doc, source.at - at)")
    previous_max_end = F.max(end).over(
        position_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    extends_previous = (F.col("at") <= F.col("covered")) & (
        F.lag(source_offset).over(position_window) == source_offset
    )
    return (
        matches.withColumn("covered", previous_max_end)
        .where(end > F.zeroifnull("covered"))
        .withColumn(
            "opening",
            F.when(extends_previous, None).otherwise(F.struct("at", "source")),
        )
        .withColumn("run", F.max("opening").over(position_window))
        .groupBy("doc", "run")
        .agg(F.max(end).alias("end"))
        .select(
            "doc",
            F.col("run.at").alias("start"),
            (F.col("end") - F.col("run.at")).alias("length"),
            doc_id_from_key(F.col("run.source.doc")).alias("source_doc_id"),
            F.col("run.source.at").alias("source_start"),
        )
    )
