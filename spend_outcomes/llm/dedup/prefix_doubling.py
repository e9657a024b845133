"""Build suffix and longest common prefix (LCP) arrays by prefix doubling, using only DataFrames.

A suffix is represented by its ``levels``: entry k holds the ``rank`` of its first 2**k symbols
among all prefixes of that width, with their ``length`` and total ``weight``. Each level refines the
previous one, so sorting by ``levels`` sorts the suffixes (Manber and Myers, 1993).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spend_outcomes.operators.counting import union_all
from spend_outcomes.operators.joins import join_group_aggregates
from spend_outcomes.operators.ordering import (
    with_ordered_id,
    with_cumulative_aggregates,
)
from spend_outcomes.storage.scratch import materialize_with_metric

_END_SENTINEL = -1


def rank_suffixes(symbols: DataFrame) -> DataFrame:
    """Return (doc, at, levels) for every row of ``symbols``, which has (doc, at, rank, weight).

    A sequence is a run of consecutive positions ``at`` in one ``doc``. It stops iterating once the
    prefix width covers it, so one long sequence does not force extra passes over all the others.
    """
    position_window = Window.partitionBy("doc").orderBy("at")
    sequence_window = Window.partitionBy("doc", "sequence")
    suffixes = symbols.withColumn(
        "sequence", F.col("at") - F.row_number().over(position_window)
    ).select(
        "doc",
        "at",
        F.count("*").over(sequence_window).alias("span"),
        (F.max("at").over(sequence_window) - F.col("at") + 1).alias("remaining"),
        F.array(_make_level(F.col("rank"), F.lit(1), F.col("weight"))).alias("levels"),
    )
    completed, width = [], 1
    while True:
        prefix_pairs, max_span = materialize_with_metric(
            _pair_adjacent_prefixes(suffixes, width), F.max("span")
        )
        completed.append(prefix_pairs.where(F.col("span") <= width))
        if width >= (max_span or 0):
            break
        suffixes = _rank_prefix_pairs(prefix_pairs.where(F.col("span") > width))
        width *= 2
    # Equal suffixes must have equal levels, however many iterations their sequences required.
    truncated_levels = (
        "slice(levels, 1, int(array_position(levels.length, remaining))) AS levels"
    )
    return union_all(completed).selectExpr("doc", "at", truncated_levels)


def suffix_key() -> Column:
    """Return a key that identifies a suffix's content, derived from its last level."""
    return F.struct(
        F.size("levels").alias("depth"), _last_level()["rank"].alias("rank")
    ).alias("name")


def build_suffix_array(suffixes: DataFrame) -> DataFrame:
    """Sort the distinct suffixes, and compute the LCP of each with its predecessor.

    Each row has the suffix key (``name``), sort position (``place``), ``length``, ``weight``,
    occurrence count (``copies``) and ``first`` occurrence as (doc, at). ``common_length`` and
    ``common_weight`` are the length and weight of the LCP.
    """
    distinct_suffixes = suffixes.groupBy("levels").agg(
        F.min(F.struct("doc", "at")).alias("first"), F.count("*").alias("copies")
    )
    suffixes_with_previous = with_cumulative_aggregates(
        with_ordered_id(distinct_suffixes, [F.col("levels")[0]["rank"], "levels"]),
        {"previous": (F.max, F.struct("place", "first", "levels"))},
        inclusive=False,
    )
    pairs = suffixes_with_previous.select(
        suffix_key(),
        "place",
        "first",
        "copies",
        _last_level()["length"].alias("length"),
        _last_level()["weight"].alias("weight"),
        F.col("previous.first").alias("previous_first"),
        F.lit(0).alias("common_length"),
        F.lit(0).cast("long").alias("common_weight"),
        F.col("levels").alias("rest"),
        F.col("previous.levels").alias("previous_rest"),
    )
    completed = []
    while True:
        pairs, has_active_pairs = materialize_with_metric(
            _extend_matches(pairs), F.max("is_open")
        )
        completed.append(pairs.where("NOT is_open"))
        if not has_active_pairs:
            return union_all(completed).drop("is_open", "previous_first")
        pairs = pairs.where("is_open")
        for col_prefix in ("", "previous_"):
            remainders = suffixes.select(
                "doc", "at", F.col("levels").alias(f"{col_prefix}rest")
            )
            join_condition = f"doc = {col_prefix}first.doc AND at = {col_prefix}first.at + common_length"
            pairs = pairs.join(remainders, F.expr(join_condition)).drop("doc", "at")


def _make_level(rank: Column, length: Column, weight: Column) -> Column:
    return F.struct(
        rank.alias("rank"), length.alias("length"), weight.cast("long").alias("weight")
    )


def _last_level(levels_col: str = "levels") -> Column:
    return F.element_at(levels_col, -1)


def _pair_adjacent_prefixes(suffixes: DataFrame, width: int) -> DataFrame:
    """Add ``tail``: the prefix ``width`` positions later in the sequence, or the end sentinel."""
    next_prefix = F.lead(_last_level(), width).over(
        Window.partitionBy("doc").orderBy("at")
    )
    sentinel = _make_level(F.lit(_END_SENTINEL).cast("long"), F.lit(0), F.lit(0))
    return suffixes.withColumn(
        "tail", F.when(F.col("remaining") > width, next_prefix).otherwise(sentinel)
    )


def _rank_prefix_pairs(prefix_pairs: DataFrame) -> DataFrame:
    """Rank the distinct (head, tail) pairs, and append each suffix's pair rank as a new level."""
    rank_cols = {"head_rank": _last_level()["rank"], "tail_rank": F.col("tail.rank")}
    prefix_pairs = prefix_pairs.withColumns(rank_cols)
    ranks = with_ordered_id(
        prefix_pairs.groupBy(*rank_cols).count(), list(rank_cols), "rank"
    )
    sums = (
        _last_level()[field] + F.col("tail")[field] for field in ("length", "weight")
    )
    return join_group_aggregates(prefix_pairs, ranks, list(rank_cols), "count").select(
        "doc",
        "at",
        "span",
        "remaining",
        F.concat("levels", F.array(_make_level(F.col("rank"), *sums))).alias("levels"),
    )


def _extend_matches(pairs: DataFrame) -> DataFrame:
    """Extend each match by the widest level shared by the two unmatched remainders.

    Each call resolves one set bit of the LCP length, starting from the most significant.
    """
    matching_levels = F.zip_with(
        "rest",
        "previous_rest",
        lambda current, previous: F.when(current == previous, current),
    )
    step_length = F.col("step.length")
    min_remaining = F.least(
        _last_level("rest")["length"], _last_level("previous_rest")["length"]
    )
    return (
        pairs.withColumn(
            "step", F.try_element_at(F.array_compact(matching_levels), F.lit(-1))
        )
        .withColumns(
            {
                "common_length": F.col("common_length") + F.zeroifnull(step_length),
                "common_weight": F.col("common_weight") + F.zeroifnull("step.weight"),
                "is_open": F.coalesce(
                    (step_length > 1) & (step_length < min_remaining), F.lit(False)
                ),
            }
        )
        .drop("step", "rest", "previous_rest")
    )
