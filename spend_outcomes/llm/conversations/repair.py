"""Repair conversations with minimum-cost edits so that user and assistant messages alternate.

To avoid searching a long conversation in a single task, messages are globally sorted and split into
blocks of at most ``rowsPerGroup``. Each block is searched from every possible entry state, and a
second search over those few costs per block selects a consistent sequence of edits.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spend_outcomes.llm.conversations.grammar import (
    ASSISTANT,
    OTHER_ROLE,
    START,
    STATES,
    SYSTEM,
    UNUSABLE,
    USER,
    EditCosts,
    Grammar,
)
from spend_outcomes.operators.joins import join_group_aggregates
from spend_outcomes.settings import get_max_rows_per_group
from spend_outcomes.storage.scratch import materialize

FAULTS = ("blank", "duplicate", "truncated")

_WHITESPACE = " \t\n\v\f\r"
_SENTENCE_ENDS = (".", "!", "?")
_VALID_ROLE_PAIRS = (SYSTEM + USER, USER + ASSISTANT, ASSISTANT + USER)

# Matches one message's edit, plus any insertions that precede it or close its conversation.
_MESSAGE_EDITS_PATTERN = "(?:I.)*[DKR].(?:(?:I.)+$)?"

_BLOCK_TRANSITIONS_TYPE = (
    "array<struct<way: struct<entry: string, exit: string, cost: long>, edits: string>>"
)
_BEST_PATH_TYPE = "struct<choices: array<long>, closing: string, cost: long>"
_DIGESTS_PER_BATCH = 10_000

# Range partitioning samples the sort keys, and full texts would make that sample too large.
_SORT_PREFIX_CHARS = 32


@dataclass(frozen=True)
class RepairResult:
    """Materialized ``messages``, indexed by ``place``, and their ``blocks`` with the best edits."""

    messages: DataFrame
    blocks: DataFrame

    def edits(self) -> DataFrame:
        """Return one row per message and per insertion; ``position`` is a non-contiguous sort key.

        ``edit`` is K, R, D or I. ``role`` and ``text`` hold the repaired values, so the non-deleted
        rows form the repaired conversations. Insertions have a null ``turn`` and ``old_role``.
        """
        return self._edited().drop("conversation")

    def report(self) -> DataFrame:
        """Return one row per conversation with its fault counts, edits and a digest of the result.

        ``gaps`` counts the turns missing between the first and the last, and ``illegal`` counts
        adjacent message pairs with an invalid role sequence. ``audit`` has one letter per edit.
        ``repaired_sha256`` hashes the repaired ``role:text`` lines, joined by newlines. Hashing is
        sequential, so each conversation is streamed through a single task in batches.
        """
        sorted_blocks = F.sort_array(F.collect_list(F.struct("start", "letters")))
        counts = (
            self.blocks.withColumn("letters", F.regexp_replace("edits", "[^DIKR]", ""))
            .groupBy("conversation", "conv_id", "cost")
            .agg(
                (F.max("last_turn") - F.min("first_turn") + 1 - F.sum("n_turns")).alias(
                    "gaps"
                ),
                *(F.sum(name).alias(name) for name in (*FAULTS, "illegal")),
                sorted_blocks["letters"].alias("letters"),
            )
        )
        repaired = self._edited().where("edit != 'D'")
        digests = (
            repaired.selectExpr(
                "conversation", "position", "binary(role || ':' || text) AS line"
            )
            .repartition("conversation")
            .sortWithinPartitions("conversation", "position")
            .mapInArrow(_compute_digests, "conversation long, digest string")
        )
        return counts.join(digests, "conversation", "left").select(
            "conv_id",
            F.zeroifnull("gaps").alias("gaps"),
            *FAULTS,
            "illegal",
            "cost",
            F.array_join("letters", "").alias("audit"),
            F.coalesce("digest", F.lit(sha256().hexdigest())).alias("repaired_sha256"),
        )

    def _edited(self) -> DataFrame:
        edits_per_message = F.regexp_extract_all(
            "edits", F.lit(_MESSAGE_EDITS_PATTERN), 0
        )
        edits_df = self.blocks.select(
            "conversation",
            "start",
            F.posexplode(edits_per_message).alias("offset", "edits"),
        ).selectExpr("conversation", "start + offset AS place", "edits")
        edit, role_initial = (F.substring("step", pos, 1) for pos in (1, 2))
        new_role = F.when(role_initial == USER, "user").otherwise("assistant")
        exploded_edits = F.posexplode(F.regexp_extract_all("edits", F.lit(".."), 0))
        return (
            self.messages.join(edits_df, "place")
            .select("*", exploded_edits.alias("number", "step"))
            .select(
                "conversation",
                "conv_id",
                F.expr("4 * place + number AS position"),
                F.when(edit != "I", F.col("turn")).alias("turn"),
                edit.alias("edit"),
                F.when(edit != "I", F.col("role")).alias("old_role"),
                F.when(edit.isin("K", "D"), F.col("role"))
                .otherwise(new_role)
                .alias("role"),
                F.when(edit != "I", F.col("text")).otherwise("").alias("text"),
            )
        )


def repair_conversations(
    messages: DataFrame, costs: EditCosts = EditCosts()
) -> RepairResult:
    """Find the minimum-cost edits for every conversation in rows of (conv_id, turn, role, text).

    A repaired conversation is either empty or an optional system message followed by user/assistant
    pairs; roles are identified by their initials. Cost ties are broken by the lexicographic order
    of the edits. Each message is assigned the first fault that applies: ``blank`` (only ASCII
    whitespace), ``duplicate`` (same role and text as an earlier message in the conversation) or
    ``truncated`` (not ending in ``.!?``). Blank and duplicate messages are always deleted.

    Messages are ordered by turn (nulls first), then by role, their first 32 characters and the hash
    of their text. Null text counts as blank, a null role must be changed, and a repeated row is a
    duplicate. Rows with a null ID form one conversation. Other columns are ignored, texts are read
    in full, and empty input produces an empty result.
    """
    indexed = materialize(_assign_positions(messages))
    return RepairResult(
        indexed, _with_edits(materialize(_blocks(_detect_faults(indexed))), costs)
    )


def _assign_positions(messages: DataFrame) -> DataFrame:
    """Sort messages globally and assign ``place``; even identical rows may span partitions."""
    sort_keys = [
        "conv_id",
        "turn",
        "role",
        F.substring("text", 1, _SORT_PREFIX_CHARS),
        F.xxhash64("text"),
    ]
    return (
        messages.select("conv_id", F.col("turn").cast("long"), "role", "text")
        .repartitionByRange(*sort_keys, F.spark_partition_id())
        .sortWithinPartitions(*sort_keys, "text")
        .withColumn("place", F.monotonically_increasing_id())
    )


def _detect_faults(messages: DataFrame) -> DataFrame:
    """Reduce each message to its position, turn, role initial and fault."""
    last_char = F.right(F.rtrim("text", F.lit(_WHITESPACE)), F.lit(1))
    role_initial = F.substring("role", 1, 1)
    role = F.when(role_initial.isin(SYSTEM, USER, ASSISTANT), role_initial).otherwise(
        OTHER_ROLE
    )
    dedup_key = F.concat(
        F.to_json(F.struct("conv_id", "role")), F.coalesce("text", F.lit(""))
    )
    features = materialize(
        messages.select(
            "conv_id",
            "place",
            "turn",
            role.alias("role"),
            F.coalesce(last_char, F.lit("")).alias("last"),
            F.unhex(F.sha2(dedup_key, 256)).alias("digest"),
        )
    )
    digest_stats = features.groupBy("digest").agg(
        F.min("place").alias("first"), F.count("*").alias("size")
    )
    fault = (
        F.when(F.col("last") == "", "blank")
        .when(F.col("place") > F.col("first"), "duplicate")
        .when(~F.col("last").isin(*_SENTENCE_ENDS), "truncated")
    )
    duplicates = materialize(digest_stats.where("size > 1"))
    return join_group_aggregates(
        features, duplicates, ["digest"], "size", "left"
    ).withColumn("fault", fault)


def _blocks(messages: DataFrame) -> DataFrame:
    """Encode each block of a conversation as a symbol string and compute its statistics."""
    role, fault = F.col("role"), F.col("fault")
    symbol = F.when(fault.isNull(), role).when(fault == "truncated", F.upper(role))
    members = F.collect_list(
        F.struct("place", role, symbol.otherwise(UNUSABLE).alias("symbol"))
    )
    block_id = F.expr(
        f"place div {get_max_rows_per_group(messages.sparkSession)} AS block"
    )
    roles = F.array_join("members.role", "")
    n_valid_pairs = F.regexp_count(roles, F.lit(f"(?={'|'.join(_VALID_ROLE_PAIRS)})"))
    return (
        messages.groupBy("conv_id", block_id)
        .agg(
            F.sort_array(members).alias("members"),
            F.min("place").alias("start"),
            F.min("turn").alias("first_turn"),
            F.max("turn").alias("last_turn"),
            F.size(F.collect_set("turn")).alias("n_turns"),
            *(F.count_if(fault == name).alias(name) for name in FAULTS),
        )
        .withColumns(
            {
                "symbols": F.array_join("members.symbol", ""),
                "first_role": F.left(roles, F.lit(1)),
                "last_role": F.right(roles, F.lit(1)),
                "illegal": F.size("members") - 1 - n_valid_pairs,
            }
        )
        .drop("members", "block")
    )


def _with_edits(blocks: DataFrame, costs: EditCosts) -> DataFrame:
    """Materialize blocks with their ``edits`` and their conversation's start position and cost."""
    window = Window.partitionBy("conv_id").orderBy("start")
    boundary_roles = F.concat(F.lag("last_role").over(window), "first_role")
    boundaries = blocks.select(
        "start",
        F.min("start").over(window).alias("conversation"),
        (~boundary_roles.isin(*_VALID_ROLE_PAIRS)).cast("int").alias("illegal_seam"),
        (F.lag("last_turn").over(window) == F.col("first_turn"))
        .cast("int")
        .alias("shared_turn"),
    )
    transitions_df = materialize(
        blocks.join(boundaries.hint("merge"), "start")
        .withColumns(
            {
                "illegal": F.col("illegal") + F.zeroifnull("illegal_seam"),
                "n_turns": F.col("n_turns") - F.zeroifnull("shared_turn"),
                "crossings": _compute_block_transitions(costs),
            }
        )
        .drop("symbols", "first_role", "last_role", "illegal_seam", "shared_turn")
    )
    sorted_blocks = F.sort_array(
        F.collect_list(F.struct("start", F.col("crossings.way").alias("ways")))
    )
    choices = (
        transitions_df.groupBy("conversation")
        .agg(sorted_blocks.alias("blocks"))
        .withColumn("route", _find_best_path(costs))
        .select(
            "route.closing",
            "route.cost",
            F.array_max("blocks.start").alias("last_start"),
            F.inline(F.arrays_zip("blocks.start", "route.choices")).alias(
                "start", "choice"
            ),
        )
    )
    edits = F.expr("crossings[choice].edits || IF(start = last_start, closing, '')")
    edited_blocks = transitions_df.join(choices, "start").withColumn("edits", edits)
    return materialize(
        edited_blocks.drop("crossings", "choice", "closing", "last_start")
    )


def _compute_block_transitions(costs: EditCosts) -> Column:
    @F.arrow_udf(_BLOCK_TRANSITIONS_TYPE)
    def search_blocks(blocks: pa.Array, is_first: pa.Array) -> pa.Array:
        grammar = Grammar(costs)

        def get_transitions(symbols: str, is_first_block: bool) -> list[dict]:
            return [
                {
                    "way": {"entry": entry_state, "exit": exit_state, "cost": cost},
                    "edits": edits,
                }
                for entry_state in (START if is_first_block else STATES)
                for edits, exit_state, cost in grammar.crossings(symbols, entry_state)
            ]

        return pa.array(map(get_transitions, blocks.to_pylist(), is_first.to_pylist()))

    return search_blocks("symbols", F.col("start") == F.col("conversation"))


def _find_best_path(costs: EditCosts) -> Column:
    @F.arrow_udf(_BEST_PATH_TYPE)
    def search_conversations(conversations: pa.Array) -> pa.Array:
        grammar = Grammar(costs)
        paths = (
            grammar.route(
                [tuple(transition.values()) for transition in block] for block in blocks
            )
            for blocks in conversations.to_pylist()
        )
        return pa.array(
            [dict(zip(("choices", "closing", "cost"), path)) for path in paths]
        )

    return search_conversations("blocks.ways")


def _compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def hash_lines(lines: Iterator[bytes]) -> str:
        hasher = sha256(next(lines))
        for line in lines:
            hasher.update(b"\n" + line)
        return hasher.hexdigest()

    rows = (
        row
        for batch in batches
        for row in zip(batch["conversation"].to_pylist(), batch["line"].to_pylist())
    )
    digests = (
        {"conversation": conversation, "digest": hash_lines(map(itemgetter(1), group))}
        for conversation, group in groupby(rows, itemgetter(0))
    )
    while chunk := list(islice(digests, _DIGESTS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk)
