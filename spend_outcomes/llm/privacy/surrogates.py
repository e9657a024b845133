"""Pseudonymize personal data across a corpus with keyed, collision-free surrogates."""

from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spend_outcomes.errors import ConfigurationError
from spend_outcomes.llm.common.arrays import apply_text_udf, sanitize_text
from spend_outcomes.llm.common.documents import document_key, join_document_results
from spend_outcomes.llm.common.sieve import might_contain_document
from spend_outcomes.llm.privacy.detection import MENTIONS_TYPE, find_mentions
from spend_outcomes.llm.privacy.formats import format_surrogate, surrogate
from spend_outcomes.llm.privacy.name_table import confirm_names
from spend_outcomes.llm.privacy.names import GIVEN_NAMES
from spend_outcomes.llm.privacy.people import LIKELY, NAME_KINDS, GivenNames
from spend_outcomes.operators.counting import union_all
from spend_outcomes.operators.joins import join_group_aggregates
from spend_outcomes.storage.scratch import materialize, materialize_with_metric

MAX_ATTEMPTS = 48

_ENTITY_KEYS = ["kind", "value"]
_REPLACED_SCHEMA = "array<struct<start: long, length: long, kind: string>>"
_SCANNED_BYTES = 8 << 20


def replace_personal_data(
    docs: DataFrame, key: bytes | None = None, given_names: GivenNames = GIVEN_NAMES
) -> DataFrame:
    """Rewrite ``text`` with surrogates, and list their (start, length, kind) in ``replaced``.

    Names, street, e-mail and IP addresses, phone, card, bank and social security numbers and
    credentials are replaced with values of the same kind, gender, script and format. An entity maps
    to the same surrogate across all documents and spellings. Surrogates never collide with each
    other or with an original value. A name detected in any document is replaced in all of them,
    unless it is also an ordinary word in the corpus.

    Surrogates are deterministic for a given ``key``. If omitted, the key is derived from all
    original values, which is only secure as long as the full set of values cannot be guessed.

    Null texts, empty texts and texts without mentions are unchanged. Duplicate rows and rows with
    null ids are rewritten as usual, other columns pass through, and empty input gives empty output.
    """
    mentions = materialize(_find_mentions(docs, given_names))
    entities = materialize(
        mentions.groupBy(_ENTITY_KEYS).agg(
            F.count("*").alias("count"),
            F.mode("gender", deterministic=True).alias("gender"),
        )
    )
    assignments = assign_surrogates(
        entities, key or _derive_key_from_values(entities), given_names
    )
    edit = F.struct("start", "length", "kind", "surrogate")
    edits = materialize(
        join_group_aggregates(mentions, assignments, _ENTITY_KEYS, "count")
        .groupBy("doc")
        .agg(F.sort_array(F.collect_list(edit)).alias("edits"))
    )

    def build_output_columns(doc_edits: Column) -> dict[str, Column]:
        rewrite_udf = F.arrow_udf(
            _apply_edits, f"struct<text: string, replaced: {_REPLACED_SCHEMA}>"
        )
        result = rewrite_udf(
            F.when(doc_edits.isNotNull(), sanitize_text()), doc_edits["edits"]
        )
        replaced = F.coalesce(result["replaced"], F.array())
        return {"text": F.coalesce(result["text"], "text"), "replaced": replaced}

    might_have_edits = might_contain_document(edits)
    unchanged_docs = docs.where(~might_have_edits).withColumn(
        "replaced", F.array().cast(_REPLACED_SCHEMA)
    )
    return unchanged_docs.union(
        join_document_results(docs.where(might_have_edits), edits, build_output_columns)
    )


def assign_surrogates(
    entities: DataFrame, key: bytes, given_names: GivenNames = GIVEN_NAMES
) -> DataFrame:
    """Add a ``surrogate`` to each distinct (kind, value) in a materialized DataFrame.

    The ``gender`` column is optional. Each attempt generates the next keyed candidate for every
    pending entity. A candidate is rejected if it is an original value, is already assigned, or was
    also generated for an entity that sorts earlier. All name kinds share one surrogate pool.
    """
    if "gender" not in entities.columns:
        entities = entities.withColumn("gender", F.lit(None).cast("string"))
    pool = F.when(F.col("kind").isin(*NAME_KINDS), "name").otherwise(F.col("kind"))
    assigned = []
    pending = entities.withColumn("pool", pool)
    join_keys = ["pool", "surrogate"]
    reserved = [pending.selectExpr("pool", "value AS surrogate")]
    entity = F.struct(_ENTITY_KEYS)
    for attempt in range(MAX_ATTEMPTS):
        candidates = materialize(
            pending.withColumn(
                "surrogate", _propose_surrogate(key, attempt, given_names)
            )
        )
        winners = (
            union_all(
                [*reserved, candidates.select(*join_keys, entity.alias("entity"))]
            )
            .groupBy(join_keys)
            .agg(
                F.when(F.every(F.col("entity").isNotNull()), F.min("entity")).alias(
                    "winner"
                )
            )
        )
        results, all_assigned = materialize_with_metric(
            candidates.join(winners, join_keys).withColumn(
                "won", entity.eqNullSafe(F.col("winner"))
            ),
            F.every("won"),
        )
        assigned.append(results.where("won").drop("winner", "won"))
        if all_assigned is not False:
            return union_all(assigned).drop("pool")
        reserved.append(assigned[-1].select(join_keys))
        pending = results.where("NOT won").select(pending.columns)
    raise ConfigurationError(
        f"some entities have no free surrogate after {MAX_ATTEMPTS} attempts"
    )


def _find_mentions(docs: DataFrame, given_names: GivenNames) -> DataFrame:
    """Run detection once per text, confirm names corpus-wide, and return non-overlapping mentions."""
    mentions_column = apply_text_udf(
        partial(find_mentions, given_names=given_names), MENTIONS_TYPE, _SCANNED_BYTES
    )
    is_name = F.col("kind").isin(*NAME_KINDS)
    exploded = docs.select(document_key().alias("doc"), "text").select(
        "doc", F.inline(mentions_column)
    )
    is_likely_name = is_name & (F.col("evidence") >= LIKELY)
    candidates, has_names = materialize_with_metric(exploded, F.bool_or(is_likely_name))
    mentions = (
        candidates.where(~is_name)
        .drop("evidence", "run")
        .withColumn("is_echo", F.lit(False))
    )
    if has_names:
        mentions = mentions.unionByName(confirm_names(docs, candidates.where(is_name)))
    doc_window = Window.partitionBy("doc").orderBy("start", "is_echo", F.desc("length"))
    max_previous_end = F.expr("max(start + length)").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        mentions.withColumn("taken", max_previous_end)
        .where("start >= zeroifnull(taken)")
        .drop("taken")
    )


def _derive_key_from_values(entities: DataFrame) -> bytes:
    digest = F.sha2(F.concat_ws(":", *_ENTITY_KEYS), 256)
    key_parts = (
        F.bit_xor(F.xxhash64(digest.substr(1 + 16 * part, 16))) for part in range(4)
    )
    return repr(tuple(entities.agg(*key_parts).first())).encode()


def _propose_surrogate(key: bytes, attempt: int, given_names: GivenNames) -> Column:
    @F.arrow_udf("string")
    def generate_candidates(
        kinds: pa.Array, values: pa.Array, genders: pa.Array
    ) -> pa.Array:
        rows = zip(kinds.to_pylist(), values.to_pylist(), genders.to_pylist())
        return pa.array(
            [
                surrogate(key, *entity, attempt, given_names, gender)
                for *entity, gender in rows
            ]
        )

    return generate_candidates(*_ENTITY_KEYS, "gender")


def _apply_edits(texts: pa.Array, edits: pa.Array) -> pa.Array:
    rows = zip(texts.to_pylist(), edits.to_pylist())
    return pa.array(
        [doc_edits and _edited(text, doc_edits) for text, doc_edits in rows]
    )


def _edited(text: str, edits: list[dict]) -> dict:
    parts = []
    replaced = []
    cursor = 0
    length_delta = 0
    for start, length, kind, replacement in map(dict.values, edits):
        formatted = format_surrogate(kind, text[start : start + length], replacement)
        parts += text[cursor:start], formatted
        replaced.append(
            {"start": start + length_delta, "length": len(formatted), "kind": kind}
        )
        cursor = start + length
        length_delta = length_delta + len(formatted) - length
    return {"text": "".join(parts) + text[cursor:], "replaced": replaced}
