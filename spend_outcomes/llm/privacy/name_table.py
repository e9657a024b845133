"""Confirm candidate names using corpus-wide statistics, and find them in every document.

"Dr. Quarl" in one document identifies a bare "Quarl" in another, as well as the "Zebulon" in
"Zebulon Quarl". A word that often appears in lowercase in the corpus is an ordinary word, and
counts as a name only in documents where the evidence is certain.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spend_outcomes.llm.common.arrays import (
    to_code_points,
    apply_text_udf,
    sanitize_text,
    iter_slices,
)
from spend_outcomes.llm.common.documents import KEY_TYPE, document_key
from spend_outcomes.llm.common.hashing import substring_hashes, find_word_spans
from spend_outcomes.llm.common.sieve import build_membership_filter
from spend_outcomes.llm.privacy.names import HAN_FAMILY_NAMES
from spend_outcomes.llm.privacy.people import CERTAIN, LIKELY
from spend_outcomes.operators.joins import join_group_aggregates
from spend_outcomes.storage.scratch import materialize

# A word is ordinary unless its ratio of capitalized to lowercase occurrences exceeds this.
CAPITALS_PER_PLAIN_USE = 2

_OCCURRENCES_SCHEMA = (
    f"doc {KEY_TYPE}, start long, length long, value string, n_plain long"
)
_SPACE = ord(" ")


def confirm_names(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the ``candidates`` confirmed as names, plus their other occurrences in ``docs``.

    Those occurrences are flagged with ``is_echo`` and may duplicate or overlap other mentions.
    """
    occurrences = materialize(_find_occurrences(docs, candidates))
    capitalized = occurrences.where("n_plain = 0")
    is_ordinary = CAPITALS_PER_PLAIN_USE * F.sum("n_plain") >= F.count_if(
        F.col("n_plain") == 0
    )
    word_stats = materialize(
        occurrences.groupBy("value").agg(
            F.count("*").alias("n_uses"), is_ordinary.alias("is_ordinary")
        )
    )
    run_window = Window.partitionBy("doc", "run")
    plausible = materialize(
        join_group_aggregates(candidates, word_stats, ["value"], "n_uses", "left")
        .fillna({"is_ordinary": False})
        .withColumn("ends_ordinary", F.max_by("is_ordinary", "start").over(run_window))
        .where(f"evidence = {CERTAIN} OR NOT (is_ordinary OR ends_ordinary)")
    )
    seed_names = _build_name_table(plausible.where(F.col("evidence") >= LIKELY))
    confirmed = materialize(
        join_group_aggregates(plausible, seed_names, ["value"], "size", "left")
        .withColumn("is_known", F.count("usual_kind").over(run_window) > 0)
        .where(f"evidence >= {LIKELY} OR is_known")
    )
    propagated = join_group_aggregates(
        capitalized, _build_name_table(confirmed), ["value"], "size"
    )
    mention_columns = ["doc", "start", "length", "value"]
    return confirmed.selectExpr(
        *mention_columns, "kind", "gender", "false AS is_echo"
    ).union(propagated.selectExpr(*mention_columns, "usual_kind", "NULL", "true"))


def _build_name_table(candidates: DataFrame) -> DataFrame:
    """Materialize each name with its most frequent kind, excluding ordinary words."""
    return materialize(
        candidates.where("NOT is_ordinary")
        .groupBy("value")
        .agg(
            F.mode("kind", deterministic=True).alias("usual_kind"),
            F.max("n_uses").alias("size"),
        )
    )


def _find_occurrences(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """List capitalized occurrences of the candidate words and count the lowercase ones.

    The membership filter is approximate, so the result may include false positives.
    """

    def hash_values(values: pa.Array) -> pa.Array:
        code_points, offsets = to_code_points(values)
        return pa.array(
            substring_hashes(code_points, offsets[:-1], offsets[1:]).view(np.int64)
        )

    might_be_candidate = build_membership_filter(
        candidates.selectExpr("value AS text"), apply_text_udf(hash_values, "long")
    )

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                _find_occurrences_in_batch(batch[rows], might_be_candidate)
                for rows in iter_slices(batch["text"])
            )

    texts = docs.select(document_key().alias("doc"), sanitize_text().alias("text"))
    return texts.mapInArrow(scan_batches, _OCCURRENCES_SCHEMA)


def _find_occurrences_in_batch(
    batch: pa.RecordBatch, might_be_candidate: Callable
) -> pa.RecordBatch:
    case_folded, starts, stops, _ = find_word_spans(batch["text"])
    code_points, offsets = to_code_points(
        pc.binary_join_element_wise(batch["text"], "", " ")
    )
    is_capitalized = code_points[starts] != case_folded[starts]
    # Han names have no word boundaries, so try each family name plus one or two more characters.
    han_starts = np.flatnonzero(code_points >= ord(min(HAN_FAMILY_NAMES)))
    han_starts = han_starts[
        np.isin(code_points[han_starts], list(map(ord, HAN_FAMILY_NAMES)))
        & (han_starts + 3 <= len(code_points))
    ]
    starts, stops = np.hstack([starts, han_starts, han_starts]), np.hstack(
        [stops, han_starts + 2, han_starts + 3]
    )
    is_capitalized = np.pad(
        is_capitalized, (0, 2 * len(han_starts)), constant_values=True
    )

    hashes = substring_hashes(case_folded, starts, stops)
    is_hit = might_be_candidate(hashes)
    capitalized_idx = np.flatnonzero(is_hit & is_capitalized)
    lowercase_idx = np.flatnonzero(is_hit & ~is_capitalized)
    # Skip lowercase matches inside addresses and file names, where even names are lowercased.
    min_trailing_code_points = np.minimum(
        code_points[stops[lowercase_idx]],
        code_points.take(stops[lowercase_idx] + 1, mode="clip"),
    )
    lowercase_idx = lowercase_idx[
        (code_points[starts[lowercase_idx] - 1] <= _SPACE)
        & (min_trailing_code_points <= _SPACE)
    ]
    _, first_idx, lowercase_counts = np.unique(
        hashes[lowercase_idx], return_index=True, return_counts=True
    )

    output_idx = np.append(capitalized_idx, lowercase_idx[first_idx])
    starts, stops = starts[output_idx], stops[output_idx]
    row_idx = offsets.searchsorted(starts, "right") - 1
    joined_text = code_points.tobytes().decode("utf-32-le")
    surface_forms = pa.array(
        [joined_text[start:stop] for start, stop in zip(starts, stops)], pa.string()
    )
    occurrences = {
        "doc": batch["doc"].take(row_idx),
        "start": starts - offsets[row_idx],
        "length": stops - starts,
        "value": pa.array(
            [word.lower() for word in surface_forms.to_pylist()], pa.string()
        ),
        "n_plain": np.pad(lowercase_counts, (len(capitalized_idx), 0))
        * np.asarray(pc.utf8_is_lower(surface_forms)),
    }
    return pa.record_batch(occurrences)
