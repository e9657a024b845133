"""Tests for exact deduplication across snapshots and its binary fuse prefilters."""

import re
from hashlib import sha256
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from spend_outcomes.errors import MissingOutputError
from spend_outcomes.llm import queries
from spend_outcomes.llm.dedup import exact
from spend_outcomes.llm.dedup.binary_fuse import FuseFilter
from spend_outcomes.llm.dedup.exact import (
    Snapshot,
    split_by_id_range,
    find_exact_duplicates,
    find_first_occurrences,
)
from tests.llm.corpus import make_corpus, generate_prose
from tests.support.compare import assert_matches_reference_sql, to_sorted_rows
from tests.support.sessions import NO_BROADCAST_CONF, SMALL_GROUPS_CONF, configured


def assert_matches_brute_force(result, ids, texts):
    contents = [re.sub(r"[\x20\x09-\x0D]", "", text or "") for text in texts]
    expected = []
    for doc_id, text, content in zip(ids, texts, contents):
        group = [row[:2] for row in zip(ids, texts, contents) if row[2] == content]
        canonical = min(
            group, key=lambda row: (-len(row[1] or ""), row[0] is None, row[0])
        )
        digest = sha256(content.encode()).hexdigest()
        expected.append(
            (doc_id, canonical[0], len(group), canonical == (doc_id, text), digest)
        )
    assert sorted(map(tuple, result.collect()), key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("n_keys", [0, 1, 2, 3, 17, 1000, 11_500, 300_000])
def test_fuse_filter_has_no_false_negatives_and_few_false_positives(n_keys):
    keys = np.arange(-n_keys, 1_000_000) * 211
    fuse_filter = FuseFilter.of(np.tile(keys[:n_keys], 2))
    hits = fuse_filter.may_hold(keys)
    assert hits[:n_keys].all() and hits[n_keys:].sum() < 40
    assert n_keys < 100_000 or len(fuse_filter.slots) < 1.2 * n_keys


def test_edge_cases_match_brute_force(spark):
    long_text = generate_prose(1, 100_000)
    rows = [
        *enumerate(
            [
                None,
                "",
                " \t\n\v\f\r",
                "a b",
                "ab",
                "a\xa0b",
                "A b",
                "😀 ",
                " 😀",
                long_text,
            ]
        ),
        *[
            (10, long_text + " "),
            (11, long_text + "."),
            (12, "twice"),
            (12, "twice"),
            (12, "tied id"),
        ],
        *[(None, "a\nb"), (None, "no id"), (-5, "a\x1cb")],
    ]
    ids, texts = zip(*rows)
    colliding_cols = dict.fromkeys(
        ("doc", "digest", "content", "origin", "kept"), F.lit("mine")
    )
    docs = make_corpus(spark, texts, ids).withColumns(colliding_cols)
    assert_matches_brute_force(
        find_exact_duplicates(split_by_id_range(docs, 2)), ids, texts
    )


def test_byte_comparison_resolves_hash_collisions_with_hot_key(spark, monkeypatch):
    monkeypatch.setattr(exact, "_digest", lambda: F.xxhash64("content") % 8)
    monkeypatch.setattr(exact, "DIGESTS_PER_FILTER", 4)
    rng = Random(3)
    texts = [f"{max(rng.randrange(-50, 100), 0)}{' ' * (n % 3)}" for n in range(300)]
    docs = make_corpus(spark, texts)
    conditions = ["doc_id < 10", "false", "doc_id >= 10"]
    with configured(spark, SMALL_GROUPS_CONF | NO_BROADCAST_CONF):
        assert_matches_brute_force(
            find_exact_duplicates(list(map(docs.where, conditions))), range(300), texts
        )


def test_reopened_snapshot_prefilters_batch_without_shuffling_text(
    spark, tmp_path, monkeypatch
):
    path = str(tmp_path / "it's a snapshot")
    with pytest.raises(MissingOutputError):
        Snapshot.open(spark, path)
    Snapshot.create(make_corpus(spark, [f"text {n}" for n in range(200)]), path)
    docs = make_corpus(spark, [f"text  {n}" for n in range(197, 400)])
    stored_snapshot = Snapshot.open(spark, path)
    batch_snapshot = Snapshot.create(docs)
    assert stored_snapshot.screen(
        batch_snapshot
    ).count() == 3 and not spark.catalog.listTables(pattern="buckets*")

    plans = []
    original_materialize = exact.materialize

    def capture_plan_and_materialize(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_materialize(df)

    monkeypatch.setattr(exact, "materialize", capture_plan_and_materialize)
    with configured(spark, NO_BROADCAST_CONF):
        result = find_first_occurrences(docs, batch_snapshot, [stored_snapshot])
    assert to_sorted_rows(result, "doc.id", "origin") == [
        (n, int(n > 2)) for n in range(203)
    ]
    (comparison_plan,) = (plan for plan in plans if "AS is_equal" in plan)
    assert (
        comparison_plan.count("Exchange"),
        comparison_plan.count("Bucketed: true"),
    ) == (1, 2)


def test_incremental_dedup_keeps_only_canonical_rows_of_new_texts(spark):
    long_text = generate_prose(2, 100_000)
    batches = [
        {0: "a b", 1: "a  b", 2: "a\t\tb", 3: None, 4: "", 5: long_text},
        {},
        {
            6: "a    b",
            7: " ",
            8: long_text + " ",
            9: long_text + ".",
            10: "new",
            None: "new",
        },
    ]
    colliding_cols = dict.fromkeys(("doc", "keeper", "origin"), F.lit("mine"))
    snapshots, added = [], []
    for batch in batches:
        docs = make_corpus(spark, list(batch.values()), list(batch)).withColumns(
            colliding_cols
        )
        batch_snapshot = Snapshot.create(docs)
        new_docs = exact.deduplicate_batch(docs, batch_snapshot, snapshots)
        assert new_docs.columns == docs.columns
        added.append(to_sorted_rows(new_docs, "doc_id", "text"))
        snapshots.append(batch_snapshot)
    assert added == [
        [(1, "a  b"), (3, None), (5, long_text)],
        [],
        [(9, long_text + "."), (10, "new")],
    ]


def test_empty_corpus_returns_empty_result(spark):
    result = find_exact_duplicates(split_by_id_range(make_corpus(spark, []), 3))
    assert result.isEmpty() and result.columns[:3] == [
        "doc_id",
        "keep_id",
        "group_size",
    ]


def test_sample_corpus_matches_reference_sql(spark, sample_dir):
    assert_matches_reference_sql(
        queries.exact_dedup(spark, sample_dir), "exact_dedup", sample_dir
    )
