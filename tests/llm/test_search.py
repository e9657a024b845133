"""Tests for ranked search and the score upper bounds used to prune documents."""

from itertools import pairwise
from random import Random

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from spend_outcomes.errors import MissingOutputError
from spend_outcomes.llm import queries
from spend_outcomes.llm.search import maxscore
from spend_outcomes.llm.search.index import SearchIndex
from spend_outcomes.llm.search.maxscore import top_k_documents, prefix_upper_bounds
from spend_outcomes.llm.search.postings import Shard, pair_key
from spend_outcomes.operators.counting import create_small_dataframe
from tests.llm import brute_force
from tests.llm.corpus import make_corpus, generate_prose
from tests.support.compare import assert_matches_reference_sql, to_sorted_rows


def generate_zipf_texts(seed, count, max_words):
    rng = Random(seed)
    words = [f"w{n}" for n in range(400)]
    weights = [1 / rank for rank in range(1, 401)]
    sizes = (rng.randint(1, max_words) for _ in range(count))
    return [" ".join(rng.choices(words, weights, k=size)) for size in sizes]


def create_items_df(spark, rows):
    return create_small_dataframe(spark, rows, "item_id long, text string")


def assert_matches_brute_force(result_df, docs, items, k):
    expected = [
        (item_id, rank, *hit)
        for item_id, text in set(items)
        for rank, hit in enumerate(brute_force.rank_documents(docs, text, k), start=1)
    ]
    assert sorted(map(tuple, result_df.collect()), key=repr) == sorted(
        expected, key=repr
    )


def test_pair_bounds_are_valid_tighter_and_prune_more_documents(spark, monkeypatch):
    monkeypatch.setattr(maxscore, "_WINDOW_DOCS", 128)
    texts = generate_zipf_texts(1, 1500, 30)
    index = SearchIndex.build(make_corpus(spark, texts).coalesce(1))
    posting_lists = index.lists.toArrow()
    doc_freqs = zip(
        posting_lists["key"].to_pylist(), posting_lists["n_docs"].to_pylist()
    )
    weights = {
        term: index.scoring.weight(doc_freq) for term, doc_freq in doc_freqs if term
    }
    base_shard, pair_shard = (
        Shard(posting_lists, index.scoring, weights) for _ in range(2)
    )
    n_visited, n_postings = np.zeros(2), 0
    for query in generate_zipf_texts(2, 25, 20):
        terms = sorted(set(query.split()), key=lambda term: (weights[term], term))
        pairs = {
            pair_key(*pair): pair_shard.intersect(*pair) for pair in pairwise(terms)
        }
        pair_shard.pairs |= pairs
        term_postings = [base_shard.terms[term] for term in terms]
        max_scores = np.cumsum(
            [p.impacts_of(np.arange(1500)) for p in term_postings], axis=0
        ).max(axis=1)
        bounds = prefix_upper_bounds(term_postings, list(pairs.values()))[1:]
        assert (max_scores <= bounds).all() and (
            bounds <= np.cumsum([p.maximum for p in term_postings])
        ).all()

        expected = brute_force.rank_documents(list(enumerate(texts)), query, 5)
        for min_score in (0, expected[-1][1]):
            results = [
                top_k_documents(shard, terms, 5, min_score)
                for shard in (base_shard, pair_shard)
            ]
            assert [list(zip(hits.ids, hits.scores)) for hits in results] == [
                expected
            ] * 2
        n_visited += [hits.n_visited for hits in results]
        n_postings += sum(len(p.docs) for p in term_postings)
    assert n_visited[1] < 0.95 * n_visited[0] < 0.5 * n_postings


def test_results_are_independent_of_sharding_block_size_and_workload(spark):
    texts = generate_zipf_texts(3, 400, 12)
    texts[::3] = ["w1 w7 w30"] * len(texts[::3])
    docs = list(enumerate(texts))[::-1]
    items = list(enumerate(generate_zipf_texts(4, 20, 8)))
    index = SearchIndex.build(
        make_corpus(spark, texts[::-1], range(399, -1, -1)), shard_bytes=300
    )
    assert index.lists.select("shard").distinct().count() > 20
    tuned_index = index.with_pairs(create_items_df(spark, items[:10]), block_bytes=100)
    assert_matches_brute_force(
        tuned_index.search(create_items_df(spark, items), 3, block_bytes=200),
        docs,
        items,
        3,
    )


def test_saved_index_preserves_pairs_and_parameters_and_is_not_overwritten(
    spark, tmp_path
):
    path = str(tmp_path / "index")
    items_df = create_items_df(spark, enumerate(generate_zipf_texts(6, 10, 8)))
    with pytest.raises(MissingOutputError):
        SearchIndex.open(spark, path)
    index = SearchIndex.build(
        make_corpus(spark, generate_zipf_texts(5, 200, 12)), b_percent=40
    ).with_pairs(items_df)
    index.save(path)
    other_index = SearchIndex.build(make_corpus(spark, ["other"]))
    with pytest.raises(AnalysisException, match="already exists"):
        other_index.save(path)
    loaded_index = SearchIndex.open(spark, path)
    assert (
        loaded_index.scoring == index.scoring
        and loaded_index.pairs.count() == index.pairs.count() > 0
    )
    assert sorted(loaded_index.search(items_df).collect()) == sorted(
        index.search(items_df).collect()
    )
    with pytest.raises(ValueError, match="same scoring parameters"):
        SearchIndex.combine([loaded_index, other_index])


def test_combined_indexes_match_full_corpus_ranking(spark, tmp_path):
    docs = list(
        enumerate(generate_zipf_texts(7, 60, 4) + generate_zipf_texts(8, 200, 40))
    )
    items = list(enumerate(generate_zipf_texts(9, 15, 8)))
    items_df = create_items_df(spark, items)
    short_docs_index, empty_index, long_docs_index = (
        SearchIndex.build(
            create_small_dataframe(spark, rows, "doc_id long, text string")
        )
        for rows in (docs[:60], [], docs[60:])
    )
    empty_index.save(str(tmp_path))
    partial_index = SearchIndex.combine(
        [short_docs_index.with_pairs(items_df), SearchIndex.open(spark, str(tmp_path))]
    )
    full_index = SearchIndex.combine([partial_index, long_docs_index])
    for index in (full_index, full_index.with_pairs(items_df)):
        assert_matches_brute_force(index.search(items_df, 3), docs, items, 3)


def test_edge_case_rows_match_brute_force(spark):
    docs = [
        *enumerate(
            [
                None,
                "",
                "?!",
                "É é_K\0k",
                "É",
                "a\xa0b 😀",
                generate_prose(1, 100_000) + " k",
            ]
        ),
        *[
            (7, "twice k"),
            (7, "twice k"),
            (7, "tied k"),
            (None, "twice k"),
            (-1, "twice k"),
        ],
    ]
    items = [
        *enumerate(
            [
                None,
                "",
                "...",
                "unknown",
                "É",
                "é",
                "K k twice",
                "a b",
                "😀",
                generate_prose(2, 9000),
            ]
        ),
        *[(6, "K k twice"), (6, "tied"), (None, "k")],
    ]
    conflicting_columns = dict.fromkeys(
        ("id", "key", "query", "terms", "score", "rank"), F.lit("mine")
    )
    docs_df = create_small_dataframe(
        spark, docs, "doc_id long, text string"
    ).withColumns(conflicting_columns)
    items_df = create_items_df(spark, items).withColumns(conflicting_columns)
    assert_matches_brute_force(
        SearchIndex.build(docs_df).with_pairs(items_df).search(items_df),
        docs,
        items,
        10,
    )


def test_handles_document_count_exceeding_shard_id_range(spark):
    docs_df = spark.range(150_000, numPartitions=1).selectExpr(
        "id AS doc_id", "IF(id % 30000 = 29999, 'all rare', 'all') AS text"
    )
    result_df = SearchIndex.build(docs_df).search(
        create_items_df(spark, [(0, "rare all"), (1, "all")])
    )
    assert to_sorted_rows(result_df, "item_id", "doc_id") == [
        (0, n) for n in range(29_999, 150_000, 30_000)
    ]


def test_empty_corpus_or_query_set_returns_empty_result(spark):
    items_df = create_items_df(spark, [(0, "a b")])
    index = SearchIndex.build(make_corpus(spark, [])).with_pairs(items_df)
    for result_df in (index.search(items_df), index.search(items_df.limit(0))):
        assert result_df.isEmpty() and result_df.columns == [
            "item_id",
            "rank",
            "doc_id",
            "score",
        ]


def test_sample_corpus_matches_reference_sql(spark, sample_dir):
    assert_matches_reference_sql(
        queries.ranked_search(spark, sample_dir), "ranked_search", sample_dir
    )
