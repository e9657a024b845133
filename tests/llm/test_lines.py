"""Tests for repeated-line deduplication and the underlying suffix array."""

from itertools import pairwise
from os.path import commonprefix
from random import Random

import pytest

from spend_outcomes.llm import queries
from spend_outcomes.llm.dedup.lines import MIN_CHARS, delete_repeated_lines
from spend_outcomes.llm.dedup.prefix_doubling import rank_suffixes, build_suffix_array
from spend_outcomes.operators.counting import create_small_dataframe
from tests.llm import brute_force
from tests.llm.corpus import make_corpus, collect_sorted
from tests.support.sessions import NO_BROADCAST_CONF, SMALL_GROUPS_CONF, configured


def test_suffix_array_is_sorted_with_correct_lcp_values(spark):
    rng = Random(1)
    sequences = [tuple(rng.choices([0, 1], k=rng.randint(1, 14))) for _ in range(12)]
    sequences += [(1,) * 16, (0, 1) * 4]
    symbols = [
        (doc, pos, s, s + 1)
        for doc, seq in enumerate(sequences)
        for pos, s in enumerate(seq)
    ]
    symbols_df = create_small_dataframe(
        spark, symbols, "doc long, at int, rank long, weight int"
    )
    rows = build_suffix_array(rank_suffixes(symbols_df)).orderBy("place").collect()
    suffixes = sorted({seq[pos:] for seq in sequences for pos in range(len(seq))})
    assert [sequences[row.first.doc][row.first.at :] for row in rows] == suffixes
    common_prefixes = [(), *map(commonprefix, pairwise(suffixes))]
    expected = [(len(prefix), len(prefix) + sum(prefix)) for prefix in common_prefixes]
    assert [(row.common_length, row.common_weight) for row in rows] == expected


def test_removes_duplicate_runs_with_adjacent_short_lines_and_records_source(spark):
    notice = "All rights reserved by nobody."
    texts = [
        f"Title\n{notice}\nEnd",
        f"Title\nOther\n{notice}\nEnd\nMore",
        notice,
        "Title\nEnd",
        "",
    ]
    rows = collect_sorted(delete_repeated_lines(make_corpus(spark, texts)))
    assert [row.text for row in rows] == [
        texts[0],
        "Title\nOther\nMore",
        "",
        "Title\nEnd",
        "",
    ]
    assert [row.removed_runs for row in rows[1:3]] == [[(2, 2, 0, 1)], [(0, 1, 0, 1)]]
    assert [(row.n_lines, row.n_removed_lines) for row in rows[:3]] == [
        (3, 0),
        (5, 2),
        (1, 1),
    ]


def test_overlapping_runs_match_brute_force_with_split_groups_and_salted_joins(spark):
    rng = Random(2)
    lines = ["", " ", "a", "bb", "cccc", "é\r", "a long line"]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(0, 8))) for _ in range(150)]
    texts += [
        "a\n" * 7,
        *["bb\na\ncccc"] * 60,
        *(f"bb\ncccc\n{n}\nbb\na" for n in range(30)),
    ]
    with configured(spark, SMALL_GROUPS_CONF | NO_BROADCAST_CONF):
        rows = collect_sorted(
            delete_repeated_lines(make_corpus(spark, texts), min_chars=5, min_lines=2)
        )
    assert [row.text for row in rows] == brute_force.remove_repeated_lines(texts, 5, 2)
    for row in rows:
        for start, length, source_id, source_start in row.removed_runs:
            source_lines = texts[source_id].split("\n")[source_start:][:length]
            assert texts[row.doc_id].split("\n")[start:][:length] == source_lines
            assert (source_id, source_start) < (row.doc_id, start)


def test_run_extends_to_longest_earlier_match(spark):
    long_line = "A line that is long enough by itself."
    other_line = "Another line that is long enough."
    tails = ["x", "Home\nAbout us", "Home\nAbout us", "Home\nAbout us\nx", "Home\nx"]
    texts = [f"{long_line}\n{tail}" for tail in tails]
    texts += [f"x\n{other_line}\n{other_line}!\n{tail}" for tail in ("Home", "x")]
    rows = collect_sorted(delete_repeated_lines(make_corpus(spark, texts)))
    assert [row.text for row in rows] == [
        texts[0],
        "Home\nAbout us",
        "",
        "x",
        "x",
        texts[5],
        "x",
    ]
    assert (rows[3].removed_runs, rows[6].removed_runs) == (
        [(0, 3, 1, 0)],
        [(0, 3, 5, 0)],
    )


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    texts = [
        row.text
        for row in collect_sorted(queries.read_table(spark, sample_dir, "documents"))
    ]
    actual = [row.text for row in collect_sorted(queries.line_dedup(spark, sample_dir))]
    assert actual == brute_force.remove_repeated_lines(texts, MIN_CHARS, 1) != texts


def test_rejects_zero_min_lines(spark):
    with pytest.raises(ValueError, match="min_lines"):
        delete_repeated_lines(make_corpus(spark, []), min_lines=0)
