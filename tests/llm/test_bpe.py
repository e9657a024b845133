"""Compare the BPE automaton with a reference implementation and the ``tokenizers`` library."""

import os
import struct
from hashlib import sha256
from itertools import pairwise
from random import Random

import pytest
from tokenizers import Tokenizer

from spend_outcomes.errors import ConfigurationError
from spend_outcomes.llm import queries
from spend_outcomes.llm.tokens.automaton import compile_merges
from spend_outcomes.llm.tokens.bpe import BytePairTokenizer
from spend_outcomes.operators.counting import create_small_dataframe
from tests.llm.corpus import make_corpus, collect_sorted


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )


def reference_bpe_merge(word, merges):
    tokens = [bytes([byte]) for byte in word]
    while ranked := [
        (merges.index(p), i) for i, p in enumerate(pairwise(tokens)) if p in merges
    ]:
        _, i = min(ranked)
        tokens[i : i + 2] = [tokens[i] + tokens[i + 1]]
    return tokens


@pytest.mark.parametrize("alphabet", [b"a", b"ab", b"abc"])
def test_automaton_matches_reference_for_random_merges(alphabet):
    rng = Random(alphabet)
    for _ in range(60):
        vocab = {bytes([byte]): byte for byte in range(256)}
        merges = []
        tokens = [bytes([byte]) for byte in alphabet]
        for left, right in (rng.choices(tokens, k=2) for _ in range(14)):
            if left + right not in vocab:
                vocab[left + right] = len(vocab)
                tokens.append(left + right)
                merges.append((left, right))
        automaton = compile_merges(vocab, merges)
        for word in (bytes(rng.choices(alphabet, k=length)) for length in range(30)):
            actual = [automaton.labels[token] for token in automaton.encode(word)]
            assert actual == reference_bpe_merge(word, merges)


def test_encode_matches_library_on_edge_cases(spark, library):
    rng = Random(12)
    code_points = [cp for cp in range(0, 0x40000, 7) if not 0xD800 <= cp < 0xE000]
    fragments = [
        "'s",
        "'LL",
        "'",
        " ",
        "\n",
        "\t",
        "\x1c",
        "\x85",
        "\xa0",
        "a",
        "É",
        "7",
        "½",
        "!",
        "\0",
    ]
    texts = [
        None,
        "",
        "a<|endoftext|> b <|endoftext|><|endoftext|",
        "a" * 50_001,
        " " * 999 + "=" * 777 + "0" * 555,
        "a".join(map(chr, code_points)),
        "1".join(chr(cp) for cp in code_points if cp < 0x10000),
        *("".join(rng.choices(fragments, k=40)) for _ in range(100)),
    ]
    tokenizer = queries.load_tokenizer(spark)
    rows = collect_sorted(
        tokenizer.tokenize(make_corpus(spark, texts)).withColumn(
            "back", tokenizer.decode()
        )
    )
    for row, text in zip(rows, texts, strict=True):
        assert row.token_ids == library.encode(text or "", add_special_tokens=False).ids
        assert row.back == (text or "")


def test_decode_matches_library_on_invalid_sequences(spark, library):
    sequences = [
        library.encode("😀é").ids[1:],
        [50256, 99_999, 13],
        [],
        None,
        [None, -1, 13],
    ]
    df = create_small_dataframe(
        spark, enumerate(sequences), "doc_id long, token_ids array<int>"
    )
    rows = collect_sorted(df.withColumn("text", queries.load_tokenizer(spark).decode()))
    expected = [library.decode(ids, skip_special_tokens=False) for ids in sequences[:3]]
    assert [row.text for row in rows] == [*expected, "", "."]


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ConfigurationError, match="byte-level"):
        BytePairTokenizer(
            spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_round_trips_sample_corpus(spark, sample_dir, library):
    docs = collect_sorted(queries.read_table(spark, sample_dir, "documents"))
    for row, doc in zip(
        collect_sorted(queries.bpe_round_trip(spark, sample_dir)), docs, strict=True
    ):
        ids = library.encode(doc.text, add_special_tokens=False).ids
        payloads = struct.pack(f"<{len(ids)}I", *ids), doc.text.encode()
        assert row[1:] == (
            len(ids),
            *(sha256(payload).hexdigest() for payload in payloads),
        )
