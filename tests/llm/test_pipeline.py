"""Integration tests for the corpus pipeline."""

from pathlib import Path
from urllib.parse import urlparse

import corpus_pipeline
from spend_outcomes.llm.queries import load_tokenizer
from spend_outcomes.operators.counting import create_small_dataframe
from tests.llm.corpus import make_corpus, collect_sorted, generate_prose


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    footer = "A footer that every page of the site repeats."
    item_text = generate_prose(50, 40)
    single_line = " ".join(generate_prose(2, 3000).split())
    texts = [
        f"{footer}\n" + "spam " * 50,
        f"{generate_prose(1)}\n{footer}",
        single_line,
        f"{single_line} again\n{footer}",
        f"{generate_prose(3)} {item_text}",
        f"{generate_prose(4)}\n{footer}",
    ]
    rows = [(doc_id, text, "en", "web", len(text)) for doc_id, text in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    create_small_dataframe(spark, rows, schema).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    benchmark_df = create_small_dataframe(
        spark, [(0, item_text)], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")

    tokens_df = corpus_pipeline.run(spark, str(tmp_path))
    actual = tokens_df.select(
        "doc_id", load_tokenizer(spark).decode(), "n_chars"
    ).collect()
    expected = {1: texts[1], 2: single_line, 5: generate_prose(4)}
    assert sorted(map(tuple, actual)) == [
        (doc_id, text, len(text)) for doc_id, text in expected.items()
    ]


def test_intermediate_output_is_deleted_after_next_stage_is_written(
    spark, tmp_path, monkeypatch
):
    make_corpus(spark, ["one", "two"]).write.parquet(f"{tmp_path}/documents.parquet")
    input_files, existing_per_stage = [], []

    def record_inputs(spark, docs, folder):
        input_files.append(Path(urlparse(docs.inputFiles()[0]).path))
        existing_per_stage.append(
            [i for i, file in enumerate(input_files) if file.exists()]
        )
        return docs

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("idle", record_inputs)] * 4)
    assert (
        record_inputs(spark, corpus_pipeline.run(spark, str(tmp_path)), None).count()
        == 2
    )
    assert existing_per_stage == [[0], [0, 1], [0, 2], [0, 3], [0, 4]]


def test_detects_benchmark_item_after_line_dedup_removes_its_inner_lines(
    spark, tmp_path
):
    lines = [" ".join(generate_prose(60 + n, 16).split()) for n in range(3)]
    item_text = "\n".join(lines)
    benchmark_df = create_small_dataframe(
        spark, [(0, item_text)], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = make_corpus(
        spark,
        [
            *(
                f"{generate_prose(n)} {item_text} {generate_prose(10 + n)}"
                for n in range(2)
            ),
            generate_prose(2),
        ],
    )

    docs = corpus_pipeline.remove_repeated_lines(spark, docs, str(tmp_path))
    assert [lines[1] in row.text for row in collect_sorted(docs)] == [
        True,
        False,
        False,
    ]
    decontaminated_df = corpus_pipeline.remove_benchmark_leaks(
        spark, docs, str(tmp_path)
    )
    assert [row.doc_id for row in decontaminated_df.collect()] == [2]
