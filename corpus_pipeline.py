"""Turn raw documents into training tokens: filter, deduplicate, decontaminate and encode.

Each stage takes the session, the previous stage's output, and the input table directory. All but
the last preserve the document schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spend_outcomes.llm.dedup.decontamination import drop_contaminated
from spend_outcomes.llm.dedup.lines import delete_repeated_lines
from spend_outcomes.llm.dedup.simhash import drop_near_duplicates
from spend_outcomes.llm.filters.divergence import keep_good_documents
from spend_outcomes.llm.queries import (
    LEAK_SETTINGS,
    load_tokenizer,
    read_documents,
    read_table,
)
from spend_outcomes.storage.folders import remove_folder
from spend_outcomes.storage.scratch import materialize, scratch_path, scratch_scope


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return keep_good_documents(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate line sequences and recompute ``n_chars``, keeping documents that become empty."""
    deduplicated_df = delete_repeated_lines(docs, report=False)
    return deduplicated_df.withColumn("n_chars", F.length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group; all empty texts form one group."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table; null text never matches.

    A long line from an item also matches, since line dedup may have removed its other lines.
    """
    return drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), LEAK_SETTINGS
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace text with token ids and flag whether they round-trip; null text has no tokens."""
    return load_tokenizer(spark).tokenize(docs, verify=True).drop("text")


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each output to shared scratch storage.

    Once a stage's output is written, its intermediate tables and the previous stage's output
    are deleted, so at most two outputs exist at a time.
    """
    docs = read_documents(spark, sf_dir)
    previous_path = None
    for _, stage in STAGES:
        path = scratch_path(spark)
        with scratch_scope(spark):
            docs = materialize(stage(spark, docs, sf_dir), path)
        if previous_path:
            remove_folder(spark, previous_path)
        previous_path = path
    return docs
