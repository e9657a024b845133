"""Queries that run each corpus operator with production settings on a folder's full tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spend_outcomes.errors import ConfigurationError
from spend_outcomes.llm.conversations.repair import repair_conversations
from spend_outcomes.llm.dedup.decontamination import LeakSettings, contamination_report
from spend_outcomes.llm.dedup.exact import split_by_id_range, find_exact_duplicates
from spend_outcomes.llm.dedup.lines import delete_repeated_lines
from spend_outcomes.llm.dedup.simhash import cluster_near_duplicates
from spend_outcomes.llm.dedup.substrings import remove_repeated_strings
from spend_outcomes.llm.filters.compression import fit_compression
from spend_outcomes.llm.filters.divergence import evaluate_quality
from spend_outcomes.llm.filters.toxicity import fit_toxicity
from spend_outcomes.llm.filters.urls import ALLOW, BLOCK, evaluate_url_rules
from spend_outcomes.llm.privacy.surrogates import replace_personal_data
from spend_outcomes.llm.search.index import SearchIndex
from spend_outcomes.llm.tokens.bpe import BytePairTokenizer, pack_token_ids
from spend_outcomes.operators.counting import create_small_dataframe
from spend_outcomes.settings import get_setting
from spend_outcomes.storage.folders import list_input_files, get_size_bytes

URL_RULES = [
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
]
TOKENIZER_FILE = "byte_bpe_50k.json"
SCORE_THRESHOLD = 0.3
LEAK_SETTINGS = LeakSettings(min_line_words=13)
SNAPSHOTS = 2

# A file up to this size is usually one row group, which only one task can read.
_ROW_GROUP_BYTES = 128 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``, a file or a folder of files."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the corpus, repartitioning a single small file across all cores."""
    docs = read_table(spark, folder, "documents")
    files = list_input_files(docs)
    if len(files) == 1 and get_size_bytes(spark, files[0]) <= _ROW_GROUP_BYTES:
        return docs.repartition(spark.sparkContext.defaultParallelism, "doc_id")
    return docs


def load_tokenizer(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> BytePairTokenizer:
    """Compile the standard tokenizer from a local folder, defaulting to ``TOKENIZER_DIR``."""
    folder = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ConfigurationError(
            f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}"
        )
    return BytePairTokenizer(spark, os.path.join(folder, TOKENIZER_FILE))


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate line sequences, keeping the first copy and reporting each duplicate's source."""
    return delete_repeated_lines(_read_texts(spark, folder))


def benchmark_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents containing a benchmark item, with the item, its location and similarity."""
    benchmark = read_table(spark, folder, "benchmark")
    return contamination_report(_read_texts(spark, folder), benchmark, LEAK_SETTINGS)


def simhash_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex SimHash and the first document in its near-duplicate cluster."""
    return cluster_near_duplicates(_read_texts(spark, folder)).select(
        "doc_id",
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
        "is_duplicate",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, holding out one of four label folds from training."""
    return _fit_and_predict(
        spark, folder, fit_toxicity, "toxic", held_out=_assign_fold(4) == 2
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's allow or block verdict and the matching rule from ``URL_RULES``."""
    rules = create_small_dataframe(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return evaluate_url_rules(read_table(spark, folder, "pages"), rules).drop("url")


def bpe_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    tokenizer = load_tokenizer(spark, tokenizer_dir)
    return tokenizer.tokenize(_read_texts(spark, folder)).select(
        "doc_id",
        "n_tokens",
        F.sha2(pack_token_ids(), 256).alias("ids_sha256"),
        F.sha2(tokenizer.decode(), 256).alias("decoded_sha256"),
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's counts, its divergence from its language, and whether it is kept."""
    return evaluate_quality(read_documents(spark, folder)).drop("doc")


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated 400-byte substrings, returning removal statistics and the remaining text."""
    return remove_repeated_strings(_read_texts(spark, folder)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
        (F.col("n_removed") > 0).alias("has_duplicates"),
        F.zeroifnull(F.try_divide("n_removed", "n_bytes")).alias("removed_share"),
        F.col("kept_text").alias("text"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality, holding out one of five label folds from training."""
    return _fit_and_predict(
        spark, folder, fit_compression, "quality", held_out=_assign_fold(5) == 0
    )


def personal_data_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """Replace personal data with surrogates keyed by the ``surrogateSecret`` setting."""
    secret = get_setting(spark, "surrogateSecret")
    pseudonymized = replace_personal_data(
        _read_texts(spark, folder), secret and secret.encode()
    )
    return pseudonymized.withColumn("n_replaced", F.size("replaced").cast("long"))


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's exact-duplicate group and which copy is kept.

    Later id ranges are deduplicated against earlier ones.
    """
    docs = read_table(spark, folder, "documents")
    return find_exact_duplicates(split_by_id_range(docs, SNAPSHOTS))


def ranked_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten documents for each benchmark item, ranked by BM25."""
    queries = read_table(spark, folder, "benchmark")
    return (
        SearchIndex.build(_read_texts(spark, folder))
        .with_pairs(queries)
        .search(queries)
    )


def repaired_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Return every message with the minimum-cost edits that make user and assistant alternate."""
    return repair_conversations(read_table(spark, folder, "conversations")).edits()


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_documents(spark, folder).select("doc_id", "text")


def _assign_fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def _fit_and_predict(
    spark: SparkSession, folder: str, fit, label_column: str, held_out: Column
) -> DataFrame:
    docs = _read_texts(spark, folder)
    labels = read_table(spark, folder, "labels")
    model = fit(
        docs,
        labels.where(~held_out).select("doc_id", F.col(label_column).alias("label")),
    )
    predicted = (F.col("score") >= SCORE_THRESHOLD).cast("int")
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
