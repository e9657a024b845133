"""Sample a bounded set of labelled texts for training the classifiers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The sampled ids are broadcast; this cap limits the broadcast to a few tens of megabytes.
MAX_SAMPLE_ROWS = 1_000_000


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, sample_rows: int
) -> DataFrame:
    """Return (text, label) for at most ``sample_rows`` ids in ``labels``, sampled by id hash.

    ``labels`` has columns (doc_id, label). Null ids and labels other than 0 and 1 are ignored, and
    conflicting labels for an id resolve to 1. The corpus is scanned once and not shuffled.
    """
    if not 0 < sample_rows <= MAX_SAMPLE_ROWS:
        raise ValueError(f"sample_rows must be between 1 and {MAX_SAMPLE_ROWS}")
    sampled_labels = (
        labels.select("doc_id", F.col("label").cast("int"))
        .where("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample_rows)
    )
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .drop("doc_id")
    )
